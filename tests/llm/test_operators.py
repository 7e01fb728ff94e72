"""Each operator against a brute-force version on small texts made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import bpe, decontamination, importance_sampling, language_id, license_scan
from blotter.llm import quality_rules, surrogates, toxicity, warc
from blotter.llm.scratch import Scratch
from blotter.llm.words import text_blocks

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SYLLABLES = "ka lo mi tu re so ne va pi do".split()


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def make_texts():
    rng = random.Random(4)
    texts = [None, "", "   \n\t", "one", "one two", "é ß 日本", "a\x0bb\x0cc"]
    for n in (3, 60, 60, 200, 4000):
        base = words(rng, n)
        texts.append(" ".join(base))
        texts.append("\n".join(" ".join(base[i : i + 7]) for i in range(0, n, 7)))  # same words, other blanks
        for _ in range(4):
            near = list(base)
            near[rng.randrange(n)] = "changed"
            texts.append(" ".join(near))
    texts += ["spam & eggs " * 40, "same line\n" * 30, texts[10], texts[10].upper()]
    return texts


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry the names that results have.
    rows = [(i, t, "x", 0.5) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double").repartition(3)


def split(text, lower=True):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def by_id(df, column="doc_id"):
    return {r[column]: r for r in df.collect()}


def test_licence_labels(spark):
    texts = {
        1: "Released under the MIT License. See the mit-license file.",
        2: "This is licensd under teh GNU General Publik License.",  # made-up misspellings
        3: "permitlicense general  Public\nLICENSE", 4: None, 5: "", 6: "licence of my own",
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = by_id(df.select("doc_id", license_scan.license_notices(F.col("text")).alias("r")).select("doc_id", "r.*"))
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word) == (10, 2, 3, 7)
    assert got[1].base_labels == "mit" and got[1].score == 1.0
    assert got[2].n_base == 0 and got[2].labels == "gpl" and 0.8 < got[2].score < 1
    assert (got[3].n_base, got[3].first_word, got[3].labels) == (1, 1, "gpl")
    for i in (4, 5, 6):
        assert (got[i].n_base, got[i].first_word, got[i].labels, got[i].score) == (0, None, "", 0.0)


def scan_licences(texts):
    notices = [license_scan.compile_notice(t, label) for t, label in license_scan.NOTICES.items()]
    return license_scan.scan_texts(pa.array(texts), license_scan.PHRASES, notices).to_pylist()


def test_edits_never_replace_the_name_of_a_licence():
    # Made-up notices, some misspelled.
    others = [f"released under the {name} license" for name in ("bsd", "isc", "gpl", "new", "bit")]
    others += ["subject to the terms of the common public license", "subject to the terms of the apple public license"]
    assert [r["labels"] for r in scan_licences(others)] == [""] * len(others)
    near = {
        "relesed under teh mit license": "mit", "released under themit license": "mit", "released under the mit licence": "mit",
        "licensed under the apahce license version 2.0": "apache", "licensed under the apach license version 2.0": "apache",
        "gnu leser general public license": "gpl,lgpl", "subject to the terms of the mozila public licence": "mpl",
    }
    assert [r["labels"] for r in scan_licences(list(near))] == list(near.values())


def test_every_repeat_of_a_notice_has_a_span():
    # Made-up notices; the first of the last text is misspelled.
    line = "released under the mit license"
    for texts, edits in (([line] * 5, [0] * 5), (["relesed under teh mit license", line, line], [3, 0, 0])):
        starts = [sum(len(t) + 1 for t in texts[:i]) for i in range(len(texts))]
        [row] = scan_licences(["\n".join(texts)])
        assert [(s["start"], s["end"], s["edits"]) for s in row["spans"]] == [(a, a + len(t), e) for a, t, e in zip(starts, texts, edits)]


def test_quality_measures(docs):
    got = by_id(quality_rules.quality_report(docs))
    assert len(got) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        w, covered, seen, repeated = split(text, lower=False), set(), set(), 0
        counts = collections.Counter(zip(w, w[1:], w[2:]))
        for k in range(len(w) - 2):
            if counts[tuple(w[k : k + 3])] > 1:
                covered |= {k, k + 1, k + 2}
        for line in (text or "").split("\n"):
            if split(line):
                repeated += line in seen
                seen.add(line)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), repeated, len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert not r.kept if len(w) < 50 or len(covered) > len(w) / 2 else True


def test_rule_order_never_changes_the_verdict(docs):
    verdicts = []
    for order in (quality_rules.RULES, quality_rules.RULES[::-1]):
        verdicts.append(sorted(map(str, docs.select("doc_id", quality_rules.broken_rule(F.col("text"), list(order)).isNull().alias("ok")).collect())))
    assert verdicts[0] == verdicts[1]


def test_rules_on_finished_measures_are_ordered_by_what_they_reject(spark):
    # Made-up texts: 30 too short, 20 of one repeated phrase, 40 as they should be.
    rng = random.Random(3)
    texts = ["too short"] * 30 + ["again and " * 60] * 20 + [" ".join(words(rng, 300)) for _ in range(40)]
    texts = spark.createDataFrame([(t,) for t in texts], "text string")
    rules = {r.name: r for r in quality_rules.RULES}
    assert quality_rules.needed_measures(rules["repetitive"]) == {"n_repeat_words", "n_words"}
    some = (rules["symbols"], rules["repetitive"], rules["too_short"])
    for _ in range(3):
        ordered = quality_rules.order_rules(texts, rules=some, ready=("n_words", "n_symbols", "n_repeat_words"))
        assert [r.name for r in ordered] == ["too_short", "repetitive", "symbols"]


def test_archives_round_trip_over_small_splits(spark):
    rng = random.Random(1)
    noise = lambda n: "".join(chr(rng.randrange(32, 900)) for _ in range(n))
    payloads = ["", "short", "short", noise(30_000), "x" * 17_000_000] + ["shared page " * 20] * 30 + [noise(900) for _ in range(200)]
    pages = spark.createDataFrame([(i, p, "http://a/ b") for i, p in enumerate(payloads)], "id long, html string, uri string")
    marked = warc.mark_revisits(pages.withColumn("payload", F.col("html").cast("binary")))
    path = Scratch(spark).path("archives")
    warc.write_archives(marked.repartition(2), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = by_id(warc.read_archives(spark, path), "record_id")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(payloads)
    for i, p in enumerate(payloads):
        first = payloads.index(p)
        revisit = len(p) >= 100 and first != i
        assert (got[i].record_type, got[i].refers_to) == (("revisit", first) if revisit else ("response", None))
        assert got[i].payload_digest == hashlib.sha256(p.encode()).hexdigest() and got[i].payload_bytes == len(p.encode())
        assert revisit or got[i].payload == p.encode()


def test_members_with_the_magic_number_inside():
    # Stored, not compressed, so the magic number appears within the member.
    import zlib

    pack = zlib.compressobj(0, wbits=31)
    data = b"before" + warc.MAGIC + b"\0\0after" + warc.MAGIC + b"end"
    raw = pack.compress(data) + pack.flush()
    members, done, lost = warc._Members(), [], []
    for piece in (raw + raw).split(warc.MAGIC)[1:]:
        d, left = members.add(piece)
        done += d
        lost += [left] if left else []
    assert done == [data, data] and not lost


def jaccard_components(texts, k):
    sets = []
    for t in texts:
        w = split(t)
        sets.append(set(zip(*(w[i:] for i in range(k)))) if len(w) >= k else {tuple(w)} - {()})
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def test_contained_items(spark):
    rng = random.Random(8)
    items = {i: words(rng, n) for i, n in enumerate([5, 9, 30, 64, 200, 3])}
    rows = []
    for d in range(40):
        text = words(rng, rng.choice([0, 50, 3000]))
        at = rng.randrange(len(text) + 1)
        rows.append((d, " ".join(text[:at] + items[d % 6] + text[at:]) if d < 30 else " ".join(text)))
    docs = spark.createDataFrame(rows + [(99, None)], "doc_id long, text string")
    known = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(50, None)], "item_id long, text string")
    grams = lambda w: set(zip(*(w[i:] for i in range(5))))
    want = {(d, i) for d, t in rows for i, w in items.items()
            if len(w) >= 5 and len(grams(w) & grams(t.split())) >= 0.8 * len(grams(w))}
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(docs, known).collect()}
    want |= {(d, i) for d, t in rows for i, w in items.items() if len(w) < 5 and f" {' '.join(w)} " in f" {t} "}
    assert got == want and len(want) >= 30


def test_items_shorter_than_a_shingle(spark):
    docs = spark.createDataFrame(
        [(1, "Well, TWO\tplus two it is"), (2, "two plus"), (3, "plus two two plus"), (4, None), (5, "two plus two"), (6, "two")],
        "id long, text string",
    )
    items = spark.createDataFrame([(7, "two plus two"), (8, "two plus two"), (9, "two"), (10, "two plus"), (11, "")], "id long, text string")
    found = decontamination.contaminated_documents(docs, items, id_column="id", item_id="id")
    got = sorted((r.id, r.item_id, r.containment) for r in found.collect())
    assert got == [(1, 7, 1.0), (1, 8, 1.0), (1, 10, 1.0), (2, 10, 1.0), (3, 10, 1.0), (5, 7, 1.0), (5, 8, 1.0), (5, 10, 1.0)]


def test_resampling_prefers_the_target(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 80)) if i % 2 else "junk noise " * 40) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = importance_sampling.resample(docs, docs.where("doc_id % 2 = 1 AND doc_id < 200"), 0.5).where("kept").collect()
    assert len(got) == 200 and sum(r.doc_id % 2 for r in got) == 200


def test_the_whole_target_counts(spark, monkeypatch):
    seen = []
    count = importance_sampling.ngram_counts
    monkeypatch.setattr(importance_sampling, "ngram_counts", lambda texts: seen.append(count(texts)) or seen[0])
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))
    importance_sampling.resample(docs, docs.where("doc_id < 25000").select("doc_id"), 0.5)
    # Each text counts twice: as a word, and as the short pair at its end.
    assert seen[0].sum(axis=1).tolist() == [60_000, 50_000]
    del seen[0]
    importance_sampling.resample(docs, docs.where("doc_id < 25000").select("doc_id"), 0.5, target_documents=5000)
    raw, target = seen[0].sum(axis=1)
    assert raw == 60_000 and abs(target - 10_000) < 600


def test_weights_equal_a_model_counted_in_memory(spark):
    rng = random.Random(12)
    texts = [" ".join(words(rng, rng.randint(0, 30))) for _ in range(60)] + [None, "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = by_id(importance_sampling.resample(docs, docs.where("doc_id < 20").select("doc_id"), 0.5))
    buckets = lambda text: [int(b) for block in text_blocks(pa.array([text], pa.string())) for found, _ in importance_sampling._ngrams(block) for b in found]
    parts = [buckets(t) for t in texts]
    assert [len(p) for p in parts] == [2 * n - 1 if n > 1 else 2 * n for n in (len(split(t)) for t in texts)]
    raw = collections.Counter(g for p in parts for g in p)
    target = collections.Counter(g for p in parts[:20] for g in p)
    log = lambda counts, g: np.log((counts[g] + 1) / (counts.total() + (1 << importance_sampling.BUCKET_BITS)))
    for i, p in enumerate(parts):
        assert abs(got[i].log_weight - sum(log(target, g) - log(raw, g) for g in p)) < 1e-9


def test_kth_largest(spark, monkeypatch):
    monkeypatch.setattr(importance_sampling, "KEYS_TO_SORT", 5)
    values = [random.Random(3).gauss(0, 1) for _ in range(2000)] + [0.25] * 500
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 700, 900, 2500):
        assert importance_sampling.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


def test_language_network_learns_and_gradients_match():
    rng = np.random.default_rng(0)
    net = language_id.new_network(["a", "b"], rng)
    windows, labels = rng.integers(97, 110, (5, 3)), np.array([0, 1, 1])

    def loss():
        found = language_id._probabilities(net, *(language_id._run(net, d, windows) for d in (0, 1)))
        return -np.log(found[:, labels, np.arange(3)]).mean()

    gradients = language_id._gradients(net, windows, labels)
    for p, g in zip(net.parameters(), gradients):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old, step = p[at], 1e-2
        p[at] = old + step
        up = loss()
        p[at] = old - step
        down = loss()
        p[at] = old
        assert abs((up - down) / (2 * step) - g[at]) < 0.02 * abs(g[at]) + 1e-4
    made = random.Random(6)
    text = lambda alphabet: "".join(made.choices(alphabet, k=300)).encode()
    train = [text("abcde ") for _ in range(40)] + [text("defgh ") for _ in range(40)]
    net = language_id.train_network(train, ["x"] * 40 + ["y"] * 40, steps=60)
    found = language_id.pooled_probabilities(net, pa.array([text("abcde ").decode(), text("defgh ").decode(), ""]))
    assert found[:2].argmax(axis=1).tolist() == [0, 1] and found[2].sum() == 0


def test_language_sample_has_different_texts_of_each_language(spark, monkeypatch):
    monkeypatch.setattr(language_id, "train_network", lambda texts, labels: list(zip(texts, labels)))
    rows = [(f"copy {i % 3}", "a") for i in range(3000)] + [(f"text {i}", "b") for i in range(500)] + [(f"text {i}", "c") for i in range(50)]
    docs = spark.createDataFrame([*rows, (None, "a"), ("no language", None)], "text string, lang string").repartition(4)
    got = language_id.fit_language_network(docs, limit=43)
    assert len(got) == len(set(got)) == 43
    assert collections.Counter(label for _, label in got) == {"a": 3, "b": 20, "c": 20}
    assert got == language_id.fit_language_network(docs.repartition(3), limit=43)


def test_toxicity_on_held_out_texts():
    rng = random.Random(9)
    make = lambda bad: " ".join(words(rng, 60) + (["rotten"] if bad else []) + words(rng, 60))
    y = np.array([i % 5 == 0 for i in range(600)], int)
    texts = pa.array([make(b) for b in y])
    model = toxicity.train_ftrl(texts[:500], y[:500])
    scores = toxicity.score_texts(texts[500:], model)
    assert ((scores >= 0.5) == y[500:]).mean() > 0.97 and len(model.features) < 2000
    assert 0 <= toxicity.score_texts(pa.array([None, ""]), model)[0] < 0.5


def test_surrogates():
    key = b"test"
    # All values are made up.
    text = "Mail ann.lee@corp.test or call +1 (212) 555-0100; ann.lee@corp.test from 10.2.3.4, card 4111 1111 1111 1111, Mrs Anna Smith"
    done, n = surrogates.replace_entities(text, key)
    assert n == 6 and surrogates.replace_entities(text, key) == (done, n)
    for value in ("ann.lee", "555-0100", "10.2.3.4", "4111 1111", "Smith"):
        assert value not in done
    mails = re.findall(r"\S+@\S+", done)
    assert len(mails) == 2 and mails[0] == mails[1]
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", done)[0]
    assert surrogates._is_card(card)
    assert re.search(r"Mrs (\w+)", done)[1] in surrogates.GIVEN_NAMES["female", "latin"].split()
    addresses = {surrogates.surrogate(key, "ip", f"10.0.{a}.{b}") for a in range(30) for b in range(30)}
    assert len(addresses) == 900 and all(map(surrogates._is_address, addresses))
    assert {surrogates.permute(key, "t", i, 77) for i in range(77)} == set(range(77))


def test_later_mentions_of_a_person():
    # All names are made up.
    text = "Mrs Anna Smith called. Later Smith wrote, Anna Smith's mail to Smithson. Herr Dr. Weber, Weber. Mme était là, était."
    done, n = surrogates.replace_entities(text, b"test")
    anna, smith, weber = (surrogates.surrogate(b"test", "person", x) for x in ("Anna", "Smith", "Weber"))
    want = f"Mrs {anna} {smith} called. Later {smith} wrote, {anna} {smith}'s mail to Smithson. "
    assert (done, n) == (want + f"Herr Dr. {weber}, {weber}. Mme était là, était.", 5)


def test_persons_without_a_title_and_offices():
    # All names are made up.
    done, n = surrogates.replace_entities("Robert Jones called Anna Smith. Jones left, and Anna K. Weber came.", b"test")
    assert n == 4 and not re.search("Robert|Jones|Anna|Smith|Weber", done)
    first = re.match(r"(\w+) \w+ called (\w+) ", done)
    assert [surrogates._LISTS[g][0][0] for g in first.groups()] == ["male", "female"]
    assert surrogates.replace_entities("Mrs Agnes Smith", b"test")[0].split()[1] in surrogates.GIVEN_NAMES["female", "latin"].split()
    for text in ("Mr President spoke. President of the club.", "Paul left. The Maria sank in May.", "ISBN 978-3-16-148410-0 costs 12",
                 "Order no. 2125550100 and invoice #4111111111111111", "at 10:20:30, std::vector and abc::def"):
        assert surrogates.replace_entities(text, b"test") == (text, 0)


def test_addresses_and_accounts_stay_valid():
    # Made-up or documentation values.
    text = "From 2001:db8::8a2e:370:7334 and 2001:0DB8:0:0:0:0:0:1 pay DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00"
    done, n = surrogates.replace_entities(text, b"test")
    assert n == 4 and not any(v in done for v in ("370:7334", "0DB8", "0532"))
    valid, other = re.findall(r"DE[\d ]+\d", done)
    assert surrogates._iban_remainder(valid) == 1 != surrogates._iban_remainder(other) and len(valid) == 27


def test_no_name_stays():
    names = [n for listed in surrogates.GIVEN_NAMES.values() for n in listed.split()]
    # Made-up persons in scripts without a list of names.
    names += ["王小明", "محمد", "כהן", "김민준", "さくら", "สมชาย", "Žž", "Øß"]
    for key in (b"a", b"b", b"c", b"d"):
        new = [surrogates.surrogate(key, "person", n) for n in names]
        assert len(set(new)) == len(names) and not [n for n, x in zip(names, new) if n == x]
        assert all(surrogates.replace_entities(f"Dr {n}", key) == (f"Dr {x}", 1) for n, x in zip(names, new))


def test_phone_numbers_of_each_language():
    # All numbers are made up.
    phones = """+1 (212) 555-0100|(212) 555-0100|212-555-0100|212.555.0100|1-212-555-0100|2125550100|555-0100|+12125550100
        +33 6 12 34 56 78|+33 (0)6 12 34 56 78|06 12 34 56 78|06.12.34.56.78|0612345678|06\u00a012\u00a034\u00a056\u00a078
        +49 30 12345678|+49 (0)30 12345678|0171 2345678|0171/2345678|(030) 12345678|030 1234 5678|+49 171 234 56 78|01712345678
        612 34 56 78|612 345 678|612345678|91 234 56 78|+34 612 34 56 78|+34 612345678|+44 20 7946 0958"""
    for phone in re.split(r"\||\n\s*", phones):
        done, n = surrogates.replace_entities(f"Call {phone}, or 12 others", b"test")
        new = done.removeprefix("Call ").removesuffix(", or 12 others")
        assert n == 1 and new != phone and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", phone), (phone, done)
        assert surrogates.replace_entities(f"{phone} 2 times", b"test")[0] == f"{new} 2 times", phone
    for other in ("01.02.2024 10:30", "2024-01-15 10:30:00", "15/06/2023 14 30", "1990-1995", "12 345", "3.14159265", "1700000000", "in 2024"):
        assert surrogates.replace_entities(f"At {other}.", b"test") == (f"At {other}.", 0)


def test_bpe_equals_the_library_on_odd_texts(spark, docs):
    library = Tokenizer.from_file(VOCABULARY)
    vocabulary = bpe.read_vocabulary(VOCABULARY)
    encoded = docs.select("doc_id", "text", bpe.encode(F.col("text"), vocabulary, leaf=100).alias("ids"))
    rows = encoded.select("*", bpe.decode(F.col("ids"), vocabulary).alias("back"), bpe.unpack(F.col("ids")).alias("list")).collect()
    for r in rows:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == want == list(r.list)
        assert r.back == (r.text or "")
    encoding, rng = bpe.load_encoding(vocabulary), random.Random(5)
    parts = ["'s", "'", " ", "  ", "\n", "a", "the", "é", "日本", "😀", "!!", "12", "'ll", "<|endoftext|>", "\t", "aaaa"]
    for _ in range(150):
        text = "".join(rng.choices(rng.sample(parts, 6), k=300))
        want = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode_text(encoding, text, leaf=32, window=16).tolist() == want
