"""Packing: every token lies in one window once, and ids equal the tokenizers library."""

import collections
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm import packing, queries, word_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_ids_equal_the_library_on_odd_texts(library):
    encoder, rng = word_tokens.load_encoder(queries.vocabulary(queries.WORD_VOCABULARY_FILE)), random.Random(5)
    parts = ["'s", "'", " ", "  ", "\n", "a", "The", "É", "é", "é", "日本", "😀", "!!", "12", "'LL", "<|endoftext|>", "<|", "\t", "\xa0",
             "\x1c", "\x85", "İ", "Σ", "ß", "ÿ", "µ", "×", "²", "　", "\x0b", "."]
    for text in ["", " ", "word " * 250_000, *("".join(rng.choices(rng.sample(parts, 6), k=60)) for _ in range(1000))]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:99]


def windows_are_right(pieces, windows, left):
    by_doc = collections.defaultdict(list)
    for doc, start, length in [p for w in windows for p in w] + left:
        by_doc[doc].append((start, length))
    for doc, _, length in pieces:
        at = 0
        for start, n in sorted(by_doc[doc]):
            assert start == at and n > 0
            at += n
        assert at == length


@pytest.mark.parametrize("lengths", [[], [1], [700] * 500, [2048, 4096, 1], [3] * 5000, "mixed"])
def test_windows_are_full(lengths):
    rng = random.Random(2)
    lengths = [int(2 ** rng.uniform(0, 14)) for _ in range(3000)] if lengths == "mixed" else lengths
    pieces = [(i, 0, n) for i, n in enumerate(lengths)]
    windows, left = packing.fill_windows(pieces)
    assert all(sum(n for _, _, n in w) in packing.CONTEXTS for w in windows) and sum(n for _, _, n in left) < 2048
    windows_are_right(pieces, windows, left)
    last = packing.split_exactly(left)
    sizes = [sum(n for _, _, n in w) for w in last]
    assert sorted(set(sizes), reverse=True) == sizes and all(s & (s - 1) == 0 for s in sizes)
    windows_are_right(pieces, windows + last, [])


def test_steps_have_equally_many_tokens():
    sizes = [2048] * 301 + [1024] * 77 + [256] * 900
    totals = collections.Counter()
    for size, step in zip(sizes, packing.deal_to_steps(sizes, 1 << 16)):
        totals[step] += size
    assert len(totals) == -(-sum(sizes) // (1 << 16)) and max(totals.values()) - min(totals.values()) <= 256


def test_pieces_of_documents(spark, library):
    rng = random.Random(7)
    texts = [None, "", "one", "one"] + [" ".join(rng.choices(["Straße", "it's", "under", "x1"], k=rng.choice([5, 90, 4000]))) for _ in range(120)]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").repartition(3)
    packed = packing.pack_documents(docs, queries.vocabulary(queries.WORD_VOCABULARY_FILE), buffer_tokens=5000)
    by_doc, by_window, steps = collections.defaultdict(list), collections.defaultdict(list), collections.Counter()
    for r in packed.collect():
        by_doc[r.doc_id].append(r)
        by_window[r.sequence_id].append(r)
        steps[r.step] += r.length
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(r.doc_tokens == len(ids) and len(r.ids) == 4 * r.length for r in pieces)
    for window in by_window.values():
        at = 0
        for r in sorted(window, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == window[0].context <= 2048 and at & (at - 1) == 0
    assert max(steps.values()) <= packing.STEP_TOKENS + 2048
    assert packing.pack_documents(docs.where("false"), queries.vocabulary(queries.WORD_VOCABULARY_FILE)).count() == 0
