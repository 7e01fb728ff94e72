"""From raw documents to token ids, in stages.

Each stage takes ``(spark, docs, data_dir)``, works on every document that the
stage before it kept, and returns what it keeps with the same columns; the
last one returns token ids.  Between stages the documents are written as
Parquet and read again, so lost executors never cost more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, decontamination, language_id, near_duplicates, queries, surrogates
from blotter.llm.scratch import Scratch

# Texts whose best language is less probable than this are in none of them.
MIN_LANGUAGE_SCORE = 0.4


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach.

    Texts that are null, have no letter or read like no known language go.
    """
    net = language_id.fit_language_network(docs)
    marked = docs.select(F.struct("*").alias("doc"), language_id.identify_language(F.col("text"), net).alias("found"))
    known = (F.col("found.lang") != language_id.UNKNOWN) & (F.col("found.score") >= MIN_LANGUAGE_SCORE)
    return marked.where(known).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-identical ones.

    Documents are compared by their word pairs, since a few changed words spoil
    most longer runs of a short text.  Of rows that are equal in id and text, one
    stays.
    """
    groups = near_duplicates.near_duplicate_groups(docs, words=2)
    ids = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    # Both sides grow with the corpus, so they are merged at every size.
    gone = ids.where("NOT kept OR n > 1").select("doc_id").hint("merge")
    once = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    repeated = ids.where("kept AND n > 1").select("doc_id")
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no item of the benchmark.

    A document without an id is known by its text.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256)).alias("key")
    items = queries.table(spark, data_dir, "benchmark")
    held = decontamination.contaminated_documents(docs.select(key, "text"), items, id_column="key")
    keyed = docs.select(F.struct("*").alias("doc"), key)
    return keyed.join(held.select("key").distinct(), "key", "left_anti").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in all texts; ``n_chars`` follows the new text."""
    replaced = surrogates.pseudonymize(F.col("text"), queries.surrogate_key(spark))
    done = docs.select(F.struct("*").alias("doc"), replaced.alias("done"))
    new = {"text": F.col("done.text"), "n_chars": F.length("done.text").cast("long")}
    return done.select(*(new[c].alias(c) if c in new else F.col(f"doc.{c}") for c in docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    words = queries.vocabulary()
    encoded = docs.select("doc_id", "text", bpe.encode(F.col("text"), words).alias("ids"))
    decoded = encoded.select("*", bpe.decode(F.col("ids"), words).alias("decoded"))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("language identification", drop_unknown_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("surrogates for personal data", replace_personal_data),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    scratch = Scratch(spark)
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, data_dir), name.replace(" ", "-"))
        scratch.remove(keep=1)
    return docs
