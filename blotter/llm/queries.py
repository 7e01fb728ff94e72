"""The operators applied to the tables of a folder, one function per question.

Each takes ``(spark, data_dir)`` and works on all rows and whole texts of
``documents`` or ``pages``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, decontamination, filter_audit, importance_sampling, language_id, license_scan
from blotter.llm import packing, quality_rules, surrogates, toxicity, warc
from blotter.llm.scratch import Scratch

VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """Fold of a row: a checksum of its id's text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def vocabulary(name: str = VOCABULARY_FILE) -> str:
    """A tokenizer in the folder that the environment names."""
    return bpe.read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/{name}")


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind surrogates: the session's setting, else a random one for the session."""
    if not spark.conf.get("blotter.surrogate.key", None):
        spark.conf.set("blotter.surrogate.key", secrets.token_hex(32))
    return spark.conf.get("blotter.surrogate.key")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names, exactly or with a few edits."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", license_scan.license_notices(F.col("text")).alias("found")).select("doc_id", "found.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind the verdict."""
    report = quality_rules.quality_report(table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return report.withColumn("base_failed", failed).select(*report.columns[:-1], "base_failed", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives, repeated payloads as revisits, and read back."""
    pages = table(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    path = Scratch(spark).path("archives")
    warc.write_archives(warc.mark_revisits(pages), path)
    return warc.read_archives(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn by how much they read like those labelled as good.

    As large a share is kept as the labels call good.
    """
    labels = table(spark, data_dir, "labels")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    good = labels.where("quality = 1").select("doc_id")
    return importance_sampling.resample(table(spark, data_dir, "documents"), good, 1.0 if share is None else share)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, by a network trained on three folds of four."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    net = language_id.fit_language_network(docs.where("NOT held_out"))
    found = language_id.identify_language(F.col("text"), net)
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by surrogates."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", surrogates.pseudonymize(F.col("text"), surrogate_key(spark)).alias("done")).select("doc_id", "done.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.contaminated_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a model trained on four folds of five."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the decoded text."""
    words = vocabulary()
    encoded = table(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text"), words).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode(F.col("ids"), words).alias("decoded"))
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per source, for each order in which they can run.

    Shows which filters do the same work, which could go, and what each costs in
    documents labelled as good.  A null text or source counts as empty.
    """
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    measured = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        filter_audit.text_facts(F.col("text")).alias("facts"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
    ).join(labels, "doc_id", "left")
    marked = filter_audit.mark_repeats(Scratch(spark).write(measured, "text-facts"), "digest", "doc_id", "repeat")
    failures = {
        "A": F.col("facts.n_words") < 200,
        "B": 100 * F.col("facts.n_distinct") < 50 * F.col("facts.n_words"),
        "C": 100 * F.col("facts.n_capitals") > 2 * F.col("facts.n_chars"),
        "D": F.col("facts.n_symbols") > 0,
        "E": F.col("repeat"),
    }
    failed = marked.select("part", "good", "toxic", filter_audit.failed_set(failures).alias("failed"))
    return filter_audit.filter_interactions(failed, "".join(failures), outcomes=("good", "toxic"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training windows, with a checksum of its tokens."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), vocabulary(WORD_VOCABULARY_FILE))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
