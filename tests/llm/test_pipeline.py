"""The pipeline on the smallest tables, and on a table with null and repeated rows."""

import os

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from blotter.llm import queries
from conftest import DATA_ROOT


def test_stages_keep_columns_and_texts(spark):
    folder = os.path.join(DATA_ROOT, "sf0.001")
    docs = queries.table(spark, folder, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", "s", 0)], docs.schema)
    item = queries.table(spark, folder, "benchmark").first().text
    leak = spark.createDataFrame([(None, f"{item} {item}", "en", "s", 0)], docs.schema)
    docs = docs.union(docs.where("doc_id = 3")).union(odd).union(leak)
    before = docs.count()
    for _, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.names == docs.schema.names
        docs = out.persist()
    assert docs.where("doc_id = 3").count() == 1
    assert 0.6 * before < docs.count() < before
    assert docs.where(F.col("doc_id").isNull()).count() == 0
    assert docs.where(F.col("text").isNull() | (F.col("text") == "")).count() == 0


def test_whole_run(spark):
    out = pipeline.run(spark, os.path.join(DATA_ROOT, "sf0.001"))
    assert out.where("exact").count() == out.count() > 100
