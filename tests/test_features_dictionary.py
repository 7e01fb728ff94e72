"""Code dictionaries, frequency indices and level counts."""

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from blotter.operators.dictionary import dense_codes, encode
from blotter.operators.features import approx_level_counts, frequency_index, level_counts
from blotter.plans.features import index_pipeline, label_indexer


def test_dense_codes_follow_code_points(spark):
    values = ["b", "B", " STREET", "STREET", "é", "a", "a"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    codes = {r["value"]: (r["code"], r["incidents"]) for r in dense_codes(df, ["v"]).collect()}
    ordered = sorted(set(values))  # Python sorts str by code point
    assert [codes[v][0] for v in ordered] == list(range(len(ordered)))
    assert codes["a"][1] == 2


def test_encode_is_reversible(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",)], "v string")
    d = dense_codes(df, ["v"])
    coded = encode(df, d, "v", "code")
    back = coded.join(d.where("column_name = 'v'").select(F.col("code"), F.col("value")), "code")
    assert back.where(F.col("v") != F.col("value")).count() == 0


def test_frequency_index_ties_by_text(spark):
    df = spark.createDataFrame([("10",), ("2",), ("7",), ("7",)], "f string")
    got = {r["value"]: r["index"] for r in frequency_index(df, ["f"]).collect()}
    assert got == {"7": 0.0, "10": 1.0, "2": 2.0}


def test_indexer_matches_rule_and_unseen_gets_next_index(spark):
    train = spark.createDataFrame([("10", "A"), ("2", "A"), ("7", "B"), ("7", "B")], "f string, primary_type string")
    model = Pipeline(stages=[*index_pipeline(["f"]).getStages(), label_indexer()]).fit(train)
    test = spark.createDataFrame([("7", "A"), ("10", "A"), ("2", "A"), ("99", "A")], "f string, primary_type string")
    got = [r["f_index"] for r in model.transform(test).collect()]
    assert got == [0.0, 1.0, 2.0, 3.0]


def test_level_counts_count_null_once(spark):
    df = spark.createDataFrame([(1, "a"), (None, "a"), (1, "b")], "n int, s string")
    got = {r["feature"]: r["level_count"] for r in level_counts(df, ["n", "s"]).collect()}
    assert got == {"n": 2, "s": 2}


def test_approx_levels_exact_when_small_and_close_when_large(spark):
    small = spark.createDataFrame([(1,), (None,), (1,), (2,)], "n int")
    got = approx_level_counts(small, ["n"]).first()["level_count"]
    assert got == 3
    big = spark.range(200_000).select((F.col("id") % 50_000).alias("n"))
    est = approx_level_counts(big, ["n"]).first()["level_count"]
    assert abs(est - 50_000) <= 0.05 * 50_000
