"""Seeded draws: splits, Bernoulli samples, exact samples and per-group limits."""

import math

from pyspark.sql import functions as F

from blotter.operators.sampling import bernoulli_sample, exact_sample, sample_per_group, split_label


def ids(spark, n, parts=4):
    return spark.range(n).repartition(parts)


def test_split_is_independent_of_partitioning(spark):
    a = {r["id"]: r["s"] for r in ids(spark, 5000, 3).select("id", split_label(216, "id").alias("s")).collect()}
    b = {r["id"]: r["s"] for r in ids(spark, 5000, 11).select("id", split_label(216, "id").alias("s")).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert abs(share - 0.8) <= 4 / math.sqrt(len(a))


def test_exact_sample_size_and_repeatability(spark):
    df = ids(spark, 10_000)
    s1 = sorted(r["id"] for r in exact_sample(df, 300, "id", 5).collect())
    s2 = sorted(r["id"] for r in exact_sample(ids(spark, 10_000, 7), 300, "id", 5).collect())
    assert len(s1) == 300 and len(set(s1)) == 300
    assert s1 == s2
    assert exact_sample(ids(spark, 50), 300, "id", 5).count() == 50


def test_bernoulli_sample_rate(spark):
    n = 100_000
    got = bernoulli_sample(ids(spark, n), "id", 0.01, 3).count()
    assert abs(got - 1000) <= 4 * math.sqrt(1000)


def test_sample_per_group_caps_each_group(spark):
    df = spark.range(5000).withColumn("g", (F.col("id") % 3).cast("int"))
    df = df.union(spark.range(5000, 5010).withColumn("g", F.lit(9)))
    counts = {r["g"]: r["count"] for r in sample_per_group(df, ["g"], 200, "id", 1).groupBy("g").count().collect()}
    assert counts == {0: 200, 1: 200, 2: 200, 9: 10}
