"""Naive Bayes priors and likelihoods have a closed form."""

import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors


def test_priors_and_likelihoods(spark):
    rows = [(Vectors.dense([9.0, 1.0]), 0.0), (Vectors.dense([8.0, 1.0]), 0.0),
            (Vectors.dense([1.0, 9.0]), 1.0), (Vectors.dense([0.0, 7.0]), 1.0),
            (Vectors.dense([2.0, 7.0]), 1.0)]
    df = spark.createDataFrame(rows, ["features", "label"])
    model = NaiveBayes(modelType="multinomial", smoothing=1.0).fit(df)
    assert [math.exp(p) for p in model.pi.toArray()] == pytest.approx([3 / 7, 4 / 7])
    theta = [[math.exp(v) for v in row] for row in model.theta.toArray().tolist()]
    assert theta[0] == pytest.approx([6 / 7, 1 / 7])
    assert theta[1] == pytest.approx([1 / 7, 6 / 7])
