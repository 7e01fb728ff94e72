"""How likely an incident leads to an arrest, learned from earlier years."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.timeparse import DAY_NUMBER_ORIGIN
from blotter.operators.features import FEATURES, LABEL
from blotter.plans.classifiers import record_accuracies
from blotter.plans.features import model_rows
from blotter.sources import store

# The day number is an amount, so that it says something about days to come;
# all other inputs are categories.
DAY = "day_number"
CATEGORIES = [f for f in FEATURES if f not in ("arrest", DAY)] + [LABEL]
MAX_ITER = 50
REGULARIZATION = 1e-4


def fit_arrest_model(rows: DataFrame) -> PipelineModel:
    """Logistic regression of ``arrested`` on one column per category value.

    Values that the rows don't hold share one more value per category, which
    has no weight.
    """
    indices = [f"{c}_index" for c in CATEGORIES]
    vectors = [f"{c}_vector" for c in CATEGORIES]
    stages = [
        StringIndexer(inputCols=CATEGORIES, outputCols=indices, handleInvalid="keep"),
        OneHotEncoder(inputCols=indices, outputCols=vectors, handleInvalid="keep"),
        VectorAssembler(inputCols=[*vectors, DAY], outputCol="features"),
        LogisticRegression(labelCol="arrested", family="binomial", maxIter=MAX_ITER, regParam=REGULARIZATION),
    ]
    return Pipeline(stages=stages).fit(rows)


def arrest_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of an arrest for each classifier row of the last year.

    The model learns from all earlier years, is kept beside the type
    classifiers, and its accuracy on the last year goes to the metrics table.
    Without earlier years every probability is one half.
    """
    rows = model_rows(spark, data_dir)
    inputs = [F.col(c).cast("string").alias(c) for c in CATEGORIES]
    arrested = (F.col("arrest") == "true").cast("double").alias("arrested")
    year = F.year(F.date_add(F.lit(DAY_NUMBER_ORIGIN), F.col(DAY))).alias("year_of_date")
    rows = rows.select("id", *inputs, F.col(DAY).cast("double").alias(DAY), arrested, year).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        last = rows.agg(F.max("year_of_date")).first()[0]
        earlier, coming = (rows.where(c) for c in (F.col("year_of_date") < F.lit(last), F.col("year_of_date") == F.lit(last)))
        probability = F.lit(0.5)
        if not earlier.isEmpty():
            model = fit_arrest_model(earlier)
            model.write().save(f"{store.table_dir(spark, 'models', source=data_dir)}/arrest_likelihood/run_id={store.new_run_id()}")
            coming, probability = model.transform(coming), vector_to_array("probability")[1]
        found = coming.select("id", (F.col("arrested") == 1).alias("arrest"), probability.alias("probability"))
        found = store.materialize(spark, found, "arrest_likelihood", data_dir)
    finally:
        rows.unpersist()
    right = F.avg(((F.col("probability") >= 0.5) == F.col("arrest")).cast("double"))
    measured = found.agg(F.lit("arrest_likelihood").alias("model"), F.count("*").alias("test_rows"), right.alias("accuracy"))
    record_accuracies(spark, data_dir, measured, "arrest_likelihood")
    return found
