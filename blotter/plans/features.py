"""The classifier population and its features.

Model rows are report rows of current incidents whose occurrence time parses
and whose 13 features and label are all present.  Features and the label
are indexed by descending frequency; the split into train and test is a
seeded hash of the incident id, so it is repeatable and independent of
partitioning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.populations import all_present
from blotter.operators.features import (
    FEATURES,
    LABEL,
    approx_level_counts,
    frequency_index,
    level_counts,
)
from blotter.operators.sampling import split_label
from blotter.plans.base import CURRENT_INCIDENTS_DUCKDB, report_rows, with_occurrence
from blotter.sources import store

_WITH = "WITH " + CURRENT_INCIDENTS_DUCKDB + "\n"

# Seed of the train/test split of incidents.
SPLIT_SEED = 216
TRAIN_FRACTION = 0.8

_RAW_FEATURES = [
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code",
]
MODEL_ROW_COLUMNS = ["id", *FEATURES, LABEL]


def derive_features(rows: DataFrame) -> DataFrame:
    """Add the 13 features to incident rows (time fields NULL if unparseable)."""
    return with_occurrence(rows).withColumn("arrest", F.col("arrest").cast("string")).withColumn(
        "domestic", F.col("domestic").cast("string")
    )


def complete_rows(rows: DataFrame) -> DataFrame:
    """Rows with a parsed time and every feature and the label present.

    A parsed time has all its calendar features, so they are not asked for: the
    optimizer would parse the time's text anew for each of them.
    """
    return rows.where(F.col("occurred_at").isNotNull() & all_present(*_RAW_FEATURES, LABEL))


def report_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with the 13 features derived (time fields NULL if unparseable)."""
    return derive_features(report_rows(spark, data_dir, ["date", *_RAW_FEATURES, LABEL]))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier population: complete report rows, features typed."""
    return complete_rows(report_features(spark, data_dir)).select(*MODEL_ROW_COLUMNS)


def with_split(rows: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split``: 'train' with probability ``train_fraction`` per incident."""
    return rows.withColumn("split", split_label(seed, "id", train_fraction))


def as_text(rows: DataFrame) -> DataFrame:
    """Model rows with every feature cast to text, as the indexers read them."""
    rest = [c for c in rows.columns if c not in FEATURES and c != "id"]
    return rows.select("id", *[F.col(f).cast("string").alias(f) for f in FEATURES], *rest)


def complete_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per classifier row: features derived and typed, with the label."""
    return model_rows(spark, data_dir)


_REPORT_FEATURES_DUCKDB = f"""
, rf AS (SELECT id, location_description, CAST(arrest AS VARCHAR) AS arrest,
           CAST(domestic AS VARCHAR) AS domestic, beat, district, ward, community_area, fbi_code,
           hour(occurred_at)::INTEGER AS hour, (dayofweek(occurred_at) + 1)::INTEGER AS day_of_week,
           month(occurred_at)::INTEGER AS month_of_year, day(occurred_at)::INTEGER AS day_of_month,
           date_diff('day', DATE '2001-01-01', CAST(occurred_at AS DATE))::INTEGER AS day_number,
           primary_type, occurred_at
         FROM report_rows),
model AS (SELECT * EXCLUDE (occurred_at) FROM rf
          WHERE occurred_at IS NOT NULL AND location_description IS NOT NULL
            AND arrest IS NOT NULL AND domestic IS NOT NULL AND beat IS NOT NULL
            AND district IS NOT NULL AND ward IS NOT NULL AND community_area IS NOT NULL
            AND fbi_code IS NOT NULL AND primary_type IS NOT NULL)
"""

COMPLETE_MODEL_ROWS_SQL = _WITH + _REPORT_FEATURES_DUCKDB + "SELECT * FROM model"


def _stack_duckdb(source: str) -> str:
    parts = [
        f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS value FROM {source}" for f in FEATURES
    ]
    return "\nUNION ALL\n".join(parts)


def feature_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct levels of each feature over report rows, NULL counted as a level."""
    return level_counts(report_features(spark, data_dir))


FEATURE_LEVELS_SQL = _WITH + _REPORT_FEATURES_DUCKDB + f"""
, s AS ({_stack_duckdb('rf')})
SELECT feature, count(DISTINCT coalesce(value, chr(0) || 'null'))::BIGINT AS level_count
FROM s GROUP BY feature
"""


def approx_feature_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct levels of each feature, in one pass with sketches."""
    return approx_level_counts(report_features(spark, data_dir))


def feature_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of every value of every feature over model rows."""
    return frequency_index(model_rows(spark, data_dir))


FEATURE_INDICES_SQL = _WITH + _REPORT_FEATURES_DUCKDB + f"""
, s AS ({_stack_duckdb('model')}),
c AS (SELECT feature, value, count(*)::BIGINT AS rows FROM s GROUP BY ALL)
SELECT feature, value, rows,
       (row_number() OVER (PARTITION BY feature ORDER BY rows DESC, value COLLATE "binary") - 1)::DOUBLE
         AS index
FROM c
"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of every incident type over model rows."""
    counts = model_rows(spark, data_dir).groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct label: the window's single partition holds the
    # label dictionary, not the rows.
    order = Window.orderBy(F.desc("rows"), LABEL)
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("double"))


LABEL_INDEX_SQL = _WITH + _REPORT_FEATURES_DUCKDB + """
, c AS (SELECT primary_type, count(*)::BIGINT AS rows FROM model GROUP BY ALL)
SELECT primary_type, rows,
       (row_number() OVER (ORDER BY rows DESC, primary_type COLLATE "binary") - 1)::DOUBLE AS index
FROM c
"""


def index_pipeline(features: list[str] = FEATURES) -> Pipeline:
    """Feature indexers (unseen values get the next index) and the assembler."""
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=features,
                outputCols=[f"{f}_index" for f in features],
                stringOrderType="frequencyDesc",
                handleInvalid="keep",
            ),
            VectorAssembler(inputCols=[f"{f}_index" for f in features], outputCol="features"),
        ]
    )


def label_indexer() -> StringIndexer:
    return StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="frequencyDesc")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row's 13 feature indices as one vector, with its label index.

    The model rows are persisted while the indexers fit (each fit is a pass
    over them) and the vectors are written once before they are released.
    """
    rows = as_text(model_rows(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = Pipeline(stages=[*index_pipeline().getStages(), label_indexer()]).fit(rows)
        vectors = fitted.transform(rows).select(
            "id", vector_to_array("features").alias("features"), "label"
        )
        return store.materialize(spark, vectors, "feature_vectors", data_dir)
    finally:
        rows.unpersist()


_NAMES = ", ".join(f"'{f}'" for f in FEATURES)
_VALUES = ", ".join(f"CAST({f} AS VARCHAR)" for f in FEATURES)

FEATURE_VECTORS_SQL = _WITH + _REPORT_FEATURES_DUCKDB + f"""
, s AS (SELECT id, primary_type, unnest([{_NAMES}]) AS feature, unnest([{_VALUES}]) AS value,
               unnest(range({len(FEATURES)})) AS pos
        FROM model),
c AS (SELECT feature, value, count(*) AS n FROM s GROUP BY ALL),
ix AS (SELECT feature, value,
              (row_number() OVER (PARTITION BY feature ORDER BY n DESC, value COLLATE "binary") - 1)::DOUBLE AS i
       FROM c),
lc AS (SELECT primary_type, count(*) AS n FROM model GROUP BY ALL),
li AS (SELECT primary_type,
              (row_number() OVER (ORDER BY n DESC, primary_type COLLATE "binary") - 1)::DOUBLE AS label
       FROM lc)
SELECT s.id, list(ix.i ORDER BY s.pos) AS features, any_value(li.label) AS label
FROM s JOIN ix USING (feature, value) JOIN li USING (primary_type)
GROUP BY s.id
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' or 'test' per model row, about 80/20, by seeded hash of the id."""
    return with_split(model_rows(spark, data_dir)).select("id", "split")


def labels_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct types in train and test, and the perceptron's output width."""
    split = with_split(model_rows(spark, data_dir))
    per_split = split.groupBy("split").agg(F.count_distinct(LABEL).alias("labels"))
    width = per_split.where(F.col("split") == "train").select(
        F.lit("output_width").alias("split"), "labels"
    )
    return per_split.unionByName(width)

