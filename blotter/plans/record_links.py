"""Records that belong together: one incident entered twice, one category spelled several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.timeparse import epoch_seconds, parse_export_time
from blotter.operators.counts import count_by
from blotter.plans.base import CURRENT_INCIDENTS_DUCKDB, EXPORT_TIME_DUCKDB, current_incidents
from blotter.sources.tables import offense_codes

_WITH = "WITH " + CURRENT_INCIDENTS_DUCKDB

# Columns of which two entries of one incident may differ in one, and the most
# seconds between their times.
COMPARED = ["iucr", "block", "location_description", "beat", "domestic"]
APART_SECONDS = 3600


def likely_repeats(rows: DataFrame) -> DataFrame:
    """Pairs (id_a, id_b, differs) of rows with unique ``id``, ``seconds`` and the compared columns.

    Each row is filed once per column, under its other four, so only rows that
    agree in four columns ever meet, and there only those within the hour that
    follows each.  Values are compared by 64-bit hashes, which keeps the files
    small.  Pairs that agree in all five are taken from the first of these files
    alone.
    """
    text = {c: F.regexp_replace(F.lower(F.col(c).cast("string")), " ", "") for c in COMPARED}
    text["iucr"] = F.regexp_replace(text["iucr"], "^0+", "")
    values = rows.select("id", "seconds", *[F.when(t.isNotNull(), F.xxhash64(t)).alias(c) for c, t in text.items()])
    rest = {c: [o for o in COMPARED if o != c] for c in COMPARED}
    files = F.array(*[
        F.struct(
            F.lit(i).cast("byte").alias("file"), F.col(c).alias("other"),
            F.when(F.forall(F.array(*rest[c]), lambda v: v.isNotNull()), F.xxhash64(*rest[c])).alias("equal"),
        )
        for i, c in enumerate(COMPARED)
    ])
    filed = values.select("id", "seconds", F.explode(files).alias("f")).select("id", "seconds", "f.*").where("equal IS NOT NULL")
    next_hour = Window.partitionBy("file", "equal").orderBy("seconds").rangeBetween(0, APART_SECONDS)
    one = F.struct("seconds", "id", "other")
    near = filed.select("file", one.alias("a"), F.collect_list(one).over(next_hour).alias("near")).where(F.size("near") > 1)
    met = near.select("file", "a", F.explode("near").alias("b")).where(F.struct("a.seconds", "a.id") < F.struct("b.seconds", "b.id"))
    same = F.coalesce(F.col("a.other") == F.col("b.other"), F.lit(False))
    differs = F.element_at(F.array(*map(F.lit, COMPARED)), F.col("file") + 1)
    return met.where(~same | (F.col("file") == 0)).select(
        F.least("a.id", "b.id").alias("id_a"), F.greatest("a.id", "b.id").alias("id_b"), F.when(~same, differs).alias("differs")
    )


def double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of incidents that were probably entered twice, and the one column in which they differ.

    Their times are at most an hour apart, and at least four of offence code,
    block, place, beat and domestic flag agree, whatever their case, spaces and
    the code's leading zeros.
    """
    rows = current_incidents(spark, data_dir, ["date", *COMPARED])
    return likely_repeats(rows.withColumn("seconds", epoch_seconds(parse_export_time("date")).cast("long")).where("seconds IS NOT NULL"))


DOUBLE_ENTRIES_SQL = _WITH + f"""
, r AS (SELECT id, {EXPORT_TIME_DUCKDB.format(c='date')} AS at, ltrim(replace(lower(iucr), ' ', ''), '0') AS c,
               replace(lower(block), ' ', '') AS b, replace(lower(location_description), ' ', '') AS l, beat, domestic AS d
        FROM current_incidents),
p AS (SELECT x.id AS id_a, y.id AS id_b, [coalesce(x.c = y.c, false), coalesce(x.b = y.b, false), coalesce(x.l = y.l, false),
             coalesce(x.beat = y.beat, false), coalesce(x.d = y.d, false)] AS same
      FROM r x JOIN r y ON x.id < y.id AND y.at BETWEEN x.at - INTERVAL 1 HOUR AND x.at + INTERVAL 1 HOUR)
SELECT id_a, id_b, ['iucr', 'block', 'location_description', 'beat', 'domestic'][list_position(same, false)] AS differs
FROM p WHERE list_sum(list_transform(same, lambda s: s::INTEGER)) >= 4
"""


def comparable_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """An offence category per incident that doesn't change with how a record spells it.

    The offence code decides, as written or filled up to four characters.  For
    codes that aren't listed it is what the same spelling of ``primary_type``
    means most often elsewhere, else that spelling itself; ``source`` tells which.
    """
    rows = current_incidents(spark, data_dir, ["iucr", "primary_type"])
    codes = offense_codes(spark, data_dir)
    listed = lambda key, name: codes.select(F.col("iucr").alias(key), F.col("primary_type").alias(name))
    padded = F.when(F.length("iucr") < 4, F.lpad("iucr", 4, "0"))
    coded = rows.withColumn("padded", padded).join(listed("iucr", "by_code"), "iucr", "left").join(listed("padded", "by_padded"), "padded", "left")
    known = count_by(coded.select("primary_type", F.coalesce("by_code", "by_padded").alias("meant")).dropna(), ["primary_type", "meant"], "n")
    usual = known.groupBy("primary_type").agg(F.min(F.struct(-F.col("n"), "meant")).alias("first"))
    found = coded.join(usual.select("primary_type", F.col("first.meant").alias("by_spelling")), "primary_type", "left")
    sources = {"by_code": "code", "by_padded": "padded code", "by_spelling": "spelling"}
    named = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(s)) for c, s in sources.items()], F.lit("record"))
    return found.select("id", "primary_type", F.coalesce(*sources, "primary_type").alias("category"), named.alias("source"))


COMPARABLE_CATEGORIES_SQL = _WITH + """
, c AS (SELECT i.id, i.primary_type, a.primary_type AS c1, b.primary_type AS c2
        FROM current_incidents i LEFT JOIN offense_codes a ON a.iucr = i.iucr
        LEFT JOIN offense_codes b ON length(i.iucr) < 4 AND b.iucr = lpad(i.iucr, 4, '0')),
m AS (SELECT primary_type, coalesce(c1, c2) AS meant, count(*) AS n FROM c WHERE coalesce(c1, c2) IS NOT NULL GROUP BY ALL),
u AS (SELECT primary_type, meant FROM m QUALIFY row_number() OVER (PARTITION BY primary_type ORDER BY n DESC, meant) = 1)
SELECT id, primary_type, coalesce(c1, c2, meant, primary_type) AS category,
       CASE WHEN c1 IS NOT NULL THEN 'code' WHEN c2 IS NOT NULL THEN 'padded code' WHEN meant IS NOT NULL THEN 'spelling' ELSE 'record' END AS source
FROM c LEFT JOIN u USING (primary_type)
"""
