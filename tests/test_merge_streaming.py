"""The stored current-incident table, its merge, and the streaming jobs."""

import os

import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
import pyarrow as pa
from blotter.operators.current_table import CurrentIncidentTable
from blotter.operators.versions import latest_versions
from blotter.sources.tables import CRIME_REPORTS_SCHEMA, INCIDENT_COLUMNS


def version(i, updated, ptype, place="STREET", x=1.0):
    """A made-up incident version with usable coordinates unless told otherwise."""
    row = {c: None for c in INCIDENT_COLUMNS}
    row.update(id=i, case_number=f"JA{i}", date="01/02/2004 08:00:00 AM", block="001XX N TEST ST",
               iucr="0820", primary_type=ptype, description="TEST", location_description=place,
               arrest=False, domestic=False, beat=111, district=1, ward=1, community_area=1,
               fbi_code="06", x_coordinate=x, y_coordinate=2.0, year=2004, updated_on=updated,
               latitude=41.0, longitude=-87.0, location="(41.0, -87.0)")
    return tuple(row[c] for c in INCIDENT_COLUMNS)


FIRST = [
    version(1, "01/03/2004 08:00:00 AM", "THEFT"),
    version(2, "01/03/2004 08:00:00 AM", "BATTERY"),
    version(3, "01/03/2004 08:00:00 AM", "THEFT", place=None),
]
SECOND = [
    version(1, "02/03/2004 08:00:00 AM", "ASSAULT"),  # later: changes type
    version(3, "02/03/2004 08:00:00 AM", "THEFT"),  # later: enters the reports
    version(2, "01/01/2004 08:00:00 AM", "NARCOTICS"),  # late but older: ignored
    version(2, "01/03/2004 08:00:00 AM", "BATTERY"),  # repeat
    version(4, "not a time", "ROBBERY", x=0.0),  # new id, outside the reports
]


def frame(spark, rows):
    return spark.createDataFrame(rows, CRIME_REPORTS_SCHEMA)


def as_dict(df):
    return {r["id"]: tuple(r[c] for c in INCIDENT_COLUMNS) for r in df.collect()}


def test_merge_order_and_replay_do_not_matter(spark, scratch_dir):
    want = as_dict(latest_versions(frame(spark, FIRST + SECOND)))
    a = CurrentIncidentTable(spark, f"{scratch_dir}/a", INCIDENT_COLUMNS, buckets=4)
    a.merge(frame(spark, FIRST))
    a.merge(frame(spark, SECOND))
    b = CurrentIncidentTable(spark, f"{scratch_dir}/b", INCIDENT_COLUMNS, buckets=4)
    b.merge(frame(spark, SECOND))
    b.merge(frame(spark, FIRST))
    assert as_dict(a.current()) == want
    assert as_dict(b.current()) == want
    touched, run = a.merge(frame(spark, SECOND))
    assert touched and run is None  # nothing newer: nothing written


def land(spark, folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    pdf = frame(spark, rows).toPandas()
    table = pa.Table.from_pandas(pdf, schema=to_arrow_schema(CRIME_REPORTS_SCHEMA), preserve_index=False)
    pq.write_table(table, os.path.join(folder, name))


def test_version_log_replay_and_order(spark, scratch_dir):
    from blotter.operators.current_table import VersionLog

    want = as_dict(latest_versions(frame(spark, FIRST + SECOND)))
    log = VersionLog(spark, f"{scratch_dir}/log", INCIDENT_COLUMNS)
    assert log.append(frame(spark, SECOND), 0) is not None
    assert log.append(frame(spark, FIRST), 1) is not None
    assert log.append(frame(spark, FIRST), 1) is None  # a replayed epoch writes nothing
    assert as_dict(log.current(CRIME_REPORTS_SCHEMA)) == want
