"""Reading raw export CSV files by header name."""

import os

from blotter.sources.export_csv import normalize_columns, read_export_csv, rename_columns


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_reads_by_name_with_index_column_and_float_ward(spark, scratch_dir):
    # Made-up export files in two layouts.
    write(f"{scratch_dir}/a/part1.csv",
          ',ID,Primary Type,Location Description,Arrest,Ward,Beat\n'
          '0,11,THEFT,"SCHOOL, PUBLIC, BUILDING",True,3.0,0111\n'
          '1,12,"SAY ""HI""",STREET,false,,0420\n')
    df = read_export_csv(spark, f"{scratch_dir}/a")
    rows = {r["id"]: r for r in df.collect()}
    assert rows[11]["location_description"] == "SCHOOL, PUBLIC, BUILDING"
    assert rows[11]["ward"] == 3 and rows[11]["beat"] == 111 and rows[11]["arrest"] is True
    assert rows[12]["primary_type"] == 'SAY "HI"' and rows[12]["ward"] is None
    assert rows[12]["date"] is None  # not in this layout

    write(f"{scratch_dir}/b/x.csv",
          "Date, IUCR, Primary Type, X Coordinate\n01/02/2004 08:00:00 AM, 0820, THEFT, 1.5\n")
    sub = read_export_csv(spark, f"{scratch_dir}/b", columns=["date", "iucr", "x_coordinate"],
                          skip_initial_space=True).first()
    assert tuple(sub) == ("01/02/2004 08:00:00 AM", "0820", 1.5)


def test_normalize_and_rename(spark):
    df = spark.createDataFrame([(1, 2)], "`Primary Type` int, `X Coordinate` int")
    assert normalize_columns(df).columns == ["primary_type", "x_coordinate"]
    assert rename_columns(normalize_columns(df), {"x_coordinate": "xcoord"}).columns == ["primary_type", "xcoord"]


def test_each_file_of_a_folder_is_bound_by_its_own_header(spark, scratch_dir):
    # Made-up files: other columns and another order, and a space and a percent sign in a name.
    write(f"{scratch_dir}/c/part 1%.csv", "ID,Beat,Primary Type\n1,0111,THEFT\n")
    write(f"{scratch_dir}/c/part2.csv", ",Primary Type,ID,Ward\n0,ARSON,2,3.0\n")
    write(f"{scratch_dir}/c/part3.csv", "ID,Beat,Primary Type\n3,0420,BATTERY\n")
    write(f"{scratch_dir}/c/empty.csv", "")
    rows = read_export_csv(spark, f"{scratch_dir}/c").select("id", "primary_type", "beat", "ward").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == [(1, "THEFT", 111, None), (2, "ARSON", None, 3), (3, "BATTERY", 420, None)]
    write(f"{scratch_dir}/d/empty.csv", "")
    assert read_export_csv(spark, f"{scratch_dir}/d", columns=["id", "beat"]).count() == 0
