"""Raw CSV layer and market-table export: written files read back unchanged."""

import os

import pytest

from pyspark.sql import functions as F

from table_checks import rows_of
from sitescope.plans import publish as pb
from sitescope.plans import replay as r
from sitescope.sources.raw_csv import read_raw_folder, write_csv

RAW = ("area_id bigint, tag string, place_id string, name string, address string, rating double, "
       "user_ratings_total bigint, business_status string, latitude double, longitude double")


def test_csv_round_trip_keeps_text(spark, scratch):
    rows = [
        (1, "Auto Peças", "A", ' Zé "X", Peças ', "Rua 1\nfundos", 4.5, 12, "OPERATIONAL", 0.0001, -46.7),
        (1, "Auto Peças", "B", "Ação  ", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, RAW)
    path = os.path.join(scratch, "layer")
    write_csv(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '" Zé ""X"", Peças "' in text
    assert "12.0" not in text
    back = read_raw_folder(spark, path, "competitors").drop("dataset")
    assert rows_of(back.toPandas(), df.columns) == rows_of(df.toPandas(), df.columns)


def test_header_only_file_when_empty(spark, scratch):
    path = os.path.join(scratch, "empty")
    write_csv(spark.createDataFrame([], RAW), path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    content = "".join(open(os.path.join(path, f)).read() for f in files)
    assert content.startswith("area_id,tag,place_id")
    assert read_raw_folder(spark, path, "competitors").count() == 0


def test_loose_numbers_and_blank_files(spark, scratch):
    path = os.path.join(scratch, "loose")
    os.makedirs(path)
    # Made-up layer file with loosely written numbers.
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("area_id,keyword_used,place_id,name,address,rating,user_ratings_total,business_status,latitude,longitude\n")
        fh.write('1,Auto Peças,A,"multi\nline",Rua,4.0,12.0,OPERATIONAL,-23.5,-46.6\n')
        fh.write("1,Auto Peças,B,b,Rua,x,12.5,,-23.5,-46.6\n")
    open(os.path.join(path, "part-1.csv"), "w").close()
    got = {row.place_id: row for row in read_raw_folder(spark, path, "competitors").collect()}
    assert got["A"].user_ratings_total == 12 and got["A"].name == "multi\nline"
    assert got["B"].rating is None and got["B"].user_ratings_total is None and got["B"].business_status is None


def test_write_raw_csv_equals_collect(spark, odd, scratch):
    back = pb.write_raw_csv(spark, odd, os.path.join(scratch, "raw"))
    comp = r.collect(r.Inputs(spark, odd).response_pages, r.Inputs(spark, odd).searches, "competitors")
    got = back.where(F.col("dataset") == "competitors").drop("dataset").withColumnRenamed("tag", "keyword_used")
    blank = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
             for c, t in comp.dtypes]
    want = comp.select(*blank)
    assert rows_of(got.toPandas(), want.columns) == rows_of(want.toPandas(), want.columns)


def test_export_counts_agree(spark, sf001, scratch):
    out = {(r.table_name, r.file_format): r.row_count
           for r in pb.export_market_tables(spark, sf001, os.path.join(scratch, "export")).collect()}
    areas = r.Inputs(spark, sf001).study_areas.count()
    for name in ("businesses", "area_profiles", "area_scores"):
        assert out[(name, "parquet")] == out[(name, "csv")]
    assert out[("area_profiles", "csv")] == areas and out[("area_scores", "parquet")] == areas


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_raw_layer_reads_back_as_duckdb_statement(spark, request, which, scratch):
    from table_checks import assert_same_rows, duck
    base = request.getfixturevalue(which)
    assert_same_rows(pb.write_raw_csv(spark, base, f"{scratch}/raw"), duck(base, pb.RAW_CSV_LAYER_SQL))


def test_exported_rows_equal_their_source_and_replace_earlier_ones(spark, scratch):
    schema = "area_id bigint, name string, population bigint, score double, open boolean"
    old = spark.createDataFrame([(i, "old", i, 1.0, True) for i in range(50)], schema)
    new = spark.createDataFrame([(1, ' Zé "X", Peças ', 7, 0.0001, True), (2, None, None, None, None), (3, "two\nlines", -1, 1e20, False)], schema)
    root = os.path.join(scratch, "tables")
    assert {r.row_count for r in pb.export_tables({"t": old}, root).collect()} == {50}
    assert {r.row_count for r in pb.export_tables({"t": new}, root).collect()} == {3}
    csv = spark.read.schema(schema).options(header="true", escape='"', multiLine="true", ignoreLeadingWhiteSpace="false",
                                            ignoreTrailingWhiteSpace="false").csv(f"{root}/csv/t")
    for written in (spark.read.parquet(f"{root}/parquet/t"), csv):
        assert rows_of(written.toPandas(), new.columns) == rows_of(new.toPandas(), new.columns)
