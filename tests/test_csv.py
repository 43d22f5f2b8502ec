import os

import pytest
from pyspark.sql import functions as F
from tabseg.sources import csv as csv_io
from tabseg.sources.parquet import OverlapError, write_parquet

# Uploaded files made up for the test; the second has a byte order mark and dirty lines.
TYPES_FILE = [
    "i,big,huge,dbl,flag,day,ts,empty,na,mixed,quoted",
    "1,3000000000,123456789012345678901234,1.5,true,2020-01-01,2020-01-01 10:00:00,,1,1,\"a,b\"",
    "2,4,12,NaN,false,2021-02-03,2021-02-03 04:05:06,,NA,2.5,plain",
    "",
]
DIRTY_FILE = [
    "﻿a,b.c,d e",
    "1,2,3",
    "4,5",
    "6,7,8,9",
    "10,\"unclosed,11",
    "12,\"x,y\",13",
]


def lines_frame(spark):
    rows = [("types.csv", i + 1, line) for i, line in enumerate(TYPES_FILE)]
    rows += [("dirty.csv", i + 1, line) for i, line in enumerate(DIRTY_FILE)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_inferred_types(spark):
    got = {
        (r["file_name"], r["column_name"]): r["data_type"]
        for r in csv_io.infer_uploaded_schema(lines_frame(spark)).collect()
    }
    assert got[("types.csv", "i")] == "int"
    assert got[("types.csv", "big")] == "bigint"
    assert got[("types.csv", "huge")] == "decimal(24,0)"
    assert got[("types.csv", "dbl")] == "double"
    assert got[("types.csv", "flag")] == "boolean"
    assert got[("types.csv", "day")] == "date"
    assert got[("types.csv", "ts")] == "timestamp"
    assert got[("types.csv", "empty")] == "string"
    assert got[("types.csv", "na")] == "string"
    assert got[("types.csv", "mixed")] == "double"
    assert got[("types.csv", "quoted")] == "string"
    assert ("dirty.csv", "a") in got and ("dirty.csv", "b.c") in got and ("dirty.csv", "d e") in got


def uploaded(spark, name, *lines):
    return spark.createDataFrame([(name, i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no bigint, line string")


def test_repeated_header_names_and_unsafe_file_names(spark, tmp_dir):
    lines = uploaded(spark, "../escaped.csv", "a,A,b,,a1,prediction", "1,2,3,4,5,6").union(uploaded(spark, "/x", "v", "1"))
    csv_io.ingest_uploaded(lines, f"{tmp_dir}/out")
    assert os.listdir(tmp_dir) == ["out"]
    table = spark.read.parquet(f"{tmp_dir}/out/{csv_io.upload_folder('../escaped.csv')}")
    assert table.columns == ["a0", "A1_", "b", "_c3", "a1", "prediction"] and table.first()[:] == (1, 2, 3, 4, 5, 6)
    names = ["..", ".", "_x", "%2Fx", "/x", "x", "", "é" * 100, "é" * 101]
    folders = [csv_io.upload_folder(n) for n in names]
    assert len({*folders}) == len(names) and all("/" not in f and f[0] not in "._" and len(f) < 255 for f in folders)


def test_dates_among_timestamps_are_timestamps(spark, tmp_dir):
    rows = [("m.csv", 1, "t"), ("m.csv", 2, "2020-01-01"), ("m.csv", 3, "2020-01-02 03:04:05")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    assert csv_io.infer_uploaded_schema(lines).first()["data_type"] == "timestamp"
    table = csv_io.typed_rows(lines, csv_io.UploadedFile("m.csv", ["t"], ["timestamp"]))
    assert sorted(str(r["t"]) for r in table.collect()) == ["2020-01-01 00:00:00", "2020-01-02 03:04:05"]


def test_malformed_lines(spark):
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in csv_io.malformed_lines(lines_frame(spark)).collect()}
    assert got == {
        ("dirty.csv", 3): "too few fields",
        ("dirty.csv", 4): "too many fields",
        ("dirty.csv", 5): "unclosed quote",
    }


def test_ingest_uploaded_writes_typed_tables(spark, tmp_dir):
    counts = {r["file_name"]: (r["row_count"], r["column_count"])
              for r in csv_io.ingest_uploaded(lines_frame(spark), tmp_dir).collect()}
    assert counts == {"types.csv": (2, 11), "dirty.csv": (5, 3)}
    typed = spark.read.parquet(f"{tmp_dir}/types.csv")
    assert dict(typed.dtypes)["huge"] == "decimal(24,0)"
    row = typed.where("i = 1").first()
    assert row["quoted"] == "a,b" and row["empty"] is None and row["big"] == 3000000000
    dirty = spark.read.parquet(f"{tmp_dir}/dirty.csv")
    assert dirty.columns == ["a", "b.c", "d e"]
    assert dirty.count() == 5


def test_quarantine_keeps_only_good_lines(spark, tmp_dir):
    csv_io.ingest_uploaded(lines_frame(spark), tmp_dir, quarantine=True)
    assert spark.read.parquet(f"{tmp_dir}/_quarantine").count() == 3
    assert spark.read.parquet(f"{tmp_dir}/dirty.csv").count() == 2


def test_single_csv_file_round_trip(spark, tmp_dir):
    df = spark.createDataFrame(
        [(1, " male", "Smith, John ", None), (2, "female", None, 3.5)], "id bigint, sex string, name string, v double"
    ).repartition(3)
    csv_io.write_single_csv(df, f"{tmp_dir}/out")
    parts = [f for f in os.listdir(f"{tmp_dir}/out") if f.startswith("part-")]
    assert len(parts) == 1
    back = {r["id"]: r for r in csv_io.read_csv(spark, f"{tmp_dir}/out").collect()}
    assert back[1]["sex"] == "male" and back[1]["name"] == "Smith, John" and back[1]["v"] is None
    assert back[2]["name"] is None and back[2]["v"] == 3.5


def test_csv_refuses_vectors_and_overlap(spark, tmp_dir):
    with pytest.raises(csv_io.VectorColumnError):
        csv_io.write_single_csv(spark.range(2).select(F.array(F.lit(1.0)).alias("v")), f"{tmp_dir}/x")
    write_parquet(spark.range(3), f"{tmp_dir}/t")
    src = spark.read.parquet(f"{tmp_dir}/t")
    with pytest.raises(OverlapError):
        write_parquet(src, f"{tmp_dir}/t")


def test_ingest_csv_infers_types(spark, tmp_dir):
    df = spark.createDataFrame([(5000000000, 1, "2020-01-01")], "id bigint, n int, d string")
    df = df.withColumn("d", F.to_date("d"))
    csv_io.write_single_csv(df, f"{tmp_dir}/in")
    table, n = csv_io.ingest_csv(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert n == 1
    assert dict(table.dtypes) == {"id": "bigint", "n": "int", "d": "date"}
