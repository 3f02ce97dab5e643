"""CSV readers and writers: headers, part counts, overwrite and fail-if-exists, first-row round trips."""

import glob
import os
import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from redeemkit.schemas import ONLINE_SCHEMA
from redeemkit.sources import csv_io


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="redeemkit-csv-")


# Made-up summary rows for these tests.
SUMMARY_ROWS = [("10", 1, 2, 3), (None, 0, 4, 0), ("", 2, 2, 2), ("2", 5, 0, 7), ("a,b", 1, 1, 1), ('q"x', 0, 0, 1)]


def test_summary_round_trip_keeps_first_row_and_null_id(spark, folder):
    df = spark.createDataFrame(SUMMARY_ROWS, "Merchant_id string, negative_count bigint, normal_count bigint, positive_count bigint")
    path = os.path.join(folder, "summary")
    csv_io.write_csv(df, path, header=False)
    back = csv_io.read_merchant_summary(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(SUMMARY_ROWS, key=str)
    csv_io.write_csv(df.limit(1), path, header=False)
    assert csv_io.read_merchant_summary(spark, path).count() == 1


def test_count_lines_are_ordered_and_refuse_an_existing_folder(spark, folder):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "Coupon_id string, count bigint").orderBy("Coupon_id")
    path = os.path.join(folder, "counts")
    csv_io.write_count_lines(df, path, "Coupon_id", "count")
    lines = [line for f in sorted(glob.glob(os.path.join(path, "part-*"))) for line in open(f).read().splitlines()]
    assert lines == ["a,3", "b,3", "c,1"]
    with pytest.raises(AnalysisException):
        csv_io.write_count_lines(df, path, "Coupon_id", "count")


def test_single_csv_has_one_headed_part(spark, folder):
    df = spark.range(1000).repartition(7).selectExpr("CAST(id AS STRING) AS User_id", "id * 0.5 AS prob")
    path = os.path.join(folder, "predictions")
    csv_io.write_single_csv(df, path)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    content = open(parts[0]).read().splitlines()
    assert content[0] == "User_id,prob" and len(content) == 1001
    csv_io.write_single_csv(df.limit(3), path)
    assert len(open(glob.glob(os.path.join(path, "part-*"))[0]).read().splitlines()) == 4


def test_typed_read_binds_by_position(spark, folder):
    path = os.path.join(folder, "online.csv")
    with open(path, "w") as f:
        f.write("a,b,c,d,e,f,g\n1,2,0,null,,20210101,null\n")
    rows = csv_io.read_typed_csv(spark, path, ONLINE_SCHEMA).collect()
    assert len(rows) == 1 and rows[0]["User_id"] == "1" and rows[0]["Coupon_id"] == "null"
    assert rows[0]["Discount_rate"] is None


def test_inferred_read_types_numbers(spark, folder):
    path = os.path.join(folder, "offline.csv")
    with open(path, "w") as f:
        f.write("User_id,Distance,Date\n1,3,null\n2,4,20210101\n")
    df = csv_io.read_inferred_csv(spark, path)
    types = dict(df.dtypes)
    assert types["User_id"] == "int" and types["Date"] == "string"


def test_query_views_and_profile(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([("p", "q")], "m string, n string")
    assert csv_io.query_views(spark, "SELECT SUM(x) AS s FROM ta", ta=a).first()["s"] == 3
    prof = {r["table_name"]: (r["row_count"], r["columns"]) for r in csv_io.profile_tables(a=a, b=b).collect()}
    assert prof == {"a": (2, ["x"]), "b": (1, ["m", "n"])}


def test_summary_exports_come_back_exactly(spark, folder):
    ids = [" m1", "m2 ", 'a"b', "c\\d", 'e\\"f', "g\nh", "i,j", "", None, "\\"]
    df = spark.createDataFrame([(m, 1, 2, 3) for m in ids], "Merchant_id string, negative_count int, normal_count int, positive_count int")
    for write, name, header in ((lambda d, p: csv_io.write_csv(d, p), "parts", False), (csv_io.write_single_csv, "single", True)):
        write(df, os.path.join(folder, name))
        back = csv_io.read_merchant_summary(spark, os.path.join(folder, name), header=header).collect()
        assert sorted((r[0] is None, r[0] or "") for r in back) == sorted((m is None, m or "") for m in ids)
        assert {tuple(r)[1:] for r in back} == {(1, 2, 3)}


@pytest.mark.parametrize("first", ["m\r1", "m\r\n1", "\r", "m\n1", 'm"\r'])
def test_summary_whose_first_id_holds_a_line_break(spark, folder, first):
    ids = [first, "m2", "m3"]
    df = spark.createDataFrame([(m, 1, 2, 3) for m in ids], "Merchant_id string, negative_count int, normal_count int, positive_count int")
    csv_io.write_csv(df.coalesce(1), os.path.join(folder, "summary"))
    back = csv_io.read_merchant_summary(spark, os.path.join(folder, "summary")).collect()
    assert [tuple(r) for r in back] == [(m, 1, 2, 3) for m in ids]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_large_file_is_read_by_many_tasks(spark, folder, line_end):
    path = os.path.join(folder, "online_records.csv")
    rows = [f'{i},2,0,"a,""{i}""",,20210101,null' for i in range(20000)]
    with open(path, "w", newline="") as f:
        f.write(line_end.join(["a,b,c,d,e,f,g", *rows, ""]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        df = csv_io.read_typed_csv(spark, path, ONLINE_SCHEMA)
        assert df.rdd.getNumPartitions() > 5
        assert sorted(map(tuple, df.collect())) == sorted((str(i), "2", "0", f'a,"{i}"', None, "20210101", "null") for i in range(20000))
        with open(path, "a", newline="") as f:
            f.write(f'x,2,0,"a{line_end}b",,20210101,null{line_end}')
        df = csv_io.read_typed_csv(spark, path, ONLINE_SCHEMA)
        assert df.count() == 20001 and df.where("User_id = 'x'").first()["Coupon_id"].split() == ["a", "b"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_jobs_read_a_log_from_csv_as_from_parquet(spark, folder):
    from redeemkit.plans import online

    rows = [("u1", "m1", "2", "c1", "0.9", "20210101", "20210102"), ("u2", "m1", "2", "c1", "0.9", "20210101", "null"), ("u3", "m2", "1", "null", "null", "null", "20210103"), ("u4", "m2", "2", "c2", "50:5", "20210101", "20210109")]
    df = spark.createDataFrame(rows, ONLINE_SCHEMA)
    df.write.parquet(os.path.join(folder, "a", "online_records.parquet"))
    csv_io.write_single_csv(df, os.path.join(folder, "b", "online_records.csv"))
    results = [sorted(map(tuple, online.coupon_usage_report(spark, os.path.join(folder, d)).collect())) for d in ("a", "b")]
    assert results[0] == results[1] != []
