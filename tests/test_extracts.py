"""Key ranges, column profiles and text values, on rows made up for the test."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starloom.functions import whole
from starloom.plans.source_checks import column_profile
from starloom.sources.reader import CSV_OPTIONS, csv_reader

DRAW = random.Random(6)


def test_profile_of_odd_columns(spark):
    rows = [(1, "é漢", D("12.0000"), dt.datetime(2024, 1, 31), True, None), (2, "", D("-1.5000"), dt.datetime(2024, 1, 31, 0, 0, 0, 500_000), False, None),
            (2, " b", None, None, None, None), (2, "B", None, None, None, None)]
    df = spark.createDataFrame(rows, "id long, `t.x` string, d decimal(19,4), at timestamp_ntz, f boolean, n string")
    found = {r.column_name: tuple(r)[2:] for r in column_profile({"odd": df, "empty": df.limit(0)}).where("table_name = 'odd'").collect()}
    assert found == {
        "id": (4, 0, 2, "1", "2", None), "t.x": (4, 0, 4, "", "é漢", 2), "d": (4, 2, 2, "-1.5000", "12.0000", None),
        "at": (4, 2, 2, "2024-01-31 00:00:00", "2024-01-31 00:00:00.5", None), "f": (4, 2, 2, "false", "true", None), "n": (4, 4, 0, None, None, None),
    }
    assert {tuple(r)[2:] for r in column_profile({"empty": df.limit(0)}).collect()} == {(0, 0, 0, None, None, None)}


def test_ids_are_rounded_not_truncated(spark):
    df = spark.createDataFrame([("12.0000", D("12.5"), 7), ("-3", D("-12.5"), None), (None, None, 1)], "t string, d decimal(9,1), i int")
    assert [tuple(r) for r in df.select(whole(df, "t"), whole(df, "d", "int"), whole(df, "i")).collect()] == [(12, 13, 7), (-3, -13, None), (None, None, 1)]
    bad = spark.createDataFrame([("x1",)], "t string")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        bad.select(whole(bad, "t")).collect()


def test_csv_extracts_keep_texts_as_they_are(spark, workdir):
    rows = [("1", ' a "b", c ', None), ("2", "two\nlines", ""), ("3", "é\\", "007"), (None, "", "x,y")]
    df = spark.createDataFrame(rows, "id string, t string, u string")
    df.coalesce(1).write.options(**CSV_OPTIONS).csv(f"{workdir}/table.csv")
    read = csv_reader(workdir)(spark, "table")
    assert read.columns == df.columns and sorted(read.collect(), key=str) == sorted(df.collect(), key=str)
    assert read.where(F.col("u").isNull()).count() == 1
