"""The staging type vote on typed and untyped (csv-like) columns."""

import datetime as dt
from decimal import Decimal

from starloom.sources.inference import apply_types, consolidate, infer_types


def test_consolidation_rules():
    assert consolidate(set()) == "TEXT"
    assert consolidate({"INT"}) == "INT"
    assert consolidate({"NUMERIC"}) == "NUMERIC(18,4)"
    assert consolidate({"INT", "NUMERIC"}) == "NUMERIC(18,4)"
    assert consolidate({"INT", "DOUBLE"}) == "TEXT"
    assert consolidate({"INT", "BOOLEAN"}) == "TEXT"


def test_typed_columns_vote_by_type_and_nulls_do_not_vote(spark):
    rows = [(i, None if i < 3 else Decimal("1.5"), None, dt.datetime(2024, 1, 1), float(i), True, "t")
            for i in range(10)]
    df = spark.createDataFrame(
        rows, "id long, amount decimal(19,4), empty string, at timestamp_ntz, x double, b boolean, s string"
    )
    assert infer_types(df) == {
        "id": "INT", "amount": "NUMERIC(18,4)", "empty": "TEXT", "at": "TIMESTAMP", "x": "DOUBLE",
        "b": "BOOLEAN", "s": "TEXT",
    }


def test_only_the_first_rows_in_key_order_vote(spark):
    # The value past row 3 (by key order) would make the column TEXT if it voted.
    rows = [(5, "1"), (1, "2"), (2, "3"), (9, "x"), (3, None)]
    df = spark.createDataFrame(rows, "k string, v string")
    assert infer_types(df, sample_rows=4)["v"] == "INT"
    assert infer_types(df, sample_rows=5)["v"] == "TEXT"


def test_untyped_strings_are_parsed(spark):
    rows = [("1", "2.50", "true", "2024-01-02 10:00:00", "abc", "1", None),
            ("2", "3", "false", "2024-01-03", "def", "2.5", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    types = infer_types(df)
    assert types == {"a": "INT", "b": "NUMERIC(18,4)", "c": "BOOLEAN", "d": "TIMESTAMP", "e": "TEXT",
                     "f": "NUMERIC(18,4)", "g": "TEXT"}
    typed = apply_types(df, types)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == [
        "bigint", "decimal(18,4)", "boolean", "timestamp_ntz", "string", "decimal(18,4)", "string"
    ]


def test_null_vote_text_makes_nullable_columns_text(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "k long, v long")
    assert infer_types(df)["v"] == "INT"
    assert infer_types(df, null_vote="text")["v"] == "TEXT"


def test_csv_extract_stages_with_parsed_types(spark, data_dir, workdir):
    from starloom.sources.reader import csv_reader

    src = spark.read.parquet(f"{data_dir}/sf0.001/product.parquet")
    src.select("product_id", "name", "make_flag", "standard_cost", "list_price", "sell_start_date").write.option(
        "header", True
    ).csv(f"{workdir}/product.csv")
    untyped = csv_reader(workdir)(spark, "product")
    types = infer_types(untyped)
    assert types["product_id"] == "INT" and types["name"] == "TEXT" and types["make_flag"] == "BOOLEAN"
    assert types["list_price"] == "NUMERIC(18,4)" and types["sell_start_date"] == "TIMESTAMP"
    typed = apply_types(untyped, types)
    assert typed.count() == src.count()
    assert typed.schema["list_price"].dataType.simpleString() == "decimal(18,4)"
