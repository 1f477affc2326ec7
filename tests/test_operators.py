"""Operators on small hand-made rows, including the awkward ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.operators.as_of import as_of_join
from starloom.operators.joins import hot_keys, lookup, salted, small_enough
from starloom.operators.keys import max_key, with_dense_keys
from starloom.operators.store import TableStore
from starloom.operators.upsert import insert_missing, upsert
from starloom.operators.versions import latest_version, version_history


def test_dense_keys_follow_natural_order_across_partitions(spark):
    ids = [17, 3, 99, 42, 5, 1000, 8, 64, 23, 11, 2, 77]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    out = with_dense_keys(df, "id", "k", start=0, partitions=4).collect()
    got = sorted((r["id"], r["k"]) for r in out)
    assert got == list(zip(sorted(ids), range(1, len(ids) + 1)))


def test_dense_keys_start_after_existing_maximum(spark):
    df = spark.createDataFrame([(i,) for i in range(50, 60)], "id long")
    out = with_dense_keys(df, "id", "k", start=7, partitions=3)
    assert sorted(r["k"] for r in out.collect()) == list(range(8, 18))
    assert max_key(out, "k") == 17
    assert max_key(None, "k") == 0


def test_dense_keys_on_many_rows_are_a_permutation(spark):
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 20011).alias("id"))
    keys = with_dense_keys(df, "id", "k", partitions=8)
    agg = keys.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first()
    assert tuple(agg) == (1, 20000, 20000)
    bad = keys.selectExpr("k", "id").orderBy("k").collect()
    assert all(a["id"] < b["id"] for a, b in zip(bad, bad[1:]))


def test_lookup_keeps_null_and_unknown_keys(spark):
    fact = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 10)], "id int, fk long")
    dim = spark.createDataFrame([(10, "a"), (11, "b")], "k long, name string")
    for bc in (True, False):
        out = sorted(tuple(r) for r in lookup(fact, dim, "fk", "k", broadcast=bc).collect())
        assert out == [(1, 10, "a"), (2, None, None), (3, 99, None), (4, 10, "a")]


def test_lookup_splits_hot_key_without_losing_rows(spark):
    # One key holds about half the rows; the split path must still return every row once.
    rows = [(i, 7 if i % 2 == 0 else i + 10000) for i in range(4000)] + [(5000, None)]
    fact = spark.createDataFrame(rows, "id long, fk long")
    dim = spark.createDataFrame([(k, f"n{k}") for k in list(range(0, 10)) + list(range(10000, 14000))], "k long, name string")
    assert 7 in hot_keys(fact, "fk", sample_fraction=0.5)
    out = lookup(fact, dim, "fk", "k", broadcast=False, sample_fraction=0.5)
    assert out.count() == 4001
    assert out.where("fk = 7 and name = 'n7'").count() == 2000
    assert out.where("fk is null and name is null").count() == 1


def test_large_lookup_reads_each_side_once(spark, workdir, capsys):
    # A third of the rows has one key and another third none.
    rows = [(i, [7, None, i][i % 3]) for i in range(3000)]
    spark.createDataFrame(rows, "id long, fk long").write.parquet(f"{workdir}/fact")
    spark.range(2000).selectExpr("id as k", "concat('n', id) as name").write.parquet(f"{workdir}/dim")
    fact, dim = spark.read.parquet(f"{workdir}/fact"), spark.read.parquet(f"{workdir}/dim")
    out = lookup(fact, dim, "fk", "k", max_rows=10, sample_fraction=0.5)
    capsys.readouterr()
    out.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 2 and plan.count("Join") == 1
    expected = sorted((i, k, f"n{k}" if k is not None and k < 2000 else None) for i, k in rows)
    assert sorted(out.collect(), key=lambda r: r["id"]) == expected
    # One key's rows are dealt over many tasks.
    left, _ = salted(fact, dim, "fk", "k", [7])
    assert left.where("fk = 7").select("__salt").distinct().count() == 64


def test_large_lookup_drops_copies_in_its_own_shuffle(spark, workdir, capsys):
    rows = [(i, [7, None, i][i % 3]) for i in range(3000)]
    spark.createDataFrame(rows + rows[::5], "id long, fk long").write.parquet(f"{workdir}/fact")
    spark.range(2000).selectExpr("id as k", "concat('n', id) as name").write.parquet(f"{workdir}/dim")
    fact, dim = spark.read.parquet(f"{workdir}/fact"), spark.read.parquet(f"{workdir}/dim")
    expected = sorted((i, k, f"n{k}" if k is not None and k < 2000 else None) for i, k in rows)
    for bc in (True, False):
        out = lookup(fact, dim, "fk", "k", broadcast=bc, once_per="id", sample_fraction=0.5)
        assert sorted(out.collect(), key=lambda r: r["id"]) == expected
    capsys.readouterr()
    out.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # one for each side


def test_large_lookup_drops_copies_of_the_dimension_in_its_own_shuffle(spark, workdir, capsys):
    rows = [(i, [7, None, i][i % 3]) for i in range(3000)]
    spark.createDataFrame(rows, "id long, fk long").write.parquet(f"{workdir}/fact")
    names = spark.range(2000).selectExpr("id as k", "concat('n', id) as name")
    names.unionByName(names.where("k % 7 = 0")).write.parquet(f"{workdir}/dim")
    fact, dim = spark.read.parquet(f"{workdir}/fact"), spark.read.parquet(f"{workdir}/dim")
    expected = sorted((i, k, f"n{k}" if k is not None and k < 2000 else None) for i, k in rows)
    for bc in (True, False):
        out = lookup(fact, dim, "fk", "k", broadcast=bc, dim_copies=True, sample_fraction=0.5)
        assert sorted(out.collect(), key=lambda r: r["id"]) == expected
    capsys.readouterr()
    out.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # one for each side


def test_stored_tables_are_packed_tightly(spark, workdir):
    path, rows = TableStore(spark, workdir).write("numbers", spark.range(10), "run")
    stored = spark.read.parquet(path)
    assert rows == stored.count() == 10 and all(f.endswith(".zstd.parquet") for f in stored.inputFiles())


def test_small_enough_counts_rows_and_bytes(spark):
    df = spark.range(20_000).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    assert small_enough(df) and small_enough(df.select("id"), rows=20_000)
    assert not small_enough(df, max_rows=100) and not small_enough(df, rows=20_000, max_bytes=1 << 20)
    assert not small_enough(df.select("id"), rows=3_000_000) and small_enough(df.limit(0))


def test_as_of_join_finds_the_version_in_force(spark):
    t = dt.datetime
    versions = [
        (1, t(2020, 1, 1), t(2022, 6, 1, 12), "a"), (1, t(2022, 6, 1, 12), t(2022, 6, 2), "b"),
        (1, t(2022, 6, 2), None, None), (2, t(2024, 1, 1), None, "x"), (3, t(1990, 1, 1), t(2001, 1, 1), "old"),
    ]
    events = [
        (1, t(2019, 12, 31), None), (1, t(2020, 1, 1), "a"), (1, t(2022, 6, 1, 11, 59), "a"),
        (1, t(2022, 6, 1, 12), "b"), (1, t(2025, 1, 1), None), (2, t(2023, 1, 1), None), (2, t(2024, 1, 1), "x"),
        (3, t(2005, 1, 1), None), (4, t(2024, 1, 1), None), (None, t(2024, 1, 1), None),
    ]
    events += [(2, t(2024, 5, 1), "x")] * 500  # a hot entity, with equal rows
    v = spark.createDataFrame(versions, "c long, valid_from timestamp_ntz, valid_to timestamp_ntz, name string")
    e = spark.createDataFrame([(i, *r) for i, r in enumerate(events)], "n int, c long, at timestamp_ntz, want string")
    for broadcast in (None, False):
        found = as_of_join(e, v, "c", "at", ["valid_from", "name"], span=(dt.date(2008, 1, 1), dt.date(2025, 12, 31)),
                           broadcast=broadcast, sample_fraction=1.0).collect()
        assert len(found) == len(events) and all(r["name"] == r["want"] for r in found)
        assert [r["valid_from"] for r in found if r["n"] == 4] == [t(2022, 6, 2)]


def test_latest_version_and_history(spark):
    t = dt.datetime
    rows = [
        (1, "x", t(2024, 1, 1)), (1, "y", t(2024, 5, 1)), (1, "y", t(2024, 5, 1)),
        (2, None, t(2023, 1, 1)), (3, "z", t(2022, 1, 1)), (3, "w", t(2021, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id long, v string, at timestamp_ntz")
    latest = {r["id"]: (r["v"], r["n"]) for r in latest_version(df, "id", "at", count_versions="n").collect()}
    assert latest == {1: ("y", 2), 2: (None, 1), 3: ("z", 2)}
    hist = version_history(df, "id", "at").orderBy("id", "valid_from").collect()
    assert [(r["id"], r["is_current"]) for r in hist] == [(1, False), (1, True), (2, True), (3, False), (3, True)]
    assert hist[0]["valid_to"] == t(2024, 5, 1)


def test_upsert_updates_keeps_keys_and_inserts(spark):
    cols = ["k", "id", "name", "created", "touched"]
    day1, day2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    dim1 = upsert(None, first, natural_key="id", surrogate_key="k", columns=cols, update_cols=["name"],
                  insert_day_cols=("created",), touch_col="touched", run_date=day1)
    got1 = {r["id"]: tuple(r) for r in dim1.collect()}
    assert got1[1] == (1, 1, "a", day1, None) and got1[3] == (3, 3, "c", day1, None)
    # Second load: id 2 renamed, id 3 renamed to NULL, id 4 new, id 1 missing from the source.
    second = spark.createDataFrame([(2, "B"), (3, None), (4, "d")], "id long, name string")
    dim2 = upsert(dim1, second, natural_key="id", surrogate_key="k", columns=cols, update_cols=["name"],
                  insert_day_cols=("created",), touch_col="touched", run_date=day2)
    got2 = {r["id"]: tuple(r) for r in dim2.collect()}
    assert got2[1] == (1, 1, "a", day1, None)
    assert got2[2] == (2, 2, "B", day1, day2)
    assert got2[3] == (3, 3, None, day1, day2)
    assert got2[4] == (4, 4, "d", day2, None)
    # Re-running the same day changes nothing.
    again = upsert(dim2, second, natural_key="id", surrogate_key="k", columns=cols, update_cols=["name"],
                   insert_day_cols=("created",), touch_col="touched", run_date=day2)
    assert sorted(tuple(r) for r in again.collect()) == sorted(got2.values())


def test_insert_missing_ignores_existing_keys(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    source = spark.createDataFrame([(1, "new"), (2, "two"), (2, "two")], "k int, v string")
    assert sorted(tuple(r) for r in insert_missing(target, source, "k").collect()) == [(1, "old"), (2, "two")]


def test_decimal_rounding_is_half_away_from_zero(spark):
    from starloom.functions import cents

    df = spark.createDataFrame(
        [(Decimal("0.005000"),), (Decimal("-0.005000"),), (Decimal("1.004999"),)], "x decimal(38,6)"
    )
    assert [r[0] for r in df.select(cents(F.col("x"))).collect()] == [
        Decimal("0.01"), Decimal("-0.01"), Decimal("1.00")
    ]
