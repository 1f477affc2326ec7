"""Updates of the stored fact on the hand-made tables of the daily load."""

import datetime as dt
from decimal import Decimal as D

import pytest
from test_warehouse import RUN, SCHEMAS, _rows

from starloom import config
from starloom.operators.store import TableStore, new_run_id
from starloom.plans import fact_updates as U
from starloom.plans.warehouse import read_warehouse, run_daily_load
from starloom.streaming import order_lines as S

T = dt.datetime
CHANGE = "sales_order_id long, revision_number int, order_date timestamp_ntz, status int, online_order_flag boolean, customer_id long, sales_person_id long, territory_id int, modified_at timestamp_ntz"


def header(order, revision, day, customer=7, territory=1, status=5):
    return (order, revision, day, status, True, customer, None, territory, T(2025, 1, 1))


@pytest.fixture(scope="module")
def base(spark):
    import uuid

    from starloom.session import checkpoint_root

    folder = f"{checkpoint_root(spark)}/updates-{uuid.uuid4().hex[:8]}"
    for table, rows in _rows().items():
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    run_daily_load(spark, folder, f"{folder}-wh", RUN)
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("order_line", "order_head")}
    return read_warehouse(spark, f"{folder}-wh"), tables


@pytest.fixture()
def store(spark, base, workdir):
    store, (wh, tables) = TableStore(spark, workdir), base
    U.store_fact(store, wh["fact_sales"], wh["fact_quarantine"], RUN, (U.store_extract(store, tables["order_head"], new_run_id()),))
    return store


def state(store):
    fact = {r.order_line: (r.date_key, r.total_amount) for r in U.read_fact(store).collect()}
    return fact, {r.order_line: r.reason for r in store.read("fact_quarantine").collect()}


def test_changed_headers_move_lines_and_touch_only_their_years(spark, base, workdir):
    wh, src = base
    store = TableStore(spark, workdir)
    U.store_fact(store, wh["fact_sales"], wh["fact_quarantine"], RUN)
    before = {t: e["path"] for t, e in store.current_entries().items()}
    rows = [
        header(5, 2, T(2023, 5, 5)),             # a placeholder date is corrected: line 50 enters the fact
        header(5, 3, T(2022, 5, 5)), header(5, 3, T(2022, 5, 5)),  # and corrected again, delivered twice
        header(9, 1, T(2022, 1, 1)),             # the first header of an order that lines name
        header(1, 1, T(1900, 1, 1)), header(1, 0, T(1900, 1, 1)),  # no newer than the known revision
    ]
    changes = spark.createDataFrame(rows, CHANGE)
    years = U.apply_header_changes(store, src["order_line"], src["order_head"], changes, wh, RUN)
    fact, rejected = state(store)
    assert years == [2022] and fact == {10: (20240229, D("27.03")), 11: (20240229, D("10.00")), 20: (20240301, D("10.50")), 50: (20220505, D("1.00")), 90: (20220101, D("1.00"))}
    assert rejected == {30: "missing_product", 40: "missing_customer"}
    after = {t: e["path"] for t, e in store.current_entries().items()}
    assert {t for t in before if before[t] != after[t]} == {"fact_sales/2022", "fact_quarantine"}
    # The same changes again alter nothing.
    assert U.apply_header_changes(store, src["order_line"], src["order_head"], changes, wh, RUN) == []
    assert {t: e["path"] for t, e in store.current_entries().items()} == after
    assert {r.order_id for r in U.changed_orders_report(store, wh).where("changed").collect()} == {5, 9}
    # A later change sends a line back, by an unknown customer, and empties its year but for one line.
    later = spark.createDataFrame([header(5, 4, T(2022, 5, 5), customer=404), header(2, 2, T(2022, 1, 1))], CHANGE)
    assert U.apply_header_changes(store, src["order_line"], src["order_head"], later, wh, RUN) == [2022, 2024]
    fact, rejected = state(store)
    assert rejected[50] == "missing_customer" and fact[20] == (20220101, D("10.50")) and fact.keys() == {10, 11, 20, 90}


def test_full_extract_removes_orders(spark, base, store):
    wh, src = base
    gone = src["order_head"].where("sales_order_id not in (1, 3)")
    new = spark.createDataFrame([header(9, 1, T(2024, 5, 1))], CHANGE).select(*[c for c in ("sales_order_id", *U.COMPARED)])
    moved = gone.selectExpr("sales_order_id", "case when sales_order_id = 5 then timestamp_ntz'2024-01-02' else order_date end as order_date", "status", "online_order_flag", "customer_id", "sales_person_id", "if(sales_order_id = 5, null, territory_id) as territory_id")
    today = moved.unionByName(new)
    found = {r.order_id: tuple(r)[1:] for r in U.sync_full_extract(store, src["order_line"], today, wh, RUN).collect()}
    assert found == {
        1: ("removed", None, D("37.03"), D("0.00")), 3: ("removed", None, D("0.00"), D("0.00")),
        5: ("changed", ["order_date", "territory_id"], D("0.00"), D("1.00")), 9: ("added", None, D("0.00"), D("1.00")),
    }
    fact, rejected = state(store)
    assert fact.keys() == {20, 50, 90} and rejected == {10: "missing_order", 11: "missing_order", 30: "missing_order", 40: "missing_customer"}
    entries = store.current_entries()
    assert U.sync_full_extract(store, src["order_line"], today, wh, RUN).count() == 0 and store.current_entries() == entries


def test_few_ids_pick_rows_without_a_shuffle(spark, workdir, capsys, monkeypatch):
    spark.range(1000).write.parquet(f"{workdir}/rows")
    rows, ids = spark.read.parquet(f"{workdir}/rows"), spark.range(0, 1000, 3)
    monkeypatch.setattr(config, "BROADCAST_MAX_KEYS", 400)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for count, shuffles in ((None, 0), (401, 2)):
            kept = rows.join(U.key_set(ids, count), "id", "left_anti")
            capsys.readouterr()
            kept.explain()
            assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffles and kept.count() == 666
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_full_extract_is_rebuilt_from_its_stored_copy(spark, base, store, monkeypatch):
    wh, src = base
    headers, rebuild = [], U.rebuild_orders
    monkeypatch.setattr(U, "rebuild_orders", lambda *a: headers.append(a[3]) or rebuild(*a))
    U.sync_full_extract(store, src["order_line"], src["order_head"].where("sales_order_id <> 1"), wh, RUN)
    assert all(f"/{U.HEADERS}/" in f for f in headers[0].inputFiles())


def test_stream_looks_up_only_lines_that_are_new(spark, base, workdir, monkeypatch):
    wh, src = base
    store = TableStore(spark, f"{workdir}/store")
    spark.createDataFrame([("stream",)], "id string").write.json(f"{workdir}/checkpoint/metadata")
    looked_up, classify = [], S.classify
    monkeypatch.setattr(S, "classify", lambda lines, *a, **b: looked_up.append(lines) or classify(lines, *a, **b))
    write = S.fact_batch_writer(store, S.prepare_orders(store, src["order_head"], wh), wh, f"{workdir}/checkpoint")
    write(src["order_line"].where("sales_order_id = 1"), 0)
    write(src["order_line"].where("sales_order_id in (1, 2)"), 1)  # the lines of order 1 come again
    assert {r.order_line for r in looked_up[1].collect()} == {20}
    assert {r.order_day.isoformat(): (r.revenue, r.lines) for r in S.revenue_by_day(store).collect()} == {
        "2024-02-29": (D("37.03"), 2), "2024-03-01": (D("10.50"), 1)
    }


def test_stream_finds_known_lines_without_shuffling_lines(spark, base, workdir, monkeypatch, capsys):
    wh, src = base
    store = TableStore(spark, f"{workdir}/store")
    spark.createDataFrame([("stream",)], "id string").write.json(f"{workdir}/checkpoint/metadata")
    looked_up, classify = [], S.classify
    monkeypatch.setattr(S, "classify", lambda lines, *a, **b: looked_up.append(lines) or classify(lines, *a, **b))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the stored fact were large
    try:
        write = S.fact_batch_writer(store, S.prepare_orders(store, src["order_head"], wh), wh, f"{workdir}/checkpoint")
        write(src["order_line"].where("sales_order_id = 1"), 0)
        write(src["order_line"], 1)
        capsys.readouterr()
        looked_up[1].explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(r.order_line for r in S.streamed_fact(store).collect()) == [10, 11, 20]
