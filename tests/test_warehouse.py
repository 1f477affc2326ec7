"""The daily load on a tiny, hand-made set of source tables (all rows made up for the test)."""

import datetime as dt
from decimal import Decimal as D

import pytest
from starloom.plans.warehouse import read_warehouse, run_daily_load

T = dt.datetime
RUN = dt.date(2025, 7, 1)

SCHEMAS = {
    "order_line": "sales_order_id long, sales_order_detail_id long, carrier_tracking_number string, "
                  "order_qty int, product_id long, special_offer_id int, unit_price decimal(19,4), "
                  "unit_price_discount decimal(19,4), modified_at timestamp_ntz",
    "order_head": "sales_order_id long, revision_number int, order_date timestamp_ntz, due_date timestamp_ntz, "
                  "ship_date timestamp_ntz, status int, online_order_flag boolean, customer_id long, "
                  "sales_person_id long, territory_id int, comment string, modified_at timestamp_ntz",
    "customer_account": "customer_id long, person_id long, store_id long, territory_id int, account_number string, "
                        "modified_at timestamp_ntz",
    "person": "business_entity_id long, person_type string, title string, first_name string, middle_name string, "
              "last_name string, email_promotion int, modified_at timestamp_ntz",
    "product": "product_id long, name string, product_number string, make_flag boolean, color string, size string, "
               "standard_cost decimal(19,4), list_price decimal(19,4), product_subcategory_id int, "
               "product_model_id int, sell_start_date timestamp_ntz, sell_end_date timestamp_ntz, "
               "modified_at timestamp_ntz",
    "product_subcategory": "product_subcategory_id int, product_category_id int, name string, modified_at timestamp_ntz",
    "product_category": "product_category_id int, name string, modified_at timestamp_ntz",
    "sales_territory": "territory_id int, name string, country_region_code string, group_name string",
    "sales_rep": "business_entity_id long, territory_id int, sales_quota decimal(19,4), bonus decimal(19,4), "
                 "commission_pct decimal(10,4), modified_at timestamp_ntz",
    "staff": "business_entity_id long, job_title string, hire_date date, birth_date date, gender string",
    "special_offer": "special_offer_id int, description string, discount_pct decimal(10,4), offer_type string, "
                     "category string, start_date timestamp_ntz, end_date timestamp_ntz, min_qty int, max_qty int",
}

M = T(2024, 1, 1)


def _rows():
    def line(o, ln, q, p, price, disc, offer=1):
        return (o, ln, None, q, p, offer, D(price), disc, M)

    return {
        "order_line": [
            line(1, 10, 3, 100, "10.0050", D("0.1000")),     # half-cent price rounds up to 10.01
            line(1, 11, 1, 100, "10.0000", None),            # NULL discount counts as 0
            line(1, 11, 1, 100, "10.0000", None),            # exact repeat of line 11
            line(2, 20, 2, 101, "5.0000", D("-0.0500"), None),  # negative rate, no offer
            line(9, 90, 1, 100, "1.0000", D("0")),           # order 9 does not exist
            line(3, 30, 1, 999, "1.0000", D("0")),           # product 999 does not exist
            line(4, 40, 1, 100, "1.0000", D("0")),           # order 4's customer does not exist
            line(5, 50, 1, 100, "1.0000", D("0")),           # order 5 has a placeholder date
        ],
        "order_head": [
            (1, 1, T(2024, 2, 29), T(2024, 3, 5), None, 5, False, 7, 500, 1, None, M),
            (2, 1, T(2024, 3, 1), T(2024, 3, 5), None, 5, True, 8, None, 77, None, M),
            (2, 1, T(2024, 3, 1), T(2024, 3, 5), None, 5, True, 8, None, 77, None, M),
            (3, 1, T(2024, 3, 2), T(2024, 3, 5), None, 5, True, 7, None, 1, None, M),
            (4, 1, T(2024, 3, 2), T(2024, 3, 5), None, 5, True, 404, None, 1, None, M),
            (5, 1, T(1900, 1, 1), T(1900, 1, 5), None, 5, True, 7, None, 1, None, M),
        ],
        "customer_account": [
            (7, 70, None, 1, "AW7", T(2023, 1, 1)),
            (7, 71, None, 1, "AW7", T(2024, 1, 1)),   # newer version points at person 71
            (8, None, 3, 1, "AW8", T(2023, 1, 1)),   # store account: no person
        ],
        "person": [
            (70, "IN", None, "Old", None, "Name", 0, M),
            (71, "IN", None, " Zoë", None, None, 0, M),  # NULL last name, leading blank kept
            (500, "SP", None, "Rep", None, "One", 0, M),
        ],
        "product": [
            (100, "Widget", "W-1", True, "Red", "M", D("4.0000"), D("10.0000"), 1, 3, M, None, M),
            (101, "Widget", "W-2", True, None, None, None, D("5.0000"), None, None, M, None, M),
        ],
        "product_subcategory": [(1, 9, "Gears", M)],
        "product_category": [(2, "Parts", M)],
        "sales_territory": [(1, "North", "US", "Americas"), (1, "North", "US", "Americas")],
        "sales_rep": [(500, 1, None, D("0"), D("0.01"), M)],
        "staff": [(500, "Rep", dt.date(2020, 1, 2), dt.date(1990, 1, 1), "F")],
        "special_offer": [(1, "No Discount", D("0"), "None", "None", M, T(2030, 1, 1), 0, None)],
    }


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    import uuid

    from starloom.session import checkpoint_root

    base = f"{checkpoint_root(spark)}/handmade-{uuid.uuid4().hex[:8]}"
    for table, rows in _rows().items():
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{base}/{table}.parquet")
    return base


@pytest.fixture(scope="module")
def loaded(spark, source_dir):
    root = f"{source_dir}-warehouse"
    run_daily_load(spark, source_dir, root, RUN)
    return root


def _load(spark, source_dir, root, **kw):
    return run_daily_load(spark, source_dir, root, RUN, **kw)


def test_fact_rows_and_measures(spark, source_dir, workdir):
    result = _load(spark, source_dir, workdir)
    wh = read_warehouse(spark, workdir)
    fact = {r["order_line"]: r for r in wh["fact_sales"].collect()}
    assert sorted(fact) == [10, 11, 20]
    r10 = fact[10]
    assert r10["unit_price"] == D("10.01") and r10["extended_price"] == D("30.03")
    assert r10["discount_amount"] == D("3.00") and r10["total_amount"] == D("27.03")
    assert r10["cost_amount"] == D("12.00") and r10["margin_amount"] == D("15.03")
    assert r10["date_key"] == 20240229 and r10["sales_person_key"] is not None
    r20 = fact[20]
    assert r20["total_amount"] == D("10.50") and r20["discount_amount"] == D("-0.50")
    assert r20["territory_key"] is None and r20["promotion_key"] is None and r20["sales_person_key"] is None
    assert r20["cost_amount"] == D("0.00")
    quarantine = {r["order_line"]: r["reason"] for r in wh["fact_quarantine"].collect()}
    assert quarantine == {90: "missing_order", 30: "missing_product", 40: "missing_customer",
                          50: "date_out_of_range"}
    assert result.row_counts["fact_sales"] == 3 and result.row_counts["dim_territory"] == 1


def test_dimension_rules(spark, source_dir, workdir):
    _load(spark, source_dir, workdir)
    wh = read_warehouse(spark, workdir)
    cust = {r["customer_id"]: r for r in wh["dim_customer"].collect()}
    assert cust[7]["first_name"] == " Zoë" and cust[7]["last_name"] is None and cust[7]["full_name"] is None
    assert cust[8]["first_name"] is None and cust[8]["create_date"] == RUN and cust[8]["update_date"] is None
    prod = {r["product_id"]: r for r in wh["dim_product"].collect()}
    assert prod[100]["category"] is None and prod[100]["subcategory"] == "Gears" and prod[100]["model"] == "3"
    assert prod[101]["standard_cost"] == D("0.00") and prod[101]["subcategory"] is None
    rep = wh["dim_sales_person"].first()
    assert rep["full_name"] == "Rep One" and rep["quota"] == D("0.00") and rep["hire_date"] == dt.date(2020, 1, 2)
    assert wh["dim_date"].count() == 6575


def test_orphan_counts_agree_for_broadcast_and_per_key_checks(spark, source_dir, workdir):
    from starloom.plans import quality
    from starloom.plans.schemas import DIMENSION_KEYS

    _load(spark, source_dir, workdir)
    wh = read_warehouse(spark, workdir)
    fact = wh["fact_sales"].collect()
    expected = []
    for kind, key, dim in quality.ORPHAN_KINDS:
        known = {r[0] for r in wh[dim].select(DIMENSION_KEYS[dim][0]).collect()}
        expected.append((kind, sum(1 for r in fact if r[key] is None or r[key] not in known)))
    assert any(n for _, n in expected)
    # All dimensions broadcast, none broadcast, and a mix (only one-row dimensions broadcast).
    for limit in (1_000_000, 0, 1):
        assert [tuple(r) for r in quality.orphans(wh, max_broadcast_rows=limit).collect()] == expected


def test_foreign_key_check_agrees_for_broadcast_and_per_key_checks(spark, source_dir, workdir):
    from starloom.plans import quality
    from starloom.plans.schemas import DIMENSION_KEYS, FOREIGN_KEYS

    _load(spark, source_dir, workdir)
    wh = read_warehouse(spark, workdir)
    expected = []
    for table, col, dim in FOREIGN_KEYS:
        known = {r[0] for r in wh[dim].select(DIMENSION_KEYS[dim][0]).collect()}
        refs = [r[0] for r in wh[table].select(col).collect() if r[0] is not None]
        expected.append((table, col, sum(1 for k in refs if k not in known)))
    for limit in (1_000_000, 0, 1):
        got = [tuple(r) for r in quality.check_foreign_keys(wh, max_broadcast_rows=limit).collect()]
        assert sorted(got) == sorted(expected)


def test_kpis_by_hand(spark, loaded):
    from starloom.plans import kpis

    wh = read_warehouse(spark, loaded)
    assert kpis.total_revenue(wh).first()[0] == D("47.53")  # 27.03 + 10.00 + 10.50
    assert kpis.total_margin(wh).first()[0] == D("31.53")  # 15.03 + 6.00 + 10.50
    assert kpis.avg_ticket(wh).first()[0] == pytest.approx(23.765)  # two orders
    # Two products share a name and count as one; neither has a category.
    assert [tuple(r) for r in kpis.top_products(wh, 10).collect()] == [("Widget", D("47.53"))]
    assert [r[0] for r in kpis.margin_by_category(wh).collect()] == [None]


def test_checks_find_violations(spark, loaded):
    from pyspark.sql import functions as F

    from starloom.plans import quality

    wh = read_warehouse(spark, loaded)
    fact = wh["fact_sales"]
    wh["dim_customer"] = wh["dim_customer"].union(wh["dim_customer"].where("customer_id = 7"))
    wh["fact_sales"] = fact.withColumn("date_key", F.when(F.col("order_line") != 10, F.col("date_key"))).withColumn(
        "product_key", F.when(F.col("order_line") == 20, F.lit(999)).otherwise(F.col("product_key"))
    )
    unique = {(r[0], r[1]): r[2] for r in quality.check_unique_keys(wh).collect()}
    assert unique["dim_customer", "customer_id"] == 1 and unique["dim_product", "product_id"] == 0
    nulls = {(r[0], r[1]): r[2] for r in quality.check_not_null(wh).collect()}
    assert nulls["fact_sales", "date_key"] == 1
    refs = {(r[0], r[1]): r[2] for r in quality.check_foreign_keys(wh).collect()}
    assert refs["fact_sales", "product_key"] == 1
    assert quality.null_keys(wh).first().asDict() == {"null_date_key": 1, "null_customer_key": 0, "null_product_key": 0}


def test_failing_gate_leaves_the_old_warehouse(spark, source_dir, loaded):
    from starloom.plans import quality

    before = read_warehouse(spark, loaded).run_id

    def gate(tables):
        quality.assert_quality({**tables, "dim_customer": tables["dim_customer"].union(tables["dim_customer"])})

    with pytest.raises(quality.QualityGateError):
        _load(spark, source_dir, loaded, gate=gate)
    assert read_warehouse(spark, loaded).run_id == before


def test_changed_extracts_are_loaded_again(spark, workdir):
    from starloom import jobs

    rows = _rows()
    for table, content in rows.items():
        spark.createDataFrame(content, SCHEMAS[table]).coalesce(1).write.parquet(f"{workdir}/{table}.parquet")
    assert jobs.kpi_total_revenue(spark, workdir).first()[0] == D("47.53")
    first = jobs.warehouse(spark, workdir).run_id
    assert jobs.warehouse(spark, workdir).run_id == first  # nothing has changed
    fewer = [r for r in rows["order_line"] if r[1] != 20]
    spark.createDataFrame(fewer, SCHEMAS["order_line"]).coalesce(1).write.mode("overwrite").parquet(f"{workdir}/order_line.parquet")
    assert jobs.kpi_total_revenue(spark, workdir).first()[0] == D("37.03")


def test_stream_counts_late_and_repeated_lines_once(spark, source_dir, loaded, workdir):
    from starloom.operators.store import TableStore
    from starloom.streaming import order_lines as stream

    wh = read_warehouse(spark, loaded)
    store = TableStore(spark, f"{workdir}/store")
    orders = stream.prepare_orders(store, spark.read.parquet(f"{source_dir}/order_head.parquet"), wh)
    lines = {r[1]: r for r in _rows()["order_line"]}

    def arrive(name, *rows):
        spark.createDataFrame(rows, SCHEMAS["order_line"]).coalesce(1).write.parquet(f"{workdir}/landing/{name}")

    def run(checkpoint):
        source = stream.line_stream(spark, f"{workdir}/landing/*", lines_schema)
        stream.start_fact_stream(source, orders, wh, store, f"{workdir}/{checkpoint}").awaitTermination()

    def state():
        days = {str(r["order_day"]): (r["revenue"], r["lines"]) for r in stream.revenue_by_day(store).collect()}
        return days, sorted(r[0] for r in stream.streamed_fact(store).select("order_line").collect())

    lines_schema = spark.createDataFrame([], SCHEMAS["order_line"]).schema
    arrive("a", lines[10], lines[20])
    run("first")
    weeks_older = (*lines[11][:-1], T(2023, 11, 1))
    arrive("b", weeks_older, lines[10])
    run("first")
    everything = ({"2024-02-29": (D("37.03"), 2), "2024-03-01": (D("10.50"), 1)}, [10, 11, 20])
    assert state() == everything
    run("second")  # a new stream reads all files again into the same store
    assert state() == everything


def test_reconciliation_and_channels_by_hand(spark, source_dir, loaded):
    from starloom.plans import customers, reconciliation

    wh = read_warehouse(spark, loaded)
    line, head, account = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("order_line", "order_head", "customer_account"))
    got = {(r[0], r[1]): tuple(r)[2:] for r in reconciliation.reconcile(wh, line, head).collect()}
    assert got == {
        (2024, 2): (3, 1, 2, 0, D("37.03"), D("0.00")),
        (2024, 3): (3, 0, 1, 2, D("10.50"), D("2.00")),
        (1900, 1): (1, 0, 0, 1, D("0.00"), D("1.00")),
        (None, None): (1, 0, 0, 1, D("0.00"), D("1.00")),
    }
    mix = {(r[0], r[1]): r[2] for r in customers.channel_mix(wh, head, account).collect()}
    assert mix == {("Retail", "person"): D("37.03"), ("Online", "store"): D("10.50")}
