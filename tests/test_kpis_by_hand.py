"""KPIs, reports and checks with values stated by hand, on a small warehouse made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from starloom.plans import kpis, quality

FACT = ("sales_key long, date_key int, customer_key long, product_key long, territory_key long, sales_person_key long, promotion_key long, "
        "order_id long, quantity int, discount_amount decimal(14,2), total_amount decimal(14,2), margin_amount decimal(14,2)")
# key, day, customer, product, territory, person, promotion, order, quantity, discount, total, margin
ROWS = [
    (1, 20230630, 1, 1, 1, 1, 1, 1, 1, "0.00", "100.00", "40.00"),
    (2, 20240630, 1, 1, 1, 1, None, 2, 1, "0.01", "300.00", "-10.00"),
    (3, 20240630, 2, 2, 2, None, 1, 2, 1, "49.99", "50.00", "5.00"),
    (4, 20241231, 3, 3, 3, 2, 1, 3, 1, "50.00", "150.00", "75.00"),
    (5, 20250630, 1, 2, None, 3, None, 4, 1, "199.99", "400.00", None),
    (6, 20250701, 4, 1, 1, None, 1, 5, 1, "200.00", "0.00", "-0.01"),
    (7, 20250701, 4, 1, 1, None, 1, 5, 1, "-5.00", "0.00", "0.00"),
    (8, 20250701, 4, 1, 1, None, 1, 5, 1, None, "0.00", "0.00"),
]


@pytest.fixture(scope="module")
def wh(spark):
    fact = [(*r[:9], *[None if v is None else D(v) for v in r[9:]]) for r in ROWS]
    return {
        "fact_sales": spark.createDataFrame(fact, FACT),
        "dim_product": spark.createDataFrame([(1, "Wheel", "Parts"), (2, "Bell", None), (3, "Wheel", "Toys")], "product_key long, product_name string, category string"),
        "dim_territory": spark.createDataFrame([(1, "US"), (2, "US"), (3, "DE")], "territory_key long, country_region string"),
        # Two people share a name and a quota and count as one; a quota of 0 has no percentage.
        "dim_sales_person": spark.createDataFrame([(1, "Al Ro", D("1000.00")), (2, "Al Ro", D("1000.00")), (3, "Bo Li", D("0.00"))], "sales_person_key long, full_name string, quota decimal(14,2)"),
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_active_customers_count_from_the_same_day_a_year_before(spark, wh):
    assert rows(kpis.active_customers(wh)) == [(3,)]  # since 2024-07-01: customers 3, 1 and 4
    assert kpis.months_before(dt.date(2012, 2, 29), 12) == dt.date(2011, 2, 28)
    assert kpis.months_before(dt.date(2025, 1, 31), 2) == dt.date(2024, 11, 30)
    empty = {**wh, "fact_sales": wh["fact_sales"].limit(0)}
    assert rows(kpis.active_customers(empty)) == [(0,)]


def test_shares_and_ratios(wh):
    assert kpis.promo_share(wh).first()[0] == pytest.approx(30.0)  # 300 of 1000
    assert kpis.gross_margin_pct(wh).first()[0] == pytest.approx(10.999)
    assert rows(kpis.no_salesperson_share(wh)) == [(4, 8, 50.0)]
    assert rows(kpis.negative_margin_share(wh)) == [(2, 8, 25.0)]
    assert kpis.promo_share({**wh, "fact_sales": wh["fact_sales"].where("sales_key > 5")}).first()[0] is None


def test_people_and_regions(wh):
    assert rows(kpis.salesperson_quota(wh)) == [("Al Ro", D("1000.00"), D("550.00"), pytest.approx(55.0)), ("Bo Li", D("0.00"), D("400.00"), None)]
    assert kpis.best_salesperson(wh).first()["full_name"] == "Al Ro"
    assert rows(kpis.margin_by_region(wh)) == [("DE", 75.0), ("US", pytest.approx(34.99 / 6))]
    assert kpis.best_region(wh).first()["country_region"] == "DE"
    assert kpis.region_margin_ratio(wh, "DE", "US").first()["ratio"] == pytest.approx(75 * 6 / 34.99)
    assert kpis.region_margin_ratio(wh, "DE", "FR").first()["ratio"] is None


def test_products_and_categories(wh):
    assert rows(kpis.top_products(wh, 1)) == [("Wheel", D("550.00"))]
    assert kpis.best_product(wh).first()["product_name"] == "Wheel"
    assert rows(kpis.top10_by_category(wh, 1)) == [("Parts", 1), ("Toys", 1)]  # the name is in two categories


def test_months_and_days(wh):
    assert rows(kpis.monthly_revenue(wh, dt.date(2025, 6, 15))) == [(2024, 12, D("150.00")), (2025, 6, D("400.00")), (2025, 7, D("0.00"))]
    growth = {(r["year"], r["month"]): r["growth_pct"] for r in kpis.monthly_growth(wh).collect()}
    assert growth[2025, 7] == -100.0 and growth[2025, 6] is None and growth[2024, 12] is None
    assert rows(kpis.sale_date_range(wh)) == [(dt.date(2023, 6, 30), dt.date(2025, 7, 1))]


def test_discount_bands_at_their_edges(wh):
    found = [tuple(r) for r in quality.discount_buckets(wh).collect()]
    assert sorted(r[-1] for r in found) == [1, 2, 2, 3]  # none; 0.01, 49.99 and -5; 50 and 199.99; 200 and no amount
    assert rows(quality.negative_margin(wh))[0][-1] == 2


def test_type_bounds_find_long_and_large_values(spark):
    from starloom.plans.schemas import DECIMAL_LIMITS, SCHEMAS, TEXT_LIMITS

    wh = {t: spark.createDataFrame([], SCHEMAS[t]) for t in {t for t, *_ in (*TEXT_LIMITS, *DECIMAL_LIMITS)}}
    names = [("x" * n,) for n in (49, 50, 51, 300)] + [(None,)]
    wide = spark.createDataFrame(names, "first_name string")
    wh["dim_customer"] = wh["dim_customer"].drop("first_name").join(wide, how="right").select(*SCHEMAS["dim_customer"].names)
    found = {(r["table_name"], r["column_name"]): r["violations"] for r in quality.check_type_bounds(wh).collect()}
    assert found["dim_customer", "first_name"] == 2 and sum(found.values()) == 2
