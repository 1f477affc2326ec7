"""Pairs of products, the sales cube and dated customers against brute force, on rows made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal as D
from itertools import combinations

import pytest

from starloom.plans import baskets, cube, customer_as_of


@pytest.mark.parametrize("part", [7, 200])
def test_pairs_of_a_huge_order_all_count(spark, part):
    draw = random.Random(3)
    orders = {i: {draw.randrange(60) for _ in range(draw.randint(1, 5))} for i in range(200)} | {999: {*range(150)}}
    rows = [(o, p + 1000) for o, held in orders.items() for p in held]
    fact = spark.createDataFrame(rows + rows[:50], "order_id long, product_key long")
    products = spark.createDataFrame([(p + 1000, -p) for p in range(150)], "product_key long, product_id long")
    got = defaultdict(list)
    for r in baskets.bought_together({"fact_sales": fact, "dim_product": products}, 5, part).orderBy("product_id", "position").collect():
        got[r.product_id].append((r.other_product_id, r.orders))
    together = defaultdict(Counter)
    for held in orders.values():
        for a, b in combinations(held, 2):
            together[-a][-b] += 1
            together[-b][-a] += 1
    assert got == {p: sorted(c.items(), key=lambda x: (-x[1], x[0]))[:5] for p, c in together.items()}


def test_cube_tells_missing_names_from_subtotals(spark):
    draw = random.Random(4)
    orders = {o: (draw.randrange(6), draw.choice([None, 1, 2, 3]), draw.choice([20240131, 20240201, 20250105])) for o in range(40)}
    rows = [(o, *orders[o], draw.choice([1, 2, 3, 4]), D(draw.randrange(500)) / 100, D(draw.randrange(-90, 90)) / 100) for o in orders for _ in range(draw.randint(1, 4))]
    wh = {
        "fact_sales": spark.createDataFrame(rows, "order_id long, customer_key long, territory_key long, date_key int, product_key long, total_amount decimal(14,2), margin_amount decimal(14,2)"),
        "dim_product": spark.createDataFrame([(1, "Bikes", "Road"), (2, "Bikes", None), (3, None, None), (4, "Parts", "Road")], "product_key long, category string, subcategory string"),
        "dim_territory": spark.createDataFrame([(1, "US"), (2, "US"), (3, "DE")], "territory_key long, country_region string"),
    }
    names = {1: ("Bikes", "Road"), 2: ("Bikes", None), 3: (None, None), 4: ("Parts", "Road")}
    groups = defaultdict(list)
    for order, customer, territory, day, product, total, margin in rows:
        year, month, (category, sub), country = day // 10000, day // 100 % 100, names[product], {1: "US", 2: "US", 3: "DE"}.get(territory)
        for time in (("all", None, None), ("year", year, None), ("month", year, month)):
            for goods in (("all", None, None), ("category", category, None), ("subcategory", category, sub)):
                for region in (("all", None), ("country", country)):
                    groups[time[0], goods[0], region[0], *time[1:], *goods[1:], region[1]].append((order, customer, total, margin))
    expected = {k: (sum(r[2] for r in v), sum(r[3] for r in v), len({r[0] for r in v}), len({r[1] for r in v})) for k, v in groups.items()}
    found = cube.sales_cube(wh).collect()
    assert len(found) == len(expected) and {tuple(r)[:8]: tuple(r)[8:] for r in found} == expected
    assert cube.sales_cube({**wh, "fact_sales": wh["fact_sales"].limit(0)}).count() == 0


def test_cube_reads_the_fact_once(spark, workdir, capsys):
    layouts = {
        "fact_sales": "order_id long, customer_key long, territory_key long, date_key int, product_key long, total_amount decimal(14,2), margin_amount decimal(14,2)",
        "dim_product": "product_key long, category string, subcategory string", "dim_territory": "territory_key long, country_region string",
    }
    for name, layout in layouts.items():
        spark.createDataFrame([], layout).write.parquet(f"{workdir}/{name}")
    found = cube.sales_cube({name: spark.read.parquet(f"{workdir}/{name}") for name in layouts})
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("FileScan") == len(layouts)


def test_sales_keep_the_territory_of_their_time(spark):
    t = dt.datetime
    history = spark.createDataFrame(
        [(1, t(2023, 1, 1), t(2024, 1, 1), 10, "A B"), (1, t(2024, 1, 1), None, 20, None)],
        "customer_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, territory_id int, full_name string",
    )
    head = spark.createDataFrame(
        [(1, 1, t(2023, 12, 31, 23)), (2, 1, t(2024, 1, 1)), (2, 1, t(2024, 1, 1)), (3, 1, t(2022, 5, 1)), (4, 2, t(2024, 5, 1))],
        "sales_order_id long, customer_id long, order_date timestamp_ntz",
    )
    fact = spark.createDataFrame([(i, o, D("1.50")) for i, o in enumerate([1, 1, 2, 3, 4])], "order_line long, order_id long, total_amount decimal(14,2)")
    found = customer_as_of.sales_as_of({"fact_sales": fact}, head, history).orderBy("order_line").collect()
    assert [(r.customer_id, r.territory_id, r.full_name) for r in found] == [(1, 10, "A B")] * 2 + [(1, 20, None), (1, None, None), (2, None, None)]
    assert sum(r.total_amount for r in found) == D("7.50")
