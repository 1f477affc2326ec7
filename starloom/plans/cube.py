"""The sales cube: totals at every time, product and region level, stored for dashboards.

Exact distinct counts over all 18 level combinations would repeat every fact
row 18 times and more.  Here each order and each customer is brought together
once, and marks on their sorted rows say at which levels a row is the first of
its group.  The marks add up, so all levels come from sums of the finest groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.plans.kpis import known_rows

Tables = dict[str, DataFrame]

TIME = ["year", "month"]
PRODUCT = ["category", "subcategory"]
COLUMNS = ["time_level", "product_level", "region_level", *TIME, *PRODUCT, "country_region",
           "revenue", "margin", "orders", "customers"]


# Every level combination is the start of one of these sort orders.
SORT_ORDERS = [
    ["year", "month", "country_region", "category", "subcategory"],
    ["country_region", "year", "category", "subcategory", "month"],
    ["category", "year", "month", "subcategory", "country_region"],
    ["country_region", "category", "subcategory", "year", "month"],
    ["category", "subcategory", "year", "country_region", "month"],
]
GROUP = SORT_ORDERS[0]


def _firsts(df: DataFrame, owner: list[str], order: list[str], names: dict[int, str]) -> DataFrame:
    """``df`` with a mark (1 or 0) for each length in ``names``: the row is the owner's first with its values in so many columns of ``order``."""
    before = F.lag(F.struct(F.lit(True).alias("any"), *order)).over(Window.partitionBy(*owner).orderBy(*order))
    df = df.withColumn("__before", before)
    marks = {}
    for length, name in names.items():
        same = F.col("__before").isNotNull()
        for c in order[:length]:
            same = same & F.col(f"__before.{c}").eqNullSafe(F.col(c))
        marks[name] = F.when(same, 0).otherwise(1)
    return df.withColumns(marks).drop("__before")


def _named_sales(wh: Tables) -> DataFrame:
    """Fact rows with their order, customer, month, country and product group."""
    products = wh["dim_product"].select(F.col("product_key").alias("__product"), *PRODUCT)
    territories = wh["dim_territory"].select(F.col("territory_key").alias("__territory"), "country_region")
    sales = wh["fact_sales"].select(
        "order_id", "customer_key", F.expr("date_key div 10000").cast("int").alias("year"),
        F.expr("date_key div 100 % 100").cast("int").alias("month"), "product_key", "territory_key", "total_amount", "margin_amount",
    )
    named = lookup(sales, products, "product_key", "__product", dim_rows=known_rows(wh, "dim_product"))
    return lookup(named, territories, "territory_key", "__territory", dim_rows=known_rows(wh, "dim_territory"))


def _level(levels: list[tuple[str, str]]) -> Column:
    """The name of the finest column of a grouping set, coarsest level first; ``all`` if it has none."""
    name = F.lit("all")
    for column, level in levels:
        name = F.when(F.grouping(column) == 0, F.lit(level)).otherwise(name)
    return name


def sales_cube(wh: Tables) -> DataFrame:
    """Revenue, margin, distinct orders and customers of each group at each of the 18 level combinations.

    Columns finer than the level are NULL; a missing category, subcategory or
    territory is a group of its own, told from subtotals by the level columns.
    """
    sums = [F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin")]
    order = ["order_id", "customer_key", *TIME, "country_region"]
    parts = _named_sales(wh).repartition("order_id").groupBy(*order, *PRODUCT).agg(
        F.sum("total_amount").alias("revenue"), F.sum("margin_amount").alias("margin")
    )
    # An order counts once at each product level.
    orders = {depth: f"orders_{depth}" for depth in range(len(PRODUCT) + 1)}
    parts = _firsts(parts, order, PRODUCT, orders)
    cells = parts.repartition("customer_key").groupBy("customer_key", *GROUP).agg(*sums, *[F.sum(c).alias(c) for c in orders.values()])
    customers: dict[frozenset, str] = {}
    for columns in SORT_ORDERS:
        names = {}
        for length in range(len(columns) + 1):
            level = frozenset(columns[:length])
            if level not in customers:
                names[length] = customers[level] = f"customers_{len(customers)}"
        cells = _firsts(cells, ["customer_key"], columns, names)
    known = F.col("customer_key").isNotNull()
    finest = cells.groupBy(*GROUP).agg(
        *sums, *[F.sum(c).alias(c) for c in orders.values()], *[F.sum(F.when(known, F.col(c)).otherwise(0)).alias(c) for c in customers.values()]
    )
    sets = [[*time, *region, *PRODUCT[:depth]] for time in ([], TIME[:1], TIME) for region in ([], ["country_region"]) for depth in orders]

    def of_level(name: Callable[[list[str]], str]) -> Column:
        """The sum of the column that ``name`` gives for the grouping set of the row."""
        by_set = [F.when(F.grouping_id() == sum((c not in s) << i for i, c in enumerate(reversed(GROUP))), F.sum(name(s))) for s in sets]
        return F.coalesce(*by_set)

    cube = finest.groupingSets(sets, *GROUP).agg(
        _level([("year", "year"), ("month", "month")]).alias("time_level"),
        _level([("category", "category"), ("subcategory", "subcategory")]).alias("product_level"),
        _level([("country_region", "country")]).alias("region_level"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("revenue", "margin")],
        of_level(lambda s: orders[len(set(PRODUCT) & set(s))]).alias("orders"),
        of_level(lambda s: customers[frozenset(s)]).alias("customers"),
    )
    # The grand total of an empty fact is no group.
    return cube.where("orders > 0").select(*COLUMNS)
