"""DuckDB SQL that states what the warehouse jobs return.

``warehouse.sql`` restates the daily load (dimensions, fact, quarantine) as
common table expressions over the source tables; each file in ``queries/``
is the final SELECT of one job over those expressions.  The tests run both
engines on the same extracts and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def warehouse_prefix() -> str:
    return (_HERE / "warehouse.sql").read_text()


# Orders as in warehouse.sql, with the header that has the greatest revision.
CURRENT_ORDERS = """orders AS (
    SELECT DISTINCT ON (order_id) * FROM (
        SELECT sales_order_id AS order_id, CAST(order_date AS DATE) AS order_day, customer_id, sales_person_id,
               territory_id, revision_number, false AS changed FROM order_head
        UNION ALL
        SELECT sales_order_id, CAST(order_date AS DATE), customer_id, sales_person_id, territory_id, revision_number, true
        FROM order_head_change)
    ORDER BY order_id, revision_number DESC, changed
),"""


def changed_orders_prefix() -> str:
    """The warehouse once changed order headers are applied."""
    prefix = warehouse_prefix()
    start = prefix.index("orders AS (")
    return prefix[:start] + CURRENT_ORDERS + prefix[prefix.index("latest_account AS (") - 1 :]


def oracle_queries() -> dict[str, str]:
    """Job name -> complete DuckDB statement."""
    statements = {}
    for path in sorted((_HERE / "queries").glob("*.sql")):
        prefix = changed_orders_prefix() if path.stem == "fact_rebuild_changed_orders" else warehouse_prefix()
        statements[path.stem] = prefix + "\n" + path.read_text()
    return statements
