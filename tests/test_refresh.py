"""The snapshot refresh equals its logs applied one after another in SQL."""

from __future__ import annotations

import os
import tempfile

import pytest

from orderdeck.model import OPERATIONAL
from orderdeck.operators import change_sql as S
from orderdeck.plans.changes import refresh_snapshot
from orderdeck.sources.snapshot import MARKER
from orderdeck.sources.tables import read_snapshot
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import data_root


def replace_table(con, name: str, sql: str) -> None:
    """Let ``name`` hold the rows of a query over the tables so far."""
    con.execute(f"CREATE TABLE next_{name} AS {sql}")
    con.execute(f"DROP VIEW {name}")
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM next_{name}")


def expected_orders(con) -> None:
    """Leave the refreshed orders in ``dine_orders`` and the checkouts in ``placed``."""
    replace_table(con, "dining_tables", S.APPLY_TABLE_FEED_SQL)
    replace_table(con, "users", S.APPLY_USER_FEED_SQL)
    replace_table(con, "menu_items", S.APPLY_MENU_FEED_SQL)
    con.execute(f"CREATE TABLE edits AS {S.ADJUST_LINE_QUANTITIES_SQL}")
    con.execute(f"CREATE TABLE added AS {S.PRICE_NEW_LINES_SQL}")
    replace_table(con, "order_items", """
        WITH last AS (SELECT line_id, arg_max(quantity_after, seq) AS q FROM edits WHERE outcome = 'applied' GROUP BY 1)
        SELECT id, order_id, item_id, coalesce(q, quantity) AS quantity, price_at_order
        FROM order_items LEFT JOIN last ON line_id = id
        UNION ALL SELECT NULL, order_id, item_id, quantity, price_at_order FROM added WHERE reason IS NULL""")
    con.execute(f"CREATE TABLE commands AS {S.APPLY_STATUS_COMMANDS_SQL}")
    replace_table(con, "dine_orders", """
        WITH last AS (SELECT order_id, arg_max(status_after, seq) AS s FROM commands WHERE outcome <> 'not_found' GROUP BY 1)
        SELECT id, user_id, table_id, coalesce(s, status) AS status FROM dine_orders LEFT JOIN last ON order_id = id""")
    con.execute(f"CREATE TABLE placed AS {S.PLACE_ORDERS_SQL}")


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_refresh_applies_every_log_in_order(spark, where):
    root = os.path.join(data_root(), where)
    out = tempfile.mkdtemp(prefix="orderdeck-refresh-") + "/run"
    report = refresh_snapshot(spark, root, out)
    con = duck(root)
    expected_orders(con)

    last_stored = con.execute("SELECT max(id) FROM dine_orders").fetchone()[0]
    assert spark_rows(report.filter(f"id <= {last_stored}")) == duck_rows(con, """
        SELECT o.id, o.user_id, o.table_id, o.status, coalesce(sum(quantity), 0)::BIGINT,
               coalesce(sum(quantity * price_at_order), 0)::DECIMAL(38,2)
        FROM dine_orders o LEFT JOIN order_items l ON l.order_id = o.id GROUP BY ALL""")
    assert spark_rows(report.filter(f"id > {last_stored}").select("id", "status", "total")) == duck_rows(
        con, "SELECT order_id, 'pending', total FROM placed WHERE outcome = 'placed'")

    assert sorted(os.listdir(f"{out}/snapshot")) == sorted([MARKER, *(f"{name}.parquet" for name in OPERATIONAL)])
    after = read_snapshot(spark, f"{out}/snapshot")
    for name, table in after.items():
        assert table.count() == table.select("id").distinct().count(), name
    rejected = {(r["log"], r["reason"]): r["count"]
                for r in spark.read.parquet(f"{out}/quarantine").groupBy("log", "reason").count().collect()}
    refused = con.execute("SELECT outcome, count(*) FROM placed WHERE outcome <> 'placed' GROUP BY 1").fetchall()
    assert {k[1]: n for k, n in rejected.items() if k[0] == "cart_events"} == dict(refused)
    assert {k[0] for k in rejected} == {"table_feed", "user_feed", "menu_feed", "line_ops", "status_commands", "cart_events"}
