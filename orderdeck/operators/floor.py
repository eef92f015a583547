"""Table occupancy: free and busy tables, the front-desk board, clearing tables.

Occupancy is always derived from orders; the tables' own ``status`` column is
never maintained and is ignored.  Two definitions are kept apart: a table is
*busy* while it has an active order (pending, preparing, ready), and the
board shows its *occupying* order, which also counts a served one.

"Latest order per table" is computed as a ``max`` over a struct led by the
order id, an aggregation that combines map-side, so a very popular table is
reduced before the shuffle instead of being sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.model import ACTIVE, CLEARED, CLOSED, OCCUPYING
from orderdeck.operators.common import status_in, with_total
from orderdeck.sources.tables import Snapshot


def _active_table_ids(m: Snapshot) -> DataFrame:
    return m.dine_orders.filter(status_in(ACTIVE)).select(F.col("table_id").alias("id"))


def free_tables(m: Snapshot) -> DataFrame:
    """``(id, name)`` of dining tables without an active order, by id.

    A table whose latest order is served is free.  With :func:`busy_tables`
    this partitions the dining tables.
    """
    return m.dining_tables.select("id", "name").join(_active_table_ids(m), "id", "left_anti").orderBy("id")


def busy_tables(m: Snapshot) -> DataFrame:
    """``(id, name)`` of dining tables with at least one active order, by id."""
    return m.dining_tables.select("id", "name").join(_active_table_ids(m), "id", "left_semi").orderBy("id")


def table_active_orders(m: Snapshot) -> DataFrame:
    """Each table with each of its active orders, or one NULL-padded row when idle.

    ``(id, name, order_id, order_status)``, by table id.
    """
    active = m.dine_orders.filter(status_in(ACTIVE)).select(
        F.col("table_id").alias("id"), F.col("id").alias("order_id"), F.col("status").alias("order_status")
    )
    return m.dining_tables.select("id", "name").join(active, "id", "left").orderBy("id", "order_id")


def latest_order(m: Snapshot, statuses=ACTIVE) -> DataFrame:
    """``(table_id, id, status, created_at)``: each table's highest-id order in ``statuses``.

    ``statuses=None`` takes orders of any status.  Tables without such an order
    are absent.  Tables are taken from the orders, so orders on tables missing
    from the dining tables are included.
    """
    o = m.dine_orders
    if statuses is not None:
        o = o.filter(status_in(statuses))
    latest = o.groupBy("table_id").agg(F.max(F.struct("id", "status", "created_at")).alias("o"))
    return latest.select("table_id", "o.id", "o.status", "o.created_at")


def latest_table_order(m: Snapshot) -> DataFrame:
    """Each table's most recent active order, by highest order id."""
    return latest_order(m, ACTIVE)


def table_board(m: Snapshot) -> DataFrame:
    """Front-desk board: every dining table with its highest-id occupying order.

    ``(id, name, current_order_id, current_order_status)``, both NULL when the
    table has no order in pending, preparing, ready or served.
    """
    cur = latest_order(m, OCCUPYING).select(
        F.col("table_id").alias("id"), F.col("id").alias("current_order_id"),
        F.col("status").alias("current_order_status"),
    )
    return m.dining_tables.select("id", "name").join(cur, "id", "left").orderBy("id")


def front_desk_board(m: Snapshot) -> DataFrame:
    """The board plus the current order's total and the table's active-order count.

    ``(id, name, current_order_id, current_order_status, current_total,
    active_orders)``; ``current_total`` is NULL without a current order and
    0.00 for one without lines.  Only the current orders' lines are summed.
    """
    board = table_board(m)
    current = board.filter(F.col("current_order_id").isNotNull()).select(F.col("current_order_id").alias("id"))
    totals = with_total(current, m, few=True).select(F.col("id").alias("current_order_id"), F.col("total").alias("current_total"))
    counts = m.dine_orders.filter(status_in(ACTIVE)).groupBy(F.col("table_id").alias("id")).agg(
        F.count("*").alias("active_orders")
    )
    return (
        board.join(totals, "current_order_id", "left")
        .join(counts, "id", "left")
        .select(
            "id", "name", "current_order_id", "current_order_status", "current_total",
            F.coalesce(F.col("active_orders"), F.lit(0)).cast("bigint").alias("active_orders"),
        )
        .orderBy("id")
    )


def table_recent_orders(m: Snapshot, k: int = 20) -> DataFrame:
    """For each table, its ``k`` highest-id orders of any status, with totals.

    ``(table_id, position, id, status, created_at, total)``.  The rank filter
    lets Spark keep only the top ``k`` per table within each task before the
    shuffle (a window group limit), so a busy table does not move all of its
    orders.  Only the kept orders' lines are summed.
    """
    w = Window.partitionBy("table_id").orderBy(F.desc("id"))
    top = (
        m.dine_orders.select("id", "table_id", "status", "created_at")
        .withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .withColumn("position", F.col("position").cast("int"))
    )
    return with_total(top, m, few=True).select("table_id", "position", "id", "status", "created_at", "total").orderBy(
        "table_id", "position"
    )


def clear_tables(m: Snapshot, table_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Clear finished tables; returns ``(outcomes, new_orders)``.

    For each requested table (all dining tables when ``table_ids`` is None;
    otherwise a frame with column ``table_id``) only its highest-id order, of
    any status, is examined:

    * no order, or one already 'cleared': ``already_clear``;
    * pending, preparing or ready: ``still_active``;
    * served or cancelled: ``cleared``, and that order's status becomes 'cleared';
    * anything else: ``unknown_status``;
    * a requested table that does not exist: ``not_found``.

    ``outcomes`` is ``(table_id, order_id, outcome)``.  ``new_orders`` is the
    orders table with the cleared statuses; running again on it reports
    ``already_clear`` instead of ``cleared``.
    """
    tables = m.dining_tables.select(F.col("id").alias("table_id"), F.lit(True).alias("_known"))
    if table_ids is None:
        req = tables
    else:
        req = table_ids.select("table_id").distinct().join(tables, "table_id", "left")
    last = latest_order(m, None).select("table_id", F.col("id").alias("order_id"), "status")
    s = F.col("status")
    outcome = (
        F.when(F.col("_known").isNull(), "not_found")
        .when(F.col("order_id").isNull() | (s == CLEARED), "already_clear")
        .when(status_in(ACTIVE), "still_active")
        .when(status_in(CLOSED), "cleared")
        .otherwise("unknown_status")
    )
    outcomes = req.join(last, "table_id", "left").select(
        "table_id", F.when(F.col("_known").isNotNull(), F.col("order_id")).alias("order_id"),
        outcome.alias("outcome"),
    )
    to_clear = outcomes.filter(F.col("outcome") == "cleared").select(F.col("order_id").alias("id"), F.lit(True).alias("_clear"))
    new_orders = (
        m.dine_orders.join(to_clear, "id", "left")
        .withColumn("status", F.when(F.col("_clear"), F.lit(CLEARED)).otherwise(F.col("status")))
        .select(*m.dine_orders.columns)
    )
    return outcomes, new_orders
