"""Building blocks shared by the report operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdeck.functions import amount, as_money_sum
from orderdeck.model import CANCELLED, MONTH_PARTITIONED
from orderdeck.sources.tables import Snapshot

#: A hook a job passes to write an intermediate frame once (to shared
#: storage) and continue from the written copy.
Stage = Callable[[DataFrame], DataFrame]

#: Dimension tables at or below this many rows are broadcast to the join.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only when its row count is proven small.

    The count is a cheap metadata-driven scan of a dimension table.  Above the
    bound the frame is returned unchanged, so the join falls back to a shuffle
    join that adaptive execution can still re-plan or split for skew.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def not_cancelled(status: Column | str = "status") -> Column:
    """An order counts as a sale unless its status is exactly 'cancelled'.

    NULL-safe, so a NULL status counts; 'CANCELLED' and 'cancelled ' count too.
    """
    c = F.col(status) if isinstance(status, str) else status
    return ~c.eqNullSafe(F.lit(CANCELLED))


def status_in(values, status: Column | str = "status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return c.isin(list(values))


def check_bounds(start, end) -> None:
    """A report range is all time (no bounds) or both bounds."""
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")


def both_or_none(start, end) -> tuple:
    """The range of a report that covers all time unless both bounds are given."""
    return (None, None) if start is None or end is None else (start, end)


def created_between(df: DataFrame, start=None, end=None, ts: str = "created_at") -> DataFrame:
    """Rows of ``df`` created from ``start`` to ``end`` (inclusive dates); each bound optional.

    Besides the time range pushed into the Parquet scan, a month-partitioned
    table gets the matching predicate on its partition column, so whole
    months outside the range are never listed or read.  A NULL partition
    value (files written without partitions) passes.
    """
    conds = []
    if start is not None:
        conds.append(on_or_after(start, ts))
    if end is not None:
        conds.append(on_or_before(end, ts))
    part = MONTH_PARTITIONED.get("dine_orders")
    if part in df.columns and (start is not None or end is not None):
        lo = str(start)[:7] if start is not None else "0000-00"
        hi = str(end)[:7] if end is not None else "9999-99"
        conds.append(F.col(part).isNull() | F.col(part).between(lo, hi))
    for cond in conds:
        df = df.filter(cond)
    return df


def _day_start(d: dt.date | str) -> Column:
    """Midnight of a calendar date as a ``timestamp_ntz`` literal.

    Built from text, so no session time zone is involved (a Python datetime
    literal would pass through a zoned timestamp first).
    """
    day = d if isinstance(d, dt.date) else dt.date.fromisoformat(d)
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def on_or_after(start: dt.date | str, ts: str = "created_at") -> Column:
    """``ts`` falls on ``start`` or a later calendar date."""
    return F.col(ts) >= _day_start(start)


def on_or_before(end: dt.date | str, ts: str = "created_at") -> Column:
    """``ts`` falls on ``end`` or an earlier calendar date."""
    day = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    return F.col(ts) < _day_start(day + dt.timedelta(days=1))


def table_names(m: Snapshot) -> DataFrame:
    """``(table_id, table_name)`` lookup from the dining tables."""
    return m.dining_tables.select(F.col("id").alias("table_id"), F.col("name").alias("table_name"))


def with_table_name(df: DataFrame, m: Snapshot) -> DataFrame:
    """Add ``table_name`` for the row's ``table_id``; NULL when no such table."""
    return df.join(table_names(m), "table_id", "left")


def line_amounts(m: Snapshot) -> DataFrame:
    """Order lines with their value ``amount = quantity * price_at_order``."""
    return m.order_items.select(
        "id", "order_id", "item_id", "quantity", "price_at_order",
        amount().alias("amount"),
    )


def lines_of(orders: DataFrame, m: Snapshot, *order_cols: str) -> DataFrame:
    """Lines of the given orders, carrying the named order columns.

    ``orders`` must have ``id``; the join is an inner equi-join on the order id,
    so adaptive execution broadcasts a small filtered order set at run time.
    """
    o = orders.select(F.col("id").alias("order_id"), *order_cols)
    return line_amounts(m).join(o, "order_id", "inner")


def line_sums(m: Snapshot) -> DataFrame:
    """``(order_id, total, units)`` summed over the lines of each order that has lines.

    The aggregation combines map-side before its shuffle, so an order with a
    very large number of lines is reduced to one partial row per task.
    """
    return line_amounts(m).groupBy("order_id").agg(
        F.sum("amount").alias("total"), F.sum("quantity").alias("units"),
    )


def with_total(orders: DataFrame, m: Snapshot, *, units: bool = False, few: bool = False) -> DataFrame:
    """Add the computed ``total`` (and optionally ``units``) of each order.

    ``orders`` must have ``id``.  Lines are reduced per order before the join;
    an order without lines gets 0.00 and 0.  The stored ``total_amount`` is
    never used.  With ``few``, for a selection of orders, other orders' lines
    are left out before anything is summed.
    """
    if few:
        m = m.replace(order_items=m.order_items.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi"))
    sums = line_sums(m).withColumnRenamed("order_id", "id")
    out = orders.join(sums, "id", "left").withColumn(
        "total", as_money_sum(F.coalesce(F.col("total"), F.lit(0)))
    )
    if units:
        return out.withColumn("units", F.coalesce(F.col("units"), F.lit(0)).cast("bigint"))
    return out.drop("units")


def order_totals(m: Snapshot) -> DataFrame:
    """``(order_id, total, units)`` for every order, computed from its lines.

    Lines whose order does not exist produce no row.
    """
    return with_total(m.dine_orders.select("id"), m, units=True).select(
        F.col("id").alias("order_id"), "total", "units"
    )
