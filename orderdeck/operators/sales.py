"""Sales reports.

Three revenue definitions are in use and are kept apart on purpose:

* not cancelled (status is not exactly 'cancelled'): the manager's headline
  figures, item, category, daily and monthly breakdowns;
* served (status exactly 'served'): the account staff statistics;
* settled (completed, delivered, paid or served): the sales ledger.

Every report aggregates lines map-side before any join to the menu, so the
one very popular item is reduced to one partial row per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.functions import amount, as_money_sum
from orderdeck.model import SERVED
from orderdeck.operators.common import (
    Stage, both_or_none, broadcast_if_small, check_bounds, created_between, lines_of, not_cancelled,
)
from orderdeck.sources.tables import Snapshot


def counting_orders(m: Snapshot, start=None, end=None) -> DataFrame:
    """Orders that count as sales (not cancelled) created in the date range.

    With no bounds every order counts, dated or not.
    """
    check_bounds(start, end)
    return created_between(m.dine_orders, start, end).filter(not_cancelled())


def _sales_lines(m: Snapshot, start=None, end=None, *order_cols: str) -> DataFrame:
    return lines_of(counting_orders(m, start, end), m, *order_cols)


def sales_summary(m: Snapshot, start, end) -> DataFrame:
    """One row ``(total_sales, total_orders, total_items)`` for a date range.

    Over orders not cancelled created from ``start`` to ``end`` (inclusive
    dates).  ``total_orders`` includes orders without lines; sales and items
    sum every line of those orders, on the menu or not.  Zeros when nothing
    qualifies.  A single day is ``start == end``.  Orders and lines are
    combined in one global aggregation (no join of the two one-row results).
    """
    orders = counting_orders(m, start, end)
    per_order = orders.select(F.lit(1).alias("n"), F.lit(None).cast("decimal(21,2)").alias("amount"),
                              F.lit(None).cast("int").alias("quantity"))
    per_line = lines_of(orders, m).select(F.lit(0).alias("n"), "amount", "quantity")
    return per_order.unionByName(per_line).agg(
        as_money_sum(F.coalesce(F.sum("amount"), F.lit(0))).alias("total_sales"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_items"),
    )


def _item_sums(lines: DataFrame) -> DataFrame:
    return lines.groupBy("item_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity_sold"), F.sum("amount").alias("revenue")
    )


def popular_items(m: Snapshot, start, end) -> DataFrame:
    """Units and revenue per menu item sold in the date range, orders not cancelled.

    ``(item_id, name, quantity_sold, revenue)``, one row per item id (names
    repeat across ids, so grouping is by id).  Lines of items no longer on the
    menu are left out; unsold items are absent.  Quantity descending, then id.
    """
    sums = _item_sums(_sales_lines(m, start, end))
    menu = broadcast_if_small(m.menu_items.select(F.col("id").alias("item_id"), "name"))
    return sums.join(menu, "item_id", "inner").select(
        "item_id", "name", "quantity_sold", as_money_sum(F.col("revenue")).alias("revenue")
    ).orderBy(F.desc("quantity_sold"), "item_id")


def category_sales(m: Snapshot, start, end) -> DataFrame:
    """Units and revenue per menu category in the date range, orders not cancelled.

    ``(category_id, category, quantity, sales)``.  Lines whose item is not on
    the menu, or whose category is missing, are left out, so the rows add up
    to :func:`popular_items` summed per category.  Sales descending, then id.
    """
    sums = _item_sums(_sales_lines(m, start, end))
    menu = broadcast_if_small(m.menu_items.select(F.col("id").alias("item_id"), "category_id"))
    cats = broadcast_if_small(m.menu_categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")))
    return (
        sums.join(menu, "item_id", "inner")
        .join(cats, "category_id", "inner")
        .groupBy("category_id", "category")
        .agg(F.sum("quantity_sold").cast("bigint").alias("quantity"), as_money_sum(F.sum("revenue")).alias("sales"))
        .orderBy(F.desc("sales"), "category_id")
    )


def best_sellers(m: Snapshot, start, end, k: int = 10) -> DataFrame:
    """The ``k`` best-selling menu items of the range by units, ranked from 1.

    ``(rank, item_id, name, category, quantity, sales)``; ties by item id.  The
    category name is NULL when the category is missing.  The ranking is a
    top-k over the per-item sums, which Spark computes without a global sort.
    """
    top = popular_items(m, start, end).orderBy(F.desc("quantity_sold"), "item_id").limit(k)
    menu = broadcast_if_small(m.menu_items.select(F.col("id").alias("item_id"), "category_id"))
    cats = m.menu_categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("quantity_sold"), "item_id")).cast("int")
    )
    return (
        ranked.join(menu, "item_id", "left")
        .join(broadcast_if_small(cats), "category_id", "left")
        .select("rank", "item_id", "name", "category", F.col("quantity_sold").alias("quantity"),
                F.col("revenue").alias("sales"))
        .orderBy("rank")
    )


def _by_day(lines: DataFrame, day: str) -> DataFrame:
    return lines.groupBy(F.to_date("created_at").alias(day)).agg(F.sum("amount").alias("sales"))


def period_sales(m: Snapshot, start, end, grain: str = "day") -> DataFrame:
    """Revenue per period within the date range, orders not cancelled, oldest first.

    ``grain`` is ``day`` (the default) or ``month`` (periods named by their
    first day).  Days without lines are absent.  The rows add up to
    :func:`sales_summary` for the same range.
    """
    lines = _sales_lines(m, start, end, "created_at")
    if grain == "day":
        period = F.to_date("created_at")
    elif grain == "month":
        period = F.trunc(F.to_date("created_at"), "month")
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return lines.groupBy(period.alias("period")).agg(
        as_money_sum(F.sum("amount")).alias("sales")
    ).orderBy("period")


def daily_sales(m: Snapshot, days: int = 30) -> DataFrame:
    """Revenue per calendar day for the ``days`` latest days that have sales.

    Orders not cancelled with a creation time; a day has sales when a counting
    order created that day has a line, even at price 0.  No gap filling.
    Newest first.
    """
    orders = m.dine_orders.filter(not_cancelled() & F.col("created_at").isNotNull())
    return (
        _by_day(lines_of(orders, m, "created_at"), "sale_date")
        .select("sale_date", as_money_sum(F.col("sales")).alias("total_sales"))
        .orderBy(F.desc("sale_date"))
        .limit(days)
    )


def served_daily_sales(m: Snapshot, start=None, end=None) -> DataFrame:
    """Revenue per calendar day over orders in status exactly 'served', newest first.

    All time unless both bounds are given; orders without a time are left out.
    """
    start, end = both_or_none(start, end)
    orders = created_between(m.dine_orders, start, end).filter((F.col("status") == SERVED) & F.col("created_at").isNotNull())
    return (
        _by_day(lines_of(orders, m, "created_at"), "sale_date")
        .select("sale_date", as_money_sum(F.col("sales")).alias("total_sales"))
        .orderBy(F.desc("sale_date"))
    )


def monthly_sales(m: Snapshot) -> DataFrame:
    """Revenue per calendar month over orders not cancelled, newest first."""
    orders = m.dine_orders.filter(not_cancelled() & F.col("created_at").isNotNull())
    lines = lines_of(orders, m, "created_at")
    return (
        lines.groupBy(F.year("created_at").alias("sale_year"), F.month("created_at").alias("sale_month"))
        .agg(as_money_sum(F.sum("amount")).alias("total_sales"))
        .orderBy(F.desc("sale_year"), F.desc("sale_month"))
    )


def menu_performance(m: Snapshot, exclude_cancelled: bool = False) -> DataFrame:
    """Units and revenue of every menu item, zeros when unsold.

    ``(id, name, price, quantity_sold, revenue)``.  By default every line counts,
    whatever its order's status, and a line counts even when its order is
    missing.  ``exclude_cancelled`` drops lines of cancelled orders instead.
    Quantity descending, then id.
    """
    lines = m.order_items.select("order_id", "item_id", "quantity", amount().alias("amount"))
    if exclude_cancelled:
        cancelled = m.dine_orders.filter(~not_cancelled()).select(F.col("id").alias("order_id"))
        lines = lines.join(cancelled, "order_id", "left_anti")
    sums = _item_sums(lines).withColumnRenamed("item_id", "id")
    return (
        m.menu_items.select("id", "name", "price")
        .join(sums, "id", "left")
        .select(
            "id", "name", "price",
            F.coalesce(F.col("quantity_sold"), F.lit(0)).cast("bigint").alias("quantity_sold"),
            as_money_sum(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"),
        )
        .orderBy(F.desc("quantity_sold"), "id")
    )


def served_statistics(m: Snapshot, start=None, end=None) -> DataFrame:
    """One row ``(total_sales, total_items, total_orders)`` over served orders with lines.

    All time (NULL times included) unless both bounds are given.  Orders
    without lines never count here.  The distinct order count is taken in two
    steps: lines are first summed per order, then the per-order rows counted.
    """
    start, end = both_or_none(start, end)
    served = created_between(m.dine_orders, start, end).filter(F.col("status") == SERVED)
    per_order = lines_of(served, m).groupBy("order_id").agg(
        F.sum("amount").alias("sales"), F.sum("quantity").alias("items")
    )
    return per_order.agg(
        as_money_sum(F.coalesce(F.sum("sales"), F.lit(0))).alias("total_sales"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("total_items"),
        F.count("*").cast("bigint").alias("total_orders"),
    )


def item_daily_sales(m: Snapshot) -> DataFrame:
    """Daily fact table: units and revenue per (calendar day, item id), all time.

    Orders not cancelled with a creation time; items need not be on the menu.
    Summing ``revenue`` over a date range gives that range's headline sales.
    """
    orders = m.dine_orders.filter(not_cancelled() & F.col("created_at").isNotNull())
    return (
        lines_of(orders, m, "created_at")
        .groupBy(F.to_date("created_at").alias("sale_date"), "item_id")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"), as_money_sum(F.sum("amount")).alias("revenue"))
    )


def approx_monthly_diners(m: Snapshot, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct accounts ordering each month (not cancelled).

    A HyperLogLog++ sketch per month, merged map-side; ``rsd`` is its relative
    standard deviation.
    """
    o = m.dine_orders.filter(not_cancelled() & F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
    return o.groupBy(
        F.year("created_at").alias("sale_year"), F.month("created_at").alias("sale_month")
    ).agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("diners"))


def order_value_quantiles(m: Snapshot, accuracy: int = 20000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month.

    Orders not cancelled, dated, with at least one line; value is the sum of
    their lines.  Values are first summed per order, then summarised per month
    with a mergeable quantile sketch; ``orders`` is exact.
    """
    o = m.dine_orders.filter(not_cancelled() & F.col("created_at").isNotNull())
    values = lines_of(o, m, "created_at").groupBy("order_id", "created_at").agg(F.sum("amount").alias("value"))
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy(F.year("created_at").alias("sale_year"), F.month("created_at").alias("sale_month"))
        .agg(F.count("*").cast("bigint").alias("orders"), q.alias("q"))
        .select("sale_year", "sale_month", "orders",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def items_ordered_together(m: Snapshot, stage: Stage | None = None) -> DataFrame:
    """How often two menu items occur in one order, and how much more than by chance.

    ``(item_a, item_b, name_a, name_b, orders, lift)`` for each pair of item ids,
    ``item_a`` below ``item_b``, that an order not cancelled contains together.
    Lines of items not on the menu are left out, and so are orders without
    any other.  Lift is ``orders * N / (A * B)``: the orders with both items,
    all N orders, and those with either item.

    An order becomes one sorted array of its distinct items, never longer than
    the menu, led by NULL for "any item".  Its pairs then count all three at
    once: (NULL, NULL) is N, (NULL, item) an item's orders, the rest the pairs.
    ``stage``, if given, receives these counts, which are read four times.
    """
    menu = broadcast_if_small(m.menu_items.select(F.col("id").alias("item_id"), "name"))
    baskets = (
        m.order_items.select("order_id", "item_id")
        .join(menu.select("item_id"), "item_id", "left_semi")
        .join(counting_orders(m).select(F.col("id").alias("order_id")), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("item_id")).alias("_items"))
        .select(F.concat(F.array(F.lit(None).cast("bigint")), "_items").alias("_items"))
    )
    pairs = baskets.select("_items", F.posexplode("_items").alias("_at", "item_a")).select(
        "item_a", F.explode(F.expr("slice(_items, _at + 1, size(_items))")).alias("item_b")
    )
    a, b = F.col("item_a"), F.col("item_b")
    counts = pairs.filter(a.isNull() | (a < b)).groupBy("item_a", "item_b").agg(F.count("*").alias("orders"))
    if stage is not None:
        counts = stage(counts)
    single = counts.filter(a.isNull() & b.isNotNull()).join(menu, b == F.col("item_id"))
    total = counts.filter(a.isNull() & b.isNull()).select(F.lit(1).alias("_one"), F.col("orders").alias("_n"))

    def side(name: str) -> DataFrame:
        return single.select(
            F.col("item_id").alias(f"item_{name}"), F.col("name").alias(f"name_{name}"), F.col("orders").alias(f"_{name}")
        )

    return (
        counts.filter(a.isNotNull())
        .join(side("a"), "item_a").join(side("b"), "item_b")
        .withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
        .select(
            "item_a", "item_b", "name_a", "name_b", "orders",
            (F.col("orders").cast("double") * F.col("_n") / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"),
        )
    )
