"""Order headers, lines, documents, histories and queues.

Totals are always computed from the order lines (``quantity * price_at_order``);
the stored ``total_amount`` is only read by :func:`reconcile_stored_totals`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.functions import amount, as_money_sum, wall_clock_micros
from orderdeck.model import ACTIVE, CLOSED, OCCUPYING, SETTLED
from orderdeck.operators.common import (
    broadcast_if_small,
    both_or_none,
    check_bounds,
    created_between,
    line_sums,
    not_cancelled,
    order_totals,
    status_in,
    with_table_name,
    with_total,
)
from orderdeck.operators.ranking import ordered_position
from orderdeck.sources.tables import Snapshot


def order_headers(m: Snapshot, order_id: int | None = None, table_id: int | None = None) -> DataFrame:
    """Every order's header with the name of its table, id descending.

    ``(id, table_id, table_name, status, created_at)``; ``table_name`` is NULL
    when the table does not exist.  Optional filters select one order or the
    orders of one table.
    """
    o = m.dine_orders
    if order_id is not None:
        o = o.filter(F.col("id") == order_id)
    if table_id is not None:
        o = o.filter(F.col("table_id") == table_id)
    return (
        with_table_name(o.select("id", "table_id", "status", "created_at"), m)
        .select("id", "table_id", "table_name", "status", "created_at")
        .orderBy(F.desc("id"))
    )


def order_lines(m: Snapshot, order_id: int | None = None) -> DataFrame:
    """Every line whose item is on the menu, with the item's name and category.

    ``(id, order_id, item_id, item_name, category_id, quantity, price_at_order,
    subtotal)``.  The stored price is used, not today's menu price.  Lines of
    items no longer on the menu are left out.  Ordered by order, then line id.
    """
    lines = m.order_items
    if order_id is not None:
        lines = lines.filter(F.col("order_id") == order_id)
    menu = broadcast_if_small(
        m.menu_items.select(
            F.col("id").alias("item_id"), F.col("name").alias("item_name"), "category_id"
        )
    )
    return (
        lines.join(menu, "item_id", "inner")
        .select(
            "id", "order_id", "item_id", "item_name", "category_id", "quantity",
            "price_at_order", as_money_sum(amount()).alias("subtotal"),
        )
        .orderBy("order_id", "id")
    )


def _history(orders: DataFrame, m: Snapshot, *, few: bool = False) -> DataFrame:
    o = orders.select("id", "table_id", "user_id", "status", "created_at")
    return with_table_name(with_total(o, m, few=few), m)


def order_history(m: Snapshot, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Every order of every status with table name and computed total.

    All time unless both bounds are given.  Newest first, ties by id.
    """
    start, end = both_or_none(start, end)
    o = created_between(m.dine_orders, start, end)
    return _history(o, m, few=start is not None).select("id", "table_name", "status", "created_at", "total").orderBy(
        F.desc_nulls_last("created_at"), F.desc("id")
    )


def closed_order_history(m: Snapshot) -> DataFrame:
    """Orders whose status is exactly served or cancelled, with totals, newest first."""
    o = m.dine_orders.filter(status_in(CLOSED))
    return _history(o, m).select(
        "id", "table_id", "table_name", "status", "created_at", "total"
    ).orderBy(F.desc_nulls_last("created_at"), F.desc("id"))


def table_order_history(m: Snapshot, table_id: int | None = None) -> DataFrame:
    """Each table's orders of any status with totals; id descending within a table.

    Orders on tables missing from the dining tables are included.
    """
    o = m.dine_orders
    if table_id is not None:
        o = o.filter(F.col("table_id") == table_id)
    return with_total(o.select("id", "table_id", "status", "created_at"), m).select(
        "table_id", "id", "status", "created_at", "total"
    ).orderBy("table_id", F.desc("id"))


def user_order_history(m: Snapshot, user_id: int | None = None) -> DataFrame:
    """Each account's orders with table name and total; guest orders are absent.

    The user need not exist in the users table.  Id descending within a user.
    """
    o = m.dine_orders.filter(F.col("user_id").isNotNull())
    if user_id is not None:
        o = o.filter(F.col("user_id") == user_id)
    return _history(o, m).select(
        "user_id", "id", "created_at", "status", "table_name", "total"
    ).orderBy("user_id", F.desc("id"))


def account_order_history(m: Snapshot) -> DataFrame:
    """Orders placed by existing accounts, with customer name and total, id descending.

    Guest orders (NULL user) and orders of deleted users are dropped by the
    inner join to the users table.
    """
    users = m.users.select(F.col("id").alias("user_id"), F.col("name").alias("customer_name"))
    o = m.dine_orders.join(users, "user_id", "inner")
    return (
        with_table_name(with_total(o.select("id", "table_id", "status", "created_at", "customer_name"), m), m)
        .select("id", "created_at", "status", "customer_name", "table_name", "total")
        .orderBy(F.desc("id"))
    )


_ITEM = "struct<line_id:bigint,item_id:bigint,name:string,quantity:int,price_at_order:decimal(10,2),subtotal:decimal(38,2)>"


def order_documents(m: Snapshot, order_id: int | None = None, table_id: int | None = None) -> DataFrame:
    """One nested document per order: header, its lines as an array, and the total.

    ``items`` holds every line in line-id order, including lines whose item is
    no longer on the menu (their ``name`` is NULL); an order without lines has
    an empty array and a total of 0.00.  Lines are grouped by order once, and
    the total is summed in the same aggregation.
    """
    o = m.dine_orders
    if order_id is not None:
        o = o.filter(F.col("id") == order_id)
    if table_id is not None:
        o = o.filter(F.col("table_id") == table_id)
    items = m.order_items
    if order_id is not None or table_id is not None:
        items = items.join(o.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    menu = broadcast_if_small(m.menu_items.select(F.col("id").alias("item_id"), "name"))
    lines = items.join(menu, "item_id", "left").select(
        "order_id",
        F.struct(
            F.col("id").alias("line_id"), "item_id", "name", "quantity", "price_at_order",
            as_money_sum(amount()).alias("subtotal"),
        ).alias("item"),
        amount().alias("amount"),
    )
    docs = lines.groupBy(F.col("order_id").alias("id")).agg(
        F.sort_array(F.collect_list("item")).alias("items"), F.sum("amount").alias("total")
    )
    head = with_table_name(o.select("id", "table_id", "status", "created_at"), m)
    return head.join(docs, "id", "left").select(
        "id", "table_id", "table_name", "status", "created_at",
        F.coalesce(F.col("items"), F.array().cast(f"array<{_ITEM}>")).alias("items"),
        as_money_sum(F.coalesce(F.col("total"), F.lit(0))).alias("total"),
    )


def filter_orders(
    m: Snapshot,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Order headers under optional date and status filters, newest first.

    Dates are inclusive calendar dates of ``created_at``; each bound applies on
    its own.  An empty status or ``all`` means no status filter.
    """
    o = created_between(m.dine_orders, start, end)
    if status not in (None, "", "all"):
        o = o.filter(F.col("status") == status)
    return (
        with_table_name(o.select("id", "table_id", "status", "created_at"), m)
        .select("id", "table_id", "table_name", "status", "created_at")
        .orderBy(F.desc_nulls_last("created_at"), F.desc("id"))
    )


def sales_ledger(m: Snapshot, start=None, end=None, status: str | None = None) -> DataFrame:
    """Orders of a date range with totals and whether each is settled, newest first.

    Settled means a status of exactly completed, delivered, paid or served; the
    ledger's settled sales figure is the sum of ``total`` over settled rows
    (see :func:`settled_sales`).
    """
    check_bounds(start, end)
    o = created_between(m.dine_orders, start, end)
    chosen = start is not None
    if status not in (None, "", "all"):
        o, chosen = o.filter(F.col("status") == status), True
    return (
        _history(o, m, few=chosen)
        .withColumn("settled", F.coalesce(status_in(SETTLED), F.lit(False)))
        .select("id", "table_name", "status", "created_at", "total", "settled")
        .orderBy(F.desc_nulls_last("created_at"), F.desc("id"))
    )


def settled_sales(ledger: DataFrame) -> DataFrame:
    """One row ``total_sales``: the sum of ``total`` over the ledger's settled rows."""
    return ledger.agg(
        as_money_sum(F.coalesce(F.sum(F.when(F.col("settled"), F.col("total"))), F.lit(0))).alias("total_sales")
    )


def settled_sales_total(m: Snapshot) -> DataFrame:
    """Revenue over all lines of orders in a settled status; 0.00 when none."""
    settled = m.dine_orders.filter(status_in(SETTLED)).select(F.col("id").alias("order_id"))
    lines = m.order_items.join(settled, "order_id", "left_semi")
    return lines.agg(
        as_money_sum(F.coalesce(F.sum(amount()), F.lit(0))).alias("total_sales")
    )


def status_counts(m: Snapshot, statuses=OCCUPYING) -> DataFrame:
    """One row with the all-time number of orders in each given status (exact match)."""
    return m.dine_orders.agg(
        *[F.count_if(F.col("status") == s).cast("bigint").alias(s) for s in statuses]
    )


def status_queue(m: Snapshot) -> DataFrame:
    """Work queues: orders in each occupying status with their 1-based position.

    Active statuses queue oldest first (created_at, then id ascending); served
    orders newest first.  A NULL time counts as earlier than every time.  The
    position is counted up over calendar hours, so one large queue is not sorted
    by a single task.
    """
    o = m.dine_orders.filter(status_in(OCCUPYING)).select("id", "table_id", "status", "created_at")
    served = F.col("status") == "served"
    # One ascending sort key per queue: the served queue sorts on negated keys.
    epoch = F.coalesce(wall_clock_micros("created_at"), F.lit(-(2 ** 62)))
    o = o.withColumn("k1", F.when(served, -epoch).otherwise(epoch)).withColumn(
        "k2", F.when(served, -F.col("id")).otherwise(F.col("id"))
    )
    ranked = ordered_position(o, ["status"], ["k1", "k2"], F.floor(F.col("k1") / 3_600_000_000), "position").drop("k1", "k2")
    return with_table_name(ranked, m).select("status", "id", "table_name", "created_at", "position")


def pending_notifications(m: Snapshot) -> DataFrame:
    """Every order in status exactly 'pending' with its table, id descending.

    The pending count shown beside the list is its number of rows.
    """
    o = m.dine_orders.filter(F.col("status") == "pending").select("id", "table_id", "created_at")
    return with_table_name(o, m).select("id", "table_id", "table_name", "created_at").orderBy(F.desc("id"))


def pending_count(m: Snapshot) -> DataFrame:
    """One row ``pending``: the number of orders awaiting the front desk."""
    return m.dine_orders.agg(F.count_if(F.col("status") == "pending").cast("bigint").alias("pending"))


def kitchen_queue(m: Snapshot) -> DataFrame:
    """Ticket lines of every active account order, oldest order first.

    One row per line of an order in status pending, preparing or ready whose
    user exists and whose item is on the menu.  Guest orders (NULL user) are
    dropped by the inner join to users, as are lines of unknown items.
    """
    users = m.users.select(F.col("id").alias("user_id"), F.col("name").alias("customer_name"))
    orders = m.dine_orders.filter(status_in(ACTIVE)).join(users, "user_id", "inner").select(
        F.col("id").alias("order_id"), "table_id", "status", "created_at", "customer_name"
    )
    menu = broadcast_if_small(m.menu_items.select(F.col("id").alias("item_id"), F.col("name").alias("item_name")))
    lines = m.order_items.select(
        F.col("id").alias("line_id"), "order_id", "item_id", "quantity", "price_at_order"
    ).join(orders, "order_id", "inner").join(menu, "item_id", "inner")
    return with_table_name(lines, m).select(
        F.col("order_id").alias("id"), "line_id", "created_at", "status", "customer_name",
        "table_name", "item_name", "quantity", "price_at_order",
    ).orderBy(F.asc_nulls_first("created_at"), "id", "line_id")


def _clamp_limit(limit) -> int:
    try:
        n = int(limit)
    except (TypeError, ValueError):
        return 10
    if n <= 0:
        return 10
    return min(n, 100)


def recent_orders(m: Snapshot, limit=10) -> DataFrame:
    """The newest orders by creation time, any status.

    ``limit`` defaults to 10; an unparseable or non-positive limit becomes 10
    and one above 100 becomes 100.  Ties by id descending, NULL times last.
    The top rows are taken before the table-name join.
    """
    n = _clamp_limit(limit)
    top = m.dine_orders.select("id", "table_id", "status", "created_at").orderBy(
        F.desc_nulls_last("created_at"), F.desc("id")
    ).limit(n)
    return with_table_name(top, m).select("id", "table_name", "status", "created_at").orderBy(
        F.desc_nulls_last("created_at"), F.desc("id")
    )


def recent_order_totals(m: Snapshot, k: int = 10) -> DataFrame:
    """The ``k`` highest order ids with table, status, time and computed total.

    The limit is applied first; only the lines of those orders are summed.
    """
    top = m.dine_orders.select("id", "table_id", "status", "created_at").orderBy(F.desc("id")).limit(k)
    lines = m.order_items.join(F.broadcast(top.select(F.col("id").alias("order_id"))), "order_id", "left_semi")
    sums = lines.groupBy(F.col("order_id").alias("id")).agg(F.sum(amount()).alias("total"))
    return (
        with_table_name(top, m)
        .join(sums, "id", "left")
        .select(
            "id", "table_name", "status", "created_at",
            as_money_sum(F.coalesce(F.col("total"), F.lit(0))).alias("total"),
        )
        .orderBy(F.desc("id"))
    )


def recent_account_orders(m: Snapshot, k: int = 10) -> DataFrame:
    """The ``k`` newest orders of existing accounts, with customer and table names.

    Guest orders are dropped before the limit.  Ties by id descending, NULL
    times last.
    """
    users = m.users.select(F.col("id").alias("user_id"), F.col("name").alias("customer_name"))
    top = (
        m.dine_orders.join(users, "user_id", "inner")
        .select("id", "table_id", "status", "created_at", "customer_name")
        .orderBy(F.desc_nulls_last("created_at"), F.desc("id"))
        .limit(k)
    )
    return with_table_name(top, m).select(
        "id", "created_at", "status", "customer_name", "table_name"
    ).orderBy(F.desc_nulls_last("created_at"), F.desc("id"))


def reconcile_stored_totals(m: Snapshot) -> DataFrame:
    """Guest orders whose stored ``total_amount`` differs from the value of their lines.

    ``(id, total_amount, line_total, difference)`` with
    ``difference = total_amount - line_total``.
    """
    guests = m.dine_orders.filter(F.col("user_id").isNull()).select("id", "total_amount")
    t = with_total(guests, m).withColumnRenamed("total", "line_total")
    return t.filter(F.col("total_amount") != F.col("line_total")).select(
        "id", "total_amount", "line_total",
        as_money_sum(F.col("total_amount") - F.col("line_total")).alias("difference"),
    )


__all__ = [
    "account_order_history",
    "closed_order_history",
    "filter_orders",
    "kitchen_queue",
    "line_sums",
    "order_documents",
    "order_headers",
    "order_history",
    "order_lines",
    "order_totals",
    "pending_notifications",
    "recent_account_orders",
    "recent_order_totals",
    "recent_orders",
    "reconcile_stored_totals",
    "sales_ledger",
    "settled_sales",
    "settled_sales_total",
    "status_counts",
    "status_queue",
    "table_order_history",
    "user_order_history",
]


def reconcile_payments(m: Snapshot) -> DataFrame:
    """Orders whose completed payments differ from what they owe.

    ``(order_id, status, due, paid, balance)``.  An order owes the value of its
    lines, or nothing when its status is exactly 'cancelled' or the order does
    not exist; ``status`` is NULL in the latter case.  Only payments in status
    exactly 'completed' count.  A negative balance is an overpayment.

    Orders, lines and payments are summed in one aggregation over their union,
    which combines map-side; only orders that differ are joined to a status.
    """
    none = F.lit(None).cast("decimal(38,2)")
    owing = m.dine_orders.select(
        F.col("id").alias("order_id"), not_cancelled().cast("int").alias("owes"), none.alias("due"), none.alias("paid")
    )
    lines = m.order_items.select("order_id", F.lit(0).alias("owes"), amount().alias("due"), none.alias("paid"))
    paid = m.payments.filter(F.col("payment_status") == "completed").select(
        "order_id", F.lit(0).alias("owes"), none.alias("due"), F.col("amount").alias("paid")
    )
    sums = owing.unionByName(lines).unionByName(paid).groupBy("order_id").agg(
        F.max("owes").alias("owes"), F.sum("due").alias("due"), F.sum("paid").alias("paid")
    )
    nothing = F.lit(0)
    differ = sums.select(
        "order_id",
        as_money_sum(F.when(F.col("owes") == 1, F.coalesce("due", nothing)).otherwise(nothing)).alias("due"),
        as_money_sum(F.coalesce("paid", nothing)).alias("paid"),
    ).filter(F.col("due") != F.col("paid"))
    status = m.dine_orders.select(F.col("id").alias("order_id"), "status")
    return differ.join(status, "order_id", "left").select(
        "order_id", "status", "due", "paid", as_money_sum(F.col("due") - F.col("paid")).alias("balance")
    )
