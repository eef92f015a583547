"""Analyses for planning: returning guests, waiting times, prices, table use, carts, set meals and demand."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.functions import as_money, as_money_sum, wall_clock_micros
from orderdeck.operators.changes import checked_menu_feed
from orderdeck.operators.common import Stage, broadcast_if_small, created_between, lines_of, not_cancelled, with_total
from orderdeck.operators.lifecycle import apply_status_commands
from orderdeck.sources.tables import Snapshot, dedupe_seq

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def account_retention(m: Snapshot) -> DataFrame:
    """How many accounts order again in the months after their first order, and what they spend.

    ``(cohort, month_no, cohort_accounts, accounts, sales)`` over orders of
    accounts that are not cancelled and have a time.  The cohort is the month of
    an account's first order.  Orders are summed per account and month first, so
    an account is never more than a row a month.
    """
    orders = m.dine_orders.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & not_cancelled())
    month = F.year("created_at") * 12 + F.month("created_at") - 1
    monthly = with_total(orders.select("id", "user_id", month.alias("month")), m).groupBy("user_id", "month").agg(F.sum("total").alias("sales"))
    monthly = monthly.withColumn("first", F.min("month").over(Window.partitionBy("user_id")))
    cohorts = monthly.groupBy("first", (F.col("month") - F.col("first")).alias("month_no")).agg(F.count("*").alias("accounts"), F.sum("sales").alias("sales"))
    size = F.max(F.when(F.col("month_no") == 0, F.col("accounts"))).over(Window.partitionBy("first"))
    return cohorts.select(
        F.expr("make_date(first div 12, int(first % 12 + 1), 1)").alias("cohort"), "month_no", size.alias("cohort_accounts"), "accounts", as_money_sum(F.col("sales")).alias("sales")
    )


def service_times(m: Snapshot, commands: DataFrame, stage: Stage | None = None) -> DataFrame:
    """How long orders wait to be started, cooked and served, by the hour in which the wait begins.

    ``(step, hour, orders, avg_minutes, p90_minutes)`` from the status commands
    that apply.  Waits without a known beginning, or below zero, are left out.
    ``p90_minutes`` is the smallest wait that nine in ten do not exceed: counts
    by second find the second that holds it, and only its waits are ranked.
    ``stage``, if given, receives the commands with their orders' statuses and
    the waits, which are read several times.
    """
    outcomes, _ = apply_status_commands(commands, m.dine_orders, stage=stage)
    steps = outcomes.filter((F.col("outcome") == "applied") & F.col("target").isin("preparing", "ready", "served")).select("seq", "order_id", "target")
    at = lambda step: F.max(F.when(F.col("target") == step, F.col("ts"))).alias(step)
    reached = steps.join(dedupe_seq(commands).select("seq", "ts"), "seq").groupBy("order_id").agg(at("preparing"), at("ready"), at("served"))
    reached = reached.join(m.dine_orders.select(F.col("id").alias("order_id"), "created_at"), "order_id")
    wait = lambda step, begin: F.struct(F.lit(step).alias("step"), F.col(begin).alias("begin"), (wall_clock_micros(step) - wall_clock_micros(begin)).alias("wait"))
    waits = reached.select(F.explode(F.array(wait("preparing", "created_at"), wait("ready", "preparing"), wait("served", "ready"))).alias("w"))
    waits = waits.filter("w.wait >= 0").select("w.step", F.hour("w.begin").alias("hour"), "w.wait")
    if stage is not None:
        waits = stage(waits)
    second = F.expr("wait div 1000000").alias("second")
    group = ["step", "hour"]
    by_second = waits.groupBy(*group, second).agg(F.count("*").alias("n"), F.sum("wait").alias("sum"))
    upto = Window.partitionBy(*group).orderBy("second")
    whole = Window.partitionBy(*group)
    ranked = by_second.withColumn("upto", F.sum("n").over(upto)).withColumn("orders", F.sum("n").over(whole)).withColumn("total", F.sum("sum").over(whole))
    place = F.expr("(9 * orders + 9) div 10")
    holds = ranked.filter((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)).select(*group, "second", "orders", "total", (place - F.col("upto") + F.col("n")).alias("place"))
    inside = waits.select(*group, second, "wait").join(F.broadcast(holds), [*group, "second"]).groupBy(*group, "orders", "total", "place", "wait").agg(F.count("*").alias("n"))
    inside = inside.withColumn("upto", F.sum("n").over(Window.partitionBy(*group).orderBy("wait")))
    return inside.filter("upto >= place").groupBy(*group, "orders", "total").agg(F.min("wait").alias("wait")).select(
        *group, "orders", (F.col("total") / F.col("orders") / MINUTE).alias("avg_minutes"), (F.col("wait") / MINUTE).alias("p90_minutes")
    )


def audit_line_prices(m: Snapshot, menu_feed: DataFrame) -> DataFrame:
    """Order lines charged at another price than the menu price in force when they were ordered.

    ``(line_id, order_id, item_id, quantity, price_at_order, menu_price,
    difference)``.  Of an item's accepted price changes with a time at or before
    the line's, the one with the highest ``seq`` holds; before any, the stored
    menu price does.  Each price holds for a span of time.  Spans are cut at
    midnight, so lines find theirs by item and day, and a much-sold item spreads
    over its days.
    """
    changes = checked_menu_feed(m.menu_items, m.menu_categories, menu_feed).filter(F.col("reason").isNull() & F.col("id").isNotNull())
    changes = changes.groupBy(F.col("id").alias("item_id"), "ts").agg(F.max(F.struct("seq", "price")).alias("change"))
    by_time = Window.partitionBy("item_id").orderBy("ts")
    spans = changes.select("item_id", F.col("ts").alias("begin"), F.max("change").over(by_time)["price"].alias("price"), F.lead("ts").over(by_time).alias("end"))
    last_day = m.order_items.agg(F.to_date(F.max("created_at")).alias("last_day"))
    days = spans.crossJoin(F.broadcast(last_day)).withColumn("until", F.greatest(F.to_date("begin"), F.coalesce(F.to_date("end"), "last_day")))
    days = days.select("item_id", "begin", "end", "price", F.explode(F.sequence(F.to_date("begin"), "until")).alias("day"))
    menu = broadcast_if_small(m.menu_items.select(F.col("id").alias("item_id"), F.col("price").alias("stored")))
    lines = m.order_items.filter("created_at is not null").join(menu, "item_id").withColumn("day", F.to_date("created_at"))
    holds = (F.col("l.item_id") == F.col("s.item_id")) & (F.col("l.day") == F.col("s.day")) & (F.col("created_at") >= F.col("begin")) & (F.col("end").isNull() | (F.col("created_at") < F.col("end")))
    priced = lines.alias("l").join(days.alias("s"), holds, "left")
    price = as_money(F.coalesce(F.col("s.price"), F.col("stored")))
    return priced.select(F.col("l.id").alias("line_id"), "order_id", "l.item_id", "quantity", "price_at_order", price.alias("menu_price")).filter("price_at_order <> menu_price").withColumn(
        "difference", as_money_sum(F.col("quantity") * (F.col("price_at_order") - F.col("menu_price"))))


def table_occupancy(m: Snapshot) -> DataFrame:
    """How many tables were in use at once in every hour.

    ``(hour, peak_tables, table_minutes)``.  An order holds its table from its
    creation to its last completed payment.  Use is cut at full hours; within an
    hour, each table's overlapping orders are joined first, and then the tables'
    comings and goings are counted.  No task sees more than one hour.
    """
    paid = m.payments.filter("payment_status = 'completed'").groupBy(F.col("order_id").alias("id")).agg(F.max("paid_at").alias("paid_at"))
    used = m.dine_orders.select("id", "table_id", wall_clock_micros("created_at").alias("begin")).join(paid, "id").withColumn("end", wall_clock_micros("paid_at")).filter("end > begin")
    used = used.select("table_id", "begin", "end", F.explode(F.sequence(F.expr(f"begin div {HOUR}"), F.expr(f"(end - 1) div {HOUR}"))).alias("hour"))
    used = used.select("table_id", "hour", F.greatest("begin", F.col("hour") * HOUR).alias("begin"), F.least("end", (F.col("hour") + 1) * HOUR).alias("end"))
    table = Window.partitionBy("hour", "table_id").orderBy("begin", "end")
    reached = F.coalesce(F.max("end").over(table.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # what an order adds to the time that earlier ones already cover
    added = used.select("hour", F.greatest("begin", reached).alias("begin"), "end").filter("end > begin")
    moves = added.select("hour", F.explode(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))).alias("m"))
    moves = moves.groupBy("hour", "m.at").agg(F.sum("m.n").alias("n"), F.sum(F.col("m.n") * (F.col("m.at") - F.col("hour") * HOUR)).alias("time"))
    moves = moves.withColumn("tables", F.sum("n").over(Window.partitionBy("hour").orderBy("at")))
    hour = F.expr("timestamp_ntz '1970-01-01 00:00:00' + make_dt_interval(0, int(hour))")
    return moves.groupBy("hour").agg(F.max("tables").alias("peak_tables"), (-F.sum("time") / MINUTE).alias("table_minutes")).select(hour.alias("hour"), "peak_tables", "table_minutes")


def cart_funnel(cart_events: DataFrame) -> DataFrame:
    """How many visits lead to a cart and to a checkout, per day and channel, and how fast.

    ``(day, channel, visits, added, checked_out, minutes_to_add,
    minutes_to_checkout)``.  A scan begins a visit, a checkout or logout ends
    one; those without a scan or an add are left out.  Times below zero, from
    late clocks, do not count in the means.
    """
    events = dedupe_seq(cart_events).select("session_id", "seq", "ts", "channel", "action")
    order = Window.partitionBy("session_id").orderBy("seq")
    ended = F.lag(F.col("action").isin("checkout", "logout")).over(order)
    starts = (F.col("action") == "scan") | F.coalesce(ended, F.lit(False))
    events = events.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(order))
    first = lambda action: F.min(F.when(F.col("action") == action, F.struct("seq", "ts")))["ts"]
    visits = events.groupBy("session_id", "visit").agg(
        F.min(F.struct("seq", "ts", "channel")).alias("first"), first("add").alias("add"), first("checkout").alias("checkout"), F.max(F.col("action").isin("scan", "add")).alias("real")
    ).filter("real")
    added = F.col("add").isNotNull()
    micros = lambda begin, end: wall_clock_micros(end) - wall_clock_micros(begin)
    to_add, to_checkout = micros("first.ts", "add"), micros("add", "checkout")
    return visits.groupBy(F.to_date("first.ts").alias("day"), F.col("first.channel").alias("channel")).agg(
        F.count("*").alias("visits"),
        F.count_if(added).alias("added"),
        F.count_if(added & F.col("checkout").isNotNull()).alias("checked_out"),
        (F.avg(F.when(to_add >= 0, to_add)) / MINUTE).alias("minutes_to_add"),
        (F.avg(F.when(to_checkout >= 0, to_checkout)) / MINUTE).alias("minutes_to_checkout"),
    )


def find_set_meals(m: Snapshot, share: tuple[int, int] = (2, 10_000), least: int = 5, stage: Stage | None = None) -> DataFrame:
    """Sets of three or more menu items that guests often order together.

    ``(items, names, orders, menu_price)`` of every set that at least ``share``
    (a fraction) of all orders, and at least ``least``, contain.  Orders that are
    cancelled or hold nothing from the menu do not count.  ``stage``, if given,
    receives the orders' items and what :func:`_linked_items` leaves of them,
    which are each read several times.
    """
    menu = broadcast_if_small(m.menu_items.select(F.col("id").alias("item_id"), "name", "price"))
    orders = m.dine_orders.filter(not_cancelled()).select(F.col("id").alias("order_id"))
    baskets = m.order_items.select("order_id", "item_id").join(menu.select("item_id"), "item_id", "left_semi").join(orders, "order_id", "left_semi")
    baskets = baskets.groupBy("order_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    if stage is not None:
        baskets = stage(baskets)
    enough = max(least, -(-baskets.count() * share[0] // share[1]))
    linked = _linked_items(baskets, enough)
    if stage is not None:
        linked = stage(linked)
    n = linked.count()
    if n < enough:
        linked = linked.filter("false")  # no set can be frequent
    sets = FPGrowth(itemsCol="items", minSupport=min(1.0, (enough - 0.5) / max(n, 1))).fit(linked).freqItemsets
    sets = sets.filter((F.size("items") >= 3) & (F.col("freq") >= enough)).select(F.array_sort("items").alias("items"), F.col("freq").alias("orders"))
    parts = sets.select("items", "orders", F.explode("items").alias("item_id")).join(menu, "item_id")
    return parts.groupBy("items", "orders").agg(F.array_sort(F.collect_list(F.struct("item_id", "name"))).alias("n"), as_money_sum(F.sum("price")).alias("menu_price")).select(
        "items", F.col("n.name").alias("names"), "orders", "menu_price")


def _linked_items(baskets: DataFrame, enough: int) -> DataFrame:
    """``(items)`` of each order that can belong to a set of three or more found in ``enough`` orders.

    In such a set every two items are a frequent pair, so an item stays only if
    it forms frequent pairs with two others of its order.  Most orders have no
    such items and need no search for sets.
    """
    each = baskets.filter(F.size("items") >= 3).select("order_id", "items", F.posexplode("items").alias("k", "a"))
    pairs = each.select("order_id", "a", F.explode(F.expr("slice(items, k + 2, size(items))")).alias("b"))
    frequent = pairs.groupBy("a", "b").count().filter(F.col("count") >= enough)
    linked = pairs.join(frequent, ["a", "b"], "left_semi").select("order_id", F.explode(F.array("a", "b")).alias("item_id")).repartition("order_id")
    linked = linked.groupBy("order_id", "item_id").count().filter("count >= 2")
    return linked.groupBy("order_id").agg(F.collect_list("item_id").alias("items")).filter(F.size("items") >= 3).select("items")


def forecast_item_demand(m: Snapshot, as_of: dt.date, days: int = 28, weeks: int = 8) -> DataFrame:
    """Units that each menu item will sell on each of the ``days`` after ``as_of``.

    ``(item_id, sale_date, units)``: the mean over the same weekday of the last
    ``weeks`` weeks, days without a sale included.  Later orders are not read.
    """
    orders = created_between(m.dine_orders, as_of - dt.timedelta(days=7 * weeks - 1), as_of).filter(not_cancelled())
    sold = lines_of(orders.withColumnRenamed("created_at", "ordered_at"), m, "ordered_at")
    weekday = sold.groupBy("item_id", F.dayofweek("ordered_at").alias("weekday")).agg((F.sum("quantity") / weeks).alias("units"))
    date = lambda k: F.lit((as_of + dt.timedelta(days=k)).isoformat()).cast("date")
    dates: Column = F.explode(F.sequence(date(1), date(days)))
    rows = m.menu_items.select(F.col("id").alias("item_id"), dates.alias("sale_date")).withColumn("weekday", F.dayofweek("sale_date"))
    return rows.join(weekday, ["item_id", "weekday"], "left").select("item_id", "sale_date", F.coalesce("units", F.lit(0.0)).alias("units"))
