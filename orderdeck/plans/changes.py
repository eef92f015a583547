"""Change jobs: validate feeds, replay logs, and publish new table versions.

Each job takes ``(spark, root)`` with the current tables and change logs under
``root``.  It writes its results into a new, unique folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``): the new table versions,
the quarantined rejects and the job's report, then a completion marker.  It
returns the report read back from the written files, so the returned frame
does not recompute the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck.operators import catalog, changes, floor, lifecycle, line_edits, orders, quality, sales, seeds
from orderdeck.operators.common import with_total
from orderdeck.plans.reports import REPORT_END, REPORT_START
from orderdeck.session import materialize, shuffles_for, work_dir
from orderdeck.sources.snapshot import (
    mark_complete,
    read_written,
    write_snapshot,
    write_table,
    evolve_menu_items,
)
from orderdeck.sources.tables import read_log, read_snapshot, scan_table, table_path


def _publish(spark: SparkSession, out: str, tables: dict[str, DataFrame], extras: dict[str, DataFrame],
             report: DataFrame) -> DataFrame:
    """Write new table versions, extra outputs and the report; marker last."""
    for name, df in tables.items():
        write_table(df, out, name)
    for name, df in extras.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    result = materialize(report, f"{out}/report")
    mark_complete(spark, out, [*tables, *extras, "report"])
    return result


def _stager(out: str, name: str):
    """A stage hook writing its frame to ``out/name`` once and reading it back."""
    return lambda df: materialize(df, f"{out}/{name}")


# Validation -------------------------------------------------------------

def validate_menu_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the menu form feed; rejected rows go to a quarantine with their reason."""
    out = work_dir(spark, "validate_menu_feed")
    v = materialize(quality.validate_menu_feed(scan_table(spark, root, "menu_feed")), f"{out}/validated")
    quarantine = v.filter(F.col("reason").isNotNull()).select("seq", "ts", "id", "reason")
    report = v.select("seq", "id", "name", "category_id", "price", "half_plate_price", "description", "image",
                      "available", "reason")
    return _publish(spark, out, {}, {"quarantine": quarantine}, report)


def validate_user_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the user feed; rejected rows go to a quarantine with their reason."""
    out = work_dir(spark, "validate_user_feed")
    m = read_snapshot(spark, root)
    v = materialize(quality.validate_user_feed(m.users, scan_table(spark, root, "user_feed")), f"{out}/validated")
    quarantine = v.filter(F.col("reason").isNotNull()).select("seq", "ts", "id", "reason")
    report = v.select("seq", "id", "name", "email", "role", "reason")
    return _publish(spark, out, {}, {"quarantine": quarantine}, report)


def find_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed emails that already belong to another account."""
    m = read_snapshot(spark, root)
    return quality.find_key_conflicts(m.users, scan_table(spark, root, "user_feed"))


def lookup_users_by_email_job(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every email submitted in the user feed to an existing account."""
    m = read_snapshot(spark, root)
    return catalog.lookup_users_by_email(m.users, read_log(spark, root, "user_feed"))


def audit_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    """Key, not-null, length and foreign-key violations of the operational tables."""
    m = read_snapshot(spark, root)
    with shuffles_for(m.order_items):
        return materialize(quality.audit_constraints(m), work_dir(spark, "audit_constraints"))


# Feeds -------------------------------------------------------------------

def apply_menu_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the menu feed and publish the new menu; returns the whole new menu."""
    out = work_dir(spark, "apply_menu_feed")
    m = read_snapshot(spark, root)
    new_menu, rejected = changes.apply_menu_feed(
        m.menu_items, m.menu_categories, scan_table(spark, root, "menu_feed"), stage=_stager(out, "checked")
    )
    write_table(new_menu, out, "menu_items")
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    mark_complete(spark, out, ["menu_items", "quarantine"])
    return read_written(spark, out, "menu_items").drop("created_at")


def apply_user_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the user feed and publish the new users table; returns all users."""
    out = work_dir(spark, "apply_user_feed")
    m = read_snapshot(spark, root)
    new_users, rejected = changes.apply_user_feed(
        m.users, scan_table(spark, root, "user_feed"), stage=_stager(out, "checked")
    )
    write_table(new_users, out, "users")
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    mark_complete(spark, out, ["users", "quarantine"])
    return read_written(spark, out, "users").select("id", "name", "email", "role")


def apply_table_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the table feed and publish the new dining tables; returns all tables."""
    out = work_dir(spark, "apply_table_feed")
    m = read_snapshot(spark, root)
    new_tables, rejected = changes.apply_table_feed(
        m.dining_tables, scan_table(spark, root, "table_feed"), stage=_stager(out, "checked")
    )
    write_table(new_tables, out, "dining_tables")
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    mark_complete(spark, out, ["dining_tables", "quarantine"])
    return read_written(spark, out, "dining_tables").select("id", "name", "status")


def delete_cancelled_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Purge cancelled orders with their lines and payments; publish the changed tables.

    The ids to delete are those of orders in status exactly 'cancelled'.
    Returns one row per affected row ``(table_name, id, effect)``.
    """
    out = work_dir(spark, "delete_rows")
    m = read_snapshot(spark, root)
    ids = m.dine_orders.filter(F.col("status") == "cancelled").select("id")
    effects, after = catalog.delete_rows(m, "dine_orders", ids)
    with shuffles_for(m.order_items):
        effects = materialize(effects, f"{out}/effects")
        write_snapshot(after, f"{out}/snapshot", ["dine_orders", "order_items", "payments"])
    return effects


def purge_retired_records(spark: SparkSession, root: str, since) -> DataFrame:
    """Delete what has been out of use since ``since``; publish the changed tables.

    Retired are customers and dining tables without a recent order, and menu
    items and categories off offer.  What an order still names is refused.
    Returns one row per affected row ``(table_name, id, effect)``.
    """
    out = work_dir(spark, "purge_retired_records")
    m = read_snapshot(spark, root)
    effects = materialize(catalog.purge_effects(m, since), f"{out}/effects")
    write_snapshot(catalog.with_effects(m, effects), f"{out}/snapshot",
                   ["users", "dining_tables", "menu_items", "menu_categories", "dine_orders"])
    return effects


def purge_retired_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Purge what has been out of use since July 2024."""
    return purge_retired_records(spark, root, "2024-07-01")


def seed_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    """Insert the default tables, categories and staff accounts where absent."""
    out = work_dir(spark, "seed_defaults")
    report, after = seeds.seed_defaults(read_snapshot(spark, root))
    report = materialize(report, f"{out}/report")
    write_snapshot(after, f"{out}/snapshot", ["dining_tables", "menu_categories", "users"])
    return report


def add_missing_column_job(spark: SparkSession, root: str) -> DataFrame:
    """Menu items as stored, brought to the declared columns (half-plate price added if absent)."""
    return evolve_menu_items(spark.read.parquet(table_path(root, "menu_items")))


def load_snapshot(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the seven tables under their declared schemas into the new snapshot folder ``out``.

    A stored file whose columns or types differ from the declaration fails
    the job.  Rows are kept as they are; order headers are partitioned by
    month; the completion marker is written last.  Returns ``(table_name,
    rows)`` counted from the written snapshot.
    """
    m = read_snapshot(spark, root, strict=True)
    write_snapshot(m, out)
    counts = [
        read_written(spark, out, name).agg(F.count("*").cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, _ in m.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def load_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current tables as a new snapshot folder; never overwrites an earlier one."""
    return load_snapshot(spark, root, work_dir(spark, "snapshot"))


# Replays -----------------------------------------------------------------

def apply_status_commands_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay status commands under the guarded rules; publish the new orders table."""
    out = work_dir(spark, "apply_status_commands")
    m = read_snapshot(spark, root)
    outcomes, new_orders = lifecycle.apply_status_commands(
        scan_table(spark, root, "status_commands"), m.dine_orders, stage=_stager(out, "commands")
    )
    return _publish(spark, out, {"dine_orders": new_orders}, {}, outcomes)


def apply_status_commands_listed_job(spark: SparkSession, root: str) -> DataFrame:
    """Status commands replayed under the account staff rule."""
    m = read_snapshot(spark, root)
    outcomes, _ = lifecycle.apply_status_commands_listed(scan_table(spark, root, "status_commands"), m.dine_orders)
    return outcomes


def overwrite_order_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Final status per order when every command overwrites it unchecked."""
    m = read_snapshot(spark, root)
    return lifecycle.overwrite_order_status(scan_table(spark, root, "status_commands"), m.dine_orders)


def clear_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Clear every finished table; publish the orders table with the cleared statuses."""
    out = work_dir(spark, "clear_tables")
    outcomes, new_orders = floor.clear_tables(read_snapshot(spark, root))
    return _publish(spark, out, {"dine_orders": new_orders}, {}, outcomes)


def adjust_line_quantities_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay line edits; publish the order lines with their final quantities."""
    out = work_dir(spark, "adjust_line_quantities")
    m = read_snapshot(spark, root)
    outcomes, new_items = line_edits.adjust_line_quantities(
        scan_table(spark, root, "line_ops"), m.order_items, stage=_stager(out, "outcomes")
    )
    write_table(new_items, out, "order_items")
    mark_complete(spark, out, ["outcomes", "order_items"])
    return outcomes


def price_new_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Price appended lines; publish order lines with the accepted ones appended."""
    out = work_dir(spark, "price_new_lines")
    m = read_snapshot(spark, root)
    priced = lifecycle.price_new_lines(scan_table(spark, root, "line_ops"), m.menu_items)
    return _publish(spark, out, {"order_items": lifecycle.append_priced_lines(priced, m.order_items)}, {}, priced)


def replay_carts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every session's open cart at the end of the cart event log."""
    m = read_snapshot(spark, root)
    out = work_dir(spark, "replay_carts")
    return lifecycle.replay_carts(
        scan_table(spark, root, "cart_events"), m.menu_items, m.dining_tables, m.dine_orders,
        stage=_stager(out, "line_events"),
    )


def cart_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Value and units of every open cart."""
    return lifecycle.cart_totals(replay_carts_job(spark, root))


def place_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Place logged checkouts; publish the orders and lines with the placed ones appended."""
    out = work_dir(spark, "place_orders")
    m = read_snapshot(spark, root)
    events = scan_table(spark, root, "cart_events")
    seg = materialize(
        lifecycle.cart_segments(events, m.menu_items, m.dining_tables, m.dine_orders, _stager(out, "line_events")),
        f"{out}/segments",
    )
    decisions = materialize(
        lifecycle.checkout_decisions(events, m.dining_tables, m.dine_orders, m.users, seg), f"{out}/decisions"
    )
    outcomes, new_orders, new_lines = lifecycle.checkout_results(decisions, m.order_items, seg)
    return _publish(
        spark, out,
        {"dine_orders": m.dine_orders.select(*new_orders.columns).unionByName(new_orders),
         "order_items": m.order_items.unionByName(new_lines.select(*m.order_items.columns))},
        {}, outcomes,
    )


# All logs at once ----------------------------------------------------------

def refresh_snapshot(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Apply every change log and publish the next snapshot in the new folder ``out``.

    Each log applies to the tables as the earlier ones left them: dining
    tables, accounts, the menu, line edits, added lines, status commands, then
    checkouts.  ``out`` receives the seven tables in ``snapshot`` (its marker
    is written last of all), the rejected changes of every log with their
    reasons in ``quarantine``, and the report: each order of the new snapshot
    with the units and value of its lines.  Every step's outcome is written
    once under ``steps``, so later steps never recompute earlier ones.
    """
    m = read_snapshot(spark, root)
    new = f"{out}/snapshot"
    rejects = []

    def step(name: str):
        return _stager(f"{out}/steps", name)

    def reject(log: str, rows: DataFrame, reason: str = "reason") -> None:
        rejects.append(rows.select(F.lit(log).alias("log"), "seq", F.col(reason).alias("reason")))

    def publish(name: str, df: DataFrame) -> None:
        nonlocal m
        write_table(df, new, name)
        m = m.replace(**{name: read_written(spark, new, name)})

    tables, refused = changes.apply_table_feed(
        m.dining_tables, scan_table(spark, root, "table_feed"), stage=step("table_feed"))
    reject("table_feed", refused)
    publish("dining_tables", tables)

    users, refused = changes.apply_user_feed(m.users, scan_table(spark, root, "user_feed"), stage=step("user_feed"))
    reject("user_feed", refused)
    publish("users", users)

    menu, refused = changes.apply_menu_feed(
        m.menu_items, m.menu_categories, scan_table(spark, root, "menu_feed"), stage=step("menu_feed"))
    reject("menu_feed", refused)
    publish("menu_items", menu)

    line_ops = scan_table(spark, root, "line_ops")
    edits, lines = line_edits.adjust_line_quantities(line_ops, m.order_items, stage=step("line_edits"))
    reject("line_ops", edits.filter(F.col("outcome") != "applied"), "outcome")
    priced = step("added_lines")(lifecycle.price_new_lines(line_ops, m.menu_items))
    reject("line_ops", priced.filter(F.col("reason").isNotNull()))
    lines = lifecycle.append_priced_lines(priced, lines)

    commands, orders_after = lifecycle.apply_status_commands(
        scan_table(spark, root, "status_commands"), m.dine_orders, stage=step("commands"))
    commands = step("command_outcomes")(commands)
    reject("status_commands", commands.filter(F.col("outcome") != "applied"), "outcome")
    orders_after = step("orders")(orders_after)

    events = scan_table(spark, root, "cart_events")
    carts = step("carts")(
        lifecycle.cart_segments(events, m.menu_items, m.dining_tables, orders_after, step("cart_events")))
    decisions = step("checkouts")(
        lifecycle.checkout_decisions(events, m.dining_tables, orders_after, m.users, carts))
    checkouts, placed, placed_lines = lifecycle.checkout_results(decisions, lines, carts)
    reject("cart_events", checkouts.filter(F.col("outcome") != "placed"), "outcome")
    publish("dine_orders", orders_after.select(*placed.columns).unionByName(placed))
    publish("order_items", lines.unionByName(placed_lines.select(*lines.columns)))
    publish("menu_categories", m.menu_categories)
    publish("payments", m.payments)

    reduce(DataFrame.unionByName, rejects).write.mode("errorifexists").partitionBy("log").parquet(f"{out}/quarantine")
    report = materialize(
        with_total(m.dine_orders.select("id", "user_id", "table_id", "status"), m, units=True).select(
            "id", "user_id", "table_id", "status", "units", "total"),
        f"{out}/report",
    )
    mark_complete(spark, new, [name for name, _ in m.items()])
    return report


def refresh_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply every change log and publish the next snapshot; returns its orders with their totals."""
    return refresh_snapshot(spark, root, work_dir(spark, "refresh_snapshot"))


# Multi-part reports --------------------------------------------------------

def publish_front_desk_board(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the front-desk board and, beside it, the four status counts of the same snapshot."""
    m = read_snapshot(spark, root)
    return _publish(spark, out, {}, {"status_counts": orders.status_counts(m)}, floor.front_desk_board(m))


def front_desk_board_job(spark: SparkSession, root: str) -> DataFrame:
    """The front-desk board, with the four status counts written beside it."""
    return publish_front_desk_board(spark, root, work_dir(spark, "front_desk_board"))


def publish_sales_report(spark: SparkSession, root: str, out: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Write a sales report for a date range and return its headline figures.

    The counting orders of the range and their lines are written once; the
    headline figures and the item, category, daily and best-seller breakdowns
    (written beside the report) are computed from that one copy, so all
    parts agree and read the same snapshot.
    """
    m = read_snapshot(spark, root)
    orders_in = materialize(sales.counting_orders(m, start, end), f"{out}/orders")
    lines_in = materialize(
        m.order_items.join(orders_in.select(F.col("id").alias("order_id")), "order_id", "left_semi"), f"{out}/lines"
    )
    part = m.replace(dine_orders=orders_in, order_items=lines_in)
    extras = {
        "popular_items": sales.popular_items(part, start, end),
        "category_sales": sales.category_sales(part, start, end),
        "period_sales": sales.period_sales(part, start, end),
        "best_sellers": sales.best_sellers(part, start, end),
    }
    return _publish(spark, out, {}, extras, sales.sales_summary(part, start, end))


def sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Manager sales report for the standard range, with its breakdowns written beside it."""
    return publish_sales_report(spark, root, work_dir(spark, "sales_report"))


def item_daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily item fact table, written partitioned by the month of ``sale_date``."""
    out = work_dir(spark, "item_daily_sales")
    facts = sales.item_daily_sales(read_snapshot(spark, root))
    path = f"{out}/item_daily_sales"
    facts.withColumn("sale_month", F.date_format("sale_date", "yyyy-MM")).hint("rebalance", "sale_month").write.mode("errorifexists").partitionBy(
        "sale_month"
    ).parquet(path)
    mark_complete(spark, out, ["item_daily_sales"])
    return spark.read.parquet(path).select("sale_date", "item_id", "quantity", "revenue")


def items_ordered_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Menu items that guests order together, with their lift."""
    out = work_dir(spark, "items_ordered_together")
    return sales.items_ordered_together(read_snapshot(spark, root), stage=_stager(out, "counts"))
