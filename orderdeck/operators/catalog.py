"""Menu listings, lookups, row counts and bulk deletes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.functions import blank_to_null, fold_key, strip_text
from orderdeck.model import OPERATIONAL
from orderdeck.operators.common import broadcast_if_small, on_or_after
from orderdeck.sources.tables import Snapshot

_MENU_COLUMNS = ("id", "name", "price", "half_plate_price", "category_id", "description", "image", "available")


def available_items(m: Snapshot) -> DataFrame:
    """Menu items currently offered to guests, as stored, id descending."""
    return m.menu_items.filter(F.col("available")).select(*_MENU_COLUMNS).orderBy(F.desc("id"))


def menu_catalog(m: Snapshot, available_only: bool = False) -> DataFrame:
    """Menu listing with category names.

    ``(id, name, category_id, category, price, half_plate_price, available)``,
    sorted by category name and then item name, both ignoring case and
    accents, then id.  ``category`` is NULL when the category is missing.
    """
    items = m.menu_items
    if available_only:
        items = items.filter(F.col("available"))
    cats = broadcast_if_small(m.menu_categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")))
    return (
        items.join(cats, "category_id", "left")
        .select("id", "name", "category_id", "category", "price", "half_plate_price", "available")
        .orderBy(fold_key("category"), fold_key("name"), "id")
    )


def row_counts(m: Snapshot) -> DataFrame:
    """``(table_name, total)``: the stored row count of each operational table."""
    parts = [
        m.table(name).agg(F.count("*").cast("bigint").alias("total")).select(F.lit(name).alias("table_name"), "total")
        for name in OPERATIONAL
    ]
    return reduce(DataFrame.unionByName, parts)


def lookup(df: DataFrame, column: str, keys: DataFrame, *, natural: bool = False) -> DataFrame:
    """At most one row of ``df`` per requested key; none on a miss.

    ``keys`` has a column named ``column``.  On a non-unique column the row
    with the lowest id wins.  With ``natural`` the match ignores case, accents
    and surrounding white space (names and emails).  The winner per key is a
    ``min`` over a struct led by the id, so a key matching very many rows is
    reduced map-side; the keys are matched with a semi join, not collected.
    """
    key = fold_key(column) if natural else F.col(column)
    wanted = keys.select(key.alias("_k")).distinct()
    rows = df.withColumn("_k", key).join(wanted, "_k", "left_semi")
    best = rows.groupBy("_k").agg(F.min(F.struct("id", *[c for c in df.columns if c != "id"])).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in df.columns])


def lookup_users_by_email(users: DataFrame, requested: DataFrame) -> DataFrame:
    """Resolve requested emails to accounts.

    ``requested`` has a string column ``email``.  Keys are the distinct
    non-empty emails after stripping; a key matches a user whose email is equal
    ignoring case, accents and surrounding white space.  One row per matched
    key: ``(requested_email, id, name, email)`` of the matching user with the
    lowest id.  Users are first narrowed to the requested keys with a semi
    join on the collated key, then reduced per key with ``min`` over a struct
    led by the user id.
    """
    keys = (
        requested.select(blank_to_null(strip_text("email")).alias("requested_email"))
        .filter(F.col("requested_email").isNotNull())
        .distinct()
        .withColumn("_k", fold_key("requested_email"))
    )
    u = (
        users.select(F.col("id"), "name", "email")
        .withColumn("_k", fold_key("email"))
        .join(keys.select("_k").distinct(), "_k", "left_semi")
    )
    best = u.groupBy("_k").agg(F.min(F.struct("id", "name", "email")).alias("u"))
    return keys.join(best, "_k", "inner").select("requested_email", "u.id", "u.name", "u.email")


def delete_rows(m: Snapshot, table: str, ids: DataFrame) -> tuple[DataFrame, Snapshot]:
    """Bulk delete of ``ids`` (a frame with column ``id``) from one table.

    Applies the schema's referential rules and returns ``(effects, snapshot)``
    where ``effects`` is ``(table_name, id, effect)`` for every affected row
    and ``snapshot`` holds the changed tables:

    * users: deleted; their orders' ``user_id`` becomes NULL (``cleared``);
    * dine_orders: deleted, with their order lines and payments;
    * menu_items: refused when any order line names the item, else deleted;
    * menu_categories: refused when any of its items was ever ordered, else
      deleted together with its items;
    * dining_tables: refused when any order names the table, else deleted.

    Unknown ids are ignored.  Blockers are the distinct ids that lines or orders
    name, reduced map-side so that a very popular item or table is one row per
    task, and found with semi joins; deletes are anti joins.
    """
    req = ids.select(F.col("id").cast("bigint").alias("id")).distinct()

    def effect(df: DataFrame, name: str, what: str) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), F.col("id"), F.lit(what).alias("effect"))

    def gone(df: DataFrame, drop: DataFrame, key: str = "id") -> DataFrame:
        return df.join(drop.select(F.col("id").alias(key)), key, "left_anti")

    if table == "users":
        hit = m.users.join(req, "id", "left_semi").select("id")
        affected = m.dine_orders.join(hit.select(F.col("id").alias("user_id")), "user_id", "left_semi").select("id")
        effects = effect(hit, "users", "deleted").unionByName(effect(affected, "dine_orders", "cleared"))
        orders = (
            m.dine_orders.join(hit.select(F.col("id").alias("user_id"), F.lit(True).alias("_gone")), "user_id", "left")
            .withColumn("user_id", F.when(F.col("_gone").isNull(), F.col("user_id")))
            .select(*m.dine_orders.columns)
        )
        return effects, m.replace(users=gone(m.users, hit), dine_orders=orders)

    if table == "dine_orders":
        hit = m.dine_orders.join(req, "id", "left_semi").select("id")
        lines = m.order_items.join(hit.select(F.col("id").alias("order_id")), "order_id", "left_semi").select("id")
        pays = m.payments.join(hit.select(F.col("id").alias("order_id")), "order_id", "left_semi").select("id")
        effects = reduce(DataFrame.unionByName, [
            effect(hit, "dine_orders", "deleted"), effect(lines, "order_items", "deleted"),
            effect(pays, "payments", "deleted"),
        ])
        return effects, m.replace(
            dine_orders=gone(m.dine_orders, hit), order_items=gone(m.order_items, hit, "order_id"),
            payments=gone(m.payments, hit, "order_id"),
        )

    if table == "menu_items":
        hit = m.menu_items.join(req, "id", "left_semi").select("id")
        used = m.order_items.select(F.col("item_id").alias("id")).distinct()
        refused = hit.join(used, "id", "left_semi")
        deleted = hit.join(used, "id", "left_anti")
        effects = effect(deleted, "menu_items", "deleted").unionByName(effect(refused, "menu_items", "refused"))
        return effects, m.replace(menu_items=gone(m.menu_items, deleted))

    if table == "menu_categories":
        hit = m.menu_categories.join(req, "id", "left_semi").select("id")
        ordered_items = m.menu_items.join(m.order_items.select(F.col("item_id").alias("id")).distinct(), "id", "left_semi")
        blocked = ordered_items.select(F.col("category_id").alias("id"))
        refused = hit.join(blocked, "id", "left_semi")
        deleted = hit.join(blocked, "id", "left_anti")
        items = m.menu_items.join(deleted.select(F.col("id").alias("category_id")), "category_id", "left_semi").select("id")
        effects = reduce(DataFrame.unionByName, [
            effect(deleted, "menu_categories", "deleted"), effect(refused, "menu_categories", "refused"),
            effect(items, "menu_items", "deleted"),
        ])
        return effects, m.replace(menu_categories=gone(m.menu_categories, deleted), menu_items=gone(m.menu_items, items))

    if table == "dining_tables":
        hit = m.dining_tables.join(req, "id", "left_semi").select("id")
        used = m.dine_orders.select(F.col("table_id").alias("id")).distinct()
        refused = hit.join(used, "id", "left_semi")
        deleted = hit.join(used, "id", "left_anti")
        effects = effect(deleted, "dining_tables", "deleted").unionByName(effect(refused, "dining_tables", "refused"))
        return effects, m.replace(dining_tables=gone(m.dining_tables, deleted))

    if table in ("order_items", "payments"):
        hit = m.table(table).join(req, "id", "left_semi").select("id")
        return effect(hit, table, "deleted"), m.replace(**{table: gone(m.table(table), hit)})

    raise KeyError(f"unknown table {table!r}")


def retired_records(m: Snapshot, since) -> dict[str, DataFrame]:
    """Ids of records out of use since the date ``since``, per table.

    A row is recent when created on or after ``since`` or at an unknown time;
    recent rows are never retired.  Retired are customers and dining tables
    without a recent order, menu items off offer, and categories whose items
    are all retired or that have none.
    """
    def old(df: DataFrame) -> DataFrame:
        return df.filter(F.col("created_at").isNotNull() & ~on_or_after(since))

    recent = m.dine_orders.filter(F.col("created_at").isNull() | on_or_after(since))

    def without_recent_order(df: DataFrame, key: str) -> DataFrame:
        return df.select("id").join(recent.select(F.col(key).alias("id")).distinct(), "id", "left_anti")

    items = old(m.menu_items).filter(~F.col("available"))
    in_use = m.menu_items.join(items.select("id"), "id", "left_anti").select(F.col("category_id").alias("id"))
    return {
        "users": without_recent_order(old(m.users).filter(F.col("role") == "customer"), "user_id"),
        "dining_tables": without_recent_order(old(m.dining_tables), "table_id"),
        "menu_categories": old(m.menu_categories).select("id").join(in_use, "id", "left_anti"),
        "menu_items": items.select("id"),
    }


def purge_effects(m: Snapshot, since) -> DataFrame:
    """What deleting all :func:`retired_records` does: ``(table_name, id, effect)``.

    The rules are those of :func:`delete_rows`.  Everything is judged on the
    tables as given; categories go before items, so an item that goes with its
    category is reported once.
    """
    parts = []
    for table, ids in retired_records(m, since).items():
        effects, m = delete_rows(m, table, ids)
        parts.append(effects)
    return reduce(DataFrame.unionByName, parts)


def with_effects(m: Snapshot, effects: DataFrame) -> Snapshot:
    """The tables after a purge: deleted rows gone, cleared orders without their user."""
    def rows(table: str, effect: str) -> DataFrame:
        return effects.filter((F.col("table_name") == table) & (F.col("effect") == effect)).select("id")

    cleared = rows("dine_orders", "cleared").withColumn("_cleared", F.lit(True))
    orders = m.dine_orders.join(cleared, "id", "left").withColumn(
        "user_id", F.when(F.col("_cleared").isNull(), F.col("user_id"))
    )
    return m.replace(
        dine_orders=orders.select(*m.dine_orders.columns),
        **{name: m.table(name).join(rows(name, "deleted"), "id", "left_anti")
           for name in ("users", "dining_tables", "menu_items", "menu_categories")},
    )
