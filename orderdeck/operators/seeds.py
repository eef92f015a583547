"""Default rows the ordering system needs: dining tables, categories and staff."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.sources.snapshot import insert_missing
from orderdeck.sources.tables import Snapshot

#: Default dining tables: names 'Table 1' to 'Table 5', all available.
SEED_TABLE_COUNT = 5

#: Names of the default menu categories, in order.
SEED_CATEGORIES = ["Main Course", "Momo", "Drinks", "Dessert"]

#: Default staff accounts (name, role); their emails are parameters.
SEED_STAFF = [("Restaurant Manager", "manager"), ("Restaurant Receptionist", "receptionist")]

DEFAULT_MANAGER_EMAIL = "manager@restaurant.com"
DEFAULT_RECEPTIONIST_EMAIL = "receptionist@restaurant.com"


def seed_defaults(
    m: Snapshot,
    manager_email: str = DEFAULT_MANAGER_EMAIL,
    receptionist_email: str = DEFAULT_RECEPTIONIST_EMAIL,
) -> tuple[DataFrame, Snapshot]:
    """Insert the default rows whose natural key is absent; ``(report, snapshot)``.

    A seed is present when a row of its table has the same name (email for
    users) ignoring case, accents and surrounding white space.  Existing rows
    are never touched.  Inserted rows get ids after the table's highest id, in
    seed order.  ``report`` is ``(table_name, natural_key, inserted)``; a second
    run on the returned snapshot inserts nothing.
    """
    spark = m.users.sparkSession
    tables = spark.createDataFrame(
        [(i, f"Table {i}", "available") for i in range(1, SEED_TABLE_COUNT + 1)], "pos int, name string, status string"
    )
    cats = spark.createDataFrame(
        [(i + 1, n, None) for i, n in enumerate(SEED_CATEGORIES)], "pos int, name string, description string"
    )
    staff = spark.createDataFrame(
        [(1, SEED_STAFF[0][0], manager_email, SEED_STAFF[0][1]), (2, SEED_STAFF[1][0], receptionist_email, SEED_STAFF[1][1])],
        "pos int, name string, email string, role string",
    )

    new_tables, t = insert_missing(m.dining_tables, tables, "name")
    new_cats, c = insert_missing(m.menu_categories, cats, "name")
    new_users, u = insert_missing(m.users, staff, "email")
    report = reduce(DataFrame.unionByName, [
        t.select(F.lit("dining_tables").alias("table_name"), F.col("name").alias("natural_key"), "inserted"),
        c.select(F.lit("menu_categories").alias("table_name"), F.col("name").alias("natural_key"), "inserted"),
        u.select(F.lit("users").alias("table_name"), F.col("email").alias("natural_key"), "inserted"),
    ])
    out = m.replace(dining_tables=new_tables, menu_categories=new_cats, users=new_users)
    return report, out
