"""Data model of the ordering system: declared schemas, status sets and key rules.

Every operational table is read under the schema declared here; nothing is
inferred from files.  Ids are 64-bit, money is ``decimal(10,2)`` and times are
wall-clock ``timestamp_ntz`` values of the venue.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(10, 2)
#: Sums of money are reported at full precision.
MONEY_SUM = T.DecimalType(38, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("id", ID), ("name", T.StringType()), ("email", T.StringType()),
    ("role", T.StringType()), ("created_at", TS),
)
MENU_CATEGORIES = _schema(
    ("id", ID), ("name", T.StringType()), ("description", T.StringType()), ("created_at", TS),
)
MENU_ITEMS = _schema(
    ("id", ID), ("name", T.StringType()), ("price", MONEY), ("half_plate_price", MONEY),
    ("category_id", ID), ("description", T.StringType()), ("image", T.StringType()),
    ("available", T.BooleanType()), ("created_at", TS),
)
DINING_TABLES = _schema(
    ("id", ID), ("name", T.StringType()), ("status", T.StringType()), ("created_at", TS),
)
DINE_ORDERS = _schema(
    ("id", ID), ("user_id", ID), ("table_id", ID), ("status", T.StringType()),
    ("total_amount", MONEY), ("created_at", TS),
)
ORDER_ITEMS = _schema(
    ("id", ID), ("order_id", ID), ("item_id", ID), ("quantity", T.IntegerType()),
    ("price_at_order", MONEY), ("created_at", TS),
)
PAYMENTS = _schema(
    ("id", ID), ("order_id", ID), ("amount", MONEY), ("payment_method", T.StringType()),
    ("payment_status", T.StringType()), ("paid_at", TS), ("created_at", TS),
)

#: Tables stored partitioned by the month ('yyyy-MM') of ``created_at``, and
#: the name of their partition column.  Readers expose the column (NULL for
#: files written without partitions) so date filters can prune whole months.
MONTH_PARTITIONED = {"dine_orders": "created_month"}

#: The seven operational tables, in dependency order (parents first).
OPERATIONAL = {
    "users": USERS,
    "menu_categories": MENU_CATEGORIES,
    "menu_items": MENU_ITEMS,
    "dining_tables": DINING_TABLES,
    "dine_orders": DINE_ORDERS,
    "order_items": ORDER_ITEMS,
    "payments": PAYMENTS,
}

# Change logs.  Each row carries ``seq`` (the order of changes) and ``ts`` (client
# clock); rows sharing a ``seq`` are identical copies delivered more than once.
CART_EVENTS = _schema(
    ("seq", ID), ("ts", TS), ("session_id", ID), ("channel", T.StringType()),
    ("user_id", ID), ("action", T.StringType()), ("table_id", ID), ("item_id", ID),
    ("quantity", T.StringType()),
)
STATUS_COMMANDS = _schema(
    ("seq", ID), ("ts", TS), ("order_id", ID), ("target", T.StringType()),
)
LINE_OPS = _schema(
    ("seq", ID), ("ts", TS), ("op", T.StringType()), ("line_id", ID), ("order_id", ID),
    ("item_id", ID), ("quantity", T.IntegerType()), ("price_at_order", MONEY),
)
MENU_FEED = _schema(
    ("seq", ID), ("ts", TS), ("id", ID), ("name", T.StringType()),
    ("category_id", T.StringType()), ("category", T.StringType()), ("price", T.StringType()),
    ("half_plate_price", T.StringType()), ("description", T.StringType()),
    ("image", T.StringType()), ("available", T.StringType()),
)
USER_FEED = _schema(
    ("seq", ID), ("ts", TS), ("id", ID), ("name", T.StringType()),
    ("email", T.StringType()), ("role", T.StringType()),
)
TABLE_FEED = _schema(("seq", ID), ("ts", TS), ("id", ID), ("name", T.StringType()))

CHANGE_LOGS = {
    "cart_events": CART_EVENTS,
    "status_commands": STATUS_COMMANDS,
    "line_ops": LINE_OPS,
    "menu_feed": MENU_FEED,
    "user_feed": USER_FEED,
    "table_feed": TABLE_FEED,
}

# Order statuses.  Statuses are free text and always compare exactly:
# 'Served', 'served ' and 'CANCELLED' belong to none of these sets.
ACTIVE = ("pending", "preparing", "ready")
OCCUPYING = ACTIVE + ("served",)
CLOSED = ("served", "cancelled")
SETTLED = ("completed", "delivered", "paid", "served")
CANCELLED = "cancelled"
SERVED = "served"
CLEARED = "cleared"

ROLES = ("customer", "receptionist", "manager")

#: Maximum lengths in characters of the bounded text columns, per table.
MAX_LENGTHS = {
    "users": {"name": 100, "email": 100, "role": 20},
    "menu_categories": {"name": 100},
    "menu_items": {"name": 150, "image": 255},
    "dining_tables": {"name": 50},
    "dine_orders": {"status": 30},
    "payments": {"payment_method": 30, "payment_status": 30},
}

#: Columns that may never be NULL, besides ``id``.
REQUIRED = {
    "users": ("name", "email", "role"),
    "menu_categories": ("name",),
    "menu_items": ("name", "price", "category_id"),
    "dining_tables": ("name",),
    "dine_orders": ("table_id", "status"),
    "order_items": ("order_id", "item_id", "quantity", "price_at_order"),
    "payments": ("order_id", "amount"),
}

#: Natural keys, unique ignoring case, accents and surrounding white space.
NATURAL_KEYS = {"users": "email", "menu_categories": "name", "dining_tables": "name"}

#: Foreign keys: (child table, column) -> parent table.
FOREIGN_KEYS = (
    ("menu_items", "category_id", "menu_categories"),
    ("dine_orders", "user_id", "users"),
    ("dine_orders", "table_id", "dining_tables"),
    ("order_items", "order_id", "dine_orders"),
    ("order_items", "item_id", "menu_items"),
    ("payments", "order_id", "dine_orders"),
)
