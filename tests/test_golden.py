"""Hand-worked answers on a nine-order data set that separates the look-alike reports.

The data set has a month boundary (orders 1, 2), guest orders (2, 4, 7), a
time tie (3, 4), two active orders on one table (4, 5), an order without
lines (6), two items sharing a name (3, 5), an unavailable unsold item (4)
and a line sold below today's menu price (line 1).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderdeck.model import CHANGE_LOGS, OPERATIONAL
from orderdeck.operators import catalog, floor, orders, sales
from orderdeck.sources.tables import read_snapshot

T = dt.datetime


def _arrow_schema(spark_schema):
    conv = {
        "bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "decimal(10,2)": pa.decimal128(10, 2),
        "boolean": pa.bool_(), "timestamp_ntz": pa.timestamp("us"),
    }
    return pa.schema([(f.name, conv[f.dataType.simpleString()]) for f in spark_schema.fields])


def write(folder: str, name: str, rows: list[dict]) -> None:
    schema = (OPERATIONAL.get(name) or CHANGE_LOGS[name])
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    pq.write_table(pa.table(cols, schema=_arrow_schema(schema)), os.path.join(folder, f"{name}.parquet"))


def golden_tables(folder: str) -> None:
    # People, emails and orders below are made up for the test.
    write(folder, "users", [
        {"id": 1, "name": "Asha", "email": "asha@example.com", "role": "customer"},
        {"id": 2, "name": "Ben", "email": "ben@example.com", "role": "customer"},
        {"id": 3, "name": "Mo", "email": "mo@example.com", "role": "manager"},
    ])
    write(folder, "menu_categories", [
        {"id": 1, "name": "Main Course"}, {"id": 2, "name": "Momo"}, {"id": 3, "name": "Drinks"},
        {"id": 4, "name": "Dessert"},
    ])
    write(folder, "menu_items", [
        {"id": 1, "name": "Thali", "price": D("300.00"), "half_plate_price": D("180.00"), "category_id": 1, "available": True},
        {"id": 2, "name": "Dumplings", "price": D("150.00"), "half_plate_price": D("90.00"), "category_id": 2, "available": True},
        {"id": 3, "name": "Tea", "price": D("40.50"), "category_id": 3, "available": True},
        {"id": 4, "name": "Kheer", "price": D("120.00"), "category_id": 4, "available": False},
        {"id": 5, "name": "Tea", "price": D("60.00"), "category_id": 3, "available": True},
    ])
    write(folder, "dining_tables", [{"id": i, "name": f"Table {i}", "status": "available"} for i in range(1, 6)])
    o = [
        (1, 1, 1, "served", "0.00", T(2024, 1, 31, 23, 59, 59)),
        (2, None, 2, "cleared", "450.00", T(2024, 2, 1)),
        (3, 2, 1, "cancelled", "0.00", T(2024, 2, 1, 12)),
        (4, None, 3, "pending", "190.50", T(2024, 2, 1, 12)),
        (5, 1, 3, "preparing", "0.00", T(2024, 2, 1, 13)),
        (6, 2, 4, "served", "0.00", T(2024, 2, 1, 14)),
        (7, None, 2, "served", "420.00", T(2024, 2, 2, 9)),
        (8, 1, 4, "ready", "0.00", T(2024, 2, 2, 10)),
        (9, 2, 2, "paid", "0.00", T(2024, 2, 2, 11)),
    ]
    write(folder, "dine_orders", [
        {"id": i, "user_id": u, "table_id": t, "status": s, "total_amount": D(a), "created_at": c}
        for i, u, t, s, a, c in o
    ])
    lines = [
        (1, 1, 1, 2, "280.00"), (2, 1, 3, 2, "40.50"), (3, 2, 2, 3, "150.00"), (4, 3, 1, 5, "300.00"),
        (5, 4, 2, 1, "150.00"), (6, 4, 3, 1, "40.50"), (7, 5, 5, 2, "60.00"), (8, 7, 1, 1, "300.00"),
        (9, 7, 5, 2, "60.00"), (10, 8, 2, 3, "150.00"), (11, 9, 3, 1, "40.50"),
    ]
    write(folder, "order_items", [
        {"id": i, "order_id": o_, "item_id": it, "quantity": q, "price_at_order": D(p)} for i, o_, it, q, p in lines
    ])
    write(folder, "payments", [])


@pytest.fixture(scope="module")
def gold():
    folder = tempfile.mkdtemp(prefix="orderdeck-golden-")
    golden_tables(folder)
    return folder


@pytest.fixture(scope="module")
def m(spark, gold):
    return read_snapshot(spark, gold)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


RANGE = ("2024-02-01", "2024-02-02")


def test_status_counts(m):
    assert rows(orders.status_counts(m), "pending", "preparing", "ready", "served") == [(1, 1, 1, 3)]


def test_order_totals(m):
    got = dict(rows(orders.order_totals(m), "order_id", "total"))
    want = ["641.00", "450.00", "1500.00", "190.50", "120.00", "0.00", "420.00", "450.00", "40.50"]
    assert [got[i] for i in range(1, 10)] == [D(x) for x in want]


def test_sales_summary_range_and_single_day(m):
    assert rows(sales.sales_summary(m, *RANGE), "total_sales", "total_orders", "total_items") == [(D("1671.00"), 7, 14)]
    day = sales.sales_summary(m, "2024-02-01", "2024-02-01")
    assert rows(day, "total_sales", "total_orders", "total_items") == [(D("760.50"), 4, 7)]


def test_sales_summary_empty_range_is_zero(m):
    assert rows(sales.sales_summary(m, "2030-01-01", "2030-01-31"), "total_sales", "total_orders", "total_items") == [
        (D("0.00"), 0, 0)
    ]


def test_served_statistics(m):
    assert rows(sales.served_statistics(m), "total_sales", "total_items", "total_orders") == [(D("1061.00"), 7, 2)]


def test_popular_items(m):
    got = rows(sales.popular_items(m, *RANGE), "item_id", "quantity_sold", "revenue")
    assert got == [(2, 7, D("1050.00")), (5, 4, D("240.00")), (3, 2, D("81.00")), (1, 1, D("300.00"))]


def test_daily_and_monthly_sales(m):
    assert rows(sales.daily_sales(m), "sale_date", "total_sales") == [
        (dt.date(2024, 2, 2), D("910.50")), (dt.date(2024, 2, 1), D("760.50")), (dt.date(2024, 1, 31), D("641.00")),
    ]
    assert rows(sales.served_daily_sales(m), "sale_date", "total_sales") == [
        (dt.date(2024, 2, 2), D("420.00")), (dt.date(2024, 1, 31), D("641.00")),
    ]
    assert rows(sales.monthly_sales(m), "sale_year", "sale_month", "total_sales") == [
        (2024, 2, D("1671.00")), (2024, 1, D("641.00")),
    ]


def test_menu_performance_counts_cancelled_by_default(m):
    got = rows(sales.menu_performance(m), "id", "quantity_sold", "revenue")
    assert got == [(1, 8, D("2360.00")), (2, 7, D("1050.00")), (3, 4, D("162.00")), (5, 4, D("240.00")), (4, 0, D("0.00"))]
    fixed = dict((i, (q, r)) for i, q, r in rows(sales.menu_performance(m, exclude_cancelled=True), "id", "quantity_sold", "revenue"))
    assert fixed[1] == (3, D("860.00"))


def test_category_sales_adds_up(m):
    got = rows(sales.category_sales(m, *RANGE), "category", "quantity", "sales")
    assert got == [("Momo", 7, D("1050.00")), ("Drinks", 6, D("321.00")), ("Main Course", 1, D("300.00"))]
    period = sum(r["sales"] for r in sales.period_sales(m, *RANGE).collect())
    assert period == D("1671.00")


def test_best_sellers(m):
    got = rows(sales.best_sellers(m, *RANGE), "rank", "item_id", "category")
    assert got == [(1, 2, "Momo"), (2, 5, "Drinks"), (3, 3, "Drinks"), (4, 1, "Main Course")]


def test_histories(m):
    assert [r["id"] for r in orders.closed_order_history(m).collect()] == [7, 6, 3, 1]
    assert [r["id"] for r in orders.account_order_history(m).collect()] == [9, 8, 6, 5, 3, 1]
    ledger = orders.sales_ledger(m)
    assert ledger.count() == 9
    assert rows(orders.settled_sales(ledger), "total_sales") == [(D("1101.50"),)]
    assert rows(orders.settled_sales_total(m), "total_sales") == [(D("1101.50"),)]


def test_order_documents_keep_order_without_lines(m):
    docs = {r["id"]: r for r in orders.order_documents(m).collect()}
    assert docs[6]["items"] == [] and docs[6]["total"] == D("0.00")
    assert [i["line_id"] for i in docs[4]["items"]] == [5, 6]


def test_kitchen_queue_drops_guest_orders(m):
    assert sorted({r["id"] for r in orders.kitchen_queue(m).collect()}) == [5, 8]


def test_free_and_busy_tables_partition_tables(m):
    assert [r["id"] for r in floor.free_tables(m).collect()] == [1, 2, 5]
    assert [r["id"] for r in floor.busy_tables(m).collect()] == [3, 4]


def test_table_active_orders_and_board(m):
    assert rows(floor.table_active_orders(m), "id", "order_id") == [(1, None), (2, None), (3, 4), (3, 5), (4, 8), (5, None)]
    assert rows(floor.table_board(m), "id", "current_order_id") == [(1, 1), (2, 7), (3, 5), (4, 8), (5, None)]


def test_status_queue_positions(m):
    q = {r["id"]: (r["status"], r["position"]) for r in orders.status_queue(m).collect()}
    # Served orders queue newest first: 7, 6, 1.
    assert (q[7], q[6], q[1]) == (("served", 1), ("served", 2), ("served", 3))
    assert q[4] == ("pending", 1)


def test_clear_tables_then_cancelled_revenue_counts(spark, m):
    req = spark.createDataFrame([(1,), (2,), (3,), (5,), (99,)], "table_id long")
    out, new_orders = floor.clear_tables(m, req)
    assert sorted(rows(out, "table_id", "outcome")) == [
        (1, "cleared"), (2, "unknown_status"), (3, "still_active"), (5, "already_clear"), (99, "not_found"),
    ]
    after = m.replace(dine_orders=new_orders)
    assert rows(sales.sales_summary(after, *RANGE), "total_sales") == [(D("3171.00"),)]
    again, _ = floor.clear_tables(after, req)
    assert dict(rows(again, "table_id", "outcome"))[1] == "already_clear"


def log(spark, name, rows_):
    schema = CHANGE_LOGS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows_], schema)


def _cart(session, channel, start_seq, table=None, user=None):
    ts = T(2024, 2, 3)
    ev = []
    if table is not None and channel == "guest":
        ev.append({"action": "scan", "table_id": table})
    ev += [
        {"action": "add", "item_id": 1, "quantity": "2"},
        {"action": "add", "item_id": 1, "quantity": "x"},
        {"action": "set", "item_id": 2, "quantity": "5"},
        {"action": "add", "item_id": 4, "quantity": "0"},
    ]
    return [{"seq": start_seq + i, "ts": ts, "session_id": session, "channel": channel, "user_id": user, **e}
            for i, e in enumerate(ev)]


def test_delete_rules(spark, m):
    def ids(*xs):
        return spark.createDataFrame([(x,) for x in xs], "id long")

    eff, after = catalog.delete_rows(m, "users", ids(1))
    assert sorted(rows(eff, "table_name", "id", "effect")) == [
        ("dine_orders", 1, "cleared"), ("dine_orders", 5, "cleared"), ("dine_orders", 8, "cleared"),
        ("users", 1, "deleted"),
    ]
    assert after.dine_orders.filter(F.col("user_id") == 1).count() == 0
    eff, _ = catalog.delete_rows(m, "dine_orders", ids(1))
    assert sorted(rows(eff, "table_name", "id")) == [("dine_orders", 1), ("order_items", 1), ("order_items", 2)]
    eff, _ = catalog.delete_rows(m, "menu_categories", ids(4))
    assert sorted(rows(eff, "table_name", "id", "effect")) == [("menu_categories", 4, "deleted"), ("menu_items", 4, "deleted")]
    for table, key in (("menu_categories", 1), ("menu_items", 3), ("dining_tables", 1)):
        eff, _ = catalog.delete_rows(m, table, ids(key))
        assert rows(eff, "effect") == [("refused",)]
    eff, _ = catalog.delete_rows(m, "dining_tables", ids(5, 1234))
    assert rows(eff, "id", "effect") == [(5, "deleted")]


def test_seed_defaults_idempotent(m):
    from orderdeck.operators.seeds import seed_defaults

    report, after = seed_defaults(m)
    got = {(t, k): i for t, k, i in rows(report, "table_name", "natural_key", "inserted")}
    assert got[("dining_tables", "Table 1")] is False and got[("menu_categories", "Momo")] is False
    assert got[("users", "manager@restaurant.com")] is True
    again, _ = seed_defaults(after)
    assert not any(r["inserted"] for r in again.collect())


def test_lookup_by_email(spark, m):
    req = spark.createDataFrame([(" ASHA@example.com ",), ("nobody@example.com",), ("",), (None,)], "email string")
    assert rows(catalog.lookup_users_by_email(m.users, req), "requested_email", "id") == [("ASHA@example.com", 1)]


def test_generic_lookup_takes_lowest_id(spark, m):
    keys = spark.createDataFrame([("Tea",), ("Chai",)], "name string")
    got = catalog.lookup(m.menu_items, "name", keys)
    assert rows(got, "id", "name") == [(3, "Tea")]
    ci = catalog.lookup(m.users, "email", spark.createDataFrame([(" BEN@example.com",)], "email string"), natural=True)
    assert rows(ci, "id") == [(2,)]


def test_pending_count(m):
    assert rows(orders.pending_count(m), "pending") == [(1,)]
