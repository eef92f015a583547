"""Planning analyses, against SQL, counts of every set, and later sales."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from itertools import combinations

import duckdb
import pytest

from orderdeck.operators import analysis
from orderdeck.operators import analysis_sql as S
from orderdeck.plans import analysis as A
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (A.account_retention_report, S.ACCOUNT_RETENTION_SQL),
    (A.service_times_report, S.SERVICE_TIMES_SQL),
    (A.audit_line_prices_report, S.AUDIT_LINE_PRICES_SQL),
    (A.table_occupancy_report, S.TABLE_OCCUPANCY_SQL),
    (A.cart_funnel_report, S.CART_FUNNEL_SQL),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, job, sql, where):
    root = os.path.join(data_root(), where)
    df = job(spark, root)
    assert df.count() > 0
    assert_same(df, duck(root), sql)


def test_set_meals_match_counts_of_every_set(spark, sf001):
    con = duck(sf001)
    rows = con.execute("""SELECT list_sort(list(DISTINCT item_id)) FROM order_items l JOIN dine_orders o ON o.id = l.order_id
        WHERE o.status IS DISTINCT FROM 'cancelled' AND item_id IN (SELECT id FROM menu_items) GROUP BY order_id""").fetchall()
    counts = Counter(s for (items,) in rows for k in range(3, len(items) + 1) for s in combinations(items, k))
    enough = max(5, -(-len(rows) * 2 // 10_000))
    price = dict(con.execute("SELECT id, price FROM menu_items").fetchall())
    got = {tuple(r["items"]): (r.orders, r.menu_price) for r in A.find_set_meals_report(spark, sf001).collect()}
    assert got == {s: (n, sum(price[i] for i in s)) for s, n in counts.items() if n >= enough}


def test_forecast_beats_repeating_the_last_week(spark):
    root = os.path.join(data_root(), "sf0.1")
    forecast = A.forecast_item_demand_report(spark, root).toPandas()
    assert len(forecast) == 1500 * 28 and forecast.units.ge(0).all()
    con: duckdb.DuckDBPyConnection = duck(root)
    con.register("forecast", forecast)
    error, plain = con.execute("""
        WITH sold AS (SELECT item_id, o.created_at::DATE AS day, sum(quantity) AS n FROM order_items l JOIN dine_orders o ON o.id = l.order_id
                      WHERE o.status IS DISTINCT FROM 'cancelled' GROUP BY ALL)
        SELECT sqrt(avg((f.units - coalesce(s.n, 0)) ** 2)), sqrt(avg((coalesce(w.n, 0) - coalesce(s.n, 0)) ** 2))
        FROM forecast f LEFT JOIN sold s ON s.item_id = f.item_id AND s.day = f.sale_date
        LEFT JOIN sold w ON w.item_id = f.item_id
            AND w.day = f.sale_date::DATE - 7 * (1 + (f.sale_date::DATE - DATE '2024-11-01') // 7)::INT""").fetchone()
    assert A.FORECAST_AS_OF == dt.date(2024, 10, 31)
    assert error <= 0.9 * plain


def test_only_orders_that_can_hold_a_set_are_searched(spark):
    baskets = [[1, 2, 3, 9]] * 5 + [[1, 2, 3]] * 2 + [[1, 2, 4], [4, 5, 6], [1, 2], [7]]
    rows = spark.createDataFrame(list(enumerate(baskets)), "order_id long, items array<long>")
    left = sorted(sorted(r["items"]) for r in analysis._linked_items(rows, 6).collect())
    assert left == [[1, 2, 3]] * 7
    assert analysis._linked_items(rows, 9).count() == 0
