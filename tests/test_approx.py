"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from orderdeck.operators import sales
from orderdeck.sources.tables import read_snapshot
from tests.bruteforce import load
from tests.conftest import data_root


@pytest.mark.parametrize("where", ["sf0.01", "odd", "sf0.1"])
def test_monthly_diners_within_five_percent(spark, where):
    root = os.path.join(data_root(), where)
    o = load(root, "dine_orders")
    o = o[(o["status"] != "cancelled") & o["created_at"].notna() & o["user_id"].notna()]
    exact = o.groupby([o["created_at"].dt.year, o["created_at"].dt.month])["user_id"].nunique().to_dict()
    got = {(r["sale_year"], r["sale_month"]): r["diners"] for r in sales.approx_monthly_diners(read_snapshot(spark, root)).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    need = math.ceil(q * n - 1e-9)
    return values[max(need, 1) - 1]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_order_value_quantiles_within_two_percent(spark, where):
    root = os.path.join(data_root(), where)
    o = load(root, "dine_orders")
    o = o[(o["status"] != "cancelled") & o["created_at"].notna()]
    lines = load(root, "order_items")
    lines["value"] = lines["quantity"].astype(float) * lines["price_at_order"].astype(float)
    per = lines.groupby("order_id")["value"].sum()
    o = o.join(per, on="id", how="inner")
    got = {(r["sale_year"], r["sale_month"]): r for r in sales.order_value_quantiles(read_snapshot(spark, root)).collect()}
    groups = o.groupby([o["created_at"].dt.year, o["created_at"].dt.month])["value"]
    assert set(got) == set(groups.groups)
    for k, values in groups:
        vals = list(values)
        r = got[k]
        assert r["orders"] == len(vals)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            e = exact_quantile(vals, q)
            assert abs(r[col] - e) <= 0.02 * abs(e), (k, col, r[col], e)
