"""Publishing steps: side outputs agree, snapshots are new folders, schemas are enforced."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from orderdeck.operators import floor, orders, sales
from orderdeck.plans.changes import load_snapshot, publish_front_desk_board, publish_sales_report
from orderdeck.plans.reports import REPORT_END, REPORT_START
from orderdeck.sources.snapshot import MARKER, evolve_menu_items
from orderdeck.sources.tables import SchemaMismatch, read_snapshot, scan_table
from tests.compare import spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def fresh() -> str:
    return tempfile.mkdtemp(prefix="orderdeck-out-") + "/run"


def test_sales_report_parts_agree(spark, root):
    out = fresh()
    summary = publish_sales_report(spark, root, out)
    m = read_snapshot(spark, root)
    assert spark_rows(summary) == spark_rows(sales.sales_summary(m, REPORT_START, REPORT_END))
    for name, op in [("popular_items", sales.popular_items), ("category_sales", sales.category_sales),
                     ("period_sales", sales.period_sales), ("best_sellers", sales.best_sellers)]:
        written = spark.read.parquet(f"{out}/{name}")
        assert spark_rows(written) == spark_rows(op(m, REPORT_START, REPORT_END)), name
    # The breakdowns add up to the headline figure.
    total = summary.collect()[0]["total_sales"]
    assert sum(r["sales"] for r in spark.read.parquet(f"{out}/period_sales").collect()) == total
    assert os.path.isdir(f"{out}/{MARKER}")


def test_front_desk_board_with_counts(spark, root):
    out = fresh()
    board = publish_front_desk_board(spark, root, out)
    m = read_snapshot(spark, root)
    assert spark_rows(board) == spark_rows(floor.front_desk_board(m))
    assert spark_rows(spark.read.parquet(f"{out}/status_counts")) == spark_rows(orders.status_counts(m))


def test_snapshot_rerun_is_identical_and_never_overwrites(spark, root):
    a, b = fresh(), fresh()
    counts_a = spark_rows(load_snapshot(spark, root, a))
    counts_b = spark_rows(load_snapshot(spark, root, b))
    assert counts_a == counts_b
    for name in ["dine_orders", "order_items", "users"]:
        assert spark_rows(scan_table(spark, a, name).drop("created_month")) == spark_rows(
            scan_table(spark, root, name).drop("created_month"))
    assert os.path.isdir(os.path.join(a, "dine_orders.parquet", "created_month=2024-03"))
    with pytest.raises(Exception):
        load_snapshot(spark, root, a)


def test_mismatched_file_fails_strict_load(spark, root):
    bad = tempfile.mkdtemp(prefix="orderdeck-bad-")
    for name in os.listdir(root):
        if name != "payments.parquet":
            shutil.copy(os.path.join(root, name), bad)
    table = pq.read_table(os.path.join(root, "payments.parquet")).drop(["paid_at"])
    pq.write_table(table, os.path.join(bad, "payments.parquet"))
    with pytest.raises(SchemaMismatch):
        load_snapshot(spark, bad, fresh())


def test_missing_half_plate_price_added_in_place(spark, root):
    folder = tempfile.mkdtemp(prefix="orderdeck-old-")
    table = pq.read_table(os.path.join(root, "menu_items.parquet")).drop(["half_plate_price"])
    pq.write_table(table, os.path.join(folder, "menu_items.parquet"))
    evolved = evolve_menu_items(spark.read.parquet(os.path.join(folder, "menu_items.parquet")))
    assert evolved.columns[:5] == ["id", "name", "price", "half_plate_price", "category_id"]
    assert evolved.filter("half_plate_price IS NOT NULL").count() == 0
    assert spark_rows(evolve_menu_items(evolved)) == spark_rows(evolved)
    current = evolve_menu_items(spark.read.parquet(os.path.join(root, "menu_items.parquet")))
    assert current.filter("half_plate_price IS NOT NULL").count() > 0
