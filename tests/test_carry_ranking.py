"""Skew-safe helpers agree with plain sequential computations on a hot key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from orderdeck.operators.ranking import ordered_position


def make_events(seed: int):
    rnd = random.Random(seed)
    rows = []
    seqs = rnd.sample(range(1, 5000), 600)
    for seq in seqs:
        # One key holds about a third of the rows; values are often NULL.
        key = 0 if rnd.random() < 0.34 else rnd.randint(1, 40)
        value = rnd.choice([None, None, rnd.randint(0, 9)])
        rows.append((key, seq, value))
    return rows


def expected(rows, forward: bool, strict: bool):
    out = {}
    by_key = {}
    for key, seq, value in rows:
        by_key.setdefault(key, []).append((seq, value))
    for key, items in by_key.items():
        items.sort(reverse=not forward)
        last = None
        for seq, value in items:
            if not strict and value is not None:
                last = value
            out[seq] = last
            if strict and value is not None:
                last = value
    return out


def test_ordered_position_matches_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["served"] * 8 + ["pending", "ready"]), rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "status string, k1 long, k2 long").repartition(5)
    got = {r["k2"]: r["position"] for r in ordered_position(df, ["status"], ["k1", "k2"], F.floor(F.col("k1") / 7), "position").collect()}
    want = {}
    for status in {s for s, _, _ in rows}:
        ordered = sorted((k1, k2) for s, k1, k2 in rows if s == status)
        for pos, (_, k2) in enumerate(ordered, start=1):
            want[k2] = pos
    assert got == want


STATUSES = ["pending", "preparing", "ready", "served", "cancelled", "cleared", "paid", "Served", "on_hold"]
TARGETS = ["pending", "preparing", "ready", "served", "cancelled", "cleared", "Ready", " served", "done"]


def test_queue_positions_hold_for_any_partitioning(spark, sf001):
    """Positions must not depend on how a range is sampled or on merged partitions."""
    from pyspark.sql import Window

    from orderdeck.operators.orders import status_queue
    from orderdeck.sources.tables import read_snapshot

    settings = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        queue = status_queue(read_snapshot(spark, sf001))
        served = queue.filter("status = 'served'")
        order = Window.partitionBy("status").orderBy(F.desc("created_at"), F.desc("id"))
        assert served.withColumn("n", F.row_number().over(order)).filter("n <> position").count() == 0
        assert served.select("position").distinct().count() == served.count() > 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
