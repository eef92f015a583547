"""Mixing sources to target weights by Pfair scheduling.

Source blocks are jobs on one processor.  Block ``j`` of a source with weight
``w`` is released at slot ``floor(j / w)`` and due at ``ceil((j + 1) / w)``.
Taking the released block with the earliest deadline in each slot keeps every
source within one block of its target share at any point of the stream.

The cycle is the common denominator of the weights.  After it every source has
had exactly its share, so the schedule repeats: one cycle is worked out once,
and every block of any number finds its slot by division.  Only weights whose
common denominator is over ``LONGEST`` are rounded, to a cycle of that length; a
source may then stray by one more block in each such cycle.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.llm.common import id_column, restore_id

LONGEST = 1 << 20


def as_written(weight: float) -> Fraction:
    """The simple fraction that a weight stands for, such as 1/3, or else its decimals."""
    near = Fraction(weight).limit_denominator(1000)
    return near if float(near) == float(weight) else Fraction(str(weight))


def shares(weights: Mapping[str | None, float], cycle: int | None = None) -> dict[str | None, int]:
    """Slots of each source in one cycle, by default the shortest that fits the weights exactly.

    Weights count as written: 0.2 is a fifth, and 1 / 3 a third.  In a given cycle each
    source has at least one slot, and largest remainders come first.
    """
    if not weights:
        return {}
    if cycle and len(weights) > cycle:
        raise ValueError(f"more than {cycle} sources need a longer cycle")
    if any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    given = {s: as_written(w) for s, w in weights.items()}
    total = sum(given.values())
    exact = {s: w / total for s, w in given.items()}
    if not cycle:
        cycle = lcm(*(x.denominator for x in exact.values()))
        if cycle > max(LONGEST, 256 * len(weights)):
            cycle = max(LONGEST, 256 * len(weights))
    exact = {s: x * cycle for s, x in exact.items()}
    out = {s: max(1, int(x)) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], str(s)))
    for s in [s for s in by_rest if exact[s] >= 1][: max(0, cycle - sum(out.values()))]:
        out[s] += 1
    # slots given to sources too light for one come from the heaviest
    while (over := sum(out.values()) - cycle) > 0:
        heaviest = max(out, key=lambda s: (out[s], str(s)))
        out[heaviest] -= min(over, max(1, out[heaviest] // 100))
    return out


def schedule(slots: Mapping[str | None, int]) -> list[tuple[str | None, int, int]]:
    """Source, block number and slot for one cycle, earliest deadline first among the released blocks.

    Ties go to the block whose window overlaps the next one, then to the
    heavier source.
    """
    cycle = sum(slots.values())

    def job(source, j):
        n = slots[source]
        due = -(-(j + 1) * cycle // n)
        return j * cycle // n, due, (j + 1) * cycle % n == 0, -n, str(source), source, j

    waiting = [job(s, 0) for s in slots]
    heap = [(x[0], x[4], x) for x in waiting]
    heapq.heapify(heap)
    ready: list[tuple] = []
    out = []
    for slot in range(cycle):
        while heap and heap[0][0] <= slot:
            x = heapq.heappop(heap)[2]
            heapq.heappush(ready, (x[1:5], x))
        _, x = heapq.heappop(ready)
        source, j = x[5], x[6]
        out.append((source, j, slot))
        if j + 1 < slots[source]:
            x = job(source, j + 1)
            heapq.heappush(heap, (x[0], x[4], x))
    return out


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block: int = 16) -> DataFrame:
    """Give every document its place in a stream that follows the target weights.

    ``weights`` maps sources to positive weights; sources it lacks get the
    smallest weight given, and without it all sources weigh the same.  A block
    is ``block`` documents of one source.  Adds ``block_no`` (the block's number
    in its source), ``slot`` (its place in the stream) and ``place`` (the
    document's place in its block) to the columns of ``docs``; all rows are
    kept.  Reading by ``slot`` and ``place`` gives the mix.  When a source runs
    out, its slots stay empty and the others go on in their proportions.

    Documents are taken in an order that hashing their ids gives.  Rows with a
    NULL source are a source of their own.  Columns of ``docs`` named like the
    new ones are replaced.
    """
    spark = docs.sparkSession
    names = [c for c in docs.columns if c not in ("block_no", "slot", "place")]
    ids = docs.select(F.col("source").alias("_source"), F.xxhash64(id_column()).alias("_order"), F.struct(*names).alias("_row"))
    # a run of hash values is small enough for one task, however many rows a source has
    counted = ids.groupBy("_source").count().collect()
    if not counted:
        return docs.select(*names, *(F.lit(None).cast("long").alias(c) for c in ("block_no", "slot", "place")))
    least = min(weights.values()) if weights else 1
    cycle = schedule(shares({r["_source"]: (weights or {}).get(r["_source"], least) for r in counted}))
    shift = 64 - max(8, (max(r["count"] for r in counted) // 2000).bit_length())
    ids = ids.withColumn("_run", F.shiftright("_order", shift))
    before = Window.partitionBy("_source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = ids.groupBy("_source", "_run").count().select(F.col("_source").alias("_s"), F.col("_run").alias("_r"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_source", "_run").orderBy("_order", *(["_row.doc_id"] if "doc_id" in names else []))
    numbered = ids.withColumn("_nth", F.row_number().over(within) - 1).join(runs, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_run") == F.col("_r")))
    numbered = numbered.withColumn("_nth", F.col("_nth") + F.col("_before")).withColumn("block_no", F.floor(F.col("_nth") / block))
    plan = spark.createDataFrame([(s, j, slot) for s, j, slot in cycle], "_of string, _j long, _slot long")
    per = plan.groupBy(F.col("_of").alias("_s2")).agg(F.count("_j").alias("_n"))
    source = F.col("_source").cast("string")
    out = numbered.join(F.broadcast(per), source.eqNullSafe(F.col("_s2"))).withColumn("_turn", F.floor(F.col("block_no") / F.col("_n")))
    out = out.join(F.broadcast(plan), source.eqNullSafe(F.col("_of")) & (F.col("block_no") - F.col("_turn") * F.col("_n") == F.col("_j")))
    slot = F.col("_turn") * len(cycle) + F.col("_slot")
    return out.select("_row.*", "block_no", slot.alias("slot"), (F.col("_nth") % block).alias("place"))


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block: int = 16) -> DataFrame:
    """The same rows and columns, sorted so that reading them in turn gives the mix of :func:`mix`."""
    return mix(docs, weights, block).orderBy("slot", "place").select(*docs.columns)
