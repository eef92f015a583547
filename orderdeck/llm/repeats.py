"""Removal of long byte strings that an earlier document already holds.

A suffix array over the whole corpus would put equal strings next to each
other.  Bucket-pointer refinement builds one by sorting suffixes into buckets
of equal q-grams and then refining every bucket by the bucket identifiers
found at later offsets.  The same refinement is spread over a cluster here:

* Bucket identifiers are 64-bit values instead of ranks.  The identifier of a
  string of 2q bytes is made of the identifiers of q bytes at offsets 0 and q,
  recursively (:func:`refine`), so any task computes the same ones.
* The initial buckets are q-grams: every ``span``-byte string belongs to the
  bucket of the smallest q-gram identifier inside it.  Neighbouring strings
  mostly share their bucket, so a document sends one entry for a run of about
  sixteen positions.
* A bucket is refined by the identifiers of whole runs: a run that an earlier
  document holds too is removed at once.  Only runs that share their q-gram
  and the bytes to one side of it with a different run are refined again, down
  to single ``span``-byte strings.

Entries that are equal within one task are merged before the shuffle, so a
passage found in a third of all documents sends one entry from each task.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderdeck.llm.common import NO_ID, keep, prime_from, short_lived_shuffles, split_by, text_size

Q = 20
GROUP_BYTES = 16 << 20
#: Rows without an id are dealt over the ids from here on by their text.  None of them counts as earlier than another.
SPREAD = 1 << 20
LAST = NO_ID - SPREAD + 1
BYTE_IDS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
SHIFT, HALF, MOST, MARK = (np.uint64(n) for n in (31, 32, 48, 16))
PLACE, SIDE = np.uint64((1 << 28) - 1), np.uint64((1 << 16) - 1)

ENTRIES = "part int, ids binary, bucket binary, run binary"
FOUND = "part int, ids binary, at binary, until binary"


def refine(ids: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of longer strings from those at their start and at a later offset."""
    out = ids * A
    out += later
    out ^= out >> SHIFT
    out *= B
    return out


def string_ids(data: np.ndarray, *widths: int) -> list[np.ndarray]:
    """For each of the growing ``widths``: the identifier of the string of that many bytes at each position."""
    ids, width, out = BYTE_IDS[data], 1, []
    for target in widths:
        while 2 * width <= target:
            ids = refine(ids[:-width], ids[width:])
            width *= 2
        step = target - width
        out.append(refine(ids[: max(0, len(ids) - step)], ids[step:]) if step else ids)
    return out


def anchors(grams: np.ndarray, window: int) -> np.ndarray:
    """Position of the smallest q-gram identifier in each window, the first one of equals."""
    order = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64) & PLACE
    width = 1
    while width < window:
        step = min(width, window - width)
        order = np.minimum(order[: len(order) - step], order[step:])
        width += step
    at = np.arange(len(order))
    return at + ((order & PLACE).astype(np.int64) - at & int(PLACE))


def runs(data: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Start, end, bucket and identifier of each run of positions with one anchor, and all string identifiers.

    The bucket's upper half names the q-gram.  A string of ``span`` bytes around
    it reaches at least half of the other bytes to its left or to its right, so
    the lower half has a short mark for either side.
    """
    q = min(Q, span)
    side = -(-(span - q) // 2)
    grams, sides, ids = string_ids(data, q, q + side, span)
    anchor = anchors(grams, span - q + 1)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    end = np.append(start[1:], len(anchor))
    anchor = anchor[start]
    run = refine(ids[start], ids[end - 1]) + (end - start).astype(np.uint64)
    left = np.where(anchor >= side, sides[np.maximum(anchor - side, 0)], run)
    right = np.where(anchor < len(sides), sides[np.minimum(anchor, len(sides) - 1)], run)
    bucket = grams[anchor] >> HALF << HALF | left >> MOST << MARK | right >> MOST
    return start, end, bucket, run, ids


def first_holders(ids: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by keys and id; where each distinct key begins in that order; the smallest id of each position's key."""
    order = np.lexsort((ids, *keys[::-1]))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = False
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
    starts = np.flatnonzero(new)
    first = np.repeat(ids[order][starts], np.diff(starts, append=len(order)))
    return order, new, first


def later(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the first holder is an earlier document."""
    return (ids > first) & (first < LAST)


def offsets(ids: list[int], texts: list[np.ndarray]) -> list[int]:
    """Where each text starts if the different texts of one id are put in a row.

    Places in texts that share an id are told apart by it.  The order is that
    of the texts' digests, so every task that sees all rows of an id finds the
    same places.
    """
    several = {i for i, n in Counter(ids).items() if n > 1}
    if not several:
        return [0] * len(ids)
    marks = [hashlib.sha256(t).digest() if i in several else b"" for i, t in zip(ids, texts, strict=True)]
    starts, ends = {}, {}
    for i, mark, n in sorted({(i, mark, len(t)) for i, mark, t in zip(ids, marks, texts, strict=True)}):
        starts[i, mark] = ends.get(i, 0)
        ends[i] = starts[i, mark] + n
    return [starts[key] for key in zip(ids, marks, strict=True)]


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    kinds = {"part": pa.int32(), "kind": pa.int32()}
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.table({n: pa.array(c, kinds.get(n, pa.binary())) for n, c in zip(names, columns, strict=True)})


def _joined(table: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype)


def _collect(parts: list, dtype) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, dtype)


def _texts(ids, texts, span):
    """Documents long enough to hold a match, as id and bytes."""
    for i, t in zip(ids.to_pylist(), texts, strict=True):
        raw = t.as_buffer()
        if raw is not None and raw.size >= span:
            yield i, np.frombuffer(raw, np.uint8)


def find_repeats(docs: DataFrame, groups: int, buckets: int, span: int) -> DataFrame:
    """Intervals ``[at, until)`` of bytes that an earlier document holds, packed by document group."""

    def send_runs(batches):
        for batch in batches:
            ids, bucket, run = [], [], []
            for i, data in _texts(batch["id"], batch["data"], span):
                _, _, b, r, _ = runs(data, span)
                ids.append(np.full(len(b), i, np.int64))
                bucket.append(b)
                run.append(r)
            ids, bucket, run = _collect(ids, np.int64), _collect(bucket, np.uint64), _collect(run, np.uint64)
            order, new, first = first_holders(ids, bucket >> HALF, run)
            # in the order of the text, ids repeat and compress well
            gone = later(ids[order], first)
            sent, again = np.sort(order[new | (first >= LAST)]), np.sort(order[gone])
            part = ((bucket[sent] >> HALF) % np.uint64(buckets)).astype(np.int64)
            rows = [(k, ids[p].tobytes(), bucket[p].tobytes(), run[p].tobytes()) for k, p in ((k, sent[p]) for k, p in split_by(part))]
            # what another document of this batch holds is settled: it goes straight to its own group
            rows += [(-1 - k, ids[p].tobytes(), b"", run[p].tobytes()) for k, p in ((k, again[p]) for k, p in split_by(ids[again] % groups))]
            yield from _table(rows, ("part", "ids", "bucket", "run")).to_batches()

    def settle_runs(table):
        """Kind 1: an earlier document holds the run.  Kind 2: another run resembles it, so look closer."""
        if table["part"][0].as_py() < 0:
            return _table([(-1 - table["part"][0].as_py(), 1, _joined(table, "ids", np.int64).tobytes(), _joined(table, "run", np.uint64).tobytes())], ("part", "kind", "ids", "run"))
        ids, bucket, run = _joined(table, "ids", np.int64), _joined(table, "bucket", np.uint64), _joined(table, "run", np.uint64)
        order, new, first = first_holders(ids, bucket >> HALF, run)
        ids, bucket, run = ids[order], bucket[order], run[order]
        apart = np.flatnonzero(new)
        mixed = np.zeros(len(ids), bool)
        for marked in (bucket[apart] >> MARK, bucket[apart] >> HALF << HALF | bucket[apart] & SIDE):
            _, which, count = np.unique(marked, return_inverse=True, return_counts=True)
            mixed[apart] |= count[which] > 1
        mixed = np.repeat(mixed[apart], np.diff(apart, append=len(ids))) & (new | (first >= LAST))
        rows = []
        for kind, which in ((1, later(ids, first)), (2, mixed)):
            i, r = ids[which], run[which]
            rows += [(k, kind, i[p].tobytes(), r[p].tobytes()) for k, p in split_by(i % groups)]
        return _table(rows, ("part", "kind", "ids", "run"))

    def look_closer(texts, verdicts):
        """Intervals already settled, for the documents' own group, and single strings of the other runs."""
        settled, mixed = {}, {}
        for kind, ids, run in zip(verdicts["kind"].to_pylist(), verdicts["ids"].to_pylist(), verdicts["run"].to_pylist(), strict=True):
            ids, run = np.frombuffer(ids, np.int64), np.frombuffer(run, np.uint64)
            for i, p in split_by(ids):
                (settled if kind == 1 else mixed).setdefault(i, []).append(run[p])
        rows, ids, string, bucket, at = [], [], [], [], []
        spans = []
        held = [*_texts(texts["id"], texts["data"], span)]
        for (i, data), base in zip(held, offsets([i for i, _ in held], [d for _, d in held]), strict=True):
            if i not in settled and i not in mixed:
                continue
            start, end, low, run, strings = runs(data, span)
            if i in settled:
                hit = np.isin(run, np.concatenate(settled[i]))
                spans.append((np.full(hit.sum(), i, np.int64), start[hit] + base, end[hit] + span - 1 + base))
            if i in mixed:
                hit = np.isin(run, np.concatenate(mixed[i]))
                size = (end - start)[hit]
                where = np.repeat(start[hit] - np.cumsum(size) + size, size) + np.arange(size.sum())
                ids.append(np.full(len(where), i, np.int64))
                string.append(strings[where])
                bucket.append(np.repeat(low[hit] >> HALF, size))
                at.append(where.astype(np.int64) + base)
        part = texts["part"][0].as_py() if len(texts) else 0
        ids, string, bucket, at = _collect(ids, np.int64), _collect(string, np.uint64), _collect(bucket, np.uint64), _collect(at, np.int64)
        order, _, first = first_holders(ids, string, bucket)
        gone = later(ids[order], first)
        again = order[gone]
        spans.append((ids[again], at[again], at[again] + span))
        rows.append((-1 - part, *(np.concatenate([s[k] for s in spans]).astype(np.int64).tobytes() for k in range(3)), b""))
        # all places of the first holder travel: each is removed if an earlier document turns up
        sent = np.sort(order[~gone])
        own = ((k, sent[p]) for k, p in split_by((string[sent] % np.uint64(buckets)).astype(np.int64)))
        rows += [(k, ids[p].tobytes(), at[p].astype(np.int32).tobytes(), string[p].tobytes(), bucket[p].astype(np.uint32).tobytes()) for k, p in own]
        return _table(rows, ("part", "ids", "at", "string", "bucket"))

    def settle_strings(table):
        part = table["part"][0].as_py()
        if part < 0:  # settled before
            return _table([(-1 - part, *(_joined(table, n, np.int64).tobytes() for n in ("ids", "at", "string")))], ("part", "ids", "at", "until"))
        ids, at = _joined(table, "ids", np.int64), _joined(table, "at", np.int32).astype(np.int64)
        order, _, first = first_holders(ids, _joined(table, "string", np.uint64), _joined(table, "bucket", np.uint32))
        hit = order[later(ids[order], first)]
        i, a = ids[hit], at[hit]
        return _table([(k, i[p].tobytes(), a[p].tobytes(), (a[p] + span).tobytes()) for k, p in split_by(i % groups)], ("part", "ids", "at", "until"))

    verdicts = keep(docs.select("id", "data").mapInArrow(send_runs, ENTRIES).groupBy("part").applyInArrow(settle_runs, "part int, kind int, ids binary, run binary"), "repeats-runs")
    closer = docs.select("part", "id", "data").groupBy("part").cogroup(verdicts.groupBy("part"))
    closer = closer.applyInArrow(look_closer, "part int, ids binary, at binary, string binary, bucket binary")
    return closer.groupBy("part").applyInArrow(settle_strings, FOUND)


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Removed bytes, less those of characters that are removed only in part."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(starts) or starts[0]:
        starts = np.concatenate([[0], starts])
    return np.repeat(np.logical_and.reduceat(gone, starts), np.diff(starts, append=len(data)))


def remove_repeats(docs: DataFrame, span: int = 50, *, texts: bool = False) -> DataFrame:
    """Remove every byte covered by a ``span``-byte string that also starts in a document with a smaller id.

    Overlaps count, matches never cross documents, and strings are judged on
    the input, not on what is left.  Returns one row per document: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` of the remaining bytes.  With ``texts=True`` it returns the
    input's own columns instead, ``text`` holding what is left; a character is
    then removed only if all its bytes are.

    A NULL text counts as empty.  Rows without a ``doc_id`` come after all
    others; rows that share an id are never removed for each other.
    """
    _, size = text_size(docs)
    groups, buckets = prime_from(max(223, size // GROUP_BYTES)), max(223, size // GROUP_BYTES)
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")) if texts else F.struct(F.col("doc_id").cast("long").alias("doc_id"))
    spread = F.lit(LAST) + F.pmod(F.xxhash64(F.col("text").cast("binary")), F.lit(SPREAD))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), spread).alias("id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"), F.isnull("text").alias("empty"), rest.alias("rest"))
    rows = rows.withColumn("part", F.pmod(F.col("id"), F.lit(groups)).cast("int"))
    found = keep(find_repeats(rows, groups, buckets, span), "repeats-found")

    def cut(left, right):
        where = {}
        ids, at, until = (_joined(right, n, np.int64) for n in ("ids", "at", "until"))
        for i, p in split_by(ids):
            where[i] = p
        out = []
        held = left["id"].to_pylist()
        data_of = [np.frombuffer(t.as_buffer(), np.uint8) for t in left["data"]]
        # as above, only texts that can hold a match have a place
        long = [k for k, data in enumerate(data_of) if len(data) >= span]
        base = dict(zip(long, offsets([held[k] for k in long], [data_of[k] for k in long]), strict=True))
        for k, (i, data) in enumerate(zip(held, data_of, strict=True)):
            gone = np.zeros(len(data), bool)
            if i in where and k in base:
                # intervals of other texts with this id lie wholly before or behind
                starts, ends = (np.clip(x[where[i]] - base[k], 0, len(data)) for x in (at, until))
                edge = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
                gone = np.cumsum(edge[:-1]) > 0
            if texts:
                out.append(data[~whole_characters(data, gone)].tobytes() if gone.any() else data.tobytes())
            else:
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        if texts:
            return pa.table({"data": pa.array(out, pa.binary()), "empty": left["empty"], "rest": left["rest"]})
        columns = list(zip(*out, strict=True)) if out else [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        ids_of = {"doc_id": pa.array([x["doc_id"] for x in left["rest"].to_pylist()], pa.int64())}
        return pa.table(ids_of | {n: pa.array(c, k) for n, c, k in zip(("n_bytes", "n_removed", "n_spans", "kept_sha256"), columns, kinds, strict=True)})

    pairs = rows.select("part", "id", "data", "empty", "rest").groupBy("part").cogroup(found.groupBy("part"))
    if texts:
        kind = T.StructType([T.StructField("data", T.BinaryType()), T.StructField("empty", T.BooleanType()), T.StructField("rest", rows.schema["rest"].dataType)])
        left = pairs.applyInArrow(cut, kind)
        text = F.when(~F.col("empty"), F.col("data").cast("string"))
        return left.select(*(text.alias("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns))
    return pairs.applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
