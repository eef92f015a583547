"""Near duplicates by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most ``2 r`` bits have a value between them
that differs from either in at most ``r`` bits.  So every fingerprint emits
all variants within ``r`` bits, and fingerprints with a common variant are
linked; none needs a comparison with all others.

For 64 bits and ``r = 2`` that is 2,081 variants each.  They are dealt out by
their leading bits, and those that share these bits travel as one row: the
task that receives the row spells out the remaining bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.common import id_column, keep, restore_id, text_key
from orderdeck.llm.components import components

SLICE = 1 << 23


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash over word shingles; words end at ASCII white space and A-Z count as a-z."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    stops = ends[min(shingle, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), stops.tolist(), strict=True)])
    ones = np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(n, 8)
    for k in range(0, n, 1 << 16):
        ones += np.unpackbits(rows[k : k + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def masks(bits: int, most: int) -> list[int]:
    """All values of ``bits`` bits with at most ``most`` of them set."""
    return [sum(1 << b for b in c) for k in range(most + 1) for c in combinations(range(bits), k)]


def linked(values: np.ndarray, prefix: int, lead: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a variant with the leading bits ``prefix``; a spanning forest of them."""
    low = 64 - lead
    away = np.bitwise_count((values >> np.uint64(low)) ^ np.uint64(prefix))
    rest = values & np.uint64((1 << low) - 1)
    parts = [(np.flatnonzero(away == d), np.array(masks(low, radius - d), np.uint64)) for d in range(radius + 1)]
    total = sum(len(w) * len(m) for w, m in parts)
    slices = -(-total // SLICE)
    label = np.arange(len(values))
    for s in range(slices):
        variants, owners = [], []
        for which, mask in parts:
            for k in range(0, len(which), 4096):
                own = which[k : k + 4096]
                v = (rest[own][:, None] ^ mask[None, :]).ravel()
                o = np.repeat(own.astype(np.int32), len(mask))
                if slices > 1:
                    here = (v * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(slices) == s
                    v, o = v[here], o[here]
                variants.append(v)
                owners.append(o)
        variants, owners = np.concatenate(variants), np.concatenate(owners)
        order = np.sort(variants)
        twice = np.unique(order[1:][order[1:] == order[:-1]])
        if not len(twice):
            continue
        at = np.minimum(np.searchsorted(twice, variants), len(twice) - 1)
        hit = np.flatnonzero(twice[at] == variants)
        at, owners = at[hit], owners[hit]
        order = np.argsort(at, kind="stable")
        owners, begins = owners[order], np.flatnonzero(np.diff(at[order], prepend=-1))
        sizes = np.diff(begins, append=len(owners))
        while True:  # the lowest label of each meeting point, until nothing moves
            lowest = np.repeat(np.minimum.reduceat(label[owners], begins), sizes)
            new = label.copy()
            np.minimum.at(new, label[owners], lowest)
            np.minimum.at(new, owners, lowest)
            new = new[new]
            if (new == label).all():
                break
            label = new
    moved = np.flatnonzero(label != np.arange(len(values)))
    return values[moved], values[label[moved]]


def link_fingerprints(values: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``bits``) within ``distance`` bits of each other."""
    if distance % 2:
        raise ValueError("the distance must be even, twice the radius of the variants")
    radius = distance // 2
    lead = min(32, max(8, (values.count() // 1000).bit_length()))
    low = 64 - lead

    def meet(table: pa.Table) -> pa.Table:
        a, b = linked(table["bits"].to_numpy().view(np.uint64), table["prefix"][0].as_py(), lead, radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    flips = F.array(*(F.lit(m) for m in masks(lead, radius)))
    sent = values.select("bits", F.explode(flips).alias("flip"))
    sent = sent.select("bits", F.shiftrightunsigned("bits", low).bitwiseXOR(F.col("flip")).alias("prefix"))
    return sent.groupBy("prefix").applyInArrow(meet, "a long, b long")


def group_rows(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``id``, ``key`` (of the text), ``bits`` and ``component`` (the smallest ``id`` and ``key`` of the group) of every row."""

    def sign(batches):
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.record_batch({"id": batch["id"], "key": batch["key"], "bits": bits.view(np.int64)})

    rows = docs.select(id_column().alias("id"), text_key().alias("key"), F.col("text").cast("string").alias("text"))
    signed = keep(rows.mapInArrow(sign, "id long, key long, bits long"), "simhash-signed")
    distinct = keep(signed.groupBy("bits").agg(F.min(F.struct("id", "key")).alias("first")), "simhash-distinct")
    groups = components(link_fingerprints(distinct, distance)).withColumnRenamed("node", "bits")
    rooted = distinct.join(groups, "bits", "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = rooted.join(smallest, "root").select("bits", "component")
    return signed.join(named, "bits")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links of
    at most ``distance`` differing bits.  A text without words (NULL or empty
    too) has fingerprint zero and is linked like any other; rows without an id
    take part and get a NULL ``doc_id``.
    """
    out = group_rows(docs, shingle, distance).select("id", "bits", F.col("component.id").alias("component"))
    return out.select(restore_id("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), restore_id("component").alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Rows without an id come last.  Of different texts under that smallest id
    the one with the smallest hash stays; rows alike in both all stay.
    """
    groups = group_rows(docs, shingle, distance)
    gone = groups.filter((F.col("id") != F.col("component.id")) | (F.col("key") != F.col("component.key"))).select(F.col("id").alias("_id"), F.col("key").alias("_key")).distinct()
    return docs.join(gone.alias("gone"), (id_column() == F.col("gone._id")) & (text_key() == F.col("gone._key")), "left_anti")
