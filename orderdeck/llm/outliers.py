"""Documents whose text statistics lie far from those of their kind.

Each document is a short vector of transformed statistics.  For every pair of
language and source, the minimum covariance determinant gives the centre and
spread of the most compact three quarters of its documents, so junk cannot
widen the norm it is judged by.  Documents beyond a Mahalanobis distance are
rejected.

The estimate is improved in concentration steps.  A step sums moments by group
and distance class, before any shuffle, so a group may have any size; the
subset is the nearest classes that hold enough documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.llm.common import keep

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
#: The transformed statistics, each with the least spread that its groups are given.
FEATURES = {"word_length": 0.06, "symbols": 0.15, "repeated_lines": 0.15, "repeated_words": 0.08, "capitals": 0.15}
D = len(FEATURES)
SUBSET, STEPS, CLASSES = 0.75, 4, 8
#: A group with fewer documents is judged by the norm of all documents of its language.
LEAST = 200
#: Median and 99.99 % point of a chi-square distribution with five degrees of freedom.
MEDIAN, FAR = 4.351, 25.74


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five words that is found twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        keys = (keys ^ ids[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    starts = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    edge = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
    return int((np.cumsum(edge) > 0).sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, repeated words, and capital letters A-Z."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    spaces = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
    return len(words), len(text) - spaces, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words), capitals


def _vector() -> Column:
    """The transformed statistics; short texts are drawn towards ordinary values."""
    words, chars = F.col("n_words") + 30, F.col("word_chars") + 150
    return F.array(
        F.log(chars / words),
        F.asinh(F.col("n_symbols") * 20 / chars),
        F.asinh(F.col("n_dup_lines") * 40 / words),
        F.col("n_repeat_words") / words,
        F.asinh(F.col("n_capitals") * 4 / chars),
    )


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` under the inverse spread ``inverse``, row by row."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(D)]
    return sum((F.col("inverse")[i * D + j] * off[i] * off[j] for i in range(D) for j in range(D)), F.lit(0.0))


def _classes(rows: DataFrame, norms: DataFrame) -> DataFrame:
    """Moments of each group by classes of distance."""
    near = rows.join(norms, "kind").withColumn("far", F.floor(F.log2(_distance() + 1e-6) * CLASSES).cast("int"))
    sums = [F.sum(F.col("x")[i]) for i in range(D)]
    products = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(D) for j in range(D)]
    return near.groupBy("kind", "far").agg(F.count("x").alias("n"), F.array(*sums).alias("s"), F.array(*products).alias("p"))


def _concentrate(group: pd.DataFrame) -> pd.DataFrame:
    """Centre and inverse spread of the nearest classes that hold enough documents."""
    group = group.sort_values("far")
    held = group.n.cumsum().to_numpy()
    last = int(np.searchsorted(held, SUBSET * held[-1]))
    part = group.iloc[: last + 1]
    n = part.n.sum()
    centre = np.stack(part.s).sum(axis=0) / n
    spread = np.stack(part.p).sum(axis=0).reshape(D, D) / n - np.outer(centre, centre)
    inverse = np.linalg.inv(spread + np.diag(np.square([*FEATURES.values()])))
    return pd.DataFrame({"kind": [group.kind.iloc[0]], "centre": [centre], "inverse": [inverse.ravel()]})


def _scale(group: pd.DataFrame) -> pd.DataFrame:
    """How far the median document may lie beyond what a normal distribution has there."""
    group = group.sort_values("far")
    held = group.n.cumsum().to_numpy()
    middle = group.far.iloc[int(np.searchsorted(held, held[-1] / 2))]
    return pd.DataFrame({"kind": [group.kind.iloc[0]], "scale": [max(1.0, 2 ** ((middle + 1) / CLASSES) / MEDIAN)]})


def judge_statistics(docs: DataFrame) -> DataFrame:
    """Text statistics and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than ten words, or
    over a fifth of them repeated), ``kept`` and ``distance``, the squared
    distance from documents of the same kind.  Words end at ASCII white space.  A
    NULL or empty text has no words and fails; a missing language or source is a
    kind of its own.  Only documents that pass the base rules shape the norms.
    """

    def count(batches):
        for batch in batches:
            rows = np.array([statistics(t) for t in batch["text"].to_pylist()], np.int64).reshape(-1, 6)
            yield pa.record_batch([batch["doc_id"], batch["lang"], batch["source"], *(pa.array(c) for c in rows.T)], names)

    names = ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
    kinds = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(c) for c in ("lang", "source")]
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *kinds, F.col("text").cast("string").alias("text"))
    counted = counted.mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{n} long" for n in names[3:]))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = keep(counted.withColumn("base_failed", failed).withColumn("x", _vector()), "outliers-counted")

    sizes = counted.filter("not base_failed").groupBy("lang", "source").count()
    own, whole, large = F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.col("count") >= LEAST
    # large sources shape their own norm, and that of their language where small ones need it
    needed = F.min("count").over(Window.partitionBy("lang")) < LEAST
    shapes = F.array_compact(F.array(F.when(large, own), F.when(needed, whole)))
    named = sizes.select("lang", "source", F.when(large, own).otherwise(whole).alias("kind"), shapes.alias("shapes"))
    rows = counted.join(named, ["lang", "source"], "left")
    passed = rows.filter("not base_failed").select(F.explode("shapes").alias("kind"), "x")
    # the first norm: medians, with the least spreads
    middle = [F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(D)]
    diagonal = np.diag([1 / s**2 for s in FEATURES.values()]).ravel().tolist()
    norms = keep(passed.groupBy("kind").agg(F.array(*middle).alias("centre")).withColumn("inverse", F.array(*map(F.lit, diagonal))), "outliers-norms")
    for _ in range(STEPS):
        norms = keep(_classes(passed, norms).groupBy("kind").applyInPandas(_concentrate, "kind string, centre array<double>, inverse array<double>"), "outliers-norms")
    scales = _classes(passed, norms).groupBy("kind").applyInPandas(_scale, "kind string, scale double")
    norms = keep(norms.join(scales, "kind"), "outliers-norms")
    out = rows.join(norms, "kind", "left").withColumn("distance", _distance() / F.col("scale"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= FAR, F.lit(True))
    return out.select("doc_id", *names[3:8], "base_failed", kept.alias("kept"), "distance")
