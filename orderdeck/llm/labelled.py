"""Labelled documents: which ones may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(column: str = "doc_id") -> Column:
    """True for the third of all ids whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of up to ``most`` documents that are not held out.

    The sample follows a hash of the ids; only the ids and labels of the
    sample are sent around, so no text moves before it is chosen.
    """
    known = labels.filter(~held_out() & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = known.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("_id"), "_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select(F.coalesce("text", F.lit("")).alias("text"), "label")
