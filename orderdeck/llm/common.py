"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck.session import materialize, work_dir

#: Stands for a missing document id inside an operator: such rows come last.
NO_ID = (1 << 63) - 1

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each job's shuffle files when the job ends, not when the driver collects garbage."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    A lost executor then costs a re-read of files instead of the whole plan.
    """
    spark = df.sparkSession
    with short_lived_shuffles(spark):
        return materialize(df, work_dir(spark, name))


def id_column(name: str = "doc_id") -> Column:
    """The id as a long; rows without one share the largest value."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def restore_id(name: str) -> Column:
    """The inverse of :func:`id_column`."""
    return F.when(F.col(name) != NO_ID, F.col(name))


def text_key(name: str = "text") -> Column:
    """Tells different texts under one id, or without any, apart."""
    return F.xxhash64(F.col(name).cast("string"))


def text_size(docs: DataFrame, column: str = "text") -> tuple[int, int]:
    """Rows and UTF-8 bytes of a text column."""
    row = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(column))).first()
    return row[0], row[1] or 0


def prime_from(n: int) -> int:
    """The smallest prime of at least ``n``: ids with any common step then spread over that many groups."""
    n = max(2, n)
    while any(n % k == 0 for k in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def split_by(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the positions that hold it."""
    if not len(keys):
        return
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for part in np.split(order, cuts):
        yield int(keys[part[0]]), part
