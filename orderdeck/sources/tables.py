"""Reading the operational tables and change logs under their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderdeck.model import CHANGE_LOGS, MONTH_PARTITIONED, OPERATIONAL


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, *, strict: bool = False) -> DataFrame:
    """All rows of one table under its declared schema.

    With ``strict`` the file's own schema is compared first (a footer read, no
    data scan) and any missing, extra or retyped column fails the job.
    Otherwise columns absent from the file read as NULL, which is how older
    files without a later-added nullable column are read.
    """
    schema = OPERATIONAL.get(name) or CHANGE_LOGS.get(name)
    if schema is None:
        raise KeyError(f"unknown table {name!r}")
    path = table_path(root, name)
    part = MONTH_PARTITIONED.get(name)
    if strict:
        stored = spark.read.parquet(path).schema
        want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        have = [(f.name, f.dataType.simpleString()) for f in stored.fields if f.name != part]
        if sorted(want) != sorted(have):
            raise SchemaMismatch(f"{name}: stored {have} but declared {want}")
    if part:
        schema = T.StructType(schema.fields + [T.StructField(part, T.StringType(), True)])
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Snapshot:
    """The seven operational tables of one consistent point in time."""

    users: DataFrame
    menu_categories: DataFrame
    menu_items: DataFrame
    dining_tables: DataFrame
    dine_orders: DataFrame
    order_items: DataFrame
    payments: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **changed: DataFrame) -> "Snapshot":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changed)
        return Snapshot(**values)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def read_snapshot(spark: SparkSession, root: str, *, strict: bool = False) -> Snapshot:
    """Lazily scan the seven operational tables stored under ``root``."""
    return Snapshot(**{name: scan_table(spark, root, name, strict=strict) for name in OPERATIONAL})


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A change log with each ``seq`` once.

    Logs are delivered at least once, and rows sharing a ``seq`` are identical
    copies, so one row per ``seq`` is kept.  The de-duplication aggregates
    map-side first, so a heavily repeated ``seq`` is collapsed before the
    shuffle.
    """
    return dedupe_seq(scan_table(spark, root, name))


def dedupe_seq(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["seq"])
