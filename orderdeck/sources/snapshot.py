"""Writing table versions, snapshots and schema evolution.

Parquet files are never changed in place: every write goes to a new folder,
and a snapshot is complete only once its marker has been written, last.
Readers that find no marker ignore the folder, so a job that dies half way
leaves nothing a reader would trust.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck.model import MENU_ITEMS, MONEY, MONTH_PARTITIONED, OPERATIONAL
from orderdeck.sources.tables import Snapshot, scan_table, table_path

#: Name of the completion marker folder inside a snapshot.
MARKER = "_COMPLETE"


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Write one table as ``<root>/<name>.parquet``; fails if it already exists.

    Order headers are partitioned by the month of ``created_at``, so date
    filters prune whole months; the partition column is dropped again on read.
    """
    writer_df = df.select(*OPERATIONAL[name].fieldNames())
    part = MONTH_PARTITIONED.get(name)
    if part:
        # few files for a small month, and several tasks for a large one
        writer_df = writer_df.withColumn(part, F.date_format("created_at", "yyyy-MM")).hint("rebalance", part)
        writer_df.write.mode("errorifexists").partitionBy(part).parquet(table_path(root, name))
    else:
        writer_df.write.mode("errorifexists").parquet(table_path(root, name))


def mark_complete(spark: SparkSession, root: str, tables: list[str]) -> None:
    """Write the completion marker of a snapshot folder (the last step)."""
    spark.createDataFrame(
        [(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), ",".join(tables))],
        "completed_at timestamp_ntz, tables string",
    ).coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/{MARKER}")


def write_snapshot(m: Snapshot, root: str, tables: list[str] | None = None) -> None:
    """Persist the (changed) tables of ``m`` into a new folder, marker last."""
    names = tables or [name for name, _ in m.items()]
    for name in names:
        write_table(m.table(name).select(*OPERATIONAL[name].fieldNames()), root, name)
    spark = m.users.sparkSession
    mark_complete(spark, root, names)


def read_written(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table written by :func:`write_table`, under its declared schema."""
    df = scan_table(spark, root, name)
    return df.select(*OPERATIONAL[name].fieldNames())


def insert_missing(table: DataFrame, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Append the ``rows`` whose natural ``key`` is absent from ``table``.

    Keys compare ignoring case, accents and surrounding white space; existing
    rows are never changed, so running it twice inserts nothing the second
    time.  New rows take ids after the table's highest id, in the order of
    ``rows``' column ``pos``.  Returns ``(new_table, flagged)`` where
    ``flagged`` is ``rows`` with a boolean ``inserted``.
    """
    from orderdeck.functions import fold_key

    asked = F.broadcast(rows.withColumn("_k", fold_key(key)))
    # only keys that are asked for are made distinct
    present = table.select(fold_key(key).alias("_k")).join(asked, "_k", "left_semi").distinct().withColumn("_present", F.lit(True))
    flagged = (
        asked.join(present, "_k", "left")
        .withColumn("inserted", F.col("_present").isNull())
        .drop("_k", "_present")
    )
    base = F.broadcast(table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base")).withColumn("_one", F.lit(1)))
    new = (
        flagged.filter("inserted").withColumn("_one", F.lit(1)).join(base, "_one")
        .withColumn("id", (F.col("_base") + F.col("pos")).cast("bigint"))
    )
    for field in table.schema.fields:
        if field.name not in new.columns:
            new = new.withColumn(field.name, F.lit(None).cast(field.dataType))
    return table.unionByName(new.select(*table.columns)), flagged


def evolve_menu_items(df: DataFrame) -> DataFrame:
    """Menu items in the declared column order, adding ``half_plate_price`` if absent.

    Files written before the half-plate price existed lack the column; it is
    added as NULL in its declared place (after ``price``).  Existing values
    are kept, and applying this to its own output changes nothing.
    """
    if "half_plate_price" not in df.columns:
        df = df.withColumn("half_plate_price", F.lit(None).cast(MONEY))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MENU_ITEMS.fields])
