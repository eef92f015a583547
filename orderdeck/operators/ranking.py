"""Positions within a few very large groups, without a one-task window.

``row_number()`` over ``Window.partitionBy(group)`` sends a whole group to a
single task.  For queues where one group holds most of the rows (the served
queue holds most orders), rows are numbered within buckets that the data itself
gives, such as hours, and the sizes of the buckets before it give each bucket
its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_position(df: DataFrame, group_cols: list[str], order_cols: list[str], bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group.

    Rows are ordered ascending by ``order_cols``, which together with
    ``group_cols`` must identify a row.  ``bucket`` must not fall as
    ``order_cols`` rise; neither it nor the groups may be NULL.  It depends on the
    row alone, so counts and rows agree however often either is computed.
    """
    keys = [*group_cols, "_bucket"]
    placed = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*keys).count().withColumn("_offset", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    numbered = placed.withColumn("_nth", F.row_number().over(within)).join(sizes.drop("count"), keys)
    return numbered.withColumn(name, (F.col("_offset") + F.col("_nth")).cast("bigint")).drop("_bucket", "_nth", "_offset")
