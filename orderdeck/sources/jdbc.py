"""Parallel extract of an operational table from the ordering database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck.model import OPERATIONAL

#: Source table names that differ from ours.
SOURCE_NAMES = {"dining_tables": "restaurant_tables", "dine_orders": "orders"}


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    partitions: int,
    lower_id: int,
    upper_id: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one table in ``partitions`` parallel id ranges, under its declared schema.

    Each task reads one range of ``id`` between ``lower_id`` and ``upper_id``
    (rows outside fall into the first and last ranges), so the extract scales
    with the number of executors instead of one connection reading everything.
    Only the declared columns are selected, which leaves out the users'
    password hashes; the columns are cast to the declared types.
    """
    schema = OPERATIONAL[name]
    cols = ", ".join(schema.fieldNames())
    query = f"(SELECT {cols} FROM {SOURCE_NAMES.get(name, name)}) extract_{name}"
    df = spark.read.jdbc(
        url, query, column="id", lowerBound=lower_id, upperBound=upper_id, numPartitions=partitions,
        properties=properties or {},
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
