"""Session helpers: settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are written for.  Adaptive execution re-plans joins and
#: coalesces partitions at run time and splits skewed join partitions; scan
#: splits and shuffle partitions aim at about 256 MB each, which keeps every
#: task's share in executor memory at any data size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # state of the live views on local disk, not in executor memory
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_shuffle_partitions(input_bytes: int, target_bytes: int = 256 << 20) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for an input of ``input_bytes``.

    Adaptive execution coalesces small partitions afterwards, so starting
    high is cheap; starting low leaves tasks that spill.  About 400,000 for
    100 TB at the default target.
    """
    return max(8, -(-input_bytes // target_bytes))


@contextmanager
def shuffles_for(df: DataFrame, rows_per_task: int = 1_000_000) -> Iterator[None]:
    """Shuffle into enough partitions for all rows of ``df`` until the end of the block.

    A session's fixed number of partitions gives each task more to sort and hash
    as tables grow.  Partitions are merged up to 16 MB only, as rows of a few ids
    take far more room in memory than in a shuffle.  Only jobs that run inside
    the block are affected, and none starts with fewer partitions than before.
    """
    conf = df.sparkSession.conf
    first, merged = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {key: conf.get(key, None) for key in (first, merged)}
    least = int(before[first] or conf.get("spark.sql.shuffle.partitions"))
    conf.set(first, str(max(least, -(-df.count() // rows_per_task))))
    conf.set(merged, "16m")
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("orderdeck")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def one_machine(master: str) -> bool:
    """Whether the driver and all tasks run in one process."""
    return master == "local" or master.startswith("local[")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this names shared storage and is used as is, and must be set:
    executors cannot see each other's disks.  Only a local session without it
    gets a fresh folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured and not one_machine(sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="orderdeck-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/orderdeck/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str, *, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage.

    Used where a result feeds several outputs or a long plan: a lost executor
    then re-reads the written files instead of recomputing the whole plan.
    """
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)
