"""Session helpers: where jobs store the tables they write, and how input is dealt out.

Jobs write their tables under a shared folder. It is taken from the session
setting `waitlens.warehouse.dir`, else from `spark.checkpoint.dir` (the shared
folder a cluster names for checkpoints). Only a local-mode session with neither
setting gets a fresh folder of its own; on a cluster that is an error, because
a machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import hashlib
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens import __version__

WAREHOUSE_CONF = "waitlens.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
INPUT_PARTITIONS_CONF = "waitlens.input.partitions"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def storage_root(spark: SparkSession) -> str:
    """Root folder for written tables, read from the session settings."""
    root = _conf(spark, WAREHOUSE_CONF)
    if root:
        return root.rstrip("/")
    checkpoint = _conf(spark, CHECKPOINT_CONF)
    if checkpoint:
        root = checkpoint.rstrip("/") + "/waitlens"
    elif spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="waitlens-")
    else:
        raise RuntimeError(f"set {CHECKPOINT_CONF} (or {WAREHOUSE_CONF}) to a folder shared by the cluster")
    spark.conf.set(WAREHOUSE_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/_checkpoints")
    return root


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of one job's tables for one data folder and library version; rewriting replaces the earlier tables."""
    return f"{storage_root(spark)}/{job}/{hashlib.sha1(f'{source}|{__version__}'.encode()).hexdigest()[:12]}"


def run_concurrently(actions, max_workers: int = 4) -> list:
    """Run independent Spark actions as concurrent jobs and return their results in order.

    Small jobs (dimension tables, exports) then share the cluster instead of
    running one after another; errors are raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(action) for action in actions]
        return [f.result() for f in futures]


def spread_input(df: DataFrame) -> DataFrame:
    """Deal out row-level input over as many partitions as the setting `waitlens.input.partitions` says.

    Unset, which is the default, the input is read as its files lie. Setting it
    pays for one shuffle and helps only where a few small files feed many cores.
    """
    partitions = _conf(df.sparkSession, INPUT_PARTITIONS_CONF)
    return df.repartition(int(partitions)) if partitions else df


def dealt_out(df: DataFrame) -> DataFrame:
    """The same rows in partitions of even size, for costly work on a batch that lies in few of them.

    A batch cut out of a table by arrival time, or landed as one file, is otherwise
    read and worked on by one task.
    """
    return df.hint("rebalance")


def literal_rows(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A small table of driver-side values built from literals, without Python workers."""
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [
        F.struct(*[F.lit(v).cast(field.dataType).alias(field.name) for v, field in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs))).coalesce(1)
