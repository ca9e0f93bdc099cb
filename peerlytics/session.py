"""Session helpers: the shared work folder and a session builder for local runs.

Jobs that write snapshots, quarantines or stream output put them under the folder that the
cluster names in ``spark.checkpoint.dir``. That folder must be on shared storage (HDFS, an object
store) so that any executor, and a restarted job, sees the same files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

T = TypeVar("T")
R = TypeVar("R")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, wiring it into the SparkContext.

    The folder comes from ``spark.checkpoint.dir`` (a static setting, given when the session is
    built). On a cluster the setting is required. A local session without one (a laptop or a
    test run) gets a fresh folder of its own, since there is only one machine to share it with.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="peerlytics-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
        configured = sc.getCheckpointDir() or configured
    return configured.rstrip("/")


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, so later steps and retried tasks read files
    instead of recomputing, but computes ``df`` only once: an eager ``checkpoint()`` of an
    uncached input runs it twice (once to count, once to write), and stores rows rather than
    columns. Values that are not deterministic (row positions, partition ids) are fixed by it.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/peerlytics/stages/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_parallel(work: Callable[[T], R], items: Iterable[T], workers: int = 10) -> list[R]:
    """``[work(item) for item in items]``, with the calls made from a pool of threads.

    Each call submits its own Spark jobs; submitted together, the jobs of independent tables
    share the cluster instead of queueing behind each other, so a small table does not wait for
    a big one and fixed per-job costs overlap. Results keep the order of ``items``.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(work, items))


def work_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/peerlytics/{job}/{uuid.uuid4().hex}"


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    app: str = "peerlytics",
    checkpoint: str | None = None,
    driver_memory: str = "4g",
) -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UI off, UTC). In local
    mode the driver's heap is the executors' heap, so ``driver_memory`` sizes both."""
    builder = SparkSession.builder.config("spark.driver.memory", driver_memory)
    if checkpoint:
        builder = builder.config(CHECKPOINT_KEY, checkpoint)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
