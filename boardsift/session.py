"""Spark session setup and helpers for persisting intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from boardsift.sources.paths import SharedPath

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size estimates ignore how much text grows when decompressed and exploded. Broadcast only tiny
    # tables based on estimates, and rely on runtime shuffle statistics for the rest.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Pages compress about 10x, so even a small file is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Stored tables are read as lists of folders; a distributed listing job is not worth it for a few hundred.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Batches and micro-batches reuse more generated code than fits in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("boardsift").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily restrict broadcast joins to those based on hints or runtime shuffle statistics.

    Spark estimates a stored table's size from its compressed files and ignores the rows added by `explode`.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    with configured(
        spark,
        {
            adaptive_key: spark.conf.get(adaptive_key) or spark.conf.get(static_key),
            static_key: -1,
        },
    ):
        yield


def run_concurrently(*jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [future.result() for future in [pool.submit(job) for job in jobs]]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which every executor can reach.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = f"{tempfile.mkdtemp(prefix='boardsift-')}/shared"
        SharedPath(spark, checkpoint_dir).make_temporary_folder()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared folder. It is deleted when the application exits."""
    scratch_dir = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    SharedPath(spark, scratch_dir).make_temporary_folder()
    return f"{scratch_dir}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet so downstream reads of wide rows benefit from column pruning."""
    path = new_scratch_folder(rows.sparkSession, "staged")
    # Small row groups limit the writer's buffer size and let a file be split across tasks.
    writer = rows.write.option("parquet.block.size", 16 * 1024 * 1024)
    writer.parquet(path, partitionBy=partition_by, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
