"""Helpers for materializing intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.filesystem import FileSystem

# Stored as a Spark local property so that each thread and streaming query has its own workspace.
_WORKSPACE_KEY = "tickloom.workspace"

# Parquet readers load thousands of rows per batch, but a batch never exceeds one row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_root = tempfile.mkdtemp(prefix="tickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Redirect the block's intermediate tables to a temporary directory that is deleted on exit.

    Results needed after the block must be written elsewhere before it exits.
    """
    sc = spark.sparkContext
    previous_workspace = sc.getLocalProperty(_WORKSPACE_KEY)
    with FileSystem(spark, get_scratch_root(spark)).temporary_folder() as workspace_dir:
        sc.setLocalProperty(_WORKSPACE_KEY, workspace_dir)
        try:
            yield workspace_dir
        finally:
            sc.setLocalProperty(_WORKSPACE_KEY, previous_workspace)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the innermost `workspace`, or under the scratch root if none is active."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _WORKSPACE_KEY
    ) or get_scratch_root(spark)
    return f"{parent_dir}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, label: str, has_large_rows: bool = False) -> DataFrame:
    """Materialize the DataFrame to Parquet and read it back, so later scans benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**(_SMALL_ROW_GROUP_OPTIONS if has_large_rows else {})).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def built(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` to Parquet and clean up the intermediate tables it created."""
    path = new_scratch_path(spark, label)
    with workspace(spark):
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_stats(rows: DataFrame) -> DataFrame:
    """Write a derived dimension table and read it back so the optimizer has accurate size statistics.

    Spark then broadcasts it if it is below the session's broadcast threshold, which avoids
    shuffling the other side of the join. Otherwise both sides are shuffled.
    """
    return written(rows, "dimension")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across multiple outputs and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
