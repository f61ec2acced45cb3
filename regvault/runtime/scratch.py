"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from regvault.runtime.folders import Location

_scratch_dirs: dict[str, str] = {}
_scratch_dirs_lock = threading.Lock()
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under `spark.checkpoint.dir` that lasts until the application ends."""
    if scratch_dir := _scoped_scratch_dir.get():
        return f"{scratch_dir}/{label}-{uuid4().hex}"
    with _scratch_dirs_lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        if checkpoint_dir not in _scratch_dirs:
            scratch_dir = Location(spark, f"{checkpoint_dir}/regvault-{uuid4().hex}")
            scratch_dir.create_temporary_folder()
            _scratch_dirs[checkpoint_dir] = str(scratch_dir)
    return f"{_scratch_dirs[checkpoint_dir]}/{label}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch paths allocated inside this context."""
    scratch_dir = Location(spark, new_scratch_path(spark, "block"))
    with scratch_dir.as_temporary_folder():
        token = _scoped_scratch_dir.set(str(scratch_dir))
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `frame` to scratch storage as Parquet and read it back.

    Besides truncating lineage, this gives Spark accurate size statistics, so later joins
    broadcast the result only if its actual size is below `spark.sql.autoBroadcastJoinThreshold`.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="regvault-"))
    return sc.getCheckpointDir()
