"""Cluster utilities for shared scratch storage, caching and shipping code to executors."""

from __future__ import annotations

import atexit
import shutil
import sys
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet, inside the folder named by ``spark.checkpoint.dir``."""
    return f"{_run_folder.get() or _shared_folder(spark).rstrip('/')}/{label}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch data in a temporary directory that is deleted on exit.

    DataFrames are lazy and may depend on scratch data, so results must be written inside the block.
    """
    run_dir = scratch_path(spark, "run")
    token = _run_folder.set(run_dir)
    try:
        yield
    finally:
        _run_folder.reset(token)
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_dir)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back.

    This truncates lineage, makes the result resilient to executor loss, and gives the optimizer
    accurate size statistics for choosing join strategies.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def caching() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists DataFrames for reuse, and unpersist them on exit."""
    with ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            return df.persist()

        yield persist


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster, even if its executors have not scaled up yet."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def register_pickle_by_value() -> None:
    """Serialize this package's task-side helpers by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="cinderwind-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
