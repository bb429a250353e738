"""Run corpus stages sequentially with checkpoints, so an interrupted job resumes after the last completed stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cinderwind.sources.folders import Folder
from cinderwind.workspace import scratch_path, temporary_scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Marker files that record the work directory's source path and each stage's successful attempt.
_SOURCE, _FINISHED = "_SOURCE", "_FINISHED"


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Run each named stage on the previous stage's Parquet output and return the final table.

    Outputs go to ``work_dir``, which defaults to a new scratch directory. Completed stages are skipped, so use a new
    directory if the documents or stages change. A directory already used for a different ``data_dir`` is rejected.
    Each attempt writes to its own subdirectory, and interrupted attempts are not cleaned up. A stage's other
    scratch data is deleted as soon as its output is written.
    """
    spark = docs.sparkSession
    work_folder = Folder(spark, work_dir or scratch_path(spark, "stages"))
    _claim_work_dir(work_folder, Folder(spark, data_dir).path)
    for name, stage in stages:
        marker = f"{name}/{_FINISHED}"
        if not work_folder.exists(marker):
            attempt_id = uuid4().hex
            with temporary_scratch(spark):
                stage(spark, docs, data_dir).write.parquet(
                    f"{work_folder.path}/{name}/{attempt_id}"
                )
            work_folder.write_text(marker, attempt_id)
        docs = spark.read.parquet(
            f"{work_folder.path}/{name}/{work_folder.read_text(marker)}"
        )
    return docs


def _claim_work_dir(work_folder: Folder, source: str) -> None:
    if not work_folder.exists(_SOURCE):
        work_folder.write_text(_SOURCE, source)
    elif (recorded_source := work_folder.read_text(_SOURCE)) != source:
        raise ValueError(
            f"{work_folder.path} holds the stages of {recorded_source}, not of {source}."
        )
