from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, when

from cinderwind.llm.stages import run_stages
from cinderwind.workspace import materialize
from tests.llm.corpus import documents
from tests.support import values


def make_append_stage(suffix, calls):
    def stage(spark, docs, data_dir):
        calls.append(suffix)
        return docs.withColumn("text", concat("text", lit(suffix)))

    return suffix, stage


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    def failing_stage(spark, docs, data_dir):
        return docs.withColumn(
            "text",
            when(col("doc_id") == 1, raise_error("stopped")).otherwise("half done"),
        )

    calls = []
    docs = documents(spark, "xy")
    dirs = (str(tmp_path / "data"), str(tmp_path / "work"))
    stages = [make_append_stage(suffix, calls) for suffix in "abc"]
    with pytest.raises(Exception, match="stopped"):
        run_stages([stages[0], ("b", failing_stage), stages[2]], docs, *dirs)
    for _ in range(2):
        assert values(run_stages(stages, docs, *dirs), "text") == ["xabc", "yabc"]
        assert calls == ["a", "b", "c"]


def test_runs_without_work_dir_are_isolated(spark, tmp_path):
    for text in "xy":
        assert values(
            run_stages(
                [make_append_stage("a", [])], documents(spark, text), str(tmp_path)
            ),
            "text",
        ) == [f"{text}a"]


def test_rejects_work_dir_from_another_corpus(spark, tmp_path):
    stages = [make_append_stage("a", [])]
    docs = documents(spark, [])
    work_dir = str(tmp_path / "work")
    assert (
        run_stages(stages, docs, str(tmp_path / "one"), work_dir).dtypes == docs.dtypes
    )
    with pytest.raises(ValueError, match="holds the stages of"):
        run_stages(stages, docs, str(tmp_path / "other"), work_dir)


def test_scratch_files_are_deleted_after_stage(spark, tmp_path):
    scratch_files = []

    def materializing_stage(spark, docs, data_dir):
        materialized_df = materialize(docs, "copy")
        scratch_files.extend(
            Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()
        )
        assert all(file.exists() for file in scratch_files)
        return materialized_df

    assert values(
        run_stages(
            [("copy", materializing_stage)], documents(spark, "x"), str(tmp_path)
        ),
        "text",
    ) == ["x"]
    assert scratch_files and not any(file.exists() for file in scratch_files)
