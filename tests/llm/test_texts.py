import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from cinderwind.llm import texts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, collect_sorted_rows

CORES = 6


@pytest.fixture
def scan_of(spark, tmp_path, monkeypatch):
    """Return a function that writes a corpus to Parquet files of one row group each and reads it back.

    The minimum task size and default parallelism are patched so this small corpus qualifies for repartitioning.
    """
    monkeypatch.setattr(texts, "_BYTES_WORTH_A_TASK", 1000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", CORES)
    contents = [*EDGE_CASE_TEXTS, *(generate_prose(n, 100) for n in range(111))]
    table = pa.table({"doc_id": range(len(contents)), "text": contents})

    def scan(n_files: int):
        rows_per_file = len(table) // n_files
        for n in range(n_files):
            pq.write_table(
                table.slice(n * rows_per_file, rows_per_file), tmp_path / f"{n}.parquet"
            )
        return spark.read.parquet(str(tmp_path))

    return scan


def test_single_row_group_is_repartitioned_evenly_across_cores(scan_of):
    df = scan_of(1)
    repartitioned_df = texts.ensure_parallelism(df)
    assert [
        row["count"]
        for row in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ] == [20] * CORES
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(df)


def test_skips_shuffle_when_file_count_is_half_core_count(scan_of):
    df = scan_of(CORES // 2)
    assert texts.ensure_parallelism(df) is df


def test_skips_shuffle_and_file_listing_for_large_table(scan_of, monkeypatch):
    df = scan_of(1)
    monkeypatch.setattr(texts, "_ROW_GROUP_BYTES", 2000)
    monkeypatch.setattr(
        type(df), "inputFiles", lambda _: pytest.fail("The files were listed.")
    )
    assert texts.ensure_parallelism(df) is df
