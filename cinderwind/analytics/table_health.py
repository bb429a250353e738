"""Compaction and read-fallback reports for the weather tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from cinderwind.sources.parquet_table import ParquetTable
from cinderwind.sources.tables import Table, read_with_fallback
from cinderwind.workspace import materialize


def compact_with_report(silver: ParquetTable) -> DataFrame:
    """Compact archived weather silver and return post-compaction row statistics and file counts per partition."""
    files_before = materialize(silver.files(), "files").withColumnRenamed(
        "path", "old_file"
    )
    silver.compact()
    files = files_before.unionByName(
        silver.files().withColumnRenamed("path", "new_file"), allowMissingColumns=True
    )
    return (
        silver.read()
        .unionByName(files, allowMissingColumns=True)
        .groupBy(*silver.partition_by)
        .agg(
            *_row_counts(),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
            count("old_file").alias("files_before"),
            count("new_file").alias("files_after"),
        )
    )


def build_fallback_report(sources: Mapping[str, Table]) -> DataFrame:
    """Report which weather table training would load, with its row count, station count and latest record ID."""
    source, df = read_with_fallback(sources)
    return df.agg(
        lit(source).alias("source_used"),
        *_row_counts(),
        F.max("record_id").alias("last_record_id"),
    )


def _row_counts() -> list[Column]:
    return [
        count("record_id").alias("n_rows"),
        count_distinct("station").alias("n_stations"),
    ]
