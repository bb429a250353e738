"""A common table interface, independent of storage format."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

TARGET_FILE_BYTES = 128 * 1024 * 1024

Transform = Callable[[DataFrame], DataFrame]


class TableNotFoundError(LookupError):
    """Raised when the path does not exist or contains no table."""


class Table(ABC):
    """A path-based table that supports one writer at a time. ``partition_by`` applies when the table is created."""

    format: str

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = tuple(partition_by)
        self.declared: StructType | None = None

    @abstractmethod
    def read(self, touched: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions present in ``touched``."""

    @abstractmethod
    def stream(self, max_bytes: int) -> DataFrame:
        """Stream existing rows and later appends, in micro-batches of up to ``max_bytes`` (at least one file)."""

    @abstractmethod
    def rewrite(self, touched: DataFrame, transform: Transform) -> None:
        """Apply ``transform`` to the partitions present in ``touched`` and overwrite them with the result.

        Output rows that belong to other partitions are appended to those partitions.
        """

    @abstractmethod
    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge small files without changing the data."""

    @abstractmethod
    def recover(self) -> None:
        """Complete an interrupted rewrite or compaction. Writers call this before reading."""

    def declare(self, schema: StructType) -> None:
        """Declare the table's schema, so that reads return an empty DataFrame until the table exists."""
        self.declared = schema.toNullable()

    def append(self, df: DataFrame) -> None:
        """Append rows with schema evolution. New columns are null for existing rows."""
        self._writer(df).option("mergeSchema", True).save(self.path, mode="append")

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not yet in their partition, using null-safe equality. Safe to interrupt and retry."""
        self.recover()
        existing_keys_df = self.read(touched=df).select(
            struct(*keys).alias("_stored_key")
        )
        self._append_whole(
            df.join(existing_keys_df, struct(*keys) == col("_stored_key"), "anti")
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the data and schema with ``df``, which must not read from this table."""
        options = {"overwriteSchema": True, "partitionOverwriteMode": "static"}
        self._writer(df).options(**options).save(self.path, mode="overwrite")

    def sink(self, df: DataFrame, last_batch_id: int) -> DataStreamWriter:
        """Return an exactly-once append writer. ``last_batch_id`` is the checkpoint's latest batch ID, or -1 if none."""
        writer = (
            self._balanced(df)
            .writeStream.format(self.format)
            .partitionBy(*self.partition_by)
        )
        return writer.options(path=self.path, mergeSchema=True)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``. An updated row must be in the same partition as the row it replaces."""
        self.rewrite(
            df,
            lambda existing_df: existing_df.join(df, list(keys), "anti").unionByName(
                df
            ),
        )

    def _append_whole(self, df: DataFrame) -> None:
        """Append so that an interrupted write is either completed by ``recover`` or never becomes visible."""
        self.append(df)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = self._balanced(df).write.format(self.format)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance before writing to avoid small files and split large partitions across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _no_rows(self, schema: StructType | None) -> DataFrame:
        if schema is None:
            raise TableNotFoundError(f"There is no table at {self.path}.")
        return self.spark.createDataFrame([], schema).limit(0)


def read_with_fallback(sources: Mapping[str, Table]) -> tuple[str, DataFrame]:
    """Return the name and DataFrame of the first table that exists, even if it is empty.

    Only a missing table triggers a fallback. An unreadable table raises an error,
    so that it is never silently replaced by stale data.
    """
    for name, table in sources.items():
        try:
            return name, table.read()
        except TableNotFoundError:
            continue
    attempted_sources = ", ".join(
        f"{name} ({table.path})" for name, table in sources.items()
    )
    raise TableNotFoundError(f"No source could be loaded; tried {attempted_sources}.")
