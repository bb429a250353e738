"""Plain partitioned Parquet tables, written by Spark's batch and streaming writers and readable by any engine.

Spark deletes existing data before overwriting it. To avoid data loss, a rewrite stages the new partitions next to
the table before replacing any, and the next run completes an interrupted rewrite. Readers ignore files missing from
the streaming sink's metadata log, so a table written by a stream accepts no other writes.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cinderwind.sources.folders import Folder
from cinderwind.sources.tables import TARGET_FILE_BYTES, Transform, Table

_SINK_LOG = "_spark_metadata"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker files in a staging directory. _READY marks staging as complete and lists the partitions to replace;
# _FINISHED marks the staged data as committed to the table.
_READY, _FINISHED = "_READY", "_FINISHED"


class WriterConflictError(RuntimeError):
    """Raised when a conflict with another writer would discard this write or hide existing rows."""


class ParquetTable(Table):
    format = "parquet"

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._folder = Folder(spark, path)
        self._staging = Folder(spark, f"{self._folder.path}.staged")
        # An empty partitioned write produces no files to infer the schema from.
        self._last_written: StructType | None = None
        super().__init__(
            spark,
            self._folder.path,
            _infer_partition_columns(self._folder, partition_by),
        )

    def read(self, touched: DataFrame | None = None) -> DataFrame:
        if touched is None or not self.partition_by:
            return self._scan([""])
        partitions = self._partitions_of(touched)
        if self._folder.exists(_SINK_LOG):
            return self._scan([""]).filter(
                self._partition_name().isin(list(map(unquote, partitions)))
            )
        return self._scan(partitions)

    def stream(self, max_bytes: int) -> DataFrame:
        schema = self.read().schema
        # The file source expects partition columns last, in directory order.
        ordered_fields = [
            *(f for f in schema if f.name not in self.partition_by),
            *(schema[n] for n in self.partition_by),
        ]
        reader = self.spark.readStream.schema(StructType(ordered_fields)).option(
            "maxBytesPerTrigger", max_bytes
        )
        return reader.parquet(self.path).select(*schema.names)

    def overwrite(self, df: DataFrame) -> None:
        if any(
            "=" not in name and not name.endswith(".parquet")
            for name in self._folder.glob("[^_.]*")
        ):
            raise FileExistsError(f"{self.path} holds something other than a table.")
        super().overwrite(df)

    def sink(self, df: DataFrame, last_batch_id: int) -> DataStreamWriter:
        committed_batch_ids = [
            int(name.split("/")[1].split(".")[0])
            for name in self._folder.glob(f"{_SINK_LOG}/[0-9]*")
        ]
        if max(committed_batch_ids, default=-1) > last_batch_id:
            raise WriterConflictError(
                f"{self.path} belongs to another checkpoint, so batches would be skipped."
            )
        if not self._folder.exists(_SINK_LOG) and self._partitions():
            raise WriterConflictError(
                f"{self.path} holds rows of batch jobs, which a stream's log would hide."
            )
        self._last_written = df.schema.toNullable()
        return super().sink(df, last_batch_id)

    def rewrite(self, touched: DataFrame, transform: Transform) -> None:
        self.recover()
        replaced_partitions = self._partitions_of(touched)
        self._replace(replaced_partitions, transform(self._scan(replaced_partitions)))

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions that have at least 1.5 times the number of files needed at the target size."""
        self.recover()
        # Safe to collect: one row per partition directory, and Spark already lists those on the driver.
        fragmented_partitions = (
            self.files()
            .groupBy(*self.partition_by)
            .agg(
                count("*").alias("_files"),
                ceil(F.sum("length") / target_bytes).alias("_needed"),
            )
            .filter(col("_files") >= 1.5 * col("_needed"))
            .withColumn("_partition", self._partition_name())
            .withColumn(
                "_last_task", F.sum("_needed").over(Window.orderBy("_partition")) - 1
            )
            .toArrow()
        )
        if not fragmented_partitions.num_rows:
            return
        plan_df = self.spark.createDataFrame(fragmented_partitions)

        def repartition_by_output_file(df: DataFrame) -> DataFrame:
            task_id = col("_last_task") - monotonically_increasing_id() % col("_needed")
            return (
                df.join(
                    broadcast(plan_df.drop(*self.partition_by)),
                    self._partition_name() == col("_partition"),
                )
                .withColumn("_task", task_id.cast("int"))
                .repartitionById(
                    sum(fragmented_partitions["_needed"].to_pylist()), "_task"
                )
                .select(*df.columns)
            )

        replaced_partitions = self._partitions_of(plan_df)
        self._replace(
            replaced_partitions,
            self._scan(replaced_partitions),
            repartition_by_output_file,
        )

    def recover(self) -> None:
        """Commit data staged by an interrupted run. Its directory is marked finished and left for manual cleanup."""
        if self._folder.exists(_SINK_LOG):
            raise WriterConflictError(
                f"A stream writes {self.path}; copy it to a table of its own to change it."
            )
        for marker in self._staging.glob(f"*/{_READY}"):
            name = marker.partition("/")[0]
            if not self._staging.exists(f"{name}/{_FINISHED}"):
                self._swap_in(
                    ParquetTable(
                        self.spark, f"{self._staging.path}/{name}", self.partition_by
                    )
                )
                self._staging.write_text(f"{name}/{_FINISHED}", "")

    def files(self) -> DataFrame:
        """List the partition values, ``path`` and ``length`` of each data file without reading its contents."""
        if not self._partitions():
            return self.read().select(
                *self.partition_by, lit("").alias("path"), lit(0).alias("length")
            )
        files_df = self.spark.read.format("binaryFile").load(self.path)
        return self._with_partition_types(files_df).select(
            *self.partition_by, "path", "length"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self.recover()
        self._last_written = df.schema.toNullable()
        return super()._writer(df)

    def _append_whole(self, df: DataFrame) -> None:
        # A plain append would also commit task output that a killed job left in the table directory.
        self._replace([], df)

    def _replace(
        self,
        replaced_partitions: list[str],
        df: DataFrame,
        repartition: Transform | None = None,
    ) -> None:
        with self._staging.new_subfolder(keep_after_error_if=_READY) as staging_dir:
            self._writer(df).save(staging_dir.path)
            staging_dir.write_text(
                _READY,
                json.dumps(
                    {"replaced": replaced_partitions, "schema": df.schema.jsonValue()}
                ),
            )
            self._swap_in(
                ParquetTable(self.spark, staging_dir.path, self.partition_by),
                repartition,
            )
            staging_dir.write_text(_FINISHED, "")

    def _swap_in(
        self, staging_table: ParquetTable, repartition: Transform | None = None
    ) -> None:
        """Overwrite the replaced partitions and move all other staged files into the table. Each step is idempotent."""
        manifest = json.loads(staging_table._folder.read_text(_READY))
        staging_table.declare(StructType.fromJson(manifest["schema"]))
        replaced_partitions = set(manifest["replaced"])
        staged_partitions = set(staging_table._partitions())
        partition_by = staging_table.partition_by
        if replaced_partitions & staged_partitions:
            df = staging_table._scan(replaced_partitions & staged_partitions)
            writer = (repartition(df) if repartition else df).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(*partition_by).parquet(self.path, mode="overwrite")
        for empty_partition in replaced_partitions - staged_partitions:
            staging_table._scan([]).drop(*partition_by).write.parquet(
                f"{self.path}/{empty_partition}", mode="overwrite"
            )
        for name in staging_table._folder.glob("*=*/" * len(partition_by) + "part-*"):
            if name.rpartition("/")[0] not in replaced_partitions:
                staging_table._folder.move(name, self._folder, name)

    def _scan(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partition directories with schema merging."""
        if not self._folder.exists():
            return self._no_rows(self.declared or self._last_written)
        if not partitions:
            return self._no_rows(
                self.declared or self._scan(self._partitions()[-1:] or [""]).schema
            )
        reader = self.spark.read.options(mergeSchema=True)
        reader = reader.option("basePath", self.path) if self.partition_by else reader
        reader = reader.schema(self.declared) if self.declared else reader
        try:
            df = reader.parquet(
                *(f"{self.path}/{name}".rstrip("/") for name in partitions)
            )
        except AnalysisException as error:
            if "Unable to infer schema" not in str(error):
                raise
            return self._no_rows(self.declared or self._last_written)
        known_columns = [
            name
            for name in (self.declared or self._last_written or df.schema).names
            if name in df.columns
        ]
        return self._with_partition_types(df).select(
            *dict.fromkeys([*known_columns, *df.columns])
        )

    def _with_partition_types(self, df: DataFrame) -> DataFrame:
        """Cast partition columns to their known types, since Spark infers the types from directory names.

        An all-null column of unknown type is assumed to be an integer date part.
        """
        column_types = {name: "int" for name, dtype in df.dtypes if dtype == "void"}
        column_types |= {
            field.name: field.dataType
            for field in self.declared or self._last_written or ()
        }
        return df.withColumns(
            {
                name: col(name).cast(column_types[name])
                for name in self.partition_by
                if name in column_types
            }
        )

    def _partitions(self) -> list[str]:
        """List the partition directories. An unpartitioned table with data files has one: its root."""
        if self.partition_by:
            return self._folder.glob(
                "/".join(f"{name}=*" for name in self.partition_by)
            )
        return [""] if self._folder.glob("*.parquet") else []

    def _partitions_of(self, touched: DataFrame) -> list[str]:
        existing_partitions = self._partitions()
        if not (self.partition_by and existing_partitions):
            return existing_partitions
        partitions_df = (
            touched.select(*self.partition_by).distinct().select(self._partition_name())
        )
        touched_partitions = {row[0] for row in partitions_df.collect()}
        return [
            name for name in existing_partitions if unquote(name) in touched_partitions
        ]

    def _partition_name(self) -> Column:
        """Return an expression for each row's unescaped Hive-style partition path."""

        def build_path_segment(name: str) -> Column:
            value = coalesce(
                nullif(col(name).cast("string"), lit("")), lit(_NULL_PARTITION)
            )
            return concat(lit(f"{name}="), value)

        return concat_ws("/", *map(build_path_segment, self.partition_by))


def _infer_partition_columns(
    folder: Folder, default_columns: Sequence[str]
) -> Sequence[str]:
    """Infer an existing table's partition columns from directory names; use ``default_columns`` for a new table."""
    prefix = ""
    while subdirs := folder.glob(f"{prefix}[^_.]*=*"):
        prefix = f"{subdirs[0]}/"
    inferred_columns = [segment.partition("=")[0] for segment in prefix.split("/")[:-1]]
    # An interrupted commit may have left a partition path without its leaf directory.
    matches_default = inferred_columns == list(
        default_columns[: len(inferred_columns)]
    ) and not folder.glob(f"{prefix}*.parquet")
    return default_columns if matches_default else inferred_columns
