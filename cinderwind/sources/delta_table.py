"""Delta Lake tables. Requires a session with the Delta connector and ``session.DELTA_SETTINGS``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from cinderwind.sources.tables import TARGET_FILE_BYTES, Transform, Table

_NOT_FOUND_ERRORS = {
    "PATH_NOT_FOUND",
    "DELTA_PATH_DOES_NOT_EXIST",
    "DELTA_MISSING_DELTA_TABLE",
    "DELTA_TABLE_NOT_FOUND",
}


class DeltaTable(Table):
    format = "delta"

    def read(self, touched: DataFrame | None = None) -> DataFrame:
        try:
            df = self.spark.read.format(self.format).load(self.path)
        except AnalysisException as error:
            if error.getCondition() not in _NOT_FOUND_ERRORS:
                raise
            return self._no_rows(self.declared)
        return (
            df
            if touched is None
            else df.filter(partition_predicate(self._partitions_of(touched)))
        )

    def stream(self, max_bytes: int) -> DataFrame:
        reader = self.spark.readStream.format(self.format)
        return reader.options(
            skipChangeCommits=True, maxBytesPerTrigger=max_bytes
        ).load(self.path)

    def rewrite(self, touched: DataFrame, transform: Transform) -> None:
        existing_df = self.read()
        replaced_partitions = self._partitions_of(touched)
        df = transform(existing_df.filter(partition_predicate(replaced_partitions)))
        # replaceWhere must cover every partition written, so also rewrite the existing rows of any that gain rows.
        extra_partitions = self._partitions_of(df) - replaced_partitions
        df = df.unionByName(
            existing_df.filter(partition_predicate(extra_partitions)),
            allowMissingColumns=True,
        )
        predicate = partition_predicate(replaced_partitions | extra_partitions)
        self._writer(df).options(mergeSchema=True, replaceWhere=predicate).save(
            self.path, mode="overwrite"
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        session = self.spark.newSession()
        session.conf.set("spark.databricks.delta.optimize.maxFileSize", target_bytes)
        session.sql(f"OPTIMIZE delta.`{self.path.replace('`', '``')}`")

    def recover(self) -> None:
        """No-op: Delta commits are atomic, so there are no partial writes to recover."""

    def _partitions_of(self, df: DataFrame) -> set[Row]:
        partition_columns = [col(name).cast("string") for name in self.partition_by]
        return set(df.select(*partition_columns).distinct().collect())


def partition_predicate(partitions: Iterable[Row]) -> str:
    """Build a SQL predicate matching the given partitions, each a Row of string or null values."""

    def build_condition(name: str, value: str | None) -> str:
        if value is None:
            return f"`{name}` IS NULL"
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"`{name}` = '{escaped}'"

    clauses = [
        " AND ".join(build_condition(*item) for item in row.asDict().items()) or "true"
        for row in partitions
    ]
    return " OR ".join(f"({clause})" for clause in sorted(clauses)) or "false"
