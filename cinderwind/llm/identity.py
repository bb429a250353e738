"""Document keys for joining decisions computed on narrow projections back to the full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, spark_partition_id, struct, xxhash64

from cinderwind.operators import skew


def document_key() -> Column:
    """Build a key that sorts by ``doc_id``, nulls last, and distinguishes texts with null or duplicate ids."""
    return struct(
        isnull("doc_id").alias("has_no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def partition_salt() -> Column:
    """Return the partition id as a salt for rows that may be exact duplicates. It is stable across task retries."""
    return spark_partition_id()


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and ``row``, nesting the input columns in a struct to avoid column name collisions."""
    # Materialized keys are fully nullable. Match their type now, or a join would add a cast and an extra shuffle.
    nullable_key_type = docs.select(key).schema.toNullable()[0].dataType
    return docs.select(
        key.cast(nullable_key_type).alias("key"), struct("*").alias("row")
    )


def join_decisions(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Left join the output of ``to_keyed_rows`` with ``decisions`` on ``key``.

    Heavily duplicated rows are salted. A hot key implies a hot ``doc_id``, so the texts are scanned for hot keys
    only if a sample of the ids alone indicates skew.
    """
    keyed_rows = to_keyed_rows(docs, key)
    if skew.hot_keys(docs, ["doc_id"], skew.ROWS_PER_TASK) is None:
        return keyed_rows.join(decisions, "key", "left")
    return skew.salted_join(keyed_rows, decisions, ["key"], [partition_salt()], "left")


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return the output of ``to_keyed_rows`` with one deterministically chosen row per key."""
    tiebreak = xxhash64(col("row").dropFields("text").cast("string"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreak))
    return (
        to_keyed_rows(docs, key)
        .withColumn("place", row_number)
        .filter(col("place") == 1)
        .drop("place")
    )
