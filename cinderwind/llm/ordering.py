"""Compute global row numbers and offsets without moving all rows to a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from cinderwind.llm.identity import partition_salt
from cinderwind.operators.skew import estimate_capped_bytes
from cinderwind.workspace import materialize, task_slots

PART_BYTES = 2**27
# Limits the size of the broadcast offsets table, which has one row per sorted partition.
MAX_PARTS = 200_000

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_COUNTER_BITS = 33


def sort_into_partitions(
    rows: DataFrame, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows globally into one partition per task slot or per ``PART_BYTES``, up to ``MAX_PARTS``.

    Tied rows may span adjacent partitions, so a heavily duplicated row does not overload a single task.
    """
    n_partitions = max(
        task_slots(rows.sparkSession),
        math.ceil(estimate_capped_bytes(rows) / PART_BYTES),
    )
    return rows.repartitionByRange(
        min(n_partitions, MAX_PARTS), *sort_keys, partition_salt()
    ).sortWithinPartitions(*sort_keys)


def with_partition_offsets(rows: DataFrame, amount: Column) -> DataFrame:
    """Add ``part_start``, the sum of ``amount`` over all preceding partitions.

    The ``part`` column must hold the partition id from ``sort_into_partitions``.
    """
    totals = rows.groupBy("part").agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias(
            "part_start"
        ),
    )
    return rows.join(broadcast(offsets), "part")


def assign_row_numbers(
    rows: DataFrame, sort_keys: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return each ``row`` as a struct with its zero-based ``number`` in sort order, and the total row count.

    The sorted partitions are materialized before they are counted, so executor loss cannot change the numbering.
    """
    indexed = sort_into_partitions(rows, sort_keys).select(
        struct("*").alias("row"),
        spark_partition_id().alias("part"),
        (monotonically_increasing_id() % 2**_COUNTER_BITS).alias("place"),
    )
    indexed = materialize(indexed, "numbered")
    numbered = with_partition_offsets(indexed, lit(1)).select(
        "row", (col("part_start") + col("place")).alias("number")
    )
    return numbered, indexed.count()
