"""Replicate rows according to a count column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

COPIES_PER_RUN = 10_000


def explode_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times with a 0-based ``copy`` index. Only large counts are shuffled, to avoid skew."""
    count = col("count")
    zero = lit(0).cast("long")
    small_counts = counts_df.filter(count.between(1, COPIES_PER_RUN)).withColumn(
        "first_copy", zero
    )
    offsets = explode(sequence(zero, count - 1, lit(COPIES_PER_RUN)))
    large_counts = (
        counts_df.filter(count > COPIES_PER_RUN)
        .withColumn("first_copy", offsets)
        .repartition("first_copy")
    )
    copy_indices = sequence(
        "first_copy", least(col("first_copy") + COPIES_PER_RUN, count) - 1
    )
    return (
        small_counts.union(large_counts)
        .withColumn("copy", explode(copy_indices))
        .drop("first_copy", "count")
    )
