"""Compute exact quantiles without collecting all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, floor, lit, log2, signum, when

from cinderwind.workspace import materialize

_BANDS_PER_OCTAVE = 128
_FLOAT_OCTAVES_BELOW_ONE = 150


def with_running_count(
    counts: DataFrame, keys: Sequence[str], value: str, count: Column
) -> DataFrame:
    """Add the cumulative count ``n_so_far`` and group total ``n_total``. Expects one row per group and value."""
    window = Window.partitionBy(*keys).orderBy(value)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.withColumns(
        {
            "n_so_far": F.sum(count).over(cumulative),
            "n_total": F.sum(count).over(unbounded),
        }
    )


def percentile_from_counts(value: str, percent: int) -> Column:
    """Aggregate ``with_running_count`` output to the lowest value whose cumulative percentage reaches ``percent``."""
    return F.min(when(col("n_so_far") * 100 >= col("n_total") * percent, col(value)))


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the ``median`` of a finite 32-bit float column per group, for groups of any size.

    Spark's ``median`` holds all of a group's values in one task's memory. This instead builds a
    histogram of narrow logarithmic bands, then sorts only the bands that contain the median.
    There are fewer than 100,000 bands, each with fewer than 100,000 distinct floats.
    """
    log_magnitude = coalesce(log2(F.abs(value)) + _FLOAT_OCTAVES_BELOW_ONE, lit(0.0))
    counts = (
        df.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .count()
        .withColumn("band", floor(signum(value) * log_magnitude * _BANDS_PER_OCTAVE))
        .transform(materialize, "value-counts")
    )
    lower_rank = floor((col("n_total") + 1) / 2)
    upper_rank = floor(col("n_total") / 2) + 1
    contains_median = (col("n_so_far") >= lower_rank) & (
        col("n_so_far") - col("count") < upper_rank
    )
    median_bands = (
        counts.groupBy(*keys, "band")
        .agg(F.sum("count").alias("count"))
        .transform(with_running_count, keys, "band", col("count"))
        .filter(contains_median)
        .select(
            *keys, "band", "n_total", (col("n_so_far") - col("count")).alias("n_below")
        )
    )
    band_window = Window.partitionBy(*keys, "band").orderBy(value)
    return (
        counts.join(median_bands, [*keys, "band"])
        .withColumn("n_so_far", col("n_below") + F.sum("count").over(band_window))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(value).alias("median"))
    )
