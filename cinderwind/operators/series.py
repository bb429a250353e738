"""Lag and rolling window features for per-station time series."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    date_sub,
    desc,
    get,
    lag,
    lit,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from cinderwind.workspace import task_slots

# Maps each lag feature to its source column and row offset.
LAGS = {
    "temp_lag_1": ("mean_temp", 1),
    "temp_lag_7": ("mean_temp", 7),
    "prcp_lag_3": ("prcp", 3),
}

# Rolling windows include the current row and this many preceding rows.
PRECEDING_ROWS = 7

SERIES_FEATURES = (
    *LAGS,
    f"rolling_avg_temp_{PRECEDING_ROWS}",
    f"rolling_std_temp_{PRECEDING_ROWS}",
)

MIN_BLOCK_ROWS = 100_000
_SAMPLES_PER_BLOCK = 32


def series_columns(
    window: WindowSpec,
    lags: Mapping[str, tuple[str, int]] = LAGS,
    preceding: int = PRECEDING_ROWS,
) -> dict[str, Column]:
    """Build expressions for the lag features and the rolling mean and sample standard deviation of ``mean_temp``."""
    rolling_window = window.rowsBetween(-preceding, 0)
    return {
        **{
            name: lag(source_col, offset).over(window)
            for name, (source_col, offset) in lags.items()
        },
        f"rolling_avg_temp_{preceding}": avg("mean_temp").over(rolling_window),
        f"rolling_std_temp_{preceding}": stddev_samp("mean_temp").over(rolling_window),
    }


def series_features(
    reports: DataFrame,
    order_cols: Sequence[str] = ("date_ts", "record_id"),
    lags: Mapping[str, tuple[str, int]] = LAGS,
    preceding: int = PRECEDING_ROWS,
) -> DataFrame:
    """Add ``series_columns`` to each report, partitioned by station. Offsets are in rows, not days."""
    lookback_rows = max(preceding, *(offset for _, offset in lags.values()), 0)
    return with_trailing_window(
        reports,
        "station",
        order_cols,
        lookback_rows,
        lambda w: series_columns(w, lags, preceding),
    )


def with_trailing_window(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    min_block_rows: int = MIN_BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that use at most ``lookback_rows`` preceding rows, handling skewed keys.

    A standard window sorts each key in a single task. This splits long series into blocks and copies
    the last ``lookback_rows`` rows of each block into the next, so blocks run in parallel and produce
    the same result. ``order_cols`` must uniquely identify a row within a key; nulls sort first.
    """
    max_boundaries = 8 * task_slots(df.sparkSession)
    boundaries = _sample_block_boundaries(
        df,
        key,
        order_cols,
        max(lookback_rows + 1, _SAMPLES_PER_BLOCK),
        min_block_rows,
        max_boundaries,
    )
    if boundaries is None:
        return df.withColumns(
            build_columns(Window.partitionBy(key).orderBy(*order_cols))
        )
    base_rows = _with_block(
        df.join(boundaries, key, "left"), order_cols, max_boundaries
    )
    descending_window = Window.partitionBy(key, "_block").orderBy(
        *map(desc, order_cols)
    )
    overlap_rows = (
        _with_block(df.join(boundaries, key), order_cols, max_boundaries)
        .withColumn("_borrowed", row_number().over(descending_window))
        .filter(col("_borrowed") <= lookback_rows)
        .withColumn("_block", col("_block") + 1)
    )
    window_cols = build_columns(Window.partitionBy(key, "_block").orderBy(*order_cols))
    return (
        base_rows.unionByName(overlap_rows, allowMissingColumns=True)
        .withColumns(window_cols)
        .filter(col("_borrowed").isNull())
        .select(*dict.fromkeys([*df.columns, *window_cols]))
    )


def day_window(*keys: str, day: str = "obs_day") -> WindowSpec:
    """Return a date-ordered window whose range frames are measured in days."""
    return Window.partitionBy(*keys).orderBy(unix_date(day))


def consecutive_days_id(window: WindowSpec, day: str = "obs_day") -> Column:
    """Return a group ID for each run of consecutive dates (gaps and islands). Assumes one row per date."""
    return date_sub(day, row_number().over(window))


def _sample_block_boundaries(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    stride: int,
    min_block_rows: int,
    max_boundaries: int,
) -> DataFrame | None:
    """Return block boundaries for each long series, or None if no series needs splitting.

    Every ``stride``-th sampled row is a boundary, so each block has enough rows for the overlap. The
    sample is sized to yield about half of ``max_boundaries`` in total, regardless of input size.
    """
    row_count = df.count()
    rows_per_block = max(min_block_rows, 2 * row_count // max_boundaries, stride)
    if row_count <= 2 * rows_per_block:
        return None
    boundaries = (
        df.select(key, *order_cols)
        .sample(stride / rows_per_block, seed=0)
        .withColumn(
            "_place", row_number().over(Window.partitionBy(key).orderBy(*order_cols))
        )
        .filter(col("_place") % stride == 0)
        .limit(max_boundaries)
        .groupBy(key)
        .agg(sort_array(collect_list(struct(*order_cols))).alias("_cuts"))
        .toArrow()
    )
    return (
        broadcast(df.sparkSession.createDataFrame(boundaries))
        if boundaries.num_rows
        else None
    )


def _with_block(
    df: DataFrame, order_cols: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Replace ``_cuts`` with ``_block``, the number of boundaries at or before the row, using binary search."""
    block_id = col("_block")
    df = df.withColumn("_block", lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        at_or_after_boundary = get("_cuts", block_id + (2**bit - 1)) <= struct(
            *order_cols
        )
        df = df.withColumn(
            "_block", when(at_or_after_boundary, block_id + 2**bit).otherwise(block_id)
        )
    return df.drop("_cuts")
