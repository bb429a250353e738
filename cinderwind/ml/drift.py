"""Feature drift detection between a model's training data and the live data it scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    inline,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cinderwind.functions.numbers import clamp, double, finite

# Number of bins on each side of the central bin. Each is half a training standard deviation wide.
_BINS_PER_SIDE = 5

_DRIFT_THRESHOLD = 0.25


def compute_feature_drift(
    train: DataFrame,
    live: DataFrame,
    features: Sequence[str],
    calendar: Sequence[str] = (),
) -> DataFrame:
    """Return each feature's training and live means, population ``stability_index`` (PSI) and ``has_drifted`` flag.

    By convention, a PSI below 0.1 is stable and one above 0.25 calls for retraining. The ``calendar`` features
    are never flagged, since they always differ between a short live window and the historical data. Missing
    values get their own bin, and each bin count is smoothed by 0.5 to avoid empty bins.
    """
    scales = train.agg(
        *(struct(avg(finite(name)), stddev_pop(finite(name))) for name in features)
    ).first()

    def bin_feature(name: str, mean: float | None, stddev: float | None) -> Column:
        value = double(finite(name))
        raw_bin = floor(2 * (value - (mean or 0.0)) / (stddev or 1.0) + 0.5)
        bin_number = clamp(raw_bin, -_BINS_PER_SIDE, _BINS_PER_SIDE)
        return struct(
            lit(name).alias("feature"), bin_number.alias("bin"), value.alias("value")
        )

    entries = inline(
        array(*(bin_feature(name, *scale) for name, scale in zip(features, scales)))
    )
    combined = train.select(entries, lit("training").alias("side")).union(
        live.select(entries, lit("live"))
    )
    bins = (
        combined.groupBy("feature", "bin")
        .pivot("side", ["training", "live"])
        .agg(count("side").alias("rows"), F.sum("value").alias("sum"))
        .fillna(0, ["training_rows", "live_rows"])
    )

    def share(side: str) -> Column:
        smoothed_count = col(f"{side}_rows") + 0.5
        return smoothed_count / F.sum(smoothed_count).over(
            Window.partitionBy("feature")
        )

    def mean(side: str) -> Column:
        n_values = F.sum(when(col("bin").isNotNull(), col(f"{side}_rows")))
        return try_divide(F.sum(f"{side}_sum"), n_values).alias(f"{side}_mean")

    psi_terms = bins.withColumn(
        "shift",
        (share("live") - share("training")) * log(share("live") / share("training")),
    )
    return (
        psi_terms.groupBy("feature")
        .agg(mean("training"), mean("live"), F.sum("shift").alias("stability_index"))
        .withColumn("is_calendar", col("feature").isin(*calendar))
        .withColumn(
            "has_drifted",
            (col("stability_index") > _DRIFT_THRESHOLD) & ~col("is_calendar"),
        )
    )
