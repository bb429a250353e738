"""K-means clustering of stations into climate zones."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
)

from cinderwind.ml.preparation import SEED
from cinderwind.operators.records import deduplicate_station_days
from cinderwind.workspace import materialize

PROFILE_COLUMNS = ("temp_avg", "temp_std", "prcp_avg", "wdsp_avg")

# Floating-point sums can differ in their last bits depending on summation order. Differences beyond
# this many decimal places are treated as numerical noise.
_DECIMALS = 10

_ATTEMPTS = 10


def cluster_climate_zones(
    reports: DataFrame, n_zones: int = 5, min_days: int = 30, seed: int = SEED
) -> DataFrame:
    """Return each station's climate profile, k-means ``zone``, and distance from the zone's centroid.

    The four profile features are standardised first, so that they have equal weight.
    """
    profiles = materialize(_build_profiles(reports, min_days), "profiles")
    scaled = _standardise_profiles(profiles)
    clustered = _assign_zones(
        scaled,
        min(n_zones, scaled.select("point").distinct().limit(n_zones).count()),
        seed,
    )

    dims = range(len(PROFILE_COLUMNS))
    centroids = clustered.groupBy("zone").agg(
        array(*(avg(col("point")[dim]) for dim in dims)).alias("centre")
    )
    distance = sqrt(
        sum(F.pow(col("point")[dim] - col("centre")[dim], 2) for dim in dims)
    )
    with_centroids = clustered.join(broadcast(centroids), "zone")
    return with_centroids.select(
        "station", *PROFILE_COLUMNS, "zone", distance.alias("center_distance")
    )


def _build_profiles(reports: DataFrame, min_days: int) -> DataFrame:
    return (
        deduplicate_station_days(reports, "mean_temp", "prcp", "wdsp")
        .dropna()
        .groupBy("station")
        .agg(
            count("*").alias("n_days"),
            avg("mean_temp").alias("temp_avg"),
            stddev_samp("mean_temp").alias("temp_std"),
            avg("prcp").alias("prcp_avg"),
            avg("wdsp").alias("wdsp_avg"),
        )
        .filter(col("n_days") >= min_days)
    )


def _standardise_profiles(profiles: DataFrame) -> DataFrame:
    """Add ``point``, an array of the profile's z-scores. Zero-variance features are set to 0."""
    moments = profiles.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in PROFILE_COLUMNS)
    ).first()
    z_scores = [
        (
            F.round((col(name) - mean) / stddev, _DECIMALS)
            if round(stddev or 0, _DECIMALS)
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(PROFILE_COLUMNS, moments)
    ]
    return profiles.withColumn("point", array(*z_scores))


def _assign_zones(scaled: DataFrame, n_zones: int, seed: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    if n_zones < 2:
        return scaled.withColumn("zone", lit(0))
    scaled = scaled.withColumn("features", array_to_vector(col("point")))
    for attempt in range(_ATTEMPTS):
        estimator = KMeans(predictionCol="zone", k=n_zones, maxIter=300, tol=1e-6)
        model = estimator.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(scaled)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_zones:
            return model.transform(scaled)
    raise RuntimeError(
        f"K-means left one of {n_zones} zones empty in each of {_ATTEMPTS} attempts."
    )
