"""Spatial analytics over neighbouring weather stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    first,
    floor,
    get,
    greatest,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    trunc,
)

from cinderwind.functions.numbers import clamp, double
from cinderwind.operators.proximity import join_within_radius, find_station_neighbours
from cinderwind.operators.records import get_located_stations, get_measured_days
from cinderwind.operators.skew import salted_join, estimate_task_count
from cinderwind.workspace import materialize

# Each neighbour link joins to a full time series, so keep the number of links per task low.
_LINKS_PER_TASK = 500


def find_nearest_neighbours(
    stations: DataFrame, n_neighbours: int, radius_km: float
) -> DataFrame:
    """Pair each station that has coordinates with its ``n_neighbours`` nearest neighbours within the radius."""
    nearest = find_station_neighbours(
        get_located_stations(stations), n_neighbours, radius_km
    )
    return materialize(nearest.select("station", "neighbour", "rank"), "links")


def collect_monthly_neighbour_series(
    daily_temps: DataFrame, links: DataFrame, n_partitions: int
) -> DataFrame:
    """Collect each station's monthly series (``own``) and those of its neighbours that reported (``around``).

    A series is a struct of two arrays, ``obs_day`` and ``mean_temp``, so the neighbour join handles one row per
    month instead of one per day. The result is partitioned by station.
    """
    own_series = struct(
        col("days.obs_day").alias("obs_day"), col("days.mean_temp").alias("mean_temp")
    )
    monthly_df = (
        daily_temps.repartition(n_partitions, "station")
        .groupBy("station", trunc("obs_day", "month").alias("month"))
        .agg(collect_list(struct("obs_day", "mean_temp")).alias("days"))
        .withColumn("days", sort_array("days"))
        .select("station", "month", own_series.alias("own"))
        .transform(materialize, "months")
    )
    neighbour_df = monthly_df.withColumnRenamed("station", "neighbour")
    neighbour_df = salted_join(
        links,
        neighbour_df,
        ["neighbour"],
        spread_by=["station"],
        rows_per_task=_LINKS_PER_TASK,
    )
    neighbour_df = neighbour_df.select(
        "station",
        "month",
        col("own").withField("neighbour", col("neighbour")).alias("theirs"),
    )
    return (
        monthly_df.unionByName(neighbour_df, allowMissingColumns=True)
        .repartition(n_partitions, "station")
        .groupBy("station", "month")
        .agg(
            first("own", ignorenulls=True).alias("own"),
            collect_list("theirs").alias("around"),
        )
        .filter(col("own").isNotNull())
    )


def explode_own_series() -> Column:
    """Explode the ``own`` series from ``collect_monthly_neighbour_series`` into ``obs_day``, ``mean_temp`` rows."""
    return inline(arrays_zip("own.obs_day", "own.mean_temp")).alias(
        "obs_day", "mean_temp"
    )


def lookup_daily_temp(series: Column) -> Column:
    """Look up the temperature for the row's ``obs_day`` in a series; null if that day is missing."""
    return get(
        series["mean_temp"],
        array_position(series["obs_day"], col("obs_day")).cast("int") - 1,
    )


def check_against_neighbours(
    reports: DataFrame,
    stations: DataFrame,
    n_neighbours: int = 5,
    radius_km: float = 100,
    tolerance: float = 10,
) -> DataFrame:
    """Compare each daily mean temperature with the same-day median of the station's nearest neighbours.

    A value is flagged as suspect if at least two neighbours reported and it deviates by more than ``tolerance``.
    """
    daily_temps = get_measured_days(reports, "mean_temp").join(
        get_located_stations(stations), "station", "semi"
    )
    monthly_df = collect_monthly_neighbour_series(
        daily_temps,
        find_nearest_neighbours(stations, n_neighbours, radius_km),
        estimate_task_count(reports),
    )
    neighbour_temps = [
        double(lookup_daily_temp(get("around", index))) for index in range(n_neighbours)
    ]
    middle_values = [
        get("warmest_first", shiftright(col("n_neighbours") - offset, 1))
        for offset in (0, 1)
    ]
    return (
        monthly_df.select("station", explode_own_series(), "around")
        .withColumn("warmest_first", sort_array(array(*neighbour_temps), asc=False))
        .withColumn("n_neighbours", size(array_compact("warmest_first")))
        .withColumn("neighbour_median", sum(middle_values) / 2)
        .drop("around", "warmest_first")
        .withColumn("difference", col("mean_temp") - col("neighbour_median"))
        .withColumn(
            "is_suspect", (col("n_neighbours") >= 2) & (F.abs("difference") > tolerance)
        )
    )


def interpolate_to_grid(
    reports: DataFrame, stations: DataFrame, radius_km: float = 100
) -> DataFrame:
    """Interpolate daily mean temperature to one-degree grid cell centres, weighted by inverse squared distance.

    The spatial join to the grid runs once per station, not once per day. Distances are floored at
    1 km for weighting, so that no single station dominates the average.
    """
    grid = reports.sparkSession.range(180 * 360).select(
        (floor(col("id") / 360) - 90).cast("int").alias("grid_row"),
        (col("id") % 360 - 180).cast("int").alias("grid_col"),
    )
    centres = grid.withColumns(
        {"latitude": col("grid_row") + 0.5, "longitude": col("grid_col") + 0.5}
    )
    sites = get_located_stations(stations).withColumnsRenamed(
        {"latitude": "site_latitude", "longitude": "site_longitude"}
    )
    station_cells = join_within_radius(centres, sites, radius_km).select(
        "station", "grid_row", "grid_col", "distance_km"
    )

    weight = 1 / F.pow(greatest("distance_km", lit(1.0)), 2)
    value = double("mean_temp")
    return (
        get_measured_days(reports, "mean_temp")
        .join(station_cells, "station")
        .groupBy("obs_day", "grid_row", "grid_col")
        .agg(
            count("*").cast("int").alias("n_stations"),
            F.min("distance_km").alias("nearest_km"),
            clamp(
                F.sum(weight * value) / F.sum(weight), F.min(value), F.max(value)
            ).alias("grid_temp"),
        )
    )
