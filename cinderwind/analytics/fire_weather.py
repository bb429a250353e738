"""Joins between the fire and weather feeds. ``detected`` is always ``records.get_valid_detections`` output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from cinderwind.analytics.fire_activity import count_daily_detections
from cinderwind.operators.proximity import (
    POSITION,
    as_sites,
    find_nearest_within_radius,
)
from cinderwind.operators.records import (
    CELL,
    get_located_stations,
    deduplicate_station_days,
)
from cinderwind.operators.series import day_window
from cinderwind.operators.weather_features import EXTREME_FLAGS, weather_extremes
from cinderwind.workspace import materialize

_JOINED_WEATHER_COLUMNS = ("max_temp", "dewp", "wdsp", "prcp")


def join_latest_weather(
    detected: DataFrame,
    reports: DataFrame,
    stations: DataFrame,
    radius_km: float = 50,
    max_age_days: int = 3,
) -> DataFrame:
    """Join each detection to the latest weather within the radius as of its date, breaking ties by distance.

    The as-of join becomes an equi-join on the date: each location's report is forward-filled until its
    next one, up to ``max_age_days``. Ties between co-located stations go to the lowest station code.
    """
    station_days = deduplicate_station_days(reports, *_JOINED_WEATHER_COLUMNS).join(
        get_located_stations(stations), "station"
    )
    next_report_day = lead("obs_day").over(day_window(*POSITION))
    filled_reports = (
        station_days.groupBy(*POSITION, "obs_day")
        .agg(F.min(struct("station", *_JOINED_WEATHER_COLUMNS)).alias("report"))
        .withColumn(
            "last_day",
            least(date_add("obs_day", max_age_days), date_sub(next_report_day, 1)),
        )
        .withColumn("age", explode(sequence(lit(0), datediff("last_day", "obs_day"))))
        .withColumn("acq_date", date_add("obs_day", "age"))
    )
    points = detected.select("record_id", "acq_date", *POSITION)
    sites = materialize(
        as_sites(filled_reports, keep=["acq_date", "age", "obs_day", "report.*"]),
        "reports-in-force",
    )
    matches = find_nearest_within_radius(
        points, sites, radius_km, "station", on=["acq_date"], prefer=["age"]
    )
    weather = matches.select(
        "record_id", "station", "obs_day", "distance_km", *_JOINED_WEATHER_COLUMNS
    )
    return points.select("record_id", "acq_date").join(weather, "record_id", "left")


def build_fire_risk_features(
    detected: DataFrame, reports: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build rolling weather features and grid cell fire counts for each located station and day.

    Windows span calendar days up to and including the current day; only ``fires_next_day`` looks ahead.
    """
    station_window = day_window("station")
    last_rain_day = F.max(when(col("prcp") >= 1, col("obs_day"))).over(station_window)
    station_days = deduplicate_station_days(
        reports, "max_temp", "dewp", "wdsp", "prcp"
    ).withColumns(
        {
            "max_temp_avg_7d": avg("max_temp").over(station_window.rangeBetween(-6, 0)),
            "prcp_sum_30d": F.sum("prcp").over(station_window.rangeBetween(-29, 0)),
            "days_since_rain": datediff("obs_day", last_rain_day),
        }
    )
    lag_ranges = {"fires_today": (0, 0), "fires_7d": (0, 6), "fires_next_day": (-1, -1)}
    fire_counts = (
        _count_detections_in_station_cells(detected, stations)
        .withColumn("days_ago", explode(sequence(lit(-1), lit(6))))
        .groupBy(*CELL, date_add("obs_day", "days_ago").alias("obs_day"))
        .agg(
            *(
                F.sum(
                    when(col("days_ago").between(*lag_range), col("n_detections"))
                ).alias(name)
                for name, lag_range in lag_ranges.items()
            )
        )
    )
    located_days = station_days.join(get_located_stations(stations), "station")
    return located_days.join(fire_counts, [*CELL, "obs_day"], "left").fillna(
        0, list(lag_ranges)
    )


def compute_fire_rates(
    detected: DataFrame, reports: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute how often a station's cell has a fire for each combination of heat, heavy rain and high wind."""
    station_days = weather_extremes(
        deduplicate_station_days(reports, "max_temp", "prcp", "mxspd")
    )
    fire_rates = (
        station_days.join(get_located_stations(stations), "station")
        .join(
            _count_detections_in_station_cells(detected, stations),
            [*CELL, "obs_day"],
            "left",
        )
        .groupBy(*EXTREME_FLAGS)
        .agg(
            count("*").alias("n_days"),
            count("n_detections").alias("n_fire_days"),
            coalesce(F.sum("n_detections"), lit(0)).alias("n_detections"),
        )
        .withColumn("fire_rate", col("n_fire_days") / col("n_days"))
    )
    global_window = (
        Window.partitionBy()
    )  # Safe without partitioning: there are only eight flag combinations.
    overall_rate = F.sum("n_fire_days").over(global_window) / F.sum("n_days").over(
        global_window
    )
    return fire_rates.withColumn("relative_risk", try_divide("fire_rate", overall_rate))


def _count_detections_in_station_cells(
    detected: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return ``n_detections`` per ``obs_day`` for each cell that contains a station."""
    # Safe to broadcast: the size is bounded by the grid, regardless of the number of stations.
    station_cells = broadcast(get_located_stations(stations).select(*CELL).distinct())
    return count_daily_detections(
        detected.join(station_cells, list(CELL), "semi")
    ).withColumnRenamed("acq_date", "obs_day")
