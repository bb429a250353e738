"""Analytics jobs for the weather archive, including joins with fire detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinderwind.analytics import (
    climate,
    fire_danger,
    fire_weather,
    homogenization,
    station_network,
)
from cinderwind.operators.nearest import nearest_station
from cinderwind.operators.records import get_valid_detections, get_located_stations
from cinderwind.sources.datasets import load


def weather_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature, rainfall, extreme days and reported phenomena per station and month."""
    return climate.summarize_monthly_weather(_load_reports(spark, data_dir))


def weather_temp_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature anomalies relative to each station's normal for the time of year."""
    return climate.compute_temperature_anomalies(_load_reports(spark, data_dir))


def heatwave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heatwaves, defined as three or more consecutive hot days at a station."""
    return climate.detect_heatwaves(_load_reports(spark, data_dir))


def weather_annual_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual extremes per station: hottest day, frost days, wettest five days, longest dry and wet spells."""
    return climate.compute_annual_extremes(_load_reports(spark, data_dir))


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's daily series, including stations that have stopped reporting."""
    return climate.find_reporting_gaps(_load_reports(spark, data_dir))


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature to a daily series, interpolating gaps of up to a week."""
    return climate.fill_gaps(_load_reports(spark, data_dir))


def station_temp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit each station's long-term temperature trend and annual cycle."""
    return climate.fit_temperature_trend(_load_reports(spark, data_dir))


def station_heat_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's 90th percentile of maximum temperature, to compare with the fixed threshold of 35."""
    return climate.compute_heat_thresholds(_load_reports(spark, data_dir))


def station_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature outliers by comparing each station's daily values with nearby stations."""
    return station_network.check_against_neighbours(
        *_load_reports_and_stations(spark, data_dir)
    )


def weather_grid_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily station temperatures onto a one-degree grid using inverse distance weighting."""
    return station_network.interpolate_to_grid(
        *_load_reports_and_stations(spark, data_dir)
    )


def station_series_homogenization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homogenize temperature series by removing level shifts detected relative to neighbouring stations."""
    return homogenization.homogenize(*_load_reports_and_stations(spark, data_dir))


def station_drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily soil moisture deficit per station, a standard measure of fire danger."""
    return fire_danger.compute_drought_index(_load_reports(spark, data_dir))


def fire_weather_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Canadian Fire Weather Index and its three fuel moisture codes per station and day."""
    return fire_danger.compute_fire_weather_indices(
        *_load_reports_and_stations(spark, data_dir)
    )


def fire_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest weather station to each detection, with no distance limit."""
    stations = get_located_stations(load(spark, data_dir, "stations"))
    return nearest_station(_load_detections(spark, data_dir), stations, "record_id")


def fire_weather_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each detection to the latest weather report, at most three days old, from a station within 50 km."""
    return fire_weather.join_latest_weather(
        _load_detections(spark, data_dir), *_load_reports_and_stations(spark, data_dir)
    )


def station_day_fire_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fire risk features per station and day: trailing weather, recent nearby fires and a next-day label."""
    return fire_weather.build_fire_risk_features(
        _load_detections(spark, data_dir), *_load_reports_and_stations(spark, data_dir)
    ).select(
        "station",
        "obs_day",
        "max_temp_avg_7d",
        "prcp_sum_30d",
        "days_since_rain",
        "fires_7d",
        "fires_next_day",
    )


def fire_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative rate of fires near stations on hot, windy or rainy days."""
    return fire_weather.compute_fire_rates(
        _load_detections(spark, data_dir), *_load_reports_and_stations(spark, data_dir)
    )


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "weather_observations")


def _load_reports_and_stations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _load_reports(spark, data_dir), load(spark, data_dir, "stations")


def _load_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_detections(load(spark, data_dir, "fire_detections"))
