"""Feature engineering and data quality jobs for archived records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinderwind.analytics import quality
from cinderwind.feeds import FIRE, WEATHER
from cinderwind.operators.cleaning import validate
from cinderwind.operators.fire_features import fire_features
from cinderwind.operators.records import CELL
from cinderwind.operators.series import LAGS, series_features
from cinderwind.sources.datasets import load


def weather_series_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station lag features for temperature (1 and 7 reports) and precipitation (3 reports)."""
    return _compute_series_features(spark, data_dir, *LAGS)


def weather_rolling_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station temperature mean and standard deviation over the current and seven preceding reports."""
    return _compute_series_features(
        spark, data_dir, "rolling_avg_temp_7", "rolling_std_temp_7"
    )


def fire_features_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fire features using HHMM time parsing, both confidence encodings and equal-width grid cells."""
    fires = validate(load(spark, data_dir, "fire_detections"), FIRE)
    return fire_features(
        fires, clock="hhmm", vocabulary="both", rounding="floor"
    ).select(
        "record_id",
        "event_timestamp",
        "event_hour",
        "event_day_of_week",
        "confidence_numeric",
        *CELL,
    )


def weather_features_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute globally comparable weather features: extreme flags in metric units and seasons by hemisphere."""
    reports = load(spark, data_dir, "weather_observations")
    stations = load(spark, data_dir, "stations")
    return quality.build_comparable_features(reports, stations)


def weather_readings_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot weather API readings into one wide row per station and day."""
    return quality.pivot_readings(load(spark, data_dir, "weather_readings"))


def weather_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing days and value differences between the weather API and the archive before they are merged."""
    readings, reports = (
        load(spark, data_dir, name)
        for name in ("weather_readings", "weather_observations")
    )
    return quality.reconcile_sources(readings, reports)


def fire_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate historical fire records resent by repeated publishing runs."""
    return quality.deduplicate_fire_records(load(spark, data_dir, "fire_detections"))


def weather_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each weather measurement by year: missing values, distinct values, range and dispersion."""
    return quality.profile_columns(load(spark, data_dir, "weather_observations"))


def weather_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports with consistency rule violations that validation would accept or silently drop."""
    return quality.find_rule_violations(
        load(spark, data_dir, "weather_observations"), load(spark, data_dir, "stations")
    )


def station_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match malformed station codes to the registry so their reports can be assigned to the correct series."""
    reports = load(spark, data_dir, "weather_observations")
    stations = load(spark, data_dir, "stations")
    return quality.suggest_station_code_repairs(reports, stations)


def _compute_series_features(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    reports = validate(load(spark, data_dir, "weather_observations"), WEATHER)
    return series_features(reports).select("record_id", "station", "date_ts", *features)
