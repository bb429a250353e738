"""Jobs that run individual pipeline steps, from raw files to features, on a full data set.

Use them to identify which step introduced an incorrect value in a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinderwind.feeds import FIRE, WEATHER, WEATHER_COLUMNS, Field
from cinderwind.functions.dates import from_epoch_seconds, parse_timestamp
from cinderwind.operators import cleaning, fire_features, messages, weather_features
from cinderwind.operators.series import series_features
from cinderwind.sources.csv_text import document_cells, document_headers
from cinderwind.sources.datasets import load


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather CSV files into raw values, using each file's header to map columns."""
    files = load(spark, data_dir, "weather_files").select("file_id", "csv_text")
    return document_cells(files, "csv_text", WEATHER.fields)


def payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fire API response into raw values, regardless of HTTP status."""
    responses = load(spark, data_dir, "fire_polls").select(
        "poll_id", "http_status", "response_body"
    )
    return document_cells(responses, "response_body", FIRE.fields, quoted=False)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather file's column names, normalized for matching against the schema."""
    return document_headers(
        load(spark, data_dir, "weather_files").select("file_id", "csv_text"), "csv_text"
    )


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the weather CSV values and replace the shared missing-value sentinels with null."""
    return cleaning.null_sentinels(csv_scan(spark, data_dir), WEATHER_COLUMNS)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the weather CSV values to their declared types, using per-column missing-value sentinels."""
    return cleaning.clean_cells(
        csv_scan(spark, data_dir), WEATHER, cleaning.COLUMN_SENTINELS
    )


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion time, in epoch seconds, assigned to each fire file's records."""
    return cleaning.stamp_ingestion(
        load(spark, data_dir, "fire_files").drop("csv_text"), "received_at"
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived fire record to its message key and JSON value, returned as text."""
    feed_with_lineage = FIRE.with_fields(Field("record_id", "record_id", "bigint"))
    encoded = messages.encode_messages(
        load(spark, data_dir, "fire_detections"), feed_with_lineage
    )
    return encoded.select(
        *(messages.utf8_text(name).alias(name) for name in encoded.columns)
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each fire message into a typed record, without validation."""
    return messages.decode_messages(load(spark, data_dir, "fire_messages"), FIRE)


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and required fields of fire records that pass validation."""
    return _load_valid_fires(spark, data_dir).select(
        "record_id", "latitude", "longitude", "acq_date"
    )


def parse_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each weather report's date string both strictly and with date-only values allowed."""
    strict_ts = parse_timestamp("obs_date")
    lenient_ts = parse_timestamp("obs_date", allow_date_only=True)
    reports = load(spark, data_dir, "weather_observations")
    return reports.select(
        "record_id",
        "obs_date",
        strict_ts.alias("date_ts"),
        lenient_ts.alias("lenient_date_ts"),
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each fire record's producer-assigned ingestion time from epoch seconds to a timestamp."""
    fires = load(spark, data_dir, "fire_detections")
    return fires.select(
        "record_id", from_epoch_seconds("ingested_at").alias("ingested_at")
    )


def date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table partition values for each valid fire record."""
    return _load_valid_fires(spark, data_dir).select("record_id", *FIRE.partition_by)


def parse_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entire weather topic into a batch of valid records."""
    return messages.parse_messages(load(spark, data_dir, "weather_messages"), WEATHER)


def fire_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each detection's event timestamp, hour, month and day of week."""
    return _select_added_columns(
        fire_features.fire_event_time, _load_valid_fires(spark, data_dir)
    )


def fire_night_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag detections made at night."""
    return _select_added_columns(
        fire_features.fire_night_flag, _load_valid_fires(spark, data_dir)
    )


def fire_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detection's intensity score and its high-brightness and high-power flags."""
    return _select_added_columns(
        fire_features.fire_intensity, _load_valid_fires(spark, data_dir)
    )


def fire_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each detection's confidence to a numeric value."""
    return _select_added_columns(
        fire_features.fire_confidence, _load_valid_fires(spark, data_dir)
    )


def fire_geo_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each detection to a one-degree grid cell."""
    return _select_added_columns(
        fire_features.geo_buckets, _load_valid_fires(spark, data_dir)
    )


def all_fire_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fire topic's silver records as a batch, without writing them."""
    return fire_features.fire_features(
        messages.parse_messages(load(spark, data_dir, "fire_messages"), FIRE)
    )


def weather_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each report's day of month, day of week, ISO week and quarter."""
    return _select_added_columns(
        weather_features.weather_calendar, _load_valid_weather(spark, data_dir)
    )


def weather_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each report's Northern Hemisphere season."""
    return _select_added_columns(
        weather_features.weather_season, _load_valid_weather(spark, data_dir)
    )


def weather_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's temperature range, pressure difference and gust ratio."""
    return _select_added_columns(
        weather_features.weather_derived, _load_valid_weather(spark, data_dir)
    )


def weather_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's heat, heavy rain and high wind flags."""
    return _select_added_columns(
        weather_features.weather_extremes, _load_valid_weather(spark, data_dir)
    )


def all_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all weather features, including lag and rolling features, to each valid archived report."""
    return weather_features.weather_features(
        series_features(_load_valid_weather(spark, data_dir))
    )


def _load_valid_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate(load(spark, data_dir, "fire_detections"), FIRE)


def _load_valid_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate(load(spark, data_dir, "weather_observations"), WEATHER)


def _select_added_columns(
    step: Callable[[DataFrame], DataFrame], records: DataFrame
) -> DataFrame:
    return step(records).drop(
        *(name for name in records.columns if name != "record_id")
    )
