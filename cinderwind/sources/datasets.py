"""Input datasets, each stored as one Parquet file or directory under the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinderwind.feeds import FIRE, WEATHER, Feed


def _record_schema(feed: Feed) -> str:
    return ", ".join(
        [
            "record_id long",
            *(f"{field.name} {field.kind}" for field in feed.message_fields),
        ]
    )


_MESSAGES_SCHEMA = (
    "message_id long, msg_key binary, msg_value binary, msg_time timestamp"
)
_FILES_SCHEMA = "file_id long, file_name string, received_at timestamp, csv_text string"
_POLLS_SCHEMA = "poll_id long, polled_at timestamp, http_status int, response_body string, fallback_file_id long"

# IDs and the station code in the stations dataset are unique and non-null. All other columns are nullable.
SCHEMAS = {
    "fire_detections": _record_schema(FIRE),
    "weather_observations": _record_schema(WEATHER),
    "fire_messages": _MESSAGES_SCHEMA,
    "weather_messages": _MESSAGES_SCHEMA,
    "fire_files": _FILES_SCHEMA,
    "weather_files": _FILES_SCHEMA,
    "fire_polls": _POLLS_SCHEMA,
    "weather_polls": _POLLS_SCHEMA,
    "weather_readings": (
        "station string, obs_date string, datatype string, reading float, attr_flags string, "
        "fetched_at timestamp"
    ),
    "stations": (
        "station string, station_name string, latitude float, longitude float, elevation float, "
        "unit_system string"
    ),
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
