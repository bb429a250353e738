"""Cleaned views of the fire and weather feeds, used as the input to every analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, max_by, unix_date, when

from cinderwind.functions.dates import (
    hhmm_minutes,
    parse_date_prefix,
    parse_date,
    utc_date,
)
from cinderwind.functions.geo import is_valid_coordinate
from cinderwind.functions.numbers import with_pushdown_barrier, double, finite
from cinderwind.operators.fire_features import geo_buckets

CELL = ("lat_bucket", "lon_bucket")
PIXEL = ("pixel_row", "pixel_col")
PIXELS_PER_DEGREE = 128

# Imperial stations report degrees F, inches, knots and miles: metric = (value - offset) * multiplier / divisor.
_IMPERIAL_UNITS = {
    **dict.fromkeys(("mean_temp", "max_temp", "min_temp", "dewp"), (32, 5, 9)),
    **dict.fromkeys(("prcp", "sndp"), (0, 25.4, 1)),
    **dict.fromkeys(("wdsp", "mxspd", "gust"), (0, 1.852, 1)),
    "visib": (0, 1.609344, 1),
}

_TO_DATE = {"string": parse_date, "timestamp": utc_date, "date": col}


def get_valid_detections(fires: DataFrame) -> DataFrame:
    """Return the fire records with a valid date and coordinates, keeping duplicates.

    Accepts raw records or silver rows. Converts ``acq_date`` to a date and adds each row's one-degree
    ``CELL`` and its ``PIXEL``, which is about 870 m tall.
    """
    to_date = _TO_DATE[dict(fires.dtypes)["acq_date"]]
    return (
        fires.filter(is_valid_coordinate())
        .withColumn("acq_date", with_pushdown_barrier(to_date("acq_date")))
        .filter(col("acq_date").isNotNull())
        .transform(geo_buckets)
        .withColumns(
            {
                "pixel_row": _pixel_index("latitude"),
                "pixel_col": _pixel_index("longitude"),
            }
        )
    )


def get_timed_detections(detections: DataFrame) -> DataFrame:
    """Return the detections with a valid HHMM ``acq_time``, adding ``minute`` (minutes since the Unix epoch)."""
    minute = unix_date("acq_date").cast("long") * 1440 + hhmm_minutes("acq_time")
    return detections.withColumn("minute", with_pushdown_barrier(minute)).filter(
        col("minute").isNotNull()
    )


def get_located_stations(stations: DataFrame) -> DataFrame:
    """Return the registered stations that have valid coordinates, with their one-degree ``CELL``."""
    return geo_buckets(
        stations.filter(is_valid_coordinate()).select(
            "station", "latitude", "longitude"
        )
    )


def get_dated_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with a station and a valid date prefix in ``obs_date``, which is added as ``obs_day``."""
    dated = reports.withColumn(
        "obs_day", with_pushdown_barrier(parse_date_prefix("obs_date"))
    )
    return dated.filter(col("station").isNotNull() & col("obs_day").isNotNull())


def deduplicate_station_days(reports: DataFrame, *measurements: str) -> DataFrame:
    """Keep the most recently loaded report per station and day; non-finite measurements become null.

    Partial aggregation removes duplicates before the shuffle. Regardless of polling frequency, a station
    ends up with at most 366 rows per year, so downstream windows can safely partition by station.
    """
    latest = [max_by(finite(name), "record_id").alias(name) for name in measurements]
    return get_dated_reports(reports).groupBy("station", "obs_day").agg(*latest)


def get_measured_days(reports: DataFrame, measurement: str) -> DataFrame:
    """Return the deduplicated station days where the measurement is not null."""
    return deduplicate_station_days(reports, measurement).filter(
        col(measurement).isNotNull()
    )


def to_metric(measurement: str) -> Column:
    """Convert the measurement to degrees C, mm, km/h or km, based on the row's ``unit_system``."""
    offset, multiplier, divisor = _IMPERIAL_UNITS[measurement]
    value = double(finite(measurement))
    return when(
        col("unit_system") == "imperial", (value - offset) * multiplier / divisor
    ).otherwise(value)


def _pixel_index(degrees: str) -> Column:
    return floor(double(degrees) * PIXELS_PER_DEGREE).cast("int")
