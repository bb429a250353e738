"""Feature engineering for fire detections.

All transformations are projections: they work on both batch and streaming DataFrames, never shuffle,
and are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    dayofmonth,
    dayofweek,
    floor,
    lit,
    month,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    year,
)

from cinderwind.functions.dates import (
    hhmm_minutes,
    parse_date,
    utc_date,
    utc_hour,
    utc_midnight,
)
from cinderwind.functions.numbers import (
    with_pushdown_barrier,
    finite,
    to_flag,
    floor_to_int,
    truncate_to_int,
)

# Inclusive thresholds for high brightness (kelvin) and high fire radiative power (megawatts).
HIGH_BRIGHTNESS_THRESHOLD = 350
HIGH_FRP_THRESHOLD = 50

# Satellite confidence codes mapped to numeric levels.
_CONFIDENCE_WORDS = {"low": 0, "nominal": 1, "high": 2}
_CONFIDENCE_LETTERS = {"l": 0, "n": 1, "h": 2}
CONFIDENCE_VOCABULARIES = {
    "words": _CONFIDENCE_WORDS,
    "letters": _CONFIDENCE_LETTERS,
    "both": _CONFIDENCE_WORDS | _CONFIDENCE_LETTERS,
}

ROUNDING_MODES = {"trunc": truncate_to_int, "floor": floor_to_int}

# Parsers that convert ``acq_time`` to minutes after midnight.
TIME_PARSERS = {
    "mod24": lambda text: floor(finite(text.try_cast("double")) % 24) * 60,
    "hhmm": hhmm_minutes,
}


def fire_dates(records: DataFrame) -> DataFrame:
    """Parse the ``acq_date`` string to a timestamp at UTC midnight and add ``year``, ``month`` and ``day``."""
    return records.withColumn(
        "acq_date", with_pushdown_barrier(parse_date("acq_date"))
    ).withColumns(
        {
            "acq_date": utc_midnight("acq_date"),
            "year": year("acq_date"),
            "month": month("acq_date"),
            "day": dayofmonth("acq_date"),
        }
    )


def fire_event_time(fires: DataFrame, clock: str = "mod24") -> DataFrame:
    """Add the detection's event timestamp and its hour, month and day of week (Sunday is 1).

    ``mod24`` parses ``acq_time`` as a number of hours and takes its signed remainder modulo 24;
    ``hhmm`` parses it as hours and minutes.
    """
    event_date = utc_date("event_timestamp")
    return (
        fires.withColumn("_minutes", TIME_PARSERS[clock](col("acq_time")))
        .withColumns(
            {
                "base_date": col("acq_date"),
                "clean_hour": floor(col("_minutes") / 60),
                "event_timestamp": timestamp_seconds(
                    unix_seconds("acq_date") + col("_minutes") * 60
                ),
            }
        )
        .withColumns(
            {
                "event_hour": utc_hour("event_timestamp"),
                "event_month": month(event_date),
                "event_day_of_week": dayofweek(event_date),
            }
        )
        .drop("_minutes")
    )


def fire_night_flag(fires: DataFrame) -> DataFrame:
    return fires.withColumn("is_night", to_flag(col("daynight") == "N"))


def fire_intensity(
    fires: DataFrame,
    brightness: float = HIGH_BRIGHTNESS_THRESHOLD,
    frp: float = HIGH_FRP_THRESHOLD,
) -> DataFrame:
    """Add an intensity score (brightness times radiative power) and flag each input that meets its threshold."""
    return fires.withColumns(
        {
            "fire_intensity_score": col("brightness") * col("frp"),
            "high_brightness": to_flag(col("brightness") >= brightness),
            "high_frp": to_flag(col("frp") >= frp),
        }
    )


def fire_confidence(fires: DataFrame, vocabulary: str = "words") -> DataFrame:
    """Add the numeric confidence level from 0 to 2. Values outside the vocabulary map to -1."""
    levels = CONFIDENCE_VOCABULARIES[vocabulary]
    lookup = create_map(*(lit(part) for entry in levels.items() for part in entry))
    level = try_element_at(lookup, col("confidence"))
    return fires.withColumn("confidence_numeric", coalesce(level, lit(-1)))


def geo_buckets(rows: DataFrame, rounding: str = "trunc") -> DataFrame:
    """Add one-degree grid buckets. ``trunc`` makes bucket 0 two degrees wide; ``floor`` gives equal widths."""
    to_bucket = ROUNDING_MODES[rounding]
    return rows.withColumns(
        {"lat_bucket": to_bucket("latitude"), "lon_bucket": to_bucket("longitude")}
    )


def fire_features(
    fires: DataFrame,
    clock: str = "mod24",
    vocabulary: str = "words",
    rounding: str = "trunc",
) -> DataFrame:
    """Add all silver and gold table features to validated detections."""
    return (
        fires.transform(fire_event_time, clock)
        .transform(fire_night_flag)
        .transform(fire_intensity)
        .transform(fire_confidence, vocabulary)
        .transform(geo_buckets, rounding)
    )
