"""Row-level features for weather reports.

All transforms are idempotent projections that support batch and streaming DataFrames and never
shuffle. Features that depend on earlier reports are in ``operators.series``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    month,
    quarter,
    try_divide,
    weekofyear,
    when,
    year,
)

from cinderwind.functions.dates import parse_timestamp, month_to_season, utc_date
from cinderwind.functions.numbers import to_flag

# Inclusive daily thresholds for heat (degrees C), heavy rain (mm) and high wind (km/h).
HEAT_THRESHOLD = 35
HEAVY_RAIN_THRESHOLD = 20
HIGH_WIND_THRESHOLD = 40

EXTREME_FLAGS = ("is_heatwave", "is_heavy_rain", "is_high_wind")

_CALENDAR_PARTS = {
    "year": year,
    "month": month,
    "day": dayofmonth,
    "day_of_week": dayofweek,
    "week_of_year": weekofyear,
    "quarter": quarter,
}


def weather_dates(records: DataFrame, allow_date_only: bool = False) -> DataFrame:
    """Parse ``obs_date`` into ``date_ts`` and add ``year`` and ``month``. All three are null for invalid dates."""
    date = utc_date("date_ts")
    parsed = records.withColumn("date_ts", parse_timestamp("obs_date", allow_date_only))
    return parsed.withColumns({"year": year(date), "month": month(date)})


def weather_calendar(reports: DataFrame) -> DataFrame:
    """Add calendar columns derived from ``date_ts``. Sunday is day 1 and weeks are ISO weeks."""
    date = utc_date("date_ts")
    return reports.withColumns(
        {name: extract_part(date) for name, extract_part in _CALENDAR_PARTS.items()}
    )


def weather_season(reports: DataFrame, unknown: str | None = "autumn") -> DataFrame:
    """Add the Northern Hemisphere season, defaulting to ``unknown`` for reports without a date."""
    return reports.withColumn("season", month_to_season("month", unknown))


def weather_derived(reports: DataFrame) -> DataFrame:
    """Add the daily temperature range, sea-level minus station pressure, and wind gust ratio."""
    return reports.withColumns(
        {
            "temp_range": col("max_temp") - col("min_temp"),
            "pressure_delta": col("slp") - col("stp"),
            "wind_gust_ratio": when(col("wdsp") > 0, try_divide("gust", "wdsp")),
        }
    )


def weather_extremes(
    reports: DataFrame,
    heat: float = HEAT_THRESHOLD,
    rain: float = HEAVY_RAIN_THRESHOLD,
    wind: float = HIGH_WIND_THRESHOLD,
) -> DataFrame:
    """Flag reports at or above the heat, rain or wind threshold. Null values are not flagged."""
    return reports.withColumns(
        {
            "is_heatwave": to_flag(col("max_temp") >= heat),
            "is_heavy_rain": to_flag(col("prcp") >= rain),
            "is_high_wind": to_flag(col("mxspd") >= wind),
        }
    )


def weather_features(reports: DataFrame) -> DataFrame:
    """Add all silver and gold table features to validated reports."""
    return (
        reports.transform(weather_calendar)
        .transform(weather_season)
        .transform(weather_derived)
        .transform(weather_extremes)
    )
