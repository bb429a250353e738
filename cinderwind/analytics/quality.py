"""Data quality checks for decoded records, and cleanup of issues that validation does not catch."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline_outer,
    isnull,
    least,
    lit,
    ltrim,
    month,
    nullif,
    posexplode,
    split,
    sqrt,
    struct,
    trunc,
    try_divide,
    upper,
    when,
    year,
)

from cinderwind.feeds import FIRE_COLUMNS, MEASUREMENTS
from cinderwind.functions.dates import (
    parse_date_prefix,
    parse_timestamp,
    month_to_season,
)
from cinderwind.functions.numbers import double, finite, is_finite
from cinderwind.functions.text import strip
from cinderwind.operators.records import (
    get_dated_reports,
    to_metric,
    deduplicate_station_days,
)
from cinderwind.operators.skew import salted_join, estimate_task_count
from cinderwind.operators.weather_features import EXTREME_FLAGS, weather_extremes

_NON_NEGATIVE_COLUMNS = ("prcp", "sndp", "visib", "wdsp", "mxspd", "gust")

# Maps the weather API's measurement codes to column names.
_DATATYPE_TO_COLUMN = {
    "TMAX": "max_temp",
    "TMIN": "min_temp",
    "PRCP": "prcp",
    "AWND": "wdsp",
}

_METRIC_NAMES = {"max_temp": "max_temp_c", "prcp": "prcp_mm", "mxspd": "mxspd_kmh"}


def profile_columns(reports: DataFrame) -> DataFrame:
    """Compute missing and distinct counts, range, mean and standard deviation per measurement and year.

    All statistics, including the exact distinct count, are derived from one table of value counts.
    """
    value_counts = (
        reports.select(year(parse_date_prefix("obs_date")).alias("year"), *MEASUREMENTS)
        .select("year", posexplode(array(*MEASUREMENTS)).alias("field", "value"))
        .groupBy("year", "field", "value")
        .count()
    )
    value = finite("value")
    weight = col("count")
    n = col("n_finite")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, weight).otherwise(0))

    # Use deviations from the mean, as subtracting large sums loses precision when the variance is small. The means
    # are safe to broadcast: there is only one per year and measurement.
    mean = try_divide(
        F.sum(double(value) * weight), count_rows_where(is_finite("value"))
    )
    means = value_counts.groupBy(struct("year", "field").alias("profile")).agg(
        mean.alias("mean_value")
    )
    stddev = when(col("n_distinct") == 1, 0.0).otherwise(
        sqrt(try_divide("scatter", n - 1))
    )
    return (
        value_counts.join(broadcast(means), struct("year", "field") == col("profile"))
        .groupBy("year", "field")
        .agg(
            count_rows_where(col("value").isNull()).alias("n_null"),
            count_rows_where(~is_finite("value")).alias("n_not_finite"),
            count_rows_where(is_finite("value")).alias("n_finite"),
            count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max("mean_value").alias("mean_value"),
            F.sum(F.pow(double(value) - col("mean_value"), 2) * weight).alias(
                "scatter"
            ),
        )
        .withColumns(
            {
                "field": get(lit(list(MEASUREMENTS)), "field"),
                "std_value": when(n > 1, stddev),
            }
        )
        .drop("scatter")
    )


def find_rule_violations(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per weather report and consistency rule that it violates."""
    min_temp, mean_temp, max_temp = map(finite, ("min_temp", "mean_temp", "max_temp"))
    rules = {
        "no_station": col("station").isNull(),
        "unknown_station": col("station").isNotNull() & col("is_listed").isNull(),
        "bad_date": parse_timestamp("obs_date").isNull(),
        "not_finite": reduce(operator.or_, (~is_finite(name) for name in MEASUREMENTS)),
        "min_above_max": min_temp > max_temp,
        "mean_outside_range": (mean_temp < min_temp) | (mean_temp > max_temp),
        "negative_amount": least(*map(finite, _NON_NEGATIVE_COLUMNS)) < 0,
    }
    registry = stations.select("station", lit(True).alias("is_listed"))
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return (
        salted_join(reports, registry, ["station"], spread_by=["record_id"], how="left")
        .select("record_id", explode(violations).alias("rule"), "station", "obs_date")
        .filter(col("rule").isNotNull())
    )


def suggest_station_code_repairs(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Suggest a ``registered_station`` for each reported code that is not in the registry.

    Codes may have been padded, lower-cased, or cast to a float, which drops their leading zeros. The
    suggestion is null unless exactly one registered code matches.
    """
    cleaned_code = upper(strip("station"))
    is_float_formatted = cleaned_code.rlike(r"\A(?:\d+\.0|\d\.\d+E\+?\d+)\z")
    parsed_code = when(
        is_float_formatted, cleaned_code.try_cast("decimal(38, 0)").cast("string")
    ).otherwise(cleaned_code)
    normalized_code = nullif(ltrim(parsed_code, lit("0")), lit("")).alias("essence")
    unique_match = when(count("*") == 1, F.min("station")).alias("registered_station")
    return (
        reports.filter(col("station").isNotNull())
        .groupBy("station")
        .agg(count("*").alias("n_reports"), normalized_code)
        .join(stations, "station", "anti")
        .join(stations.groupBy(normalized_code).agg(unique_match), "essence", "left")
        .drop("essence")
    )


def deduplicate_fire_records(fires: DataFrame) -> DataFrame:
    """Deduplicate fire records, keeping the earliest ingested row and the number of copies."""
    ingested_at = col("ingested_at")
    nulls_last_key = coalesce(ingested_at, lit(float("nan")))
    return (
        fires.groupBy(*FIRE_COLUMNS)
        .agg(
            F.min(struct(nulls_last_key, "record_id", ingested_at)).alias("first"),
            count("*").alias("n_copies"),
            F.max("record_id").alias("last_record_id"),
        )
        .select(
            "first.record_id",
            *FIRE_COLUMNS,
            "first.ingested_at",
            "n_copies",
            "last_record_id",
        )
    )


def pivot_readings(readings: DataFrame) -> DataFrame:
    """Pivot API readings from one row per measurement to one row per station and day.

    Keeps the most recently fetched reading, breaking ties by highest value. Readings that failed a
    quality check are excluded.
    """
    quality_flag = get(split("attr_flags", ","), 1)
    is_valid = (
        col("datatype").isin(*_DATATYPE_TO_COLUMN)
        & is_finite("reading")
        & (coalesce(quality_flag, lit("")) == "")
    )
    latest_readings = [
        F.max(when(col("datatype") == code, struct("fetched_at", "reading")))[
            "reading"
        ].alias(name)
        for code, name in _DATATYPE_TO_COLUMN.items()
    ]
    return (
        get_dated_reports(readings.filter(is_valid))
        .groupBy("station", "obs_day")
        .agg(*latest_readings, F.max("fetched_at").alias("last_fetched_at"))
    )


def reconcile_sources(
    readings: DataFrame, reports: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Summarize missing days and value differences between the API and the archive per station, month and datatype.

    A difference is API minus archive, without unit conversion, and is a conflict if its magnitude exceeds ``tolerance``.
    """
    value_columns = list(_DATATYPE_TO_COLUMN.values())
    key_columns = ["station", "obs_day"]
    api_days = pivot_readings(readings).select(
        *key_columns, *value_columns, lit("api").alias("source")
    )
    archive_days = deduplicate_station_days(reports, *value_columns).withColumn(
        "source", lit("archive")
    )

    def pivot_by_source(name: str) -> list[Column]:
        return [
            F.max(when(col("source") == source, col(name))).alias(source)
            for source in ("api", "archive")
        ]

    pairs = (
        struct(lit(code).alias("datatype"), *pivot_by_source(name))
        for code, name in _DATATYPE_TO_COLUMN.items()
    )
    difference = double("api") - double("archive")
    # Partition by station and month so each task keeps one partial aggregate per month instead of nearly one per day.
    return (
        api_days.unionByName(archive_days)
        .withColumn("month_start", trunc("obs_day", "month"))
        .repartition(
            max(estimate_task_count(readings), estimate_task_count(reports)),
            "station",
            "month_start",
        )
        .groupBy(*key_columns, "month_start")
        .agg(array(*pairs).alias("pairs"))
        .select("station", "month_start", inline_outer("pairs"))
        .filter(coalesce("api", "archive").isNotNull())
        .groupBy("station", "month_start", "datatype")
        .agg(
            count(difference).alias("n_both"),
            count_if(isnull("archive")).alias("n_api_only"),
            count_if(isnull("api")).alias("n_archive_only"),
            count_if(F.abs(difference) > tolerance).alias("n_conflicts"),
            avg(difference).alias("bias"),
            sqrt(avg(difference * difference)).alias("rmse"),
        )
    )


def build_comparable_features(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Build globally comparable weather features: flags from metric values and seasons adjusted for hemisphere."""
    is_southern = (col("latitude") >= -90) & (col("latitude") < 0)
    registry = stations.select(
        "station", "unit_system", is_southern.alias("is_southern")
    )
    reports_with_station = reports.filter(col("station").isNotNull())
    northern_equivalent_day = when(
        col("is_southern"), add_months("obs_day", 6)
    ).otherwise(col("obs_day"))
    return (
        salted_join(
            reports_with_station,
            registry,
            ["station"],
            spread_by=["record_id"],
            how="left",
        )
        .withColumns(
            {
                "obs_day": parse_date_prefix("obs_date"),
                **{name: to_metric(name) for name in _METRIC_NAMES},
            }
        )
        .withColumn("season", month_to_season(month(northern_equivalent_day)))
        .transform(weather_extremes)
        .withColumnsRenamed(_METRIC_NAMES)
        .select(
            "record_id",
            "station",
            "obs_day",
            "season",
            *_METRIC_NAMES.values(),
            *EXTREME_FLAGS,
        )
    )
