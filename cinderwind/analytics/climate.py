"""Per-station climate statistics. Every function takes weather reports and performs no unit conversion.

All start from ``records.deduplicate_station_days``, so a station's window holds at most one row per date.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    conv,
    cos,
    count,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    dayofyear,
    explode,
    getbit,
    hypot,
    lag,
    lead,
    lit,
    make_date,
    min_by,
    month,
    reverse,
    sequence,
    sin,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
)

from cinderwind.functions.numbers import double
from cinderwind.operators.quantiles import percentile_from_counts, with_running_count
from cinderwind.operators.records import (
    get_dated_reports,
    get_measured_days,
    deduplicate_station_days,
)
from cinderwind.operators.series import day_window, consecutive_days_id
from cinderwind.operators.weather_features import (
    HEAT_THRESHOLD,
    HEAVY_RAIN_THRESHOLD,
    HIGH_WIND_THRESHOLD,
)

# The weather phenomena flagged by the six digits of ``frshtt``, in order.
PHENOMENA = ("fog", "rain", "snow", "hail", "thunder", "tornado")

TREND_EPOCH = datetime.date(2022, 1, 1)

_DAYS_IN_LEAP_YEAR = 366


def summarize_monthly_weather(reports: DataFrame) -> DataFrame:
    """Aggregate temperatures, rainfall, extreme days and reported phenomena per station and month."""
    bitmask = conv(
        when(col("frshtt").rlike(r"\A[01]{6}\z"), reverse("frshtt")), 2, 10
    ).cast("int")
    daily = deduplicate_station_days(
        reports.withColumn("seen", bitmask),
        "mean_temp",
        "max_temp",
        "min_temp",
        "prcp",
        "mxspd",
        "seen",
    )
    return daily.groupBy(
        "station", year("obs_day").alias("year"), month("obs_day").alias("month")
    ).agg(
        _count_days().alias("n_days"),
        avg("mean_temp").alias("temp_avg"),
        F.max("max_temp").alias("temp_max"),
        F.min("min_temp").alias("temp_min"),
        F.sum("prcp").alias("prcp_sum"),
        _count_days(col("max_temp") >= HEAT_THRESHOLD).alias("heat_days"),
        _count_days(col("prcp") >= HEAVY_RAIN_THRESHOLD).alias("heavy_rain_days"),
        _count_days(col("mxspd") >= HIGH_WIND_THRESHOLD).alias("high_wind_days"),
        *(
            _count_days(getbit("seen", lit(PHENOMENA.index(name))) == 1).alias(
                f"{name}_days"
            )
            for name in ("fog", "snow", "thunder")
        ),
    )


def compute_temperature_anomalies(
    reports: DataFrame, half_window_days: int = 7
) -> DataFrame:
    """Compare each day's mean temperature with the station's normal for that time of year, across all years.

    Days near the year boundary are duplicated at the opposite end so that a single range frame wraps around.
    """
    day_of_year = col("position")
    daily = get_measured_days(reports, "mean_temp").withColumn(
        "position",
        dayofyear(make_date(lit(2000), month("obs_day"), dayofmonth("obs_day"))),
    )
    min_year_offset = -(day_of_year > _DAYS_IN_LEAP_YEAR - half_window_days).cast("int")
    max_year_offset = (day_of_year <= half_window_days).cast("int")
    seasonal_window = (
        Window.partitionBy("station")
        .orderBy("position")
        .rangeBetween(-half_window_days, half_window_days)
    )
    return (
        daily.withColumn("lap", explode(sequence(min_year_offset, max_year_offset)))
        .withColumn("position", day_of_year + col("lap") * _DAYS_IN_LEAP_YEAR)
        .withColumns(
            {
                "n_peers": count("*").over(seasonal_window).cast("int"),
                "normal_temp": avg("mean_temp").over(seasonal_window),
                "normal_std": stddev_samp("mean_temp").over(seasonal_window),
            }
        )
        .filter(col("lap") == 0)
        .withColumn("anomaly", col("mean_temp") - col("normal_temp"))
        .withColumn("z_score", try_divide("anomaly", "normal_std"))
        .drop("position", "lap")
    )


def detect_heatwaves(
    reports: DataFrame, threshold: float = HEAT_THRESHOLD, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive hot days; a missing day ends a run."""
    return (
        deduplicate_station_days(reports, "max_temp")
        .filter(col("max_temp") >= threshold)
        .withColumn("run", consecutive_days_id(day_window("station")))
        .groupBy("station", "run")
        .agg(
            F.min("obs_day").alias("start_day"),
            F.max("obs_day").alias("end_day"),
            _count_days().alias("n_days"),
            F.max("max_temp").alias("peak_temp"),
            _first_hottest_day().alias("peak_day"),
            F.sum(double("max_temp") - threshold).alias("excess_sum"),
        )
        .filter(col("n_days") >= min_days)
        .drop("run")
    )


def compute_annual_extremes(reports: DataFrame) -> DataFrame:
    """Compute annual extremes per station: hottest day, frost days, max 5-day rainfall, longest dry and wet spells."""
    year_window = day_window("station", "year")
    five_day_window = year_window.rangeBetween(-4, 0)
    is_wet = col("is_wet")
    continues_spell = (lag(is_wet).over(year_window) == is_wet) & (
        lag("obs_day").over(year_window) == date_sub("obs_day", 1)
    )

    def max_spell_length(condition: Column) -> Column:
        return F.max(when(condition, col("spell_days")).otherwise(0))

    return (
        deduplicate_station_days(reports, "max_temp", "min_temp", "prcp")
        .withColumns({"year": year("obs_day"), "is_wet": col("prcp") >= 1})
        .withColumn(
            "prcp_5d",
            when(
                count("prcp").over(five_day_window) == 5,
                F.sum("prcp").over(five_day_window),
            ),
        )
        .withColumn(
            "spell_start", when(~continues_spell.eqNullSafe(True), col("obs_day"))
        )
        .withColumn(
            "spell_days",
            datediff("obs_day", F.max("spell_start").over(year_window)) + 1,
        )
        .groupBy("station", "year")
        .agg(
            _count_days().alias("n_days"),
            F.max("max_temp").alias("hottest_temp"),
            _first_hottest_day().alias("hottest_day"),
            _count_days(col("min_temp") < 0).alias("frost_days"),
            F.max("prcp_5d").alias("max_5day_prcp"),
            max_spell_length(~is_wet).alias("longest_dry_spell"),
            max_spell_length(is_wet).alias("longest_wet_spell"),
        )
    )


def find_reporting_gaps(reports: DataFrame) -> DataFrame:
    """Find each station's date ranges with no reports, up to the latest report date across all stations."""
    dates = get_dated_reports(reports).select("station", "obs_day")
    latest_date = dates.agg(F.max("obs_day")).scalar()
    return (
        dates.distinct()
        .withColumn("next_day", lead("obs_day").over(day_window("station")))
        .withColumn("gap_end", coalesce(date_sub("next_day", 1), latest_date))
        .filter(col("gap_end") > col("obs_day"))
        .select(
            "station",
            date_add("obs_day", 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", "obs_day").alias("n_days"),
            col("next_day").isNull().alias("is_open"),
        )
    )


def fill_gaps(reports: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Return one mean temperature per station and calendar day, linearly interpolating short gaps."""
    station_window = day_window("station")
    value = double("mean_temp")
    step = col("step")
    span = col("span")
    is_short_gap = span - 1 <= max_gap_days
    interpolated = value + (col("next_value") - value) * step / span
    return (
        get_measured_days(reports, "mean_temp")
        .withColumn(
            "span",
            coalesce(datediff(lead("obs_day").over(station_window), "obs_day"), lit(1)),
        )
        .withColumn("next_value", lead("mean_temp").over(station_window))
        .withColumn("step", explode(sequence(lit(0), span - 1)))
        .select(
            "station",
            date_add("obs_day", step).alias("obs_day"),
            when(step == 0, value)
            .when(is_short_gap, interpolated)
            .alias("filled_temp"),
            when(step == 0, "observed")
            .when(is_short_gap, "interpolated")
            .otherwise("missing")
            .alias("origin"),
        )
    )


def fit_temperature_trend(
    reports: DataFrame, min_days: int = 365, epoch: datetime.date = TREND_EPOCH
) -> DataFrame:
    """Fit ``mean_temp = intercept + trend * years + annual cycle`` per station, by least squares.

    A single aggregation computes each station's covariances, and Cramer's rule solves the three normal
    equations. The fit is null when the observation dates make the system singular or nearly singular.
    """
    years = datediff("obs_day", lit(epoch)) / 365.25
    terms = {
        "t": years,
        "c": cos(2 * math.pi * years),
        "s": sin(2 * math.pi * years),
        "y": double("mean_temp"),
    }
    moments = (
        get_measured_days(reports, "mean_temp")
        .withColumns(terms)
        .groupBy("station")
        .agg(
            _count_days().alias("n_days"),
            *(avg(a).alias(a) for a in terms),
            *(covar_pop(a, b).alias(a + b) for a in terms for b in terms if a <= b),
        )
        .filter(col("n_days") >= min_days)
    )

    def cov(a: str, b: str) -> Column:
        return col(min(a, b) + max(a, b))

    def determinant(columns: str) -> Column:
        (a, b, c), (d, e, f), (g, h, i) = (
            [cov(row, column) for column in columns] for row in "tcs"
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    nonzero_determinant = when(
        determinant("tcs") > 1e-12 * cov("t", "t"), determinant("tcs")
    )
    fitted = moments.withColumn("whole", nonzero_determinant).withColumns(
        {
            f"per_{term}": determinant("tcs".replace(term, "y")) / col("whole")
            for term in "tcs"
        }
    )
    explained_variance = sum(col(f"per_{term}") * cov(term, "y") for term in "tcs")
    return fitted.select(
        "station",
        "n_days",
        (col("y") - sum(col(f"per_{term}") * col(term) for term in "tcs")).alias(
            "intercept"
        ),
        col("per_t").alias("trend_per_year"),
        hypot("per_c", "per_s").alias("amplitude"),
        sqrt(F.abs(cov("y", "y") - explained_variance)).alias("residual_rmse"),
    )


def compute_heat_thresholds(reports: DataFrame, percentile: int = 90) -> DataFrame:
    """Compute a ``max_temp`` percentile threshold per station, and count hot days by it and by the fixed threshold."""
    threshold = percentile_from_counts("max_temp", percentile).over(
        Window.partitionBy("station")
    )
    return (
        with_running_count(
            get_measured_days(reports, "max_temp"), ["station"], "max_temp", lit(1)
        )
        .withColumn("heat_threshold", threshold)
        .groupBy("station")
        .agg(
            _count_days().alias("n_days"),
            F.max("heat_threshold").alias("heat_threshold"),
            _count_days(col("max_temp") > col("heat_threshold")).alias(
                "local_hot_days"
            ),
            _count_days(col("max_temp") >= HEAT_THRESHOLD).alias("fixed_hot_days"),
        )
    )


def _count_days(condition: Column | None = None) -> Column:
    return (count("*") if condition is None else count_if(condition)).cast("int")


def _first_hottest_day() -> Column:
    return min_by(
        "obs_day",
        when(col("max_temp").isNotNull(), struct(-col("max_temp"), "obs_day")),
    )
