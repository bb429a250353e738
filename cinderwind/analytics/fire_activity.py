"""Fire activity by location and time. Every function takes the output of ``records.get_valid_detections``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    count,
    count_distinct,
    count_if,
    datediff,
    dayofmonth,
    desc,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    min_by,
    month,
    percentile_approx,
    pmod,
    row_number,
    shiftleft,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from cinderwind.functions.dates import hhmm_minutes
from cinderwind.functions.numbers import double, finite, is_finite
from cinderwind.operators.fire_features import (
    HIGH_BRIGHTNESS_THRESHOLD,
    HIGH_FRP_THRESHOLD,
    fire_intensity,
    fire_night_flag,
)
from cinderwind.operators.quantiles import (
    exact_median,
    percentile_from_counts,
    with_running_count,
)
from cinderwind.operators.records import (
    CELL,
    PIXEL,
    PIXELS_PER_DEGREE,
    get_timed_detections,
)
from cinderwind.operators.series import day_window
from cinderwind.operators.skew import salted_join
from cinderwind.workspace import materialize

# Dry biomass burned per unit of radiated energy (Wooster et al., 2005).
_BIOMASS_KG_PER_MJ = 0.368


def summarize_daily_cells(detected: DataFrame) -> DataFrame:
    """Aggregate fire activity per day and one-degree cell."""
    frp = finite("frp")
    brightness = finite("brightness")
    return detected.groupBy("acq_date", *CELL).agg(
        count("*").alias("n_detections"),
        _count_night_detections(),
        count_if(brightness >= HIGH_BRIGHTNESS_THRESHOLD).alias("n_high_brightness"),
        count_if(frp >= HIGH_FRP_THRESHOLD).alias("n_high_frp"),
        count_distinct("satellite").alias("n_satellites"),
        F.sum(frp).alias("frp_sum"),
        F.max(frp).alias("frp_max"),
        avg(brightness).alias("brightness_avg"),
    )


def build_calendar_rollup(detected: DataFrame) -> DataFrame:
    """Roll up counts, extent and radiative power by year, month and satellite, with year-over-year count ratios.

    ``level`` is the number of grouping columns, so 0 is the grand total.
    """
    group_cols = ("year", "month", "satellite")
    per_cell = (
        _with_year_month(detected)
        .groupBy(*group_cols, *CELL)
        .agg(count("*").alias("n_detections"), F.sum(finite("frp")).alias("frp_sum"))
    )
    totals = per_cell.rollup(*group_cols).agg(
        (len(group_cols) - bit_count(grouping_id())).alias("level"),
        F.sum("n_detections").alias("n_detections"),
        count_distinct(*CELL).alias("n_cells"),
        F.sum("frp_sum").alias("frp_sum"),
    )
    prior_year_window = (
        Window.partitionBy("level", "month", "satellite")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    yoy_ratio = when(
        F.col("level") > 0,
        F.col("n_detections") / F.sum("n_detections").over(prior_year_window),
    )
    return totals.select(
        "level",
        *group_cols,
        "n_detections",
        "n_cells",
        "frp_sum",
        yoy_ratio.alias("yearly_ratio"),
    )


def rank_daily_intensity(detected: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` locations by intensity, keeping the highest-scoring detection per location.

    A first pass hashes locations into buckets and takes each bucket's maximum score. These maxima come
    from distinct locations, so the Nth highest is a lower bound on the true top N scores, and only
    the few rows that meet this threshold are shuffled.
    """
    score = F.col("fire_intensity_score")
    scored = fire_intensity(detected).filter(is_finite(score))
    thresholds = (
        scored.groupBy("acq_date", pmod(F.hash("latitude", "longitude"), 4 * top_n))
        .agg(F.max(score).alias("bar"))
        .withColumn(
            "nth",
            row_number().over(Window.partitionBy("acq_date").orderBy(desc("bar"))),
        )
        .filter(F.col("nth") == top_n)
        .select("acq_date", "bar")
    )

    def rank_within(*keys: str) -> Column:
        return row_number().over(
            Window.partitionBy(*keys).orderBy(score.desc(), "record_id")
        )

    # Safe to broadcast: there is at most one threshold per calendar date.
    return (
        scored.join(broadcast(thresholds), "acq_date", "left")
        .filter(F.col("bar").isNull() | (score >= F.col("bar")))
        .withColumn("sighting", rank_within("acq_date", "latitude", "longitude"))
        .filter(F.col("sighting") == 1)
        .withColumn("place", rank_within("acq_date"))
        .filter(F.col("place") <= top_n)
        .select(
            "acq_date",
            "place",
            "record_id",
            "latitude",
            "longitude",
            "brightness",
            "frp",
            score,
        )
    )


def find_persistent_sources(detected: DataFrame, min_months: int = 12) -> DataFrame:
    """Find pixels active in at least ``min_months`` months: likely gas flares or furnaces, not vegetation fires."""
    day_bit = call_function("shiftleft", lit(1), dayofmonth("acq_date") - 1)
    monthly = detected.groupBy(*PIXEL, trunc("acq_date", "month")).agg(
        bit_count(bit_or(day_bit)).alias("n_days"),
        count("*").alias("n_detections"),
        _count_night_detections(),
        F.min("acq_date").alias("first_date"),
        F.max("acq_date").alias("last_date"),
    )
    pixel_stats = monthly.groupBy(*PIXEL).agg(
        count("*").alias("n_months"),
        F.sum("n_days").alias("n_days"),
        F.sum("n_detections").alias("n_detections"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        (F.sum("n_night") / F.sum("n_detections")).alias("night_share"),
    )
    sources = materialize(
        pixel_stats.filter(F.col("n_months") >= min_months), "persistent-sources"
    )
    frp_readings = detected.select("record_id", *PIXEL, finite("frp").alias("frp"))
    medians = exact_median(
        salted_join(frp_readings, sources.select(*PIXEL), PIXEL, ["record_id"]),
        PIXEL,
        "frp",
    )
    return sources.join(
        medians.withColumnRenamed("median", "frp_median"), list(PIXEL), "left"
    )


def compute_diurnal_profile(detected: DataFrame) -> DataFrame:
    """Compute detection counts and mean radiative power per satellite and local solar hour."""
    solar_minutes = hhmm_minutes("acq_time") + 4 * double("longitude")
    solar_hour = pmod(floor(solar_minutes / 60), 24).cast("int")
    return (
        detected.groupBy("satellite", solar_hour.alias("solar_hour"))
        .agg(
            count("*").alias("n_detections"),
            _count_night_detections(),
            avg(finite("frp")).alias("frp_avg"),
        )
        .withColumn(
            "share",
            F.col("n_detections")
            / F.sum("n_detections").over(Window.partitionBy("satellite")),
        )
    )


def compute_season_timing(detected: DataFrame) -> DataFrame:
    """Find the peak date and the dates when cumulative detections reach 10%, 50% and 90%, per cell and year."""
    keys = (*CELL, "year")
    start_date, mid_date, end_date = (
        percentile_from_counts("acq_date", percentile) for percentile in (10, 50, 90)
    )
    return (
        count_daily_detections(detected)
        .withColumn("year", year("acq_date"))
        .transform(with_running_count, keys, "acq_date", F.col("n_detections"))
        .groupBy(*keys)
        .agg(
            F.sum("n_detections").alias("n_detections"),
            start_date.alias("start_date"),
            mid_date.alias("mid_date"),
            end_date.alias("end_date"),
            (datediff(end_date, start_date) + 1).alias("season_days"),
            min_by("acq_date", struct(-F.col("n_detections"), "acq_date")).alias(
                "peak_date"
            ),
        )
    )


def detect_activity_surges(
    detected: DataFrame,
    lookback_days: int = 30,
    factor: int = 5,
    min_detections: int = 10,
) -> DataFrame:
    """Find days when a cell's count exceeds ``factor`` times its daily mean over the preceding ``lookback_days``."""
    lookback_window = day_window(*CELL, day="acq_date").rangeBetween(-lookback_days, -1)
    daily_count = F.col("n_detections")
    lookback_count = F.col("n_before")
    return (
        count_daily_detections(detected)
        .withColumn(
            "n_before", coalesce(F.sum(daily_count).over(lookback_window), lit(0))
        )
        .withColumn("active_days_before", count("*").over(lookback_window).cast("int"))
        .filter(
            (daily_count >= min_detections)
            & (daily_count * lookback_days > lookback_count * factor)
        )
        .withColumn(
            "surge_ratio", try_divide(daily_count * lookback_days, lookback_count)
        )
    )


def compute_radiative_energy(detected: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Compute fire radiative energy and dry biomass burned per month and one-degree cell.

    Each pixel's power is integrated with the trapezoidal rule between observations at most ``max_gap_hours``
    apart, so the result is a lower bound: a pixel observed only once contributes nothing. Only the maximum
    reading per pixel and minute is used, so duplicate deliveries do not affect the result.
    """
    pixel_window = Window.partitionBy(*PIXEL).orderBy("minute")
    row, col = (floor(F.col(name) / PIXELS_PER_DEGREE).cast("int") for name in PIXEL)
    return (
        get_timed_detections(detected.filter(finite("frp") >= 0))
        .groupBy(*PIXEL, "acq_date", "minute")
        .agg(double(F.max("frp")).alias("power"))
        .withColumns(
            {
                "seconds": 60 * (lead("minute").over(pixel_window) - F.col("minute")),
                "mean_power": (F.col("power") + lead("power").over(pixel_window)) / 2,
            }
        )
        .filter(F.col("seconds") <= max_gap_hours * 3600)
        .transform(_with_year_month)
        .groupBy("year", "month", row.alias("grid_row"), col.alias("grid_col"))
        .agg(
            (F.sum("seconds") / 3600).alias("pixel_hours"),
            F.sum(F.col("seconds") * F.col("mean_power")).alias("energy_mj"),
        )
        .withColumn("biomass_tonnes", F.col("energy_mj") * _BIOMASS_KG_PER_MJ / 1000)
    )


def count_daily_detections(detected: DataFrame) -> DataFrame:
    """Count detections per cell and date; the output size is bounded by the number of cells and dates."""
    return detected.groupBy(*CELL, "acq_date").agg(count("*").alias("n_detections"))


def estimate_burned_extent(detected: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate the number of distinct burning pixels per month, per year and overall.

    One HyperLogLog sketch is built per month and merged in the rollup. The default precision has a
    standard error of about 0.6%.
    """
    pixel_id = shiftleft(F.col("pixel_row").cast("long"), 32) + F.col("pixel_col")
    return (
        _with_year_month(detected)
        .groupBy("year", "month")
        .agg(
            count("*").alias("n_detections"),
            hll_sketch_agg(pixel_id, precision).alias("sketch"),
        )
        .rollup("year", "month")
        .agg(
            F.sum("n_detections").alias("n_detections"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("pixels_estimate"),
        )
    )


def estimate_power_quantiles(detected: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate radiative power quantiles per satellite and night flag, with relative rank error ``1 / accuracy``."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "frp", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        fire_night_flag(detected.filter(is_finite("frp")))
        .groupBy("satellite", "is_night")
        .agg(
            count("*").alias("n_values"),
            *(
                estimates[index].alias(f"frp_p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("frp").alias("frp_max"),
        )
    )


def find_heavy_hitter_cells(
    detected: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find cells that account for at least ``1 / share_denominator`` of all detections.

    The grid has about 65,000 cells, so exact per-cell counts take no more space than a sketch.
    """
    return (
        detected.groupBy(*CELL)
        .agg(count("*").alias("count_estimate"))
        .withColumn("n_total", F.sum("count_estimate").over(Window.partitionBy()))
        .filter(F.col("count_estimate") * share_denominator >= F.col("n_total"))
    )


def _count_night_detections() -> Column:
    return count_if(F.col("daynight") == "N").alias("n_night")


def _with_year_month(detected: DataFrame) -> DataFrame:
    return detected.withColumns({"year": year("acq_date"), "month": month("acq_date")})
