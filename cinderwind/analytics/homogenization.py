"""Detect and remove level shifts that a moved or replaced thermometer causes in a temperature series.

Nearby stations have similar weather, so a shift stands out in the difference series of a pair.
Voting identifies the station responsible: it shows the same shift against all of its neighbours,
while each neighbour shows it against that station only. This follows the pairwise scheme of
Menne and Williams, "Homogenization of temperature series via pairwise comparisons" (2009).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exists,
    first,
    get,
    greatest,
    inline,
    lag,
    last,
    least,
    lit,
    map_from_entries,
    nullifzero,
    percentile_approx,
    pmod,
    row_number,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
    xxhash64,
)

from cinderwind.analytics.station_network import (
    find_nearest_neighbours,
    collect_monthly_neighbour_series,
    explode_own_series,
    lookup_daily_temp,
)
from cinderwind.functions.numbers import clamp
from cinderwind.operators.records import to_metric, get_measured_days
from cinderwind.workspace import materialize

_PAIR_KEYS = ("station", "neighbour")
_SHIFTS_SCHEMA = "station string, obs_day date, shift double, is_shared boolean"

# A day is a spike if it deviates from the days on both sides by this multiple of the median daily change.
_SPIKE_THRESHOLD = 5

# Thermometers are read to a tenth of a degree, so this is the noise floor for every series.
_RESOLUTION = 0.1

# Segments shorter than this have variance estimates too unreliable to use as weights.
_FEW_DAYS = 10

# Weather is autocorrelated over about this many days, which reduces the effective sample size by this factor.
_SPELL_DAYS = 5

# Series are stored and shuffled as arrays. Each task explodes about this many days, which it can sort in memory.
_DAYS_PER_TASK = 1_000_000

# Number of hash buckets used to pre-filter stations before a shuffle, which bounds the broadcast size.
_STATION_HASHES = 2**20


@dataclass(frozen=True)
class ShiftCriteria:
    """Thresholds for detecting a level shift.

    Attributes:
        neighbours, radius_km: The number of stations to compare with, and the search radius.
        min_days: The overlapping days that a pair needs on each side of a date to test it.
        vote_score: The squared t statistic at which a pair votes for a step. Two votes suffice.
        lone_score: The combined statistic over all pairs required for a step with fewer votes.
        min_agreement: The fraction of all pairs' evidence that one common step must explain.
        min_shift: The smallest step worth adjusting, in degrees C.
    """

    neighbours: int = 8
    radius_km: float = 100
    min_days: int = 20
    vote_score: float = 25
    lone_score: float = 60
    min_agreement: float = 0.75
    min_shift: float = 0.75


DEFAULT_CRITERIA = ShiftCriteria()


def homogenize(
    reports: DataFrame, stations: DataFrame, criteria: ShiftCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the measured and adjusted mean temperature in degrees C for each station and day.

    Earlier days are adjusted to the level of the station's latest ``segment``; ``level_shift`` is
    set on the first day of each new segment. Detection and adjustment repeat until no shift remains.
    If two stations can only be compared with each other, their individual series determine which one
    shifted; if that is inconclusive, both are marked ``is_unresolved`` on that day and neither is adjusted.
    Stations without neighbours are left unchanged.
    """
    units = stations.select("station", "unit_system")
    measurements = get_measured_days(reports, "mean_temp").join(
        units, "station", "left"
    )
    station_days = materialize(
        measurements.withColumn("mean_temp", to_metric("mean_temp")).drop(
            "unit_system"
        ),
        "days",
    )
    pairs = find_nearest_neighbours(
        stations, criteria.neighbours, criteria.radius_km
    ).drop("rank")
    differences = _compute_pair_differences(
        station_days,
        pairs,
        _choose_partition_count(
            station_days, station_days.count() * criteria.neighbours
        ),
    )
    detected_shifts = _detect_shifts(
        materialize(differences, "differences"), pairs, criteria
    )
    shifts = materialize(
        _attribute_shared_shifts(detected_shifts, station_days), "shifts"
    )

    day = col("obs_day")
    return (
        _with_shifts(station_days, shifts, "station", "shifts")
        .withColumn(
            "adjustment", _sum_shifts("shifts", lambda start_day: start_day > day)
        )
        .select(
            "station",
            "obs_day",
            col("mean_temp").alias("mean_temp_c"),
            _segment_index("shifts").alias("segment"),
            nullifzero(_sum_shifts("shifts", lambda start_day: start_day == day)).alias(
                "level_shift"
            ),
            exists("shifts", lambda s: s["is_shared"] & (s["obs_day"] == day)).alias(
                "is_unresolved"
            ),
            "adjustment",
            (col("mean_temp") + col("adjustment")).alias("adjusted_temp_c"),
        )
    )


def _compute_pair_differences(
    station_days: DataFrame, pairs: DataFrame, num_partitions: int
) -> DataFrame:
    """Return one row per pair with overlapping days, with arrays of the station's ``obs_day`` and ``difference``.

    The difference is the station's temperature minus the neighbour's; it is null where the neighbour has
    no value or either has a spike.
    """
    pair_window = Window.partitionBy(*_PAIR_KEYS).orderBy("obs_day")
    difference = col("difference")
    full_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rise, fall = col("rise"), col("fall")
    median_change = greatest(
        percentile_approx(F.abs(rise), 0.5, 100).over(full_window), lit(_RESOLUTION)
    )
    is_spike = (rise * fall > 0) & (
        least(F.abs(rise), F.abs(fall)) > _SPIKE_THRESHOLD * median_change
    )
    neighbour_series = get(
        "around", array_position("around.neighbour", col("neighbour")).cast("int") - 1
    )
    return (
        collect_monthly_neighbour_series(station_days, pairs, num_partitions)
        .join(pairs.hint("shuffle_hash"), "station")
        .select(*_PAIR_KEYS, "own", neighbour_series.alias("theirs"))
        .select(*_PAIR_KEYS, explode_own_series(), "theirs")
        .select(
            *_PAIR_KEYS,
            "obs_day",
            (col("mean_temp") - lookup_daily_temp(col("theirs"))).alias("difference"),
        )
        .withColumns(
            {
                "rise": difference
                - last(difference, ignorenulls=True).over(
                    pair_window.rowsBetween(-3, -1)
                ),
                "fall": difference
                - first(difference, ignorenulls=True).over(
                    pair_window.rowsBetween(1, 3)
                ),
            }
        )
        .select(
            *_PAIR_KEYS,
            "obs_day",
            when(is_spike, None).otherwise(difference).alias("difference"),
        )
        .groupBy(*_PAIR_KEYS)
        .agg(
            collect_list(struct("obs_day", "difference")).alias("days"),
            count(difference).alias("n_shared"),
        )
        .filter(col("n_shared") > 0)
        .select(
            *_PAIR_KEYS,
            F.size("days").alias("n_days"),
            "days.obs_day",
            "days.difference",
        )
    )


def _detect_shifts(
    differences: DataFrame, pairs: DataFrame, criteria: ShiftCriteria
) -> DataFrame:
    """Return the ``station``, first ``obs_day`` and size of every ``shift``.

    Each iteration adds a shift on a day that had none, so the loop terminates. After the first, only stations
    with a proposal, or with a neighbour that has one, are re-evaluated. A step that two stations show equally is
    split between them and marked ``is_shared``, which removes it from their difference in later iterations.
    """
    shifts = differences.sparkSession.createDataFrame([], _SHIFTS_SCHEMA).limit(0)
    pending_differences = _explode_differences(_repartition_by_station(differences))
    while True:
        proposals = materialize(
            _propose_shifts(
                _estimate_steps(pending_differences, criteria.min_days),
                shifts,
                criteria,
            ),
            "proposals",
        )
        if proposals.isEmpty():
            return shifts
        neighbour_scores = pairs.join(
            proposals.select(col("station").alias("neighbour"), "score"), "neighbour"
        )
        shifts = materialize(
            shifts.unionByName(_select_best_proposals(proposals, neighbour_scores)),
            "shifts",
        )
        affected_stations = materialize(
            proposals.select("station")
            .union(neighbour_scores.select("station"))
            .distinct(),
            "affected",
        )
        shifted_stations = affected_stations.join(shifts, "station", "semi")
        shifts = materialize(
            _reestimate_shift_sizes(
                shifts, _with_pair_shifts(differences, shifted_stations, pairs, shifts)
            ),
            "shifts",
        )
        pending_differences = _adjust_differences(
            _with_pair_shifts(differences, affected_stations, pairs, shifts)
        )


def _attribute_shared_shifts(shifts: DataFrame, station_days: DataFrame) -> DataFrame:
    """Attribute each shared step in full to the station whose series shows it, or leave it unresolved with size 0.

    Seasonality is removed by comparing each day after the step with the same day a year earlier.
    """
    shared_shifts = shifts.filter("is_shared")
    days_since_shift = datediff("day", "obs_day")
    yoy_change = F.sum(when(days_since_shift >= 0, col("mean_temp"))) - F.sum(
        when(days_since_shift < 0, col("mean_temp"))
    )
    standard_error = stddev_samp("rise") * sqrt(
        try_divide(lit(_SPELL_DAYS), count("rise"))
    )
    station_steps = (
        shared_shifts.join(station_days.withColumnRenamed("obs_day", "day"), "station")
        .filter(days_since_shift.between(-365, 364))
        .groupBy("station", "obs_day", pmod(days_since_shift, 365))
        .agg(yoy_change.alias("rise"))
        .groupBy("station", "obs_day")
        .agg(
            avg("rise").alias("own_step"),
            when(count("rise") >= _FEW_DAYS, standard_error).alias("error"),
        )
    )
    full_step = 2 * col("shift")

    def matches_station_step(size: Column) -> Column:
        tolerance = F.abs(full_step) / 3
        return (
            (col("error") <= tolerance) & (F.abs(col("own_step") - size) <= tolerance)
        ).eqNullSafe(True)

    attributed_shifts = (
        shared_shifts.join(station_steps, ["station", "obs_day"], "left")
        .filter(~matches_station_step(lit(0.0)))
        .select(
            "station",
            "obs_day",
            when(matches_station_step(full_step), full_step).otherwise(0.0),
            ~matches_station_step(full_step),
        )
    )
    return shifts.filter(~col("is_shared")).union(attributed_shifts)


def _estimate_steps(differences: DataFrame, min_days: int) -> DataFrame:
    """Estimate the ``step`` between each pair's means before and from each date, and its ``precision``.

    Running sums evaluate all dates at once. Precision is discounted by the series' autocorrelation, so
    that temporary weather differences are not mistaken for steps.
    """
    pair_window = Window.partitionBy(*_PAIR_KEYS).orderBy("obs_day")
    difference = col("difference")
    preceding_window = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n = col("n")
    n_before = col("n_before")
    sum_before = col("sum_before")
    explained_variance = F.max(col("leverage") * F.pow("step", 2)).over(full_window) / n
    autocorrelation = clamp(1 - col("jitter") / (2 * col("noise")), 0.0, 0.99)
    return (
        differences.withColumns(
            {
                "n": count(difference).over(full_window),
                "total": F.sum(difference).over(full_window),
                "variance": var_pop(difference).over(full_window),
                "n_before": count(difference).over(preceding_window),
                "sum_before": F.sum(difference).over(preceding_window),
                "change": difference - lag(difference).over(pair_window),
            }
        )
        .withColumn("jitter", avg(F.pow("change", 2)).over(full_window))
        .filter(least(n_before, n - n_before) >= min_days)
        .withColumn(
            "step", (col("total") - sum_before) / (n - n_before) - sum_before / n_before
        )
        .withColumn("leverage", n_before * (n - n_before) / n)
        .withColumn(
            "noise", greatest(col("variance") - explained_variance, lit(_RESOLUTION**2))
        )
        .withColumn(
            "precision",
            col("leverage")
            / col("noise")
            * (1 - autocorrelation)
            / (1 + autocorrelation),
        )
    )


def _propose_shifts(
    steps: DataFrame, known: DataFrame, criteria: ShiftCriteria
) -> DataFrame:
    """Return each station's highest-scoring shift that its pairs agree on, if any, excluding ``known`` dates."""
    step = col("step")
    precision = col("precision")
    return (
        steps.groupBy("station", "obs_day")
        .agg(
            (F.sum(precision * step) / F.sum(precision)).alias("shift"),
            (F.sum(precision * step) ** 2 / F.sum(precision)).alias("score"),
            F.sum(precision * step**2).alias("evidence"),
            count_if(precision * step**2 >= criteria.vote_score).alias("votes"),
        )
        .filter((col("votes") >= 2) | (col("score") >= criteria.lone_score))
        .filter(col("score") >= criteria.min_agreement * col("evidence"))
        .join(known, ["station", "obs_day"], "anti")
        .groupBy("station")
        .agg(F.max(struct("score", "obs_day", "shift")).alias("best"))
        .select("station", "best.*")
        .filter(F.abs("shift") >= criteria.min_shift)
    )


def _select_best_proposals(proposals: DataFrame, rivals: DataFrame) -> DataFrame:
    """Keep proposals that score at least as high as every neighbour's, so no step is removed twice per iteration."""
    max_neighbour_scores = rivals.groupBy("station").agg(
        F.max("score").alias("rival_score")
    )
    score_margin = F.round(1 - coalesce("rival_score", lit(0.0)) / col("score"), 9)
    shift = when(score_margin == 0, col("shift") / 2).otherwise(col("shift"))
    return (
        proposals.join(max_neighbour_scores, "station", "left")
        .filter(score_margin >= 0)
        .select(
            "station",
            "obs_day",
            shift.alias("shift"),
            (score_margin == 0).alias("is_shared"),
        )
    )


def _reestimate_shift_sizes(shifts: DataFrame, differences: DataFrame) -> DataFrame:
    """Re-estimate each shift's size from the shift-free segments immediately before and after it.

    The initial estimate is biased by any shifts that have not been detected yet. Shifts of stations
    that are not in ``differences`` keep their size.
    """
    difference = col("difference")
    segment_window = Window.partitionBy(*_PAIR_KEYS).orderBy("segment", "their_segment")

    def diff_from_previous(name: str) -> Column:
        return col(name) - lag(name).over(segment_window)

    variance_of_mean = greatest(var_samp(difference), lit(_RESOLUTION**2)) / count(
        difference
    )
    steps = (
        differences.filter(difference.isNotNull())
        .groupBy(
            *_PAIR_KEYS,
            _segment_index("own").alias("segment"),
            _segment_index("theirs").alias("their_segment"),
        )
        .agg(
            avg(difference).alias("level"),
            when(count(difference) >= _FEW_DAYS, variance_of_mean).alias("error"),
        )
        .withColumns(
            {
                "step": diff_from_previous("level"),
                "weight": 1 / (col("error") + lag("error").over(segment_window)),
                "is_own": (diff_from_previous("segment") == 1)
                & (diff_from_previous("their_segment") == 0),
            }
        )
    )
    weighted_mean_step = F.sum(col("weight") * col("step")) / F.sum("weight")
    sizes = (
        steps.filter("is_own")
        .groupBy("station", "segment")
        .agg(weighted_mean_step.alias("size"))
    )
    return (
        shifts.withColumn(
            "segment",
            row_number().over(Window.partitionBy("station").orderBy("obs_day")),
        )
        .join(sizes, ["station", "segment"], "left")
        .withColumn("shift", coalesce("size", "shift"))
        .select(*shifts.columns)
    )


def _adjust_differences(differences: DataFrame) -> DataFrame:
    day = col("obs_day")
    station_offset, neighbour_offset = (
        _sum_shifts(shifts_column, lambda start_day: start_day > day)
        for shifts_column in ("own", "theirs")
    )
    return differences.select(
        *_PAIR_KEYS,
        day,
        (col("difference") + station_offset - neighbour_offset).alias("difference"),
    )


def _with_shifts(
    rows: DataFrame, shifts: DataFrame, station: str, name: str
) -> DataFrame:
    """Add a sorted array of the station's shifts, which has at most one entry per detection iteration."""
    sorted_shifts = sort_array(collect_list(struct("obs_day", "shift", "is_shared")))
    shifts_by_station = shifts.groupBy(col("station").alias(station)).agg(
        sorted_shifts.alias(name)
    )
    return rows.join(shifts_by_station, station, "left").withColumn(
        name, coalesce(name, array())
    )


def _with_pair_shifts(
    differences: DataFrame,
    selected_stations: DataFrame,
    pairs: DataFrame,
    shifts: DataFrame,
) -> DataFrame:
    """Return daily differences for ``selected_stations``, with station (``own``) and neighbour (``theirs``) shifts."""
    neighbour_shifts = (
        _with_shifts(
            pairs.join(selected_stations, "station", "semi").distinct(),
            shifts,
            "neighbour",
            "theirs",
        )
        .groupBy("station")
        .agg(
            map_from_entries(collect_list(struct("neighbour", "theirs"))).alias(
                "around"
            )
        )
    )
    hash_bucket = pmod(xxhash64("station"), _STATION_HASHES).alias("hashed")
    prefiltered = differences.select("*", hash_bucket).join(
        broadcast(selected_stations.select(hash_bucket).distinct()), "hashed", "semi"
    )
    joined = _repartition_by_station(prefiltered).join(
        _with_shifts(neighbour_shifts, shifts, "station", "own").hint("shuffle_hash"),
        "station",
    )
    return _explode_differences(
        joined.withColumn("theirs", col("around")[col("neighbour")]), "own", "theirs"
    )


def _repartition_by_station(differences: DataFrame) -> DataFrame:
    """Co-locate each station's pairs in one partition, so that the exploded daily rows need no shuffle."""
    n_days = differences.agg(F.sum("n_days")).first()[0] or 0
    return differences.repartition(
        _choose_partition_count(differences, n_days), "station"
    )


def _explode_differences(differences: DataFrame, *extra_columns: str) -> DataFrame:
    return differences.select(
        *_PAIR_KEYS, inline(arrays_zip("obs_day", "difference")), *extra_columns
    )


def _choose_partition_count(rows: DataFrame, n_days: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_days / _DAYS_PER_TASK),
    )


def _segment_index(shifts_column: str) -> Column:
    """Count the shifts in the array that start on or before the row's day."""
    return F.size(
        F.filter(shifts_column, lambda shift: shift["obs_day"] <= col("obs_day"))
    )


def _sum_shifts(shifts_column: str, predicate: Callable[[Column], Column]) -> Column:
    """Sum the shifts in the array whose start day satisfies ``predicate``."""
    matching_shifts = F.filter(shifts_column, lambda shift: predicate(shift["obs_day"]))
    return aggregate(
        matching_shifts, lit(0.0), lambda total, shift: total + shift["shift"]
    )
