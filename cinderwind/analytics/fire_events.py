"""Cluster detections into fire events. Every public function takes the output of ``records.get_valid_detections``.

A burn is one pixel on one date. Two burns are adjacent if their pixels are the same or neighbouring and
their dates are at most ``MAX_GAP_DAYS`` apart. Detections are first aggregated into burns, so a burn
has at most 44 neighbours regardless of detection density.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftright,
    unix_date,
    xxhash64,
)

from cinderwind.functions.numbers import finite
from cinderwind.operators.graph import connected_components, find_tree_roots
from cinderwind.operators.records import PIXEL
from cinderwind.workspace import materialize

MAX_GAP_DAYS = 2

# Burns are joined on blocks of 4 x 4 pixels and 4 days, and graphs are contracted within regions one degree wide and
# 32 days long. This caps a region at about half a million burns, however many years its cell has been active.
_BLOCK_BITS = 2
_REGION_BITS = (7, 7, 5)

# A burn ID packs the negated day number into the high bits, followed by the row and column at 16 bits each.
# The lowest ID is therefore the latest burn, then the southernmost, then the westernmost.
_PIXEL_BITS = 16
_PIXEL_OFFSET = 2 ** (_PIXEL_BITS - 1)


def label_burn_components(detected: DataFrame) -> DataFrame:
    """Return each burn with its aggregates and the ID of its connected ``component`` in the adjacency graph."""
    burns = _aggregate_burns(
        detected,
        count("*").alias("n_detections"),
        F.min("record_id").alias("first_record_id"),
        F.sum("latitude").alias("latitude_sum"),
        F.sum("longitude").alias("longitude_sum"),
        F.sum(finite("frp")).alias("frp_sum"),
    )
    edges = _find_adjacent_burns(burns, min_gap_days=0).toDF("a", "b")
    components = connected_components(edges, _region_key(F.col("a"))).withColumnRenamed(
        "node", "burn"
    )
    return burns.join(components, "burn", "left").withColumn(
        "component", coalesce("component", "burn")
    )


def build_fire_events(detected: DataFrame) -> DataFrame:
    """Return one row per fire event, identified by its lowest ``record_id``, with its duration, extent and power."""
    n_detections = F.sum("n_detections")
    return (
        label_burn_components(detected)
        .groupBy("component")
        .agg(
            F.min("first_record_id").alias("event_id"),
            n_detections.alias("n_detections"),
            count_distinct(*PIXEL).alias("n_pixels"),
            F.min("acq_date").alias("start_date"),
            F.max("acq_date").alias("end_date"),
            (F.sum("latitude_sum") / n_detections).alias("center_lat"),
            (F.sum("longitude_sum") / n_detections).alias("center_lon"),
            F.sum("frp_sum").alias("frp_sum"),
        )
        .drop("component")
    )


def trace_spread(detected: DataFrame) -> DataFrame:
    """Trace each burn back to its ignition point and count the steps between them.

    A burn's parent is the most recent adjacent burn on an earlier date, with ties broken by lowest row
    and then column. A burn with no parent is an ignition point.
    """
    burns = _aggregate_burns(detected)
    parents = (
        _find_adjacent_burns(burns, min_gap_days=1)
        .groupBy("burn")
        .agg(F.min("earlier"))
        .toDF("node", "parent")
    )
    roots = find_tree_roots(parents, _region_key(F.col("node"))).withColumnRenamed(
        "node", "burn"
    )
    row, col, day = _unpack_burn_id(coalesce("root", "burn"))
    return burns.join(roots, "burn", "left").select(
        *PIXEL,
        "acq_date",
        row.alias("origin_row"),
        col.alias("origin_col"),
        date_from_unix_date(day).alias("origin_date"),
        coalesce("steps", lit(0)).cast("int").alias("n_steps"),
    )


def _aggregate_burns(detected: DataFrame, *aggregations: Column) -> DataFrame:
    row, col = (F.col(name).cast("long") + _PIXEL_OFFSET for name in PIXEL)
    negated_day = -unix_date("acq_date").cast("long")
    burn_id = (
        shiftleft(negated_day, 2 * _PIXEL_BITS) + shiftleft(row, _PIXEL_BITS) + col
    )
    return materialize(
        detected.groupBy(*PIXEL, "acq_date").agg(burn_id.alias("burn"), *aggregations),
        "burns",
    )


def _unpack_burn_id(burn_id: Column) -> tuple[Column, Column, Column]:
    """Extract the row, column and day number from a burn ID."""
    row, col = (
        shiftright(burn_id, bits).bitwiseAND(2**_PIXEL_BITS - 1) - _PIXEL_OFFSET
        for bits in (_PIXEL_BITS, 0)
    )
    return (
        row.cast("int"),
        col.cast("int"),
        -shiftright(burn_id, 2 * _PIXEL_BITS).cast("int"),
    )


def _region_key(burn_id: Column) -> Column:
    return xxhash64(*map(shiftright, _unpack_burn_id(burn_id), _REGION_BITS))


def _find_adjacent_burns(burns: DataFrame, min_gap_days: int) -> DataFrame:
    """Return each pair of adjacent burns exactly once, as ``burn`` and ``earlier``.

    The earlier burn is replicated to the few blocks that could contain a match; a block holds at most 64 burns.
    """
    join_keys = ["row_block", "col_block", "day_block"]
    offset_ranges = [(-1, 1), (-1, 1), (min_gap_days, MAX_GAP_DAYS)]
    later = burns.select("burn")
    earlier = burns.select(F.col("burn").alias("earlier"))
    is_adjacent = F.col("burn") < F.col("earlier")
    for key, (low, high), later_coord, earlier_coord in zip(
        join_keys,
        offset_ranges,
        _unpack_burn_id(F.col("burn")),
        _unpack_burn_id(F.col("earlier")),
    ):
        candidate_blocks = sequence(
            shiftright(earlier_coord + low, _BLOCK_BITS),
            shiftright(earlier_coord + high, _BLOCK_BITS),
        )
        later = later.withColumn(key, shiftright(later_coord, _BLOCK_BITS))
        earlier = earlier.withColumn(key, explode(candidate_blocks))
        is_adjacent &= (later_coord - earlier_coord).between(low, high)
    return (
        later.join(earlier.hint("merge"), join_keys)
        .filter(is_adjacent)
        .select("burn", "earlier")
    )
