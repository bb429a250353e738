"""Find the nearest station to each point, with no distance limit.

The globe is divided into grid cells, and each cell keeps only the stations that could be nearest to some
location in it. A cell that still has many candidates is subdivided, and its children inherit them. This
is the filtering step of Kanungo et al., "An efficient k-means clustering algorithm" (2002), on a
sphere. Each point is then compared only with its own cell's candidate list, which is short both in a
dense station network and in mid-ocean.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    count,
    explode,
    floor,
    hypot,
    least,
    lit,
    min_by,
    radians,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    when,
)

from cinderwind.functions.geo import distance_km, squared_chord, unit_vector
from cinderwind.functions.numbers import double
from cinderwind.operators.proximity import POSITION, SITE_POSITION, as_sites
from cinderwind.operators.skew import salted_join
from cinderwind.workspace import materialize

# Level 0 has 8 x 16 cells, and each further level splits a cell into 4 x 4. The finest cells are 150 m tall.
_TOP_LEVEL_ROWS = 8
_FINEST_LEVEL = 7

# A cell is split if it has more than _SHORT_LIST candidates and appears in a _BUSY_SHARE sample of the points,
# provided the estimated comparisons across all such cells outweigh the cost of another level.
_SHORT_LIST = 12
_BUSY_SHARE = 0.005
_COMPARISONS_WORTH_A_LEVEL = 40_000_000

_ROUNDING_TOLERANCE = 1e-14

_POINT, _SITE, _ANCHOR, _CENTRE = (
    tuple(f"_{name}_{axis}" for axis in "xyz")
    for name in ("point", "site", "anchor", "centre")
)


def nearest_station(points: DataFrame, stations: DataFrame, point_id: str) -> DataFrame:
    """Return each point's id, nearest ``station`` and ``distance_km``; the last two are null without stations.

    Both inputs must have valid coordinates. Ties are broken by the lowest station code.
    """
    deduplicated = stations.groupBy(*POSITION).agg(F.min("station").alias("station"))
    sites = as_sites(deduplicated, "station").withColumns(
        dict(zip(_SITE, unit_vector(*SITE_POSITION)))
    )
    points = _with_finest_cell(points.select(point_id, *POSITION))
    cell_candidates, split_cells_by_level = _build_cell_candidates(sites, points)

    indexed = points.withColumn("_cell", _cell_of_point(0))
    for level, split_cells in enumerate(split_cells_by_level):
        flagged = salted_join(
            indexed,
            split_cells.withColumn("_cut", lit(True)),
            ["_cell"],
            [point_id],
            "left",
        )
        refined_cell = when(F.col("_cut"), _cell_of_point(level + 1)).otherwise(
            F.col("_cell")
        )
        indexed = flagged.withColumn("_cell", refined_cell).drop("_cut")
    indexed = indexed.withColumns(dict(zip(_POINT, unit_vector(*POSITION))))

    within_anchor_distance = (
        squared_chord(_POINT, _SITE)
        <= squared_chord(_POINT, _ANCHOR) + _ROUNDING_TOLERANCE
    )
    candidate = struct(
        distance_km(*POSITION, *SITE_POSITION).alias("distance_km"),
        F.col("site_station").alias("station"),
    )
    return (
        salted_join(
            indexed,
            cell_candidates,
            ["_cell"],
            [point_id],
            "left",
            within_anchor_distance,
        )
        .select(point_id, candidate.alias("candidate"))
        .groupBy(point_id)
        .agg(F.min("candidate").alias("nearest"))
        .select(point_id, "nearest.station", "nearest.distance_km")
    )


def _build_cell_candidates(
    sites: DataFrame, points: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the candidate sites for every cell, and the cells that were split at each level."""
    sampled = points.select("_finest_row", "_finest_col").sample(_BUSY_SHARE, seed=0)
    point_sample = materialize(sampled, "busy-spots")
    root_candidates = sites.withColumns({"_row": lit(0), "_col": lit(0)})
    candidates = _cut(root_candidates, _TOP_LEVEL_ROWS, 2 * _TOP_LEVEL_ROWS)
    candidates_by_level, split_cells_by_level = [], []
    for level in range(_FINEST_LEVEL + 1):
        pruned = materialize(_prune_candidates(candidates, level), "short-lists")
        candidates_by_level.append(pruned.drop("_row", "_col"))
        dense_cells = (
            pruned.groupBy("_cell")
            .agg(count("*").alias("length"))
            .filter(F.col("length") > _SHORT_LIST)
        )
        point_counts = point_sample.groupBy(
            _cell_of_point(level).alias("_cell")
        ).count()
        costly_cells = dense_cells.join(point_counts, "_cell")
        comparisons = (
            costly_cells.agg(
                F.sum(F.col("length") * F.col("count") / _BUSY_SHARE)
            ).first()[0]
            or 0
        )
        if level == _FINEST_LEVEL or comparisons < _COMPARISONS_WORTH_A_LEVEL:
            break
        split_cells = materialize(costly_cells.select("_cell"), "cut-cells")
        split_cells_by_level.append(split_cells)
        candidates = _cut(
            pruned.join(split_cells, "_cell", "semi").drop(*_ANCHOR), 4, 4
        )
    return reduce(DataFrame.unionByName, candidates_by_level), split_cells_by_level


def _cut(candidates: DataFrame, rows: int, columns: int) -> DataFrame:
    """Split each cell into ``rows`` x ``columns`` child cells and replicate its candidates to each."""
    for name, n_splits in (("_row", rows), ("_col", columns)):
        start = F.col(name).cast("long") * n_splits
        candidates = candidates.withColumn(
            name, explode(sequence(start, start + (n_splits - 1)))
        )
    return candidates


def _prune_candidates(candidates: DataFrame, level: int) -> DataFrame:
    """Drop sites that are farther than the anchor (the site nearest the cell's centre) throughout the cell."""
    size = _cell_size_degrees(level)
    latitude = (F.col("_row") + 0.5) * size - 90
    longitude = (F.col("_col") + 0.5) * size - 180
    radius = math.radians(size / 2) * hypot(
        lit(1.0), cos(radians(F.abs(latitude) - size / 2))
    )
    with_centres = candidates.withColumns(
        {
            "_cell": _cell(level, F.col("_row"), F.col("_col")),
            **dict(zip(_CENTRE, unit_vector(latitude, longitude))),
        }
    )
    centre_dist_sq = squared_chord(_CENTRE, _SITE)
    anchors = with_centres.groupBy("_cell").agg(
        *(min_by(s, centre_dist_sq).alias(a) for s, a in zip(_SITE, _ANCHOR))
    )
    # The bisecting plane between site and anchor must pass within the cell's radius of its centre.
    excess_dist_sq = centre_dist_sq - squared_chord(_CENTRE, _ANCHOR)
    may_be_nearest = (
        excess_dist_sq
        <= 2 * radius * sqrt(squared_chord(_SITE, _ANCHOR)) + _ROUNDING_TOLERANCE
    )
    return salted_join(
        with_centres, anchors, ["_cell"], SITE_POSITION, condition=may_be_nearest
    ).drop(*_CENTRE)


def _cell_size_degrees(level: int) -> float:
    return 180 / (_TOP_LEVEL_ROWS * 4**level)


def _with_finest_cell(points: DataFrame) -> DataFrame:
    size = _cell_size_degrees(_FINEST_LEVEL)
    n_rows = _TOP_LEVEL_ROWS * 4**_FINEST_LEVEL
    return points.withColumns(
        {
            "_finest_row": least(
                floor((double("latitude") + 90) / size), lit(n_rows - 1)
            ),
            "_finest_col": least(
                floor((double("longitude") + 180) / size), lit(2 * n_rows - 1)
            ),
        }
    )


def _cell(level: int, row: Column, col: Column) -> Column:
    return shiftleft(row, 24) + col + (level << 48)


def _cell_of_point(level: int) -> Column:
    shift_bits = 2 * (_FINEST_LEVEL - level)
    return _cell(
        level,
        shiftright("_finest_row", shift_bits),
        shiftright("_finest_col", shift_bits),
    )
