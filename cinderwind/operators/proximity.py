"""Spatial joins between points and the sites within a given radius.

Points have ``latitude`` and ``longitude``; sites have ``site_latitude`` and ``site_longitude``. Positions
are indexed on a 3D grid of cubes, so the poles and the antimeridian need no special handling. Each
point is assigned to one cube, each site is replicated to every cube its radius overlaps, and the two
are matched with an equi-join that spreads hot cubes across several tasks.

Where sites are very dense, comparing every site with every point would be quadratic. The sites in a
dense box are therefore grouped into a bundle, represented by one member with a ``_slack`` that bounds
its distance to the others. A bundle is expanded into smaller ones only for the points whose result
depends on its individual members. Results are exact either way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    nth_value,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sqrt,
    struct,
    xxhash64,
)

from cinderwind.functions.geo import (
    km_to_chord,
    distance_km,
    squared_chord,
    unit_vector,
)
from cinderwind.operators.skew import hot_keys, join_with_hot_keys, salted_join
from cinderwind.workspace import materialize

POSITION = ("latitude", "longitude")
SITE_POSITION = ("site_latitude", "site_longitude")

_POINT_VECTOR = ("_x", "_y", "_z")
_SITE_VECTOR = ("_site_x", "_site_y", "_site_z")
_CUBE_INDEX = ("_cube_x", "_cube_y", "_cube_z")

# With a side of eight radii, a site overlaps two cubes on average. Smaller cubes shuffle more replicas,
# while larger cubes compare more pairs.
_CUBE_SIDE_IN_RADII = 8
_CUBE_LABEL_BITS = 10
_POINTS_PER_TASK = 5_000

# A box with at least this many sites is dense. Expanding it gives boxes a sixth as wide, down to _MIN_BOX_SIDE.
_CROWD = 64
_SUBDIVISION_FACTOR = 6
_MIN_BOX_SIDE = km_to_chord(0.002)
_ROUNDING_TOLERANCE = 1e-13


class SkewProfile(NamedTuple):
    """Skew detected by sampling during a search. It affects how work is distributed, never the results."""

    has_bundles: bool
    hot_cubes: DataFrame | None


class SearchResult(NamedTuple):
    """Matched ``pairs`` of a point and a site or a whole ``bundle``, and the ``members`` of each bundle."""

    pairs: DataFrame
    members: DataFrame
    crowding: SkewProfile


def as_sites(points: DataFrame, *columns: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the position and ``columns`` with a ``site_`` prefix, and the ``keep`` columns unchanged."""
    return points.select(
        *keep, *(col(name).alias(f"site_{name}") for name in (*columns, *POSITION))
    )


def box_id(vector: Sequence[Column], side: float) -> Column:
    """Return a hashed id for the cube of the given side length that contains a unit vector."""
    return xxhash64(*(floor(coordinate / side) for coordinate in vector))


def local_box_id(vector: Sequence[Column], side: float, bits: int) -> Column:
    """Return a compact alternative to ``box_id``, unique only among cubes fewer than ``2**bits`` steps apart."""
    return _pack_indexes([floor(coordinate / side) for coordinate in vector], bits)


def join_within_radius(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every site within the radius, adding ``distance_km``. Intended for sparse points."""
    pairs, _ = _find_candidate_pairs(
        _with_vector(points),
        _as_unbundled_sites(sites),
        km_to_chord(radius_km),
        (),
        None,
    )
    return _finalize_pairs(pairs).drop("bundle")


def weighted_join_within_radius(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
    alike: Sequence[str] = (),
    condition: Column | None = None,
    known: SkewProfile | None = None,
) -> SearchResult:
    """Join each point to the sites within the radius that match on the join keys ``on``, for aggregation.

    Sites have an id, ``site_point``, and a weight, ``site_copies``. Sites with equal ``alike`` columns may be
    returned as one ``bundle``, with their total weight and the other columns of the site with the lowest id.
    A later search with the same radius, over the same points and sites or a subset, can skip
    sampling by passing the first result's ``crowding`` as ``known``.
    """
    max_chord = km_to_chord(radius_km)
    bundle_sites = partial(
        _bundle_dense_sites,
        alike=[*on, *alike],
        site_id="site_point",
        sums=["site_copies"],
    )
    may_exceed_radius = _chord_length() + col("_slack") > max_chord
    return _search_bundles(
        points,
        sites,
        max_chord,
        on,
        condition,
        bundle_sites,
        max_chord / 4,
        may_exceed_radius,
        known,
    )


def find_nearest_within_radius(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    site_id: str,
    count: int = 1,
    on: Sequence[str] = (),
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``count`` sites within the radius of each distinct point, with their ``rank``.

    Sites must match the point on the join keys ``on``. They are ranked by the ``prefer`` columns, then
    by ``distance_km``, then by ``site_id``.
    """
    max_chord = km_to_chord(radius_km)
    window = Window.partitionBy(*points.columns, *prefer).orderBy(_chord_length())
    cutoff = nth_value(_chord_length(), count).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    may_contain_nearest = _chord_length() - col("_slack") <= coalesce(
        cutoff, lit(max_chord)
    )
    bundle_sites = partial(_bundle_dense_sites, alike=[*on, *prefer], site_id=site_id)
    pairs = _search_bundles(
        points, sites, max_chord, on, None, bundle_sites, max_chord, may_contain_nearest
    ).pairs.drop("bundle")
    return _top_n_per_group(
        pairs, count, points.columns, [*prefer, "distance_km", site_id]
    )


def find_station_neighbours(
    stations: DataFrame, count: int, radius_km: float
) -> DataFrame:
    """Return up to ``count`` nearest neighbours within the radius per located ``station``: ``neighbour``, ``rank``.

    Ties are broken by the lowest station code. Co-located stations share a single search, and only the
    ``count + 1`` with the lowest codes are eligible as neighbours.
    """
    stations = stations.select("station", *POSITION)
    eligible = as_sites(
        _top_n_per_group(stations, count + 1, POSITION, ["station"]), "station"
    )
    nearest = find_nearest_within_radius(
        stations.select(*POSITION).distinct(),
        eligible,
        radius_km,
        "site_station",
        count + 1,
    )
    neighbours = (
        salted_join(stations, nearest, POSITION, spread_by=["station"])
        .filter(col("station") != col("site_station"))
        .select("station", col("site_station").alias("neighbour"), "distance_km")
    )
    return _top_n_per_group(
        neighbours, count, ["station"], ["distance_km", "neighbour"]
    )


def _search_bundles(
    points: DataFrame,
    sites: DataFrame,
    max_chord: float,
    on: Sequence[str],
    condition: Column | None,
    bundle_sites: Callable[[DataFrame, float, int], tuple[DataFrame, DataFrame | None]],
    side: float,
    should_expand: Column,
    known: SkewProfile | None = None,
) -> SearchResult:
    """Join points to the top-level bundles, then expand bundles until none matches ``should_expand``."""
    points = _with_vector(points)
    members = _as_unbundled_sites(sites).limit(0)
    top_level = _as_unbundled_sites(sites)
    bundled = None
    if known is None or known.has_bundles:
        top_level, bundled = bundle_sites(top_level, side, 0)
    pairs, hot_cubes = _find_candidate_pairs(
        points, top_level, max_chord, on, condition, known
    )
    skew_profile = SkewProfile(bundled is not None, hot_cubes)
    resolved = []
    while bundled is not None:
        members = members.unionByName(bundled)
        flagged = pairs.withColumn("_opens", col("bundle").isNotNull() & should_expand)
        resolved.append(
            flagged.filter(~col("_opens") & (_chord_length() <= max_chord)).drop(
                "_opens"
            )
        )
        to_expand = flagged.filter("_opens").select(
            *points.columns, col("bundle").alias("_parent")
        )
        side /= _SUBDIVISION_FACTOR
        children, bundled = bundle_sites(bundled, side, len(resolved))
        to_expand = materialize(to_expand, "opened")
        hot_bundles = hot_keys(to_expand, ["_parent"], _POINTS_PER_TASK)
        pairs = _join_within_distance(
            to_expand,
            children.drop(*on),
            ["_parent"],
            hot_bundles,
            max_chord,
            condition,
        )
    members = members.select(col("_parent").alias("bundle"), *sites.columns)
    return SearchResult(
        _finalize_pairs(reduce(DataFrame.unionByName, resolved, pairs)),
        members,
        skew_profile,
    )


def _find_candidate_pairs(
    points: DataFrame,
    sites: DataFrame,
    max_chord: float,
    on: Sequence[str],
    condition: Column | None,
    known: SkewProfile | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the candidate pairs within range, and the hot cubes that have too many points for one task."""
    side = _CUBE_SIDE_IN_RADII * max_chord
    extent = max_chord + col("_slack")
    for index, axis in zip(_CUBE_INDEX, map(col, _SITE_VECTOR)):
        span = sequence(floor((axis - extent) / side), floor((axis + extent) / side))
        sites = sites.withColumn(index, explode(span))
    sites = sites.withColumn(
        "_cube", _pack_indexes(_CUBE_INDEX, _CUBE_LABEL_BITS)
    ).drop(*_CUBE_INDEX)
    points = points.withColumn(
        "_cube",
        local_box_id([col(axis) for axis in _POINT_VECTOR], side, _CUBE_LABEL_BITS),
    )
    join_keys = ["_cube", *on]
    hot = (
        hot_keys(points, join_keys, _POINTS_PER_TASK)
        if known is None
        else known.hot_cubes
    )
    return (
        _join_within_distance(points, sites, join_keys, hot, max_chord, condition).drop(
            "_cube"
        ),
        hot,
    )


def _join_within_distance(
    points: DataFrame,
    sites: DataFrame,
    join_keys: Sequence[str],
    hot: DataFrame | None,
    max_chord: float,
    condition: Column | None,
) -> DataFrame:
    in_range = _chord_length() <= max_chord + col("_slack")
    predicate = in_range if condition is None else condition & in_range
    # Vectors would make up half of the shuffled data, so recompute them from the positions after the shuffle.
    points = points.drop(*_POINT_VECTOR)
    sites = sites.drop(*_SITE_VECTOR)
    add_vectors = (_with_vector, _with_site_vector)
    return join_with_hot_keys(
        points,
        sites,
        join_keys,
        hot,
        points.columns,
        condition=predicate,
        may_broadcast=False,
        after_shuffle=add_vectors,
    )


def _bundle_dense_sites(
    sites: DataFrame,
    side: float,
    depth: int,
    alike: Sequence[str],
    site_id: str,
    sums: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame | None]:
    """Return the sites with each dense box collapsed into a bundle, and the members (None if no box is dense)."""
    boxed = sites.withColumn(
        "_box", box_id([col(axis) for axis in _SITE_VECTOR], side)
    ).drop("bundle")
    keys = [*alike, "_parent", "_box"]
    if side < _MIN_BOX_SIDE or not _has_dense_boxes(boxed.select(*keys)):
        return sites, None

    other_columns = [
        name
        for name in sites.columns
        if name not in (*keys, *sums, site_id, "bundle", "_slack")
    ]
    diagonal = sqrt(
        squared_chord(
            [F.min(axis) for axis in _SITE_VECTOR],
            [F.max(axis) for axis in _SITE_VECTOR],
        )
    )
    boxes = boxed.groupBy(*keys).agg(
        F.count("*").alias("_size"),
        F.min(struct(site_id, *other_columns)).alias("_lowest"),
        (diagonal + _ROUNDING_TOLERANCE).alias("_slack"),
        *(F.sum(name).alias(name) for name in sums),
    )
    dense_boxes = boxes.filter(col("_size") >= _CROWD).select(
        *keys, "_lowest.*", "_slack", *sums
    )
    unique_bundle_id = shiftleft(monotonically_increasing_id(), 4) + depth
    bundles = materialize(dense_boxes.withColumn("bundle", unique_bundle_id), "bundles")
    labelled = salted_join(
        boxed,
        bundles.select(*keys, "bundle"),
        keys,
        SITE_POSITION,
        "left",
        null_safe=True,
    )
    labelled = materialize(labelled.drop("_box"), "bundled-sites")
    members = labelled.filter(col("bundle").isNotNull()).withColumn(
        "_parent", col("bundle")
    )
    unbundled = labelled.filter(col("bundle").isNull())
    return unbundled.unionByName(bundles.drop("_box")), members.withColumn(
        "bundle", lit(None).cast("long")
    )


def _has_dense_boxes(boxes: DataFrame) -> bool:
    """Estimate by sampling whether any box has ``2 * _CROWD`` sites, enough to justify bundling's extra stages."""
    fraction = min(1.0, 8 / _CROWD)
    sizes = boxes.sample(fraction, seed=0).groupBy(*boxes.columns).count()
    return not sizes.filter(col("count") >= 2 * _CROWD * fraction).isEmpty()


def _with_vector(points: DataFrame) -> DataFrame:
    return points.withColumns(dict(zip(_POINT_VECTOR, unit_vector(*POSITION))))


def _with_site_vector(sites: DataFrame) -> DataFrame:
    return sites.withColumns(dict(zip(_SITE_VECTOR, unit_vector(*SITE_POSITION))))


def _as_unbundled_sites(sites: DataFrame) -> DataFrame:
    null_id = lit(None).cast("long")
    return _with_site_vector(sites).withColumns(
        {"_slack": lit(0.0), "bundle": null_id, "_parent": null_id}
    )


def _pack_indexes(indexes: Sequence[Column | str], bits: int) -> Column:
    return sum(
        shiftleft(pmod(index, 2**bits), axis * bits)
        for axis, index in enumerate(indexes)
    )


def _chord_length() -> Column:
    return sqrt(squared_chord(_POINT_VECTOR, _SITE_VECTOR))


def _finalize_pairs(pairs: DataFrame) -> DataFrame:
    result = pairs.drop(*_POINT_VECTOR, *_SITE_VECTOR, "_slack", "_parent")
    return result.withColumn("distance_km", distance_km(*POSITION, *SITE_POSITION))


def _top_n_per_group(
    rows: DataFrame, count: int, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top ``count`` rows per group with their ``rank``. Spark pushes the limit below the shuffle."""
    ranked = rows.withColumn(
        "rank", row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= count)
