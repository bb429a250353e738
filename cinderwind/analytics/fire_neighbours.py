"""Spatial neighbour analysis of detections. Every public function takes ``records.get_valid_detections`` output.

Duplicate detections are first collapsed into one weighted ``point``, identified by their lowest
``record_id``, so they add no cost to the search. Results are joined back to every record at the end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from cinderwind.functions.geo import km_to_chord, distance_km, unit_vector
from cinderwind.operators.graph import connected_components
from cinderwind.operators.proximity import (
    POSITION,
    SITE_POSITION,
    SkewProfile,
    as_sites,
    local_box_id,
    weighted_join_within_radius,
)
from cinderwind.operators.records import get_timed_detections
from cinderwind.operators.skew import salted_join
from cinderwind.workspace import materialize


def cross_satellite_matches(
    detected: DataFrame, radius_km: float = 1.0, max_minutes: int = 60
) -> DataFrame:
    """For each timed detection, count the matches from other satellites and return the closest in time."""
    keys = (*POSITION, "minute", "satellite")
    timed_detections = get_timed_detections(
        detected.filter(col("satellite").isNotNull())
    ).select("record_id", *keys)
    match_columns = ("site_point", *SITE_POSITION)
    # Selecting by id and then by time keeps both steps hash aggregations, which avoids sorting the pairs.
    matches = (
        _find_cross_satellite_matches(
            _build_weighted_points(timed_detections, keys), radius_km, max_minutes
        )
        .groupBy(*keys, "minutes_apart")
        .agg(
            F.sum("site_copies").alias("n_matches"),
            *(min_by(name, "site_point").alias(name) for name in match_columns),
        )
        .groupBy(*keys)
        .agg(
            F.sum("n_matches").alias("n_matches"),
            min_by("site_point", "minutes_apart").alias("match_record_id"),
            F.min("minutes_apart").alias("minutes_apart"),
            *(min_by(name, "minutes_apart").alias(name) for name in SITE_POSITION),
        )
        .withColumn("distance_km", distance_km(*POSITION, *SITE_POSITION))
        .drop(*SITE_POSITION)
    )
    return (
        salted_join(timed_detections, matches, keys, ["record_id"], "left")
        .drop(*keys)
        .fillna({"n_matches": 0})
    )


def density_clusters(
    detected: DataFrame, radius_km: float = 1.0, min_neighbours: int = 5
) -> DataFrame:
    """Run DBSCAN per date, labelling each detection ``core``, ``border`` or ``noise`` and assigning its cluster.

    Points are grouped by grid cube (``knot``), sized so that all points in a cube are neighbours. Clusters
    are the connected components of the graph of these groups, in which no node has more than about a hundred
    edges, however dense the fire front is. A cluster's id is its lowest core ``record_id``.
    """
    keys = ("acq_date", *POSITION)
    is_core = col("n_neighbours") >= min_neighbours
    # Core points are represented by their group; other points have few neighbours and are handled individually.
    member_id = when(is_core, col("knot")).otherwise(col("point"))
    neighbour_counts, skew_profile = _count_neighbours(
        _build_weighted_points(detected, keys), radius_km
    )
    neighbour_counts = materialize(neighbour_counts, "neighbour-counts").withColumns(
        {"is_core": is_core, "member": member_id}
    )

    clusters = _assign_cluster_ids(
        neighbour_counts,
        _find_reachable_core_groups(neighbour_counts, radius_km, skew_profile),
    )
    point_kind = (
        when(is_core, "core")
        .when(col("cluster_id").isNotNull(), "border")
        .otherwise("noise")
    )
    # A point without duplicates already has its record id, so only the others are joined back to the detections.
    unique_records = neighbour_counts.filter(col("copies") == 1).withColumn(
        "record_id", col("point")
    )
    duplicates = salted_join(
        detected.select("record_id", *keys),
        neighbour_counts.filter(col("copies") > 1),
        keys,
        ["record_id"],
    )
    records = unique_records.unionByName(materialize(duplicates, "repeats"))
    return salted_join(
        records, clusters, ["is_core", "member"], ["record_id"], "left"
    ).select(
        "record_id",
        "acq_date",
        "n_neighbours",
        point_kind.alias("point_kind"),
        "cluster_id",
    )


def _build_weighted_points(detected: DataFrame, keys: Sequence[str]) -> DataFrame:
    points = detected.groupBy(*keys).agg(
        F.min("record_id").alias("point"), count("*").alias("copies")
    )
    return materialize(points, "points")


def _find_cross_satellite_matches(
    points: DataFrame, radius_km: float, max_minutes: int
) -> DataFrame:
    """Pair each point with other satellites' points that are close in space and time, adding ``minutes_apart``."""

    def time_bucket(minutes: Column) -> Column:
        return floor(minutes / (6 * max_minutes + 1))

    # Bucket time like space: a point is in one bucket, and a site is replicated to every bucket its window overlaps.
    site_minute = col("site_minute")
    site_buckets = sequence(
        time_bucket(site_minute - max_minutes), time_bucket(site_minute + max_minutes)
    )
    sites = as_sites(points, "minute", "satellite", "point", "copies").withColumn(
        "period", explode(site_buckets)
    )
    probes = points.withColumn("period", time_bucket(col("minute")))
    minutes_apart = F.abs(col("minute") - site_minute).cast("int")
    is_bundle = col("bundle").isNotNull()
    is_candidate = (is_bundle | (minutes_apart <= max_minutes)) & (
        col("satellite") != col("site_satellite")
    )
    radius_join = weighted_join_within_radius(
        probes,
        sites,
        radius_km,
        on=["period"],
        alike=["site_satellite"],
        condition=is_candidate,
    )

    # All members of a bundle are within the radius, but which are within the time window depends on the minute.
    bundle_pairs = radius_join.pairs.select(*points.columns, "bundle")
    bundle_matches = bundle_pairs.join(
        _aggregate_by_minute(radius_join.members, max_minutes), ["bundle", "minute"]
    )
    direct_matches = radius_join.pairs.filter(~is_bundle).withColumn(
        "minutes_apart", minutes_apart
    )
    return direct_matches.select(*bundle_matches.columns).unionByName(bundle_matches)


def _aggregate_by_minute(members: DataFrame, max_minutes: int) -> DataFrame:
    """For each bundle and ``minute``, return the total weight of members in the time window and the closest in time."""
    offset = col("offset")
    return (
        members.groupBy("bundle", "site_minute")
        .agg(
            F.sum("site_copies").alias("copies"),
            F.min(struct("site_point", *SITE_POSITION)).alias("site"),
        )
        .withColumn("offset", explode(sequence(lit(-max_minutes), lit(max_minutes))))
        .groupBy("bundle", (col("site_minute") + offset).alias("minute"))
        .agg(
            F.sum("copies").alias("site_copies"),
            F.min(struct(F.abs(offset).alias("minutes_apart"), "site")).alias(
                "closest"
            ),
        )
        .select(
            "bundle", "minute", "site_copies", "closest.minutes_apart", "closest.site.*"
        )
    )


def _count_neighbours(
    points: DataFrame, radius_km: float
) -> tuple[DataFrame, SkewProfile]:
    """Add each point's ``n_neighbours`` and its group id, ``knot``, which is the lowest point id in its cube."""
    box_size = km_to_chord(radius_km) / math.sqrt(3) * 0.999
    # Box ids are only compared between neighbours, which are at most two grid steps apart.
    boxed_points = points.withColumn(
        "box", local_box_id(unit_vector(*POSITION), box_size, bits=2)
    )
    sites = as_sites(boxed_points, "point", "copies", "box", keep=["acq_date"])
    radius_join = weighted_join_within_radius(
        boxed_points, sites, radius_km, on=["acq_date"], alike=["site_box"]
    )
    neighbour_counts = radius_join.pairs.groupBy(*points.columns).agg(
        F.sum("site_copies").alias("n_neighbours"),
        F.min(when(col("box") == col("site_box"), col("site_point"))).alias("knot"),
    )
    return neighbour_counts, radius_join.crowding


def _find_reachable_core_groups(
    neighbour_counts: DataFrame, radius_km: float, skew_profile: SkewProfile
) -> DataFrame:
    """Pair each ``member`` with each group (``knot``) holding a core neighbour; each pair of groups appears once."""
    core_sites = as_sites(
        neighbour_counts.filter("is_core"), "point", "copies", "knot", keep=["acq_date"]
    )
    non_isolated = neighbour_counts.filter(col("n_neighbours") > col("copies"))
    radius_join = weighted_join_within_radius(
        non_isolated,
        core_sites,
        radius_km,
        on=["acq_date"],
        alike=["site_knot"],
        known=skew_profile,
    )
    region = xxhash64("acq_date", *(floor(name) for name in POSITION))
    edges = radius_join.pairs.select(
        "is_core", "member", col("site_knot").alias("knot"), region.alias("region")
    )
    return materialize(
        edges.filter(~col("is_core") | (col("member") < col("knot"))).distinct(),
        "reach",
    )


def _assign_cluster_ids(neighbour_counts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``cluster_id`` of each group of core points and of each border point."""
    core_edges = edges.filter("is_core").withColumnsRenamed(
        {"member": "a", "knot": "b"}
    )
    core_groups = (
        neighbour_counts.filter("is_core")
        .groupBy("knot")
        .agg(F.min("point").alias("first_core"))
        .join(
            connected_components(core_edges, col("region")).withColumnRenamed(
                "node", "knot"
            ),
            "knot",
            "left",
        )
        .withColumn("component", coalesce("component", "knot"))
        .transform(materialize, "knots")
    )
    cluster_ids = core_groups.groupBy("component").agg(
        F.min("first_core").alias("cluster_id")
    )
    core_labels = salted_join(
        core_groups, cluster_ids, ["component"], spread_by=["knot"]
    ).select("knot", "cluster_id")
    border_labels = (
        edges.filter(~col("is_core"))
        .join(core_labels, "knot")
        .groupBy("is_core", "member")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    return border_labels.union(core_labels.select(lit(True), "knot", "cluster_id"))
