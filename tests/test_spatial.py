"""Check spatial searches against brute-force pairwise distances."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cinderwind.operators import nearest, proximity
from cinderwind.operators.nearest import nearest_station
from tests.support import (
    make_df,
    great_circle_km,
    collect_plan_metrics,
    stations,
    values,
)

EDGE_CASE_POSITIONS = [(0, 0), (30, 180), (89.99, 0), (-90, 0), (45, 7)]


def generate_positions(seed, count, spread):
    """Generate float32 positions around edge-case locations, covering all longitudes near the poles."""
    rng = np.random.default_rng(seed)
    centres = np.array(EDGE_CASE_POSITIONS)[
        rng.integers(len(EDGE_CASE_POSITIONS), size=count)
    ]
    latitude = np.clip(centres[:, 0] + rng.normal(0, spread, count), -90, 90)
    longitude = centres[:, 1] + rng.normal(
        0, np.where(abs(centres[:, 0]) > 80, 200, spread)
    )
    return np.float32([latitude, (longitude + 180) % 360 - 180]).astype(float).T


def make_points(spark, positions):
    return make_df(
        spark,
        "id int, latitude float, longitude float",
        [(n, *position) for n, position in enumerate(positions)],
    )


def make_stations(spark, positions):
    return stations(
        spark, {f"{n:04d}": position for n, position in enumerate(positions)}
    )


def pairwise_distances_km(a, b):
    return great_circle_km(a[:, :1], a[:, 1:], b[:, 0], b[:, 1])


@pytest.mark.parametrize("radius_km, spread", [(1, 0.02), (100, 2), (5000, 40)])
def test_join_within_radius_returns_each_pair_once(
    spark, without_broadcasts, monkeypatch, radius_km, spread
):
    monkeypatch.setattr(proximity, "_POINTS_PER_TASK", 16)
    point_positions = generate_positions(1, 400, spread)
    site_positions = generate_positions(2, 200, spread)
    pairs_df = proximity.join_within_radius(
        make_points(spark, point_positions),
        proximity.as_sites(make_points(spark, site_positions), "id"),
        radius_km,
    )
    assert values(pairs_df, "id", "site_id") == [
        tuple(pair)
        for pair in np.argwhere(
            pairwise_distances_km(point_positions, site_positions) <= radius_km
        )
    ]


def test_weighted_join_preserves_weight_totals_with_fewer_rows(spark):
    positions = np.unique(
        np.concatenate(
            [generate_positions(9, 3000, 0.0004), generate_positions(10, 500, 0.008)]
        ),
        axis=0,
    )
    points_df = make_points(spark, positions).withColumns(
        {"point": col("id"), "copies": col("id").cast("long") % 3 + 1}
    )
    pairs_df = proximity.weighted_join_within_radius(
        points_df, proximity.as_sites(points_df, "point", "copies"), 1
    ).pairs
    totals_df = pairs_df.groupBy("id").agg(
        F.sum("site_copies"), F.min("site_point"), F.count("*")
    )
    weights, min_site_ids, n_rows = zip(
        *values(totals_df, *totals_df.columns[1:], by="id")
    )
    within_radius = pairwise_distances_km(positions, positions) <= 1
    assert list(weights) == list(
        within_radius @ (np.arange(len(positions)) % 3 + 1)
    ) and list(min_site_ids) == list(within_radius.argmax(axis=1))
    assert sum(n_rows) < within_radius.sum() / 4


def test_weighted_join_reuses_density_stats_without_resampling(spark, monkeypatch):
    monkeypatch.setattr(proximity, "_POINTS_PER_TASK", 16)
    positions = generate_positions(14, 400, 0.02)
    points_df = make_points(spark, positions).withColumns(
        {"point": col("id"), "copies": lit(1)}
    )
    sites_df = proximity.as_sites(points_df, "point", "copies")
    density_stats = proximity.weighted_join_within_radius(
        points_df, sites_df, 1
    ).crowding
    assert density_stats.hot_cubes is not None and not density_stats.has_bundles

    monkeypatch.setattr(
        type(points_df),
        "sample",
        lambda *_, **__: pytest.fail("The points were sampled again."),
    )
    pairs_df = proximity.weighted_join_within_radius(
        points_df, sites_df.filter("site_point < 250"), 1, known=density_stats
    ).pairs
    assert values(pairs_df, "id", "site_point") == list(
        map(tuple, np.argwhere(pairwise_distances_km(positions, positions[:250]) <= 1))
    )


def test_nearest_within_radius_respects_join_key_and_preference_in_dense_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(proximity, "_CROWD", 4)
    point_positions, site_positions = generate_positions(11, 300, 0.4), np.concatenate(
        [generate_positions(12, 900, 0.01), generate_positions(13, 60, 0.4)]
    )
    point_positions, site_positions = (
        point_positions[abs(point_positions[:, 0]) < 90],
        site_positions[abs(site_positions[:, 0]) < 90],
    )
    points_df = make_points(spark, point_positions).withColumn("group", col("id") % 2)
    sites_df = make_points(spark, site_positions).withColumns(
        {"group": col("id") % 2, "age": col("id") % 3}
    )
    nearest_df = proximity.find_nearest_within_radius(
        points_df,
        proximity.as_sites(sites_df, "id", keep=["group", "age"]),
        50,
        "site_id",
        on=["group"],
        prefer=["age"],
    )
    candidates = {
        point_id: [
            (site_id % 3, km, site_id)
            for site_id, km in enumerate(row)
            if km <= 50 and site_id % 2 == point_id % 2
        ]
        for point_id, row in enumerate(
            pairwise_distances_km(point_positions, site_positions)
        )
    }
    assert values(nearest_df, "id", "site_id") == [
        (point_id, min(matches)[2])
        for point_id, matches in candidates.items()
        if matches
    ]


@pytest.mark.parametrize("cuts_deeply", [False, True])
def test_nearest_station_matches_brute_force_for_near_and_distant_points(
    spark, monkeypatch, cuts_deeply
):
    if cuts_deeply:
        monkeypatch.setattr(nearest, "_SHORT_LIST", 6)
        monkeypatch.setattr(nearest, "_BUSY_SHARE", 0.02)
        monkeypatch.setattr(nearest, "_COMPARISONS_WORTH_A_LEVEL", 1)
    station_positions = np.concatenate(
        [generate_positions(3, 300, 0.3), generate_positions(4, 30, 40)]
    )
    station_positions = station_positions[abs(station_positions[:, 0]) < 90]
    station_positions = np.concatenate([station_positions, station_positions[:20]])
    fire_positions = np.concatenate(
        [
            generate_positions(5, 3000, 0.3),
            generate_positions(6, 3000, 50),
            [(0, 180), (0, -180), (-45, -173)],
        ]
    )
    nearest_df = nearest_station(
        make_points(spark, fire_positions),
        make_stations(spark, station_positions),
        "id",
    )
    station_codes, distances_km = zip(
        *values(nearest_df, "station", "distance_km", by="id")
    )
    assert distances_km == pytest.approx(
        pairwise_distances_km(fire_positions, station_positions).min(axis=1), abs=1e-6
    )
    not_at_pole = abs(fire_positions[:, 0]) < 90
    assert (
        np.array(station_codes, int)
        == pairwise_distances_km(fire_positions, station_positions).argmin(axis=1)
    )[not_at_pole].all()


def test_nearest_station_handles_ties_antipodes_and_no_stations(spark):
    point_df = make_points(spark, [(20.0, 10.0)])
    equidistant_df = stations(
        spark, {"b": (20.0, 9.0), "a": (20.0, 11.0), "c": (20.0, 11.0)}
    )
    assert values(nearest_station(point_df, equidistant_df, "id"), "station") == ["a"]
    antipodal_df = stations(spark, {"a": (-20.0, -170.0)})
    assert values(nearest_station(point_df, antipodal_df, "id"), "distance_km") == [
        pytest.approx(np.pi * 6371)
    ]
    assert values(
        nearest_station(point_df, stations(spark, {}), "id"), "station", "distance_km"
    ) == [(None, None)]


@pytest.mark.parametrize("crowded_from", [4, 2000])
def test_neighbours_in_dense_and_sparse_networks(spark, monkeypatch, crowded_from):
    monkeypatch.setattr(proximity, "_CROWD", crowded_from)
    station_positions = np.concatenate(
        [generate_positions(7, 300, 0.2), generate_positions(8, 100, 2), [(45, 7)] * 30]
    )
    station_positions = station_positions[abs(station_positions[:, 0]) < 90]
    distances_km = pairwise_distances_km(
        station_positions, station_positions
    ) + np.diag([np.inf] * len(station_positions))
    expected = [
        (f"{station_id:04d}", f"{neighbour_id:04d}")
        for station_id, row in enumerate(distances_km)
        for neighbour_id in sorted(np.argsort(row, kind="stable")[:5])
        if row[neighbour_id] <= 100
    ]
    assert (
        values(
            proximity.find_station_neighbours(
                make_stations(spark, station_positions), 5, 100
            ),
            "station",
            "neighbour",
        )
        == expected
    )


def test_join_within_radius_shuffles_positions_without_vectors(spark):
    points_df = spark.range(100).selectExpr(
        "float(id / 1000) AS latitude", "float(id / 1000) AS longitude"
    )
    pairs_df = proximity.join_within_radius(
        points_df, proximity.as_sites(points_df), 0.2
    )
    assert 0 < min(collect_plan_metrics(pairs_df, "dataSize")) <= 100 * 32
    assert pairs_df.count() == 100 + 2 * 99
