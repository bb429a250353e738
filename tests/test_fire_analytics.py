"""Check fire analyses that cannot be expressed in SQL against brute-force implementations and error bounds."""

import math
import re
from itertools import cycle, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    month,
    spark_partition_id,
    year,
)

from cinderwind.analytics import fire_activity
from cinderwind.analytics.fire_events import build_fire_events
from cinderwind.analytics.fire_neighbours import (
    cross_satellite_matches,
    density_clusters,
)
from cinderwind.analytics.fire_perimeters import compute_daily_perimeters
from cinderwind.operators import graph, proximity
from cinderwind.operators.records import PIXEL, get_valid_detections
from cinderwind.plans import fires as jobs
from cinderwind.sources.datasets import load
from tests.support import (
    assert_same_rows,
    configured,
    date_from_offset,
    fire,
    make_fires_df,
    great_circle_km,
    reference_components,
    values,
)

PIXEL_KM = 6371 * math.pi / 180 / 128


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def detected(spark, folder):
    return get_valid_detections(load(spark, folder, "fire_detections")).toPandas()


def make_pixel_detections(spark, *cells):
    """Build detections at pixel centres from (row, column, day offset) tuples."""
    rows = [
        fire(
            latitude=(r + 0.5) / 128,
            longitude=(c + 0.5) / 128,
            acq_date=str(date_from_offset(d)),
        )
        for r, c, d in cells
    ]
    return get_valid_detections(make_fires_df(spark, rows))


def with_event_ids(detections):
    cells = [
        (r.pixel_row, r.pixel_col, r.acq_date.toordinal())
        for r in detections.itertuples()
    ]
    nodes = set(cells)
    offsets = list(product((-1, 0, 1), (-1, 0, 1), (0, 1, 2)))
    edges = [
        (a, b)
        for a in nodes
        for r, c, d in offsets
        if (b := (a[0] + r, a[1] + c, a[2] + d)) in nodes
    ]
    labels = {
        cell: n
        for n, component in enumerate(reference_components(nodes, edges))
        for cell in component
    }
    return detections.assign(
        event_id=detections.groupby(
            [labels[cell] for cell in cells]
        ).record_id.transform("min")
    )


def test_events_match_reference_connected_components(spark, folder, detected):
    actual = {
        row.event_id: row for row in jobs.fire_event_clusters(spark, folder).collect()
    }
    expected_events = with_event_ids(detected).groupby("event_id")
    assert actual.keys() == expected_events.groups.keys()
    for event_id, members in expected_events:
        event = actual[event_id]
        frp_values = [float(frp) for frp in members.frp if math.isfinite(frp)]
        assert (event.n_detections, event.n_pixels) == (
            len(members),
            len(members.drop_duplicates(list(PIXEL))),
        )
        assert (event.start_date, event.end_date) == (
            min(members.acq_date),
            max(members.acq_date),
        )
        assert event.center_lat == pytest.approx(np.mean(list(members.latitude)))
        assert event.center_lon == pytest.approx(np.mean(list(members.longitude)))
        assert event.frp_sum == (pytest.approx(sum(frp_values)) if frp_values else None)


def test_long_running_fire_splits_only_at_three_day_gap(spark):
    diagonal_cells = [(n - 200, n - 200, 2 * n) for n in range(400)]
    assert values(
        build_fire_events(
            make_pixel_detections(spark, *diagonal_cells, (200, 200, 801))
        ),
        "event_id",
        "n_pixels",
    ) == [(1, 400), (401, 1)]


def test_multi_year_fire_in_one_cell_is_one_event_without_partition_skew(
    spark, monkeypatch
):
    edges_per_task = []
    original_by_region = graph._by_region

    def spy_by_region(*args):
        partitioned_df = original_by_region(*args)
        edges_per_task.extend(
            values(partitioned_df.groupBy(spark_partition_id()).count(), "count")
        )
        return partitioned_df

    monkeypatch.setattr(graph, "_by_region", spy_by_region)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        events = values(
            build_fire_events(
                make_pixel_detections(spark, *((5, 5, n) for n in range(2000)))
            ),
            "event_id",
            "n_detections",
        )
    assert events == [(1, 2000)] and max(edges_per_task) < sum(edges_per_task) / 3


def test_density_clusters_match_reference_dbscan(spark, folder, detected):
    expected = []
    for _, daily_detections in detected.groupby("acq_date"):
        ids = daily_detections.record_id.to_numpy()
        latitude, longitude = (
            daily_detections[["latitude", "longitude"]].to_numpy(float).T
        )
        adjacency = (
            great_circle_km(latitude[:, None], longitude[:, None], latitude, longitude)
            <= 1
        )
        core_mask = adjacency.sum(axis=1) >= 5
        clusters = reference_components(
            np.flatnonzero(core_mask),
            np.argwhere(adjacency & core_mask & core_mask[:, None]),
        )
        cluster_ids = {
            member: ids[list(cluster)].min()
            for cluster in clusters
            for member in cluster
        }
        for record_id, neighbours, is_core in zip(ids, adjacency, core_mask):
            cluster = min(
                (
                    cluster_ids[index]
                    for index in np.flatnonzero(neighbours & core_mask)
                ),
                default=None,
            )
            point_kind = "core" if is_core else "noise" if cluster is None else "border"
            expected.append((record_id, neighbours.sum(), point_kind, cluster))
    actual_df = jobs.fire_density_clusters(spark, folder)
    assert values(
        actual_df, "record_id", "n_neighbours", "point_kind", "cluster_id"
    ) == sorted(expected)


@pytest.mark.parametrize("analysis", [density_clusters, cross_satellite_matches])
def test_grouping_dense_detections_preserves_results(spark, monkeypatch, analysis):
    rng = np.random.default_rng(4)
    stddevs = (0.0002, 0.0002, 0.03)
    points = np.concatenate(
        [
            rng.normal((5, 0.009 * n), stddev, (300, 2))
            for n, stddev in enumerate(stddevs)
        ]
    )
    overpasses = [("A", "0100"), ("B", "0130"), ("B", "0300")]
    rows = [
        fire(latitude=y, longitude=x, satellite=s, acq_time=t)
        for (y, x), (s, t) in zip(points, cycle(overpasses))
    ]
    monkeypatch.setattr(proximity, "_CROWD", 10**6)
    baseline = analysis(get_valid_detections(make_fires_df(spark, rows))).toArrow()
    monkeypatch.setattr(proximity, "_CROWD", 16)
    assert_same_rows(
        analysis(get_valid_detections(make_fires_df(spark, rows))), baseline
    )


def test_border_point_does_not_merge_clusters(spark):
    longitudes = [0.0, 0.008, -0.008] + [0.012] * 4 + [-0.012] * 4
    clustered_df = density_clusters(
        get_valid_detections(
            make_fires_df(
                spark, [fire(latitude=0.0, longitude=lon) for lon in longitudes]
            )
        )
    )
    expected = (
        [("border", 2), ("core", 2), ("core", 3)]
        + [("core", 2)] * 4
        + [("core", 3)] * 4
    )
    assert values(clustered_df, "point_kind", "cluster_id", by="record_id") == expected


def test_perimeters_match_brute_force_pixel_boundaries(spark, folder, detected):
    def pixel_width_km(row):
        return PIXEL_KM * abs(math.cos(math.radians(row / 128)))

    def boundary_length_km(pixels, burned):
        horizontal_km = sum(
            pixel_width_km(r + dr)
            for r, c in pixels
            for dr in (0, 1)
            if (r + 2 * dr - 1, c) not in burned
        )
        return horizontal_km + sum(
            PIXEL_KM for r, c in pixels for dc in (-1, 1) if (r, c + dc) not in burned
        )

    actual = {
        (row.event_id, row.acq_date): row
        for row in jobs.fire_event_perimeters(spark, folder).collect()
    }
    active_by_event_day, burned_by_event = {}, {}
    for row in with_event_ids(detected).itertuples():
        active_by_event_day.setdefault((row.event_id, row.acq_date), set()).add(
            (row.pixel_row, row.pixel_col)
        )
    assert actual.keys() == active_by_event_day.keys()
    for (event_id, date), active in sorted(active_by_event_day.items()):
        row, burned = actual[event_id, date], burned_by_event.setdefault(
            event_id, set()
        )
        assert (row.n_active_pixels, row.n_new_pixels) == (
            len(active),
            len(active - burned),
        )
        burned |= active
        area = sum(pixel_width_km(r + 0.5) * PIXEL_KM for r, _ in burned)
        expected = pytest.approx(
            (
                area,
                boundary_length_km(burned, burned),
                boundary_length_km(active, burned),
            ),
            abs=1e-6,
        )
        assert (row.burned_area_km2, row.perimeter_km, row.active_front_km) == expected
        ring = [
            (float(x) * 128, float(y) * 128)
            for x, y in re.findall(r"([-\d.]+) ([-\d.]+)", row.outline)
        ]
        assert ring[0] == ring[-1] and len(ring) >= 5
        for (x, y), (next_x, next_y) in pairwise(ring):
            assert all(
                (next_x - x) * (r + 0.5 - y) > (next_y - y) * (c + 0.5 - x)
                for r, c in burned
            )


def test_spread_rate_and_outline_of_northward_fire(spark):
    perimeters_df = compute_daily_perimeters(
        make_pixel_detections(
            spark, (0, 0, 0), (1, 0, 1), (2, 0, 1), (3, 0, 3), (3, 0, 4)
        )
    )
    spread_rates = values(perimeters_df, "spread_km_per_day", by="acq_date")
    assert spread_rates == [
        None,
        pytest.approx(2 * PIXEL_KM),
        pytest.approx(PIXEL_KM / 2),
        0,
    ]
    vertices = (
        "0.0078125 0.03125, 0.0 0.03125, 0.0 0.0, 0.0078125 0.0, 0.0078125 0.03125"
    )
    assert (
        values(perimeters_df, "outline", by="acq_date")[-1] == f"POLYGON (({vertices}))"
    )


def test_extent_is_estimated_within_five_percent(spark, folder):
    exact = get_valid_detections(load(spark, folder, "fire_detections"))
    exact = exact.rollup(
        year("acq_date").alias("year"), month("acq_date").alias("month")
    )
    exact = exact.agg(
        count("*").alias("n_detections"), count_distinct(*PIXEL).alias("pixels")
    )
    exact, estimated = (
        values(df, *df.columns)
        for df in (exact, jobs.fire_distinct_pixels_approx(spark, folder))
    )
    assert estimated == [
        (*period, pytest.approx(n_pixels, rel=0.05, abs=2))
        for *period, n_pixels in exact
    ]


def test_extent_estimate_is_accurate_at_high_cardinality(spark):
    pixels_df = spark.range(1_000_000).selectExpr(
        "id % 700 AS pixel_row", "id DIV 1400 AS pixel_col"
    )
    estimates = values(
        fire_activity.estimate_burned_extent(
            pixels_df.withColumn("acq_date", lit(date_from_offset(0)))
        ),
        "pixels_estimate",
    )
    assert estimates == [pytest.approx(pixels_df.distinct().count(), rel=0.03)] * 3


def test_power_quantiles_are_within_rank_error_bound(spark, folder, detected):
    groups = {}
    for row in detected[np.isfinite(detected.frp)].itertuples():
        groups.setdefault((row.satellite, int(row.daynight == "N")), []).append(row.frp)
    actual = jobs.fire_power_quantiles_approx(spark, folder).collect()
    assert len(actual) == len(groups)
    for row in actual:
        frp_values = np.sort(groups[row.satellite, row.is_night])
        assert (row.n_values, row.frp_max) == (len(frp_values), frp_values[-1])
        for quantile, estimate in (
            (0.5, row.frp_p50),
            (0.9, row.frp_p90),
            (0.99, row.frp_p99),
        ):
            assert (
                abs(
                    np.flatnonzero(frp_values == estimate)
                    + 1
                    - quantile * len(frp_values)
                ).min()
                <= 0.001 * len(frp_values) + 1
            )
