"""Test analytics on small datasets against hand-computed results, independently of the SQL statements."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from cinderwind.analytics import (
    climate,
    fire_activity,
    fire_maps,
    fire_weather,
    quality,
    station_network,
)
from cinderwind.ml.drift import compute_feature_drift
from cinderwind.operators.records import get_valid_detections
from tests.support import (
    date_from_offset,
    fire,
    make_fires_df,
    make_df,
    make_report,
    make_reports_df,
    stations,
    utc,
    values,
)

KM_PER_DEGREE = 6371 * math.pi / 180


def series(spark, measurement, values_by_offset):
    return make_reports_df(
        spark,
        [
            make_report("a", offset, **{measurement: value})
            for offset, value in values_by_offset.items()
        ],
    )


def test_radiative_energy_integrates_power_per_pixel(spark):
    readings = [
        ("0100", 10.0),
        ("0300", 30.0),
        ("0300", 20.0),
        ("0400", 10.0),
        ("0500", -1.0),
    ]
    rows = [fire(acq_time=acq_time, frp=power) for acq_time, power in readings]
    rows += [
        fire(acq_date="2024-12-09", acq_time="0100", frp=99.0),
        fire(latitude=10.7, acq_time="0200", frp=99.0),
    ]
    energy_df = fire_activity.compute_radiative_energy(
        get_valid_detections(make_fires_df(spark, rows))
    )
    # A two-hour and a one-hour interval, each averaging 20 MW; fuel consumption is 0.368 kg per MJ.
    assert values(energy_df, *energy_df.columns) == [
        (2024, 12, 10, 20, 3, 216_000, pytest.approx(79.488))
    ]


def test_drift_is_flagged_except_for_calendar_features(spark):
    schema = "steady double, moved double, month int"
    training_df = make_df(spark, schema, [(n % 2, n % 2, n % 2) for n in range(8)])
    live_df = make_df(spark, schema, [(n % 2, 1, 1) for n in range(4)])
    drift_df = compute_feature_drift(
        training_df, live_df, training_df.columns, calendar=["month"]
    )
    # With additive smoothing of 0.5 per bin, the proportions shift from (0.5, 0.5) to (0.1, 0.9).
    expected_psi = pytest.approx(-0.4 * math.log(0.1 / 0.5) + 0.4 * math.log(0.9 / 0.5))
    assert values(
        drift_df,
        "feature",
        "training_mean",
        "live_mean",
        "stability_index",
        "has_drifted",
    ) == [
        ("month", 0.5, 1, expected_psi, False),
        ("moved", 0.5, 1, expected_psi, True),
        ("steady", 0.5, 0.5, 0, False),
    ]


def test_profile_stddev_is_accurate_for_near_constant_values(spark):
    rows = [make_report("a", 0, slp=1013.25)] * 5000 + [
        make_report("a", 0, slp=1013.25 + 2**-14)
    ]
    profile_df = quality.profile_columns(make_reports_df(spark, rows)).filter(
        "field = 'slp'"
    )
    assert values(profile_df, "std_value") == [pytest.approx(2**-14 / math.sqrt(5001))]


def test_heatwave_requires_three_consecutive_hot_days(spark):
    max_temps = {
        -1: 35.0,
        0: 38.0,
        1: 38.0,
        2: 34.5,
        3: 40.0,
        4: 40.0,
        6: 40.0,
        7: None,
        8: 40.0,
    }
    heatwaves_df = climate.detect_heatwaves(series(spark, "max_temp", max_temps))
    assert values(heatwaves_df, *heatwaves_df.columns) == [
        ("a", date_from_offset(-1), date_from_offset(1), 3, 38, date_from_offset(0), 6)
    ]


def test_annual_extremes(spark):
    precipitation = {0: 0.0, 1: 0.5, 2: 1.0, 3: 4.0, 4: 2.0, 5: 0.25, 7: 30.0}
    rows = [
        make_report(
            "a", offset, prcp=mm, max_temp=min(offset, 4.0), min_temp=offset - 2.0
        )
        for offset, mm in precipitation.items()
    ]
    extremes_df = climate.compute_annual_extremes(
        make_reports_df(spark, [*rows, make_report("a", -1, prcp=0.0)])
    )
    assert values(extremes_df, *extremes_df.columns) == [
        ("a", 2023, 1, None, None, 0, None, 1, 0),
        ("a", 2024, 7, 4, date_from_offset(4), 2, 7.75, 2, 3),
    ]


def test_fill_gaps_interpolates_only_short_gaps(spark):
    filled_df = climate.fill_gaps(
        series(spark, "mean_temp", {-1: None, 0: 0.0, 3: None, 8: 16.0, 17: 1.0})
    )
    assert values(filled_df, "filled_temp", "origin", by="obs_day") == [
        (0, "observed"),
        *((temp, "interpolated") for temp in (2, 4, 6, 8, 10, 12, 14)),
        (16, "observed"),
        *[(None, "missing")] * 8,
        (1, "observed"),
    ]


def test_normals_window_wraps_across_year_boundary(spark):
    anomalies_df = climate.compute_temperature_anomalies(
        series(spark, "mean_temp", {-1: 1.0, 0: 3.0, 6: 5.0, 100: 9.0})
    )
    actual = values(
        anomalies_df,
        "n_peers",
        "normal_temp",
        "normal_std",
        "anomaly",
        "z_score",
        by="obs_day",
    )
    assert actual == [
        (3, 3, 2, -2, -1),
        (3, 3, 2, 0, 0),
        (3, 3, 2, 2, 1),
        (1, 9, None, 0, None),
    ]


def test_hotspot_neighbourhood_wraps_across_antimeridian(spark):
    scores_df = fire_maps.compute_hotspot_scores(
        get_valid_detections(
            make_fires_df(spark, [fire(latitude=0.5, longitude=180.0)] * 5)
        )
    )
    # With all detections in one of N cells, the z-score of the nine neighbourhoods containing it reduces to sqrt((N - 9) / 9).
    z_score = pytest.approx(math.sqrt(7199))
    expected = [
        (row, col, 5 * ((row, col) == (0, -180)), 5, z_score)
        for row in (-1, 0, 1)
        for col in (-180, -179, 179)
    ]
    assert (
        values(scores_df, "grid_row", "grid_col", "n_detections", "n_around", "z_score")
        == expected
    )


def test_tile_pyramid_uses_standard_xyz_coordinates(spark):
    berlin = fire(latitude=52.52, longitude=13.405, frp=2.0)
    south_pole = fire(latitude=-90.0, longitude=180.0, frp=3.0)
    tiles_df = fire_maps.build_tile_pyramid(
        get_valid_detections(make_fires_df(spark, [berlin, south_pole]))
    ).filter(F.col("zoom").isin(0, 1, 10))
    expected = [
        (0, 0, 0, 5),
        (1, 1, 0, 2),
        (1, 1, 1, 3),
        (10, 550, 335, 2),
        (10, 1023, 1023, 3),
    ]
    assert values(tiles_df, "zoom", "tile_x", "tile_y", "frp_sum") == expected


def test_grid_interpolation_weights_by_inverse_squared_distance(spark):
    stations_df = stations(
        spark, {"near": (10.75, 20.5), "far": (10.0, 20.5), "beyond": (11.5, 20.5)}
    )
    rows = [
        make_report(station, 0, mean_temp=temp)
        for station, temp in [("near", 10.0), ("far", 20.0), ("beyond", 99.0)]
    ]
    grid_point_df = station_network.interpolate_to_grid(
        make_reports_df(spark, rows), stations_df
    ).filter("grid_row = 10 AND grid_col = 20")
    assert values(grid_point_df, "n_stations", "nearest_km", "grid_temp") == [
        pytest.approx((2, KM_PER_DEGREE / 4, 12))
    ]


def test_weather_join_prefers_latest_report_then_nearest_station(spark):
    stations_df = stations(
        spark, {"near": (10.625, 20.5), "far": (10.75, 20.5), "beyond": (11.0, 20.5)}
    )
    reports_df = make_reports_df(
        spark,
        [
            make_report(*station_day)
            for station_day in [("near", 1), ("far", 1), ("far", 2), ("beyond", 6)]
        ],
    )
    detections_df = get_valid_detections(
        make_fires_df(
            spark,
            [fire(acq_date=str(date_from_offset(offset))) for offset in (0, 1, 5, 6)],
        )
    )
    joined_df = fire_weather.join_latest_weather(detections_df, reports_df, stations_df)
    assert values(joined_df, "station", "distance_km", by="record_id") == [
        (None, None),
        ("near", pytest.approx(KM_PER_DEGREE / 8)),
        ("far", pytest.approx(KM_PER_DEGREE / 4)),
        (None, None),
    ]


def test_sources_are_reconciled_by_day(spark):
    readings = [
        (0, 9.0, "", 1),
        (0, 13.0, "", 2),
        (1, 6.0, "", 1),
        (2, 1.0, ",X", 1),
        (3, 1.0, None, 1),
    ]
    rows = [
        (
            "a",
            str(date_from_offset(offset)),
            "TMAX",
            value,
            flags,
            utc(2024, 2, fetch_day),
        )
        for offset, value, flags, fetch_day in readings
    ]
    archive_df = series(spark, "max_temp", {0: 10.0, 1: 10.0, 2: 10.0})
    monthly_df = quality.reconcile_sources(
        make_df(spark, "weather_readings", rows), archive_df, tolerance=3
    )
    assert values(monthly_df, *monthly_df.columns) == [
        ("a", date(2024, 1, 1), "TMAX", 2, 1, 1, 1, -0.5, math.sqrt(12.5))
    ]
