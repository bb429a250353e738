"""Check station analyses that have no SQL equivalent against published values and injected effects."""

import math
from datetime import date

import numpy as np
import pytest

from cinderwind.analytics.climate import fit_temperature_trend
from cinderwind.analytics.fire_danger import (
    compute_fire_weather_indices,
    add_fire_weather_indices,
)
from cinderwind.analytics.homogenization import homogenize
from cinderwind.analytics.quality import suggest_station_code_repairs
from cinderwind.operators.records import get_measured_days
from cinderwind.plans import stations as jobs
from cinderwind.sources.datasets import load
from tests.support import (
    date_from_offset,
    make_df,
    make_report,
    make_reports_df,
    stations,
    values,
)

FWI_COLUMNS = ("ffmc", "dmc", "dc", "isi", "bui", "fwi")


def test_malformed_station_codes_are_matched_only_when_unambiguous(spark):
    registry_df = stations(
        spark, dict.fromkeys(["04217000017", "081765X8442", "007", "07"], (0.0, 0.0))
    )
    expected = dict.fromkeys(
        ["4217000017.0", "4.217000017E9", "\t04217000017 "], "04217000017"
    )
    expected |= {
        "081765x8442": "081765X8442",
        "7.0": None,
        "": None,
        "4217000017.5": None,
    }
    reports_df = make_reports_df(
        spark, [make_report(code, 0) for code in [*expected, "007", None]]
    )
    assert (
        dict(
            values(
                suggest_station_code_repairs(reports_df, registry_df),
                "station",
                "registered_station",
            )
        )
        == expected
    )


def test_trend_matches_least_squares(spark, data_dir):
    measured_days_pdf = get_measured_days(
        load(spark, data_dir, "weather_observations"), "mean_temp"
    ).toPandas()
    eligible_series = {
        station: series
        for station, series in measured_days_pdf.groupby("station")
        if len(series) >= 365
    }
    fits = jobs.station_temp_trend(spark, data_dir).collect()
    assert {fit.station for fit in fits} == eligible_series.keys()
    for fit in fits:
        series = eligible_series[fit.station]
        t = np.array(
            [(obs_day - date(2022, 1, 1)).days / 365.25 for obs_day in series.obs_day]
        )
        design_matrix = np.column_stack(
            [np.ones_like(t), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)]
        )
        (intercept, slope, cos_coef, sin_coef), (rss,), *_ = np.linalg.lstsq(
            design_matrix, series.mean_temp.to_numpy(float)
        )
        assert fit[1:] == pytest.approx(
            (
                len(t),
                intercept,
                slope,
                math.hypot(cos_coef, sin_coef),
                math.sqrt(rss / len(t)),
            ),
            rel=1e-8,
        )


def test_trend_handles_constant_series_and_singular_fit(spark):
    rows = [make_report("flat", n, mean_temp=7.5) for n in range(365)]
    rows += [make_report("same date", 1461 * n, mean_temp=float(n)) for n in range(365)]
    fits = values(
        fit_temperature_trend(make_reports_df(spark, rows)),
        "intercept",
        "amplitude",
        "residual_rmse",
        by="station",
    )
    assert fits == [pytest.approx((7.5, 0, 0)), (None, None, None)]


def test_fire_weather_index_matches_published_example(spark):
    # The first days of the worked example in Van Wagner and Pickett (1985), from 13 April.
    weather = [
        (17, 42, 25, 0),
        (20, 21, 25, 2.4),
        (8.5, 40, 17, 0),
        (6.5, 25, 6, 0),
        (13, 34, 24, 0),
    ]
    expected = [
        (87.7, 8.5, 19.0, 10.9, 8.5, 10.1),
        (86.2, 10.4, 23.6, 8.8, 10.4, 9.3),
        (87.0, 11.8, 26.1, 6.5, 11.7, 7.6),
        (88.8, 13.2, 28.2, 4.9, 13.1, 6.2),
        (89.1, 15.4, 31.5, 12.6, 15.3, 14.8),
    ]
    schema = "station string, obs_day date, latitude float, is_restart boolean, "
    schema += "temp_c double, humidity double, wind_kmh double, rain_mm double"
    daily_df = make_df(
        spark,
        schema,
        [
            ("a", date(2024, 4, 13 + n), 46.0, False, *row)
            for n, row in enumerate(weather)
        ],
    )
    assert values(add_fire_weather_indices(daily_df), *FWI_COLUMNS, by="obs_day") == [
        pytest.approx(row, abs=0.051) for row in expected
    ]


def test_fire_weather_index_converts_units_fills_gaps_and_restarts(spark):
    metric = {"max_temp": 30.0, "dewp": 10.0, "wdsp": 18.52, "prcp": 2.54}
    imperial = {"max_temp": 86.0, "dewp": 50.0, "wdsp": 10.0, "prcp": 0.1}
    is_measured_by_offset = {0: True, 1: False, 10: False, 100: True}
    rows = [
        make_report(
            name, offset, **(readings if is_measured else {"max_temp": math.nan})
        )
        for name, readings in (("m", metric), ("i", imperial))
        for offset, is_measured in is_measured_by_offset.items()
    ]
    registry_df = stations(spark, {"m": (0.0, 0.0), "i": (0.0, 1.0)}, i="imperial")
    indices_df = compute_fire_weather_indices(make_reports_df(spark, rows), registry_df)
    first, filled, missing, restarted = values(
        indices_df.where("station = 'm'"), *FWI_COLUMNS, by="obs_day"
    )
    assert values(indices_df.where("station = 'i'"), *FWI_COLUMNS, by="obs_day")[
        0
    ] == pytest.approx(first, rel=1e-5)
    assert filled[-1] > first[-1] and restarted == first
    assert missing[:3] == filled[:3] and missing[-1] is None


def test_fire_weather_codes_stay_in_range_on_edge_cases(spark, awkward_dir):
    indices_pdf = jobs.fire_weather_index(spark, awkward_dir).toPandas()
    assert len(indices_pdf) == jobs.station_drought_index(spark, awkward_dir).count()
    assert indices_pdf.ffmc.between(0, 101).all() and (
        indices_pdf[["dmc", "dc", "bui"]] >= 0
    ).all(axis=None)
    assert (
        (indices_pdf.fwi >= 0)
        == indices_pdf[["humidity", "wind_kmh"]].notna().all(axis=1)
    ).all()


def test_homogenization_detects_and_removes_injected_level_shifts(spark):
    rng = np.random.default_rng(5)
    baseline_temps = 10 * np.sin(np.arange(700) / 58) + rng.normal(0, 3, 700)
    positions = {name: (10 + n / 20, 20.0) for n, name in enumerate("abcde")}
    positions |= {"pair1": (50.0, 0.0), "pair2": (50.1, 0.0), "alone": (-40.0, 0.0)}
    injected_shifts = {
        "a": {200: 3.0, 480: -1.5},
        "c": {350: -2.0},
        "pair1": {300: 3.0},
        "alone": {300: 3.0},
    }
    rows = []
    for altitude, name in enumerate(positions):
        series = (
            baseline_temps
            - altitude
            + rng.normal(0, 0.4, 700)
            + 25 * (rng.random(700) < 0.005)
        )
        for start, magnitude in injected_shifts.get(name, {}).items():
            series[start:] += magnitude
        series = series * 9 / 5 + 32 if name == "e" else series
        rows += [
            make_report(name, n, mean_temp=value)
            for n, value in enumerate(series)
            if rng.random() < 0.93
        ]

    result_pdf = homogenize(
        make_reports_df(spark, rows), stations(spark, positions, e="imperial")
    ).toPandas()
    assert len(result_pdf) == len(rows)
    shifts_pdf = result_pdf.dropna(subset="level_shift").sort_values(
        ["station", "obs_day"]
    )
    assert (
        list(shifts_pdf.station) == ["a", "a", "c", "pair1"]
        and not result_pdf.is_unresolved.any()
    )
    assert set(result_pdf.station[result_pdf.adjustment != 0]) == {"a", "c", "pair1"}
    assert [
        (start - date_from_offset(0)).days for start in shifts_pdf.obs_day
    ] == pytest.approx([200, 480, 350, 300], abs=4)
    assert list(shifts_pdf.level_shift) == pytest.approx([3, -1.5, -2, 3], abs=0.2)
    adjusted_pdf = result_pdf.pivot(
        index="obs_day", columns="station", values="adjusted_temp_c"
    )
    for station, neighbour in ("ab", "cd", ("pair1", "pair2")):
        median_diffs = [
            (adjusted_pdf[station] - adjusted_pdf[neighbour])
            .iloc[start : start + 100]
            .median()
            for start in range(0, 700, 100)
        ]
        assert np.ptp(median_diffs) < 0.4


def test_unattributed_level_shift_is_flagged_but_not_adjusted(spark):
    rng = np.random.default_rng(6)
    series = rng.normal(0, 3, 200) + rng.normal(0, 0.3, (2, 200))
    series[0, 100:] += 3
    rows = [
        make_report(name, n, mean_temp=value)
        for name, temps in zip("ab", series)
        for n, value in enumerate(temps)
    ]
    result_df = homogenize(
        make_reports_df(spark, rows),
        stations(spark, {"a": (50.0, 0.0), "b": (50.1, 0.0)}),
    )
    flagged_df = result_df.where("is_unresolved OR adjustment != 0")
    assert values(flagged_df, "station", "obs_day") == [
        ("a", date_from_offset(100)),
        ("b", date_from_offset(100)),
    ]


def test_homogenization_preserves_all_measured_days_on_edge_cases(spark, awkward_dir):
    unchanged_df = jobs.station_series_homogenization(spark, awkward_dir).where(
        "adjusted_temp_c = mean_temp_c"
    )
    assert (
        unchanged_df.count()
        == get_measured_days(
            load(spark, awkward_dir, "weather_observations"), "mean_temp"
        ).count()
    )
