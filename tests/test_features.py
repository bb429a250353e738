import math

import pytest

from cinderwind.feeds import FIRE, WEATHER
from cinderwind.operators.fire_features import (
    fire_confidence,
    fire_event_time,
    fire_intensity,
    geo_buckets,
)
from cinderwind.operators.layers import build_silver_rows
from cinderwind.operators.records import get_valid_detections
from cinderwind.operators.weather_features import weather_extremes, weather_season
from cinderwind.sources.datasets import load
from tests.support import (
    assert_same_rows,
    configured,
    fire,
    make_fires_df,
    physical_plan,
    make_report,
    make_reports_df,
    utc,
    values,
)

PARAMETRIZE_FEEDS = pytest.mark.parametrize(
    "feed, name", [(FIRE, "fire_detections"), (WEATHER, "weather_observations")]
)


def silver_fires(spark, column, *cases):
    return build_silver_rows(
        make_fires_df(spark, [fire(**{column: case}) for case in cases]), FIRE
    )


def test_fires_require_coordinates_and_strict_date_format(spark):
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-3-5",
        "2024-03-05\n",
        "2024-03-05T00:00:00",
        "２０２４-03-05",
        None,
    ]
    assert values(silver_fires(spark, "acq_date", *dates), "acq_date", "day") == [
        (utc(2024, 2, 29), 29)
    ]
    assert values(
        silver_fires(spark, "latitude", None, math.nan, 999.0), "record_id"
    ) == [2, 3]


def test_ingestion_time_truncates_fractional_seconds(spark):
    df = silver_fires(
        spark, "ingested_at", 1_700_000_000.9, -0.5, math.nan, 1e18, 1e300
    )
    assert values(df, "ingested_at", by="record_id") == [
        utc(2023, 11, 14, 22, 13, 20),
        utc(1970, 1, 1),
        *[None] * 3,
    ]


def test_event_time_parsing_in_default_and_hhmm_modes(spark):
    df = silver_fires(
        spark,
        "acq_time",
        "24.0",
        "1330.0",
        "0130",
        "-5.0",
        "7.5",
        "1275",
        "13:30",
        "Infinity",
        None,
    )
    assert values(df, "event_hour", by="record_id") == [
        0,
        10,
        10,
        19,
        7,
        3,
        None,
        None,
        None,
    ]
    assert values(df.filter("clean_hour = -5"), "event_month", "event_day_of_week") == [
        (11, 7)
    ]
    expected_hhmm = [
        utc(2024, 12, 1, 0, 24),
        utc(2024, 12, 1, 13, 30),
        utc(2024, 12, 1, 1, 30),
        *[None] * 6,
    ]
    assert (
        values(fire_event_time(df, "hhmm"), "event_timestamp", by="record_id")
        == expected_hhmm
    )


def test_thresholds_are_inclusive_and_nan_exceeds_them(spark):
    df = make_fires_df(
        spark,
        [
            fire(brightness=b, frp=p)
            for b, p in [(350, 50), (349, 49), (None, 50), (math.nan, None)]
        ],
    )
    actual = values(
        fire_intensity(df),
        "fire_intensity_score",
        "high_brightness",
        "high_frp",
        by="record_id",
    )
    assert actual == [(17500, 1, 1), (17101, 0, 0), (None, 0, 1), (None, 1, 0)]
    assert values(fire_intensity(df, frp=49), "high_frp", by="record_id") == [
        1,
        1,
        1,
        0,
    ]


@pytest.mark.parametrize(
    "vocabulary, expected", [("words", [2, -1]), ("letters", [-1, 2]), ("both", [2, 2])]
)
def test_confidence_encoding_per_vocabulary(spark, vocabulary, expected):
    df = make_fires_df(
        spark, [fire(confidence=code) for code in ("high", "h", "High", "85.0", None)]
    )
    assert values(
        fire_confidence(df, vocabulary), "confidence_numeric", by="record_id"
    ) == [*expected, -1, -1, -1]


@pytest.mark.parametrize(
    "rounding, expected", [("trunc", [-1, 0, 0]), ("floor", [-2, -1, 0])]
)
def test_geo_bucket_rounding_modes(spark, rounding, expected):
    df = make_fires_df(
        spark,
        [fire(latitude=value) for value in (-1.5, -0.7, 0.7, math.nan, 2.0**31, -1e30)],
    )
    assert values(geo_buckets(df, rounding), "lat_bucket", by="record_id") == [
        *expected,
        None,
        None,
        None,
    ]


def test_weather_calendar_features_for_valid_and_invalid_dates(spark):
    dates = ["2024-12-30T23:59:59", "2024-03-05", "2024-03-05T24:00:00"]
    df = build_silver_rows(
        make_reports_df(
            spark,
            [*({"station": "a", "obs_date": d} for d in dates), make_report(None, 0)],
        ),
        WEATHER,
    )
    actual = values(
        df, "year", "week_of_year", "day_of_week", "quarter", "season", by="record_id"
    )
    assert actual == [
        (2024, 1, 2, 4, "winter"),
        *[(None, None, None, None, "autumn")] * 2,
    ]
    assert values(weather_season(df, unknown=None), "season", by="record_id") == [
        "winter",
        None,
        None,
    ]


def test_gust_ratio_requires_positive_wind_speed(spark):
    reports_df = make_reports_df(
        spark,
        [make_report("a", 0, gust=9.0, wdsp=speed) for speed in (6.0, 0.0, -1.0, None)],
    )
    silver_df = build_silver_rows(reports_df, WEATHER)
    assert values(silver_df, "wind_gust_ratio", by="record_id") == [
        1.5,
        None,
        None,
        None,
    ]


def test_extreme_weather_flags(spark):
    df = make_reports_df(
        spark,
        [
            make_report("a", 0, max_temp=35.0, prcp=20.0, mxspd=40.0),
            make_report("a", 1),
        ],
    )
    flags = ("is_heatwave", "is_heavy_rain", "is_high_wind")
    assert values(weather_extremes(df), *flags, by="record_id") == [
        (1, 1, 1),
        (0, 0, 0),
    ]
    assert values(weather_extremes(df, heat=95), *flags, by="record_id") == [
        (0, 1, 1),
        (0, 0, 0),
    ]


@PARAMETRIZE_FEEDS
def test_features_are_idempotent(spark, awkward_dir, feed, name):
    silver_df = build_silver_rows(load(spark, awkward_dir, name), feed)
    assert_same_rows(feed.add_features(silver_df), silver_df)


@PARAMETRIZE_FEEDS
def test_results_are_independent_of_ansi_mode(spark, awkward_dir, feed, name):
    ansi_result = build_silver_rows(load(spark, awkward_dir, name), feed).toArrow()
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_same_rows(
            build_silver_rows(load(spark, awkward_dir, name), feed), ansi_result
        )


@PARAMETRIZE_FEEDS
def test_features_avoid_shuffles_and_python_udfs(spark, awkward_dir, feed, name):
    plan = physical_plan(build_silver_rows(load(spark, awkward_dir, name), feed))
    assert "Exchange" not in plan and "Python" not in plan


def test_valid_detections_match_for_raw_and_silver_input(spark, awkward_dir):
    raw_df = load(spark, awkward_dir, "fire_detections")
    columns = ("record_id", "acq_date", "lat_bucket", "pixel_col")
    assert_same_rows(
        get_valid_detections(build_silver_rows(raw_df, FIRE)).select(*columns),
        get_valid_detections(raw_df).select(*columns),
    )


def test_valid_detections_allow_predicate_pushdown_and_column_pruning(spark, data_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            get_valid_detections(load(spark, data_dir, "fire_detections"))
            .groupBy("acq_date")
            .count()
        )
    assert "LessThanOrEqual(latitude,90.0)" in plan
    assert "ReadSchema: struct<latitude:float,longitude:float,acq_date:string>" in plan
