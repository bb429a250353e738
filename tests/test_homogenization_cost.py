"""Homogenization must not shuffle one row per station pair and day, especially not on every iteration."""

import numpy as np

from cinderwind.analytics import homogenization
from cinderwind.workspace import materialize
from tests.support import (
    date_from_offset,
    collect_plan_metrics,
    make_report,
    make_reports_df,
    stations,
    values,
)


def test_shuffles_whole_series_instead_of_daily_rows(
    spark, monkeypatch, without_broadcasts
):
    rng = np.random.default_rng(7)
    station_ids = "abcdef"
    shuffle_record_counts = []
    series = rng.normal(0, 3, 200) + rng.normal(0, 0.3, (len(station_ids), 200))
    series[0, 100:] += 3
    rows = [
        make_report(station, n, mean_temp=value)
        for station, temps in zip(station_ids, series)
        for n, value in enumerate(temps)
    ]

    def spy_materialize(df, label):
        if label in ("differences", "proposals"):
            shuffle_record_counts.extend(
                collect_plan_metrics(df, "shuffleRecordsWritten")
            )
        return materialize(df, label)

    monkeypatch.setattr(homogenization, "materialize", spy_materialize)
    stations_df = stations(
        spark, {station: (10 + n / 20, 20.0) for n, station in enumerate(station_ids)}
    )
    result_df = homogenization.homogenize(make_reports_df(spark, rows), stations_df)
    assert values(result_df.dropna(subset="level_shift"), "station", "obs_day") == [
        ("a", date_from_offset(100))
    ]
    assert 0 < max(shuffle_record_counts) <= len(rows)
