import math
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from cinderwind.ml.forecasts import forecast_max_temp
from cinderwind.ml.zones import cluster_climate_zones
from cinderwind.operators.layers import build_silver_rows
from cinderwind.plans.statements import with_shared_views
from tests.support import (
    date_from_offset,
    make_report,
    make_reports_df,
    run_sql,
    values,
)


def rmse(actual, predicted):
    return math.sqrt(np.mean((np.asarray(actual, float) - predicted) ** 2))


def sql(statement, data_dir):
    return run_sql(with_shared_views(statement), data_dir)


def assert_beats_mean_baseline(result, label):
    train, test = (result[result.split == split] for split in ("train", "test"))
    assert abs(len(test) - 0.2 * len(result)) <= 4 * math.sqrt(0.16 * len(result))
    assert (
        train.prediction.isna().all()
        and test.prediction.between(train[label].min(), train[label].max()).all()
    )
    assert list(result.rmse.unique()) == [
        pytest.approx(rmse(test[label], test.prediction))
    ]
    assert result.rmse.iloc[0] < rmse(test[label], train[label].mean())


def test_forecast_does_not_leak_same_day_or_future_data(spark):
    def get_predictions(level_shift, test_start):
        temps = [20 + n % 7 + level_shift * (n >= 80) for n in range(90)]
        rows = [
            make_report("a", n, max_temp=temp, mean_temp=temp - 5, prcp=temp - 23)
            for n, temp in enumerate(temps)
        ]
        return values(
            forecast_max_temp(make_reports_df(spark, rows), test_start),
            "prediction",
            by="obs_day",
        )

    baseline = get_predictions(0.0, date_from_offset(70))
    shifted = get_predictions(30.0, date_from_offset(70))
    assert baseline[:11] == pytest.approx(shifted[:11]) and baseline[
        11
    ] != pytest.approx(shifted[11])
    assert get_predictions(0.0, date(2000, 1, 1))[:3] == [20, 21, 22]


@pytest.mark.parametrize(
    "levels, sizes", [([], []), ([5.1, 5.1], [2]), ([5.1, 5.1, 9.0, 9.0001], [1, 1, 2])]
)
def test_zone_count_does_not_exceed_distinct_profiles(spark, levels, sizes):
    rows = [
        make_report(f"s{s}", n, mean_temp=t, prcp=0.1, wdsp=2.0)
        for s, t in enumerate(levels)
        for n in range(30)
    ]
    assert (
        values(
            cluster_climate_zones(make_reports_df(spark, rows)).groupBy("zone").count(),
            "count",
        )
        == sizes
    )


def test_raises_when_zone_is_empty_after_retries(spark, monkeypatch):
    monkeypatch.setattr("cinderwind.ml.zones._ATTEMPTS", 2)
    monkeypatch.setattr(
        "cinderwind.ml.zones.KMeans", lambda k, **kwargs: KMeans(k=k - 1, **kwargs)
    )
    rows = [
        make_report(f"s{s}", n, mean_temp=float(s), prcp=0.1, wdsp=2.0)
        for s in range(3)
        for n in range(30)
    ]
    with pytest.raises(RuntimeError, match="3 zones empty"):
        cluster_climate_zones(make_reports_df(spark, rows))
