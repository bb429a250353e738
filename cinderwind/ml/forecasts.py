"""One-day-ahead forecast models. Each is trained on earlier dates and scored on later ones."""

from __future__ import annotations

import datetime
import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    dayofyear,
    exp,
    inline_outer,
    lit,
    log1p,
    month,
    signum,
    sin,
    struct,
    when,
)

from cinderwind.functions.dates import SEASONS, month_to_season
from cinderwind.functions.numbers import double, to_flag
from cinderwind.ml.metrics import mae, rmse
from cinderwind.ml.preparation import fit_learner, training_stats
from cinderwind.operators.records import deduplicate_station_days
from cinderwind.operators.series import day_window
from cinderwind.workspace import materialize


def evaluate_persistence_baseline(reports: DataFrame) -> DataFrame:
    """Compute the RMSE and MAE of predicting yesterday's maximum for today, per season and overall (``all``).

    This is the baseline that any temperature forecast has to match.
    """

    def build_metrics(name: str, condition: Column) -> Column:
        actual = when(condition, col("max_temp"))
        return struct(
            lit(name).alias("season"),
            count(actual).alias("n_cases"),
            rmse(actual, "previous_max_temp").alias("rmse"),
            mae(actual, "previous_max_temp").alias("mae"),
        )

    rows = [build_metrics(name, col("season") == name) for name in SEASONS] + [
        build_metrics("all", lit(True))
    ]
    return (
        _build_forecast_samples(deduplicate_station_days(reports, "max_temp"))
        .withColumn("season", month_to_season(month("obs_day")))
        .agg(array(*rows).alias("rows"))
        .select(inline_outer("rows"))
        .filter((col("n_cases") > 0) | (col("season") == "all"))
    )


def forecast_max_temp(reports: DataFrame, test_from: datetime.date) -> DataFrame:
    """Forecast each station's daily maximum temperature from its history, for dates on or after ``test_from``.

    A ridge regression predicts the change from yesterday. Its features are also differences, so one model
    generalizes across climates. Without training samples, it predicts no change.
    """
    station_window = day_window("station")

    def over_days(aggregate: Column, max_lag: int, min_lag: int = 1) -> Column:
        return aggregate.over(station_window.rangeBetween(-max_lag, -min_lag))

    previous_max = over_days(avg("max_temp"), 1)
    avg_max_above_mean = over_days(avg(col("max_temp") - col("mean_temp")), 14)
    features = {
        "two_days_ago": over_days(avg("max_temp"), 2, 2) - previous_max,
        "week_mean": over_days(avg("max_temp"), 7) - previous_max,
        "month_mean": over_days(avg("max_temp"), 30) - previous_max,
        "implied_by_mean": over_days(avg("mean_temp"), 1)
        + avg_max_above_mean
        - previous_max,
        "rained": to_flag(over_days(F.max("prcp"), 1) >= 1),
        **_seasonal_features(),
    }
    station_days = deduplicate_station_days(
        reports, "max_temp", "mean_temp", "prcp"
    ).withColumns(features)
    samples = _build_forecast_samples(station_days).withColumn(
        "change", double("max_temp") - col("previous_max_temp")
    )
    train, test = _split_by_date(materialize(samples, "forecast-cases"), test_from)

    stats = training_stats(train, list(features))
    if stats.n_rows:
        estimator = LinearRegression(labelCol="change", regParam=0.05, solver="normal")
        test = fit_learner(estimator, train, list(features), stats).transform(test)
    else:
        test = test.withColumn("prediction", lit(0.0))
    forecast = col("previous_max_temp") + col("prediction")
    return test.select(
        "station",
        "obs_day",
        "max_temp",
        "previous_max_temp",
        forecast.alias("prediction"),
    )


def forecast_fire_occurrence(
    risk_features: DataFrame, test_from: datetime.date
) -> DataFrame:
    """Predict the probability of a next-day fire in each station's cell, for dates on or after ``test_from``.

    Fits a logistic regression on the output of ``analytics.fire_weather.build_fire_risk_features``.
    Without training samples, every probability is 0.5.
    """
    hemisphere = signum("latitude")
    features = {
        "burns_today": to_flag(col("fires_today") > 0),
        "burned_this_week": to_flag(col("fires_7d") > 0),
        "log_fires_today": log1p("fires_today"),
        "log_fires_7d": log1p("fires_7d"),
        "log_dry_days": log1p("days_since_rain"),
        "log_rain_30d": log1p(F.abs("prcp_sum_30d")),
        "dryness": col("max_temp") - col("dewp"),
        "from_equator": F.abs("latitude"),
        **{
            name: hemisphere * harmonic
            for name, harmonic in _seasonal_features().items()
        },
    }
    feature_names = [*features, "max_temp", "max_temp_avg_7d", "wdsp"]
    samples = risk_features.withColumns(
        {**features, "fire_next_day": to_flag(col("fires_next_day") > 0)}
    )
    samples = materialize(
        samples.select("station", "obs_day", "fire_next_day", *feature_names),
        "occurrence-cases",
    )
    train, test = _split_by_date(samples, test_from)

    stats = training_stats(train, feature_names)
    if stats.n_rows:
        estimator = LogisticRegression(
            labelCol="fire_next_day", family="binomial", regParam=0.01, tol=1e-4
        )
        *feature_stages, model = fit_learner(
            estimator, train, feature_names, stats
        ).stages
        # The fitted model references the session, which is no longer serializable once any job has observed
        # metrics in it. Send only the coefficients to the executors.
        test = (
            PipelineModel(feature_stages)
            .transform(test)
            .withColumn("entries", vector_to_array("features"))
        )
        terms = (
            col("entries")[i] * weight
            for i, weight in enumerate(model.coefficients.toArray().tolist())
        )
        probability = 1 / (1 + exp(-(sum(terms) + model.intercept)))
    else:
        probability = lit(0.5)
    return test.select(
        "station", "obs_day", "fire_next_day", probability.alias("probability")
    )


def _build_forecast_samples(station_days: DataFrame) -> DataFrame:
    """Add ``previous_max_temp`` from the previous calendar day and drop rows missing either maximum."""
    previous_max = F.max("max_temp").over(day_window("station").rangeBetween(-1, -1))
    return station_days.withColumn("previous_max_temp", previous_max).dropna(
        subset=["max_temp", "previous_max_temp"]
    )


def _seasonal_features() -> dict[str, Column]:
    angle = 2 * math.pi * dayofyear("obs_day") / 365.25
    return {"year_sin": sin(angle), "year_cos": cos(angle)}


def _split_by_date(
    samples: DataFrame, test_from: datetime.date
) -> tuple[DataFrame, DataFrame]:
    return samples.filter(col("obs_day") < test_from), samples.filter(
        col("obs_day") >= test_from
    )
