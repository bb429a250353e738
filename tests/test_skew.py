"""Skew-handling operators must return the same results as their plain equivalents."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from cinderwind.operators.quantiles import exact_median
from cinderwind.operators.series import (
    with_trailing_window,
    series_columns,
    series_features,
)
from cinderwind.operators.skew import (
    estimate_bytes,
    grid_join,
    estimate_capped_bytes,
    salted_join,
    repartition_small_scan,
)
from cinderwind.workspace import materialize
from tests.support import assert_same_rows, configured, make_df, physical_plan, values

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_fraction(df):
    sizes = values(
        df.groupBy(spark_partition_id()).agg(count(F.hash(*df.columns) / 2).alias("n")),
        "n",
    )
    return max(sizes) / sum(sizes)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where 80% of rows share one key and 10% have a null key."""
    key = when(col("id") % 10 < 8, 0).when(col("id") % 10 == 8, col("id") % 1000)
    return spark.range(20_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_plain_join(
    spark, without_broadcasts, lopsided, how, null_safe
):
    lookup_df = make_df(
        spark, "key long, bar int", [(0, 5000), (0, 15000), (8, 0), (None, 0), (-1, 0)]
    )
    above_threshold = col("id") > col("bar")
    salted_df = salted_join(
        lopsided,
        lookup_df,
        ["key"],
        ["id"],
        how,
        above_threshold,
        null_safe,
        rows_per_task=500,
    )
    keys_match = (
        lopsided.key.eqNullSafe(lookup_df.key)
        if null_safe
        else lopsided.key == lookup_df.key
    )
    assert_same_rows(
        salted_df,
        lopsided.join(lookup_df, keys_match & above_threshold, how).drop(lookup_df.key),
    )
    with configured(spark, NO_COALESCING):
        assert largest_partition_fraction(salted_df) < 0.35


def test_salted_join_broadcasts_small_lookup(spark, lopsided):
    plan = physical_plan(
        salted_join(
            lopsided,
            make_df(spark, "key long", [(0,)]),
            ["key"],
            ["id"],
            rows_per_task=500,
        )
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_small_scan_is_repartitioned_only_if_large_enough_for_multiple_tasks(
    spark, monkeypatch, lopsided
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    scan_df = materialize(lopsided.coalesce(1), "one-file")
    repartitioned_df = repartition_small_scan(scan_df, estimate_bytes(scan_df) // 4)
    assert_same_rows(repartitioned_df, scan_df)
    assert (
        largest_partition_fraction(repartitioned_df) == 0.25
        and repartition_small_scan(scan_df) is scan_df
    )


def test_grid_join_distributes_key_skewed_on_both_sides(spark, without_broadcasts):
    requests_df = spark.range(300).select(
        col("id").alias("request"), floor(col("id") / 290).alias("key")
    )
    items_df = spark.range(200).select(
        col("id").alias("item"), (floor(col("id") / 190) * 2).alias("key")
    )
    joined_df = grid_join(requests_df, items_df, "key", "request", "item")
    assert_same_rows(joined_df, requests_df.join(items_df, "key"))
    with configured(spark, NO_COALESCING):
        assert largest_partition_fraction(joined_df) < 0.5


def test_lags_and_rolling_statistics_use_row_based_windows(spark):
    schema = (
        "record_id long, station string, date_ts timestamp, mean_temp float, prcp float"
    )
    features_df = series_features(
        make_df(
            spark, schema, [(n, "a", None, float(n), -float(n)) for n in range(1, 10)]
        )
    )
    columns = (
        "temp_lag_1",
        "temp_lag_7",
        "prcp_lag_3",
        "rolling_avg_temp_7",
        "rolling_std_temp_7",
    )
    first, *_, last = values(features_df, *columns, by="record_id")
    assert first == (None, None, None, 1, None) and last == (
        8,
        2,
        -6,
        5.5,
        pytest.approx(6**0.5),
    )


def test_blockwise_trailing_window_matches_single_window(spark, lopsided):
    noise = pmod(F.hash("id"), 50)
    input_df = lopsided.withColumns(
        {
            "moment": when(noise > 20, greatest(noise, lit(45))),
            "mean_temp": when(col("id") % 97 == 0, float("nan")).when(
                col("id") % 7 > 0, col("id") % 31
            ),
            "prcp": col("id"),
        }
    )
    blockwise_df = with_trailing_window(
        input_df, "key", ["moment", "id"], 7, series_columns, min_block_rows=100
    )
    assert_same_rows(
        blockwise_df,
        input_df.withColumns(
            series_columns(Window.partitionBy("key").orderBy("moment", "id"))
        ),
    )
    with configured(spark, NO_COALESCING):
        assert largest_partition_fraction(blockwise_df) < 0.5


def test_exact_median(spark):
    rng = random.Random(3)
    groups = [
        [5.0],
        [1.0, 1e9],
        [-0.0, 0.0, 1e-45, -1e-45],
        [2.0] * 9 + [3.0] * 9,
        [-3e38, -1.0, 3e38],
    ]
    groups += [
        [rng.gauss(mean, 0.01) for _ in range(size)]
        for mean in (-7, 0, 100)
        for size in (500, 501)
    ]
    input_df = make_df(
        spark,
        "id int, value float",
        [(n, v) for n, group in enumerate(groups) for v in [*group, None]],
    )
    expected = [statistics.median(np.float32(group).tolist()) for group in groups]
    assert (
        values(exact_median(input_df, ["id"], "value"), "median", by="id") == expected
    )


def test_capped_size_estimate_sums_known_inputs_instead_of_multiplying(spark):
    left_df = spark.range(1000)
    right_df = spark.range(500).toDF("other")
    assert estimate_capped_bytes(left_df) == 8000
    assert (
        estimate_capped_bytes(left_df.join(right_df, left_df.id == right_df.other))
        == 12_000
    )
    assert (
        estimate_capped_bytes(left_df.union(spark.createDataFrame([(1,)], "id long")))
        < 9000
    )
