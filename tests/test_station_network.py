"""Check that stations are compared with their neighbours without producing a row per neighbour and day."""

from cinderwind.analytics.station_network import check_against_neighbours
from cinderwind.operators import skew
from tests.support import (
    collect_plan_metrics,
    make_report,
    make_reports_df,
    stations,
    values,
)


def test_neighbour_check_intermediate_row_counts_do_not_exceed_station_days(
    spark, without_broadcasts
):
    positions = {name: (10 + n / 20, 20.0) for n, name in enumerate("abcdef")}
    rows = [
        make_report(name, n, mean_temp=float(temp))
        for temp, name in enumerate(positions)
        for n in range(60)
    ]
    result_df = check_against_neighbours(
        make_reports_df(spark, rows), stations(spark, positions)
    )
    assert max(collect_plan_metrics(result_df, "numOutputRows")) == len(rows)
    medians = values(
        result_df.filter("obs_day = '2024-02-01'"),
        "n_neighbours",
        "neighbour_median",
        by="station",
    )
    assert medians == [(5, 3)] * 3 + [(5, 2)] * 3


def test_task_count_scales_linearly_with_input_size(spark):
    assert skew.estimate_task_count(
        spark.range(2**34)
    ) == 16 * skew.estimate_task_count(spark.range(2**30))
