"""Source reconciliation keeps one aggregate per month, regardless of how the daily rows are partitioned."""

from cinderwind.analytics.quality import reconcile_sources
from tests.support import (
    DEFAULT_MESSAGE_TIME,
    configured,
    make_df,
    collect_plan_metrics,
    make_report,
    make_reports_df,
    values,
)


def test_daily_rows_are_not_exploded_by_datatype_before_shuffle(spark):
    daily_reports = [
        make_report(f"s{station}", n) for station in range(5) for n in range(31)
    ]
    archive_df = make_reports_df(
        spark,
        [
            {**report, "max_temp": 9.0, "min_temp": 1.0, "prcp": 0.0, "wdsp": 2.0}
            for report in daily_reports
        ],
    )
    reading = {
        **daily_reports[0],
        "datatype": "TMAX",
        "reading": 10.0,
        "fetched_at": DEFAULT_MESSAGE_TIME,
    }
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        monthly_df = reconcile_sources(
            make_df(spark, "weather_readings", [reading]), archive_df
        )
        assert (
            max(collect_plan_metrics(monthly_df, "shuffleRecordsWritten"))
            <= len(daily_reports) + 1
        )
    matched_rows = values(
        monthly_df.filter("n_both > 0"), "station", "datatype", "n_archive_only", "bias"
    )
    assert matched_rows == [("s0", "TMAX", 30, 1)]
