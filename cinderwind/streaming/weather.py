"""Streaming jobs over the weather topic. State is stored in tables to support arbitrarily late reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    least,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cinderwind.feeds import WEATHER
from cinderwind.functions.dates import parse_timestamp, utc_date
from cinderwind.functions.numbers import finite
from cinderwind.operators.cleaning import all_not_null
from cinderwind.operators.layers import upsert_current_reports
from cinderwind.operators.messages import decode_messages
from cinderwind.operators.series import (
    PRECEDING_ROWS,
    with_trailing_window,
    series_columns,
)
from cinderwind.operators.skew import salted_join
from cinderwind.sources.parquet_table import ParquetTable
from cinderwind.sources.tables import Table
from cinderwind.sources.topics import Topic
from cinderwind.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    apply_batch_idempotently,
    start_foreach_batch,
    start_table_updates,
    with_batch_number,
)
from cinderwind.workspace import caching, materialize, temporary_scratch

SERIES_PARTITION_COLUMNS = ("month_start",)

_CONDITION_COLUMNS = ("mean_temp", "max_temp", "min_temp", "prcp", "mxspd")
_SERIES_ORDER = ("date_ts", "message_id")
_STATION_MONTH_KEY = ("station", "month_start")


def start_current_conditions(
    topic: Topic, table: Table, checkpoint: str, pace: Pace = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Maintain one row per station with its latest report and total report count."""

    def get_latest_reports(reports: DataFrame) -> DataFrame:
        report = struct(*_SERIES_ORDER, *_CONDITION_COLUMNS)
        merged = reports.groupBy("station").agg(
            F.max(report).alias("report"), F.sum("n_reports").alias("n_reports")
        )
        return merged.select("station", "report.*", "n_reports")

    def merge_batch(batch_df: DataFrame, batch_no: int) -> None:
        apply_batch_idempotently(
            table,
            batch_df,
            lambda existing: get_latest_reports(existing.unionByName(batch_df)),
            batch_no,
        )

    reports = _read_report_stream(
        topic, checkpoint, pace, _CONDITION_COLUMNS
    ).withColumn("n_reports", lit(1).cast("long"))
    table.declare(with_batch_number(reports).schema)
    return start_table_updates(table, reports, merge_batch, checkpoint, pace)


def start_report_upserts(
    topic: Topic, table: Table, checkpoint: str, pace: Pace = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Upsert each batch into a table with one current report per station and day."""
    decoded = decode_messages(
        topic.stream(checkpoint, max_messages=pace.max_messages), WEATHER
    )
    return start_foreach_batch(
        decoded,
        lambda batch_df, _: upsert_current_reports(table, batch_df),
        checkpoint,
        pace,
    )


def start_series_features(
    topic: Topic, table: Table, checkpoint: str, pace: Pace = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Maintain one row per report with its station's lag and rolling temperature features.

    A late report is inserted in event-time order and affects the next seven rows. Each batch
    recomputes only the station-months within seven rows of a new report, and rewrites only the
    partitions with changed rows. A small row-count table stored with the checkpoint identifies
    those months, so no other partitions are scanned.
    """
    counts_table = ParquetTable(
        table.spark, f"{checkpoint}/station-months", SERIES_PARTITION_COLUMNS
    )

    def build_feature_columns(window: WindowSpec) -> dict[str, Column]:
        window_has_new_row = bool_or("is_new").over(
            window.rowsBetween(-PRECEDING_ROWS, 0)
        )
        return {**series_columns(window), "is_revised": window_has_new_row}

    def upsert_features(batch_df: DataFrame, _: int) -> None:
        with caching() as persist:
            affected_months = persist(
                _find_affected_months(counts_table.read(), persist(batch_df))
            )
            existing = salted_join(
                table.read(touched=affected_months),
                affected_months,
                _STATION_MONTH_KEY,
                ["message_id"],
            )
            # A replayed batch's rows may already be stored, so anti-join to avoid duplicates.
            combined = persist(
                _union_with_new_flag(
                    existing.join(batch_df, "message_id", "anti"), batch_df
                )
            )
            features = with_trailing_window(
                combined,
                "station",
                _SERIES_ORDER,
                PRECEDING_ROWS,
                build_feature_columns,
            )
            with temporary_scratch(table.spark):
                updated_counts = materialize(
                    _count_station_month_rows(combined)
                    .filter("has_news")
                    .drop("has_news"),
                    "counts",
                )
                updated_features = materialize(
                    features.filter("is_revised").drop("is_new", "is_revised"),
                    "revised",
                )
                counts_table.upsert(updated_counts, _STATION_MONTH_KEY)
                table.upsert(updated_features, ["message_id"])

    reports = _read_report_stream(
        topic, checkpoint, pace, ["mean_temp", "prcp"]
    ).withColumns(
        {
            "mean_temp": finite("mean_temp"),
            "prcp": finite("prcp"),
            "month_start": trunc(utc_date("date_ts"), "month"),
        }
    )
    table.declare(
        reports.withColumns(
            series_columns(Window.partitionBy("station").orderBy("date_ts"))
        ).schema
    )
    counts_table.declare(
        _count_station_month_rows(_union_with_new_flag(reports, reports))
        .drop("has_news")
        .schema
    )
    counts_table.recover()
    return start_table_updates(table, reports, upsert_features, checkpoint, pace)


def _read_report_stream(
    topic: Topic, checkpoint: str, pace: Pace, measurements: Sequence[str]
) -> DataFrame:
    messages = topic.stream(checkpoint, max_messages=pace.max_messages)
    return (
        decode_messages(messages, WEATHER, ["station", "obs_date", *measurements])
        .select(
            "message_id",
            "station",
            parse_timestamp("obs_date").alias("date_ts"),
            *measurements,
        )
        .filter(all_not_null(["station", "date_ts"]))
    )


def _union_with_new_flag(existing: DataFrame, new_reports: DataFrame) -> DataFrame:
    flagged_existing = existing.select(*new_reports.columns, lit(False).alias("is_new"))
    return flagged_existing.unionByName(new_reports.withColumn("is_new", lit(True)))


def _count_station_month_rows(flagged_reports: DataFrame) -> DataFrame:
    return flagged_reports.groupBy(*_STATION_MONTH_KEY).agg(
        count("*").alias("n_rows"), bool_or("is_new").alias("has_news")
    )


def _find_affected_months(counts: DataFrame, new_reports: DataFrame) -> DataFrame:
    """Return station-months that have new rows or are separated from one that does by fewer than ``PRECEDING_ROWS`` rows."""
    ascending_window = Window.partitionBy("station").orderBy("month_start")
    descending_window = Window.partitionBy("station").orderBy(desc("month_start"))
    previous_updated_end = F.max(when(col("has_news"), col("end"))).over(
        ascending_window
    )
    next_updated_start = F.min(when(col("has_news"), col("start"))).over(
        descending_window
    )
    return (
        counts.join(new_reports.select("station").distinct(), "station", "semi")
        .withColumn("is_new", lit(False))
        .unionByName(
            new_reports.select(
                *_STATION_MONTH_KEY, lit(1).alias("n_rows"), lit(True).alias("is_new")
            )
        )
        .groupBy(*_STATION_MONTH_KEY)
        .agg(F.sum("n_rows").alias("n_rows"), bool_or("is_new").alias("has_news"))
        .withColumn("end", F.sum("n_rows").over(ascending_window))
        .withColumn("start", col("end") - col("n_rows"))
        .withColumn(
            "rows_between",
            least(col("start") - previous_updated_end, next_updated_start - col("end")),
        )
        .filter(col("rows_between") < PRECEDING_ROWS)
        .select(*_STATION_MONTH_KEY)
    )
