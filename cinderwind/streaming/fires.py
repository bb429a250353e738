"""Streaming jobs over the fire topic.

Jobs that accept arbitrarily late messages can never evict state, so they store it in the output
table itself. Each micro-batch is aggregated and merged into the affected partitions, so memory
usage does not grow with history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    trunc,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from cinderwind.feeds import FIRE, FIRE_COLUMNS
from cinderwind.functions.dates import parse_date, utc_date, utc_midnight
from cinderwind.functions.numbers import finite
from cinderwind.operators.cleaning import all_not_null
from cinderwind.operators.fire_features import HIGH_FRP_THRESHOLD
from cinderwind.operators.messages import decode_messages
from cinderwind.operators.records import CELL, get_valid_detections
from cinderwind.operators.series import day_window
from cinderwind.sources.tables import Table
from cinderwind.sources.topics import Topic
from cinderwind.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    start_append,
    apply_batch_idempotently,
    start_table_updates,
    with_batch_number,
)
from cinderwind.workspace import caching

# Partition columns for the output tables of the jobs below.
DEDUP_PARTITION_COLUMNS = ("acq_day",)
WINDOWS_PARTITION_COLUMNS = ("start_month",)
EPISODES_PARTITION_COLUMNS = ("end_month",)


def read_detection_stream(topic: Topic, checkpoint: str, pace: Pace) -> DataFrame:
    """Stream valid detections from the topic, with coordinates, date and fire radiative power (FRP)."""
    messages = topic.stream(checkpoint, max_messages=pace.max_messages)
    return get_valid_detections(
        decode_messages(messages, FIRE, ["latitude", "longitude", "acq_date", "frp"])
    )


def start_dedup(
    topic: Topic, table: Table, checkpoint: str, pace: Pace = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Deduplicate and append valid records, no matter how late a duplicate arrives.

    Duplicates share the original record's date, so each batch is checked only against the dates it contains.
    The same check makes batch replays idempotent.
    """

    def append_new_records(batch_df: DataFrame, _: int) -> None:
        with caching() as persist:
            deduplicated = persist(
                batch_df.groupBy(*FIRE_COLUMNS, "acq_day").agg(
                    F.min("message_id").alias("message_id")
                )
            )
            table.append_missing(deduplicated, FIRE_COLUMNS)

    valid_records = (
        decode_messages(
            topic.stream(checkpoint, max_messages=pace.max_messages), FIRE, FIRE_COLUMNS
        )
        .select(*FIRE_COLUMNS, "message_id", parse_date("acq_date").alias("acq_day"))
        .filter(all_not_null(["latitude", "longitude", "acq_day"]))
    )
    table.declare(valid_records.schema)
    return start_table_updates(
        table, valid_records, append_new_records, checkpoint, pace
    )


def start_cell_windows(
    topic: Topic,
    table: Table,
    checkpoint: str,
    pace: Pace = CATCH_UP_TRIGGER,
    days: int = 7,
) -> StreamingQuery:
    """Maintain per-cell fire aggregates over sliding windows of ``days`` days, with a one-day slide."""

    def expand_to_windows(detections: DataFrame) -> DataFrame:
        window_starts = sequence(date_sub("acq_date", days - 1), "acq_date")
        return (
            detections.groupBy("acq_date", *CELL)
            .agg(*_fire_aggregates())
            .withColumn("window_start", explode(window_starts))
            .withColumn("window_end", date_add("window_start", days - 1))
            .withColumn("start_month", trunc("window_start", "month"))
            .drop("acq_date")
        )

    def aggregate_windows(windows: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in ("n_detections", "n_high_frp", "frp_sum")
        ]
        keys = ("window_start", "window_end", *CELL, "start_month")
        return windows.groupBy(*keys).agg(*sums, F.max("frp_max").alias("frp_max"))

    def merge_batch(batch_df: DataFrame, batch_no: int) -> None:
        with caching() as persist:
            new_windows = persist(expand_to_windows(batch_df))
            apply_batch_idempotently(
                table,
                new_windows,
                lambda existing: aggregate_windows(existing.unionByName(new_windows)),
                batch_no,
            )

    detections = read_detection_stream(topic, checkpoint, pace)
    table.declare(
        with_batch_number(aggregate_windows(expand_to_windows(detections))).schema
    )
    return start_table_updates(table, detections, merge_batch, checkpoint, pace)


def start_episodes(
    topic: Topic,
    table: Table,
    checkpoint: str,
    pace: Pace = CATCH_UP_TRIGGER,
    max_step_days: int = 2,
) -> StreamingQuery:
    """Sessionize each cell's detections into fire episodes, linking those at most ``max_step_days`` apart.

    A late detection that bridges two existing episodes merges them into one.
    """

    def build_daily_episodes(detections: DataFrame) -> DataFrame:
        daily_totals = detections.groupBy(
            *CELL, col("acq_date").alias("start_date")
        ).agg(*_fire_aggregates())
        episodes = daily_totals.withColumns(
            {"end_date": col("start_date"), "end_month": trunc("start_date", "month")}
        )
        return episodes.select(
            *CELL, "start_date", "end_date", "n_detections", "frp_max", "end_month"
        )

    def merge_batch(batch_df: DataFrame, batch_no: int) -> None:
        with caching() as persist:
            new_episodes = persist(build_daily_episodes(batch_df))
            # Episodes that ended more than max_step_days before a cell's earliest new detection cannot change.
            cutoffs = new_episodes.groupBy(*CELL).agg(
                date_sub(F.min("start_date"), max_step_days).alias("since")
            )
            first_month = cutoffs.agg(
                trunc(F.min("since"), "month").cast("string")
            ).first()[0]
            recent_episodes = table.read().filter(
                col("end_month") >= lit(first_month).cast("date")
            )
            affected_episodes = persist(
                recent_episodes.join(cutoffs, list(CELL)).filter(
                    col("end_date") >= col("since")
                )
            )
            apply_batch_idempotently(
                table,
                affected_episodes,
                lambda existing: _merge_episodes(
                    existing.unionByName(new_episodes), max_step_days
                ),
                batch_no,
            )

    detections = read_detection_stream(topic, checkpoint, pace)
    table.declare(with_batch_number(build_daily_episodes(detections)).schema)
    return start_table_updates(table, detections, merge_batch, checkpoint, pace)


def start_closed_days(
    topic: Topic,
    table: Table,
    checkpoint: str,
    pace: Pace = CATCH_UP_TRIGGER,
    late_days: int = 2,
) -> StreamingQuery:
    """Append each cell's final daily totals once event time has advanced ``late_days`` days past that day.

    The watermark then evicts the day's state. A message sent before its acquisition date, or more than
    ``late_days`` after it, is excluded from the totals and counted in ``n_dropped`` on its send date. Results are
    therefore independent of batch boundaries as long as messages arrive in send order. A message that arrives after
    its window has closed is dropped by the watermark and reported in the query's ``numRowsDroppedByWatermark``.
    """
    sent_date = utc_date("kafka_timestamp")
    is_on_time = datediff(sent_date, "acq_date").between(0, late_days)
    windowed_totals = (
        read_detection_stream(topic, checkpoint, pace)
        .withColumn(
            "event_time",
            utc_midnight(when(is_on_time, col("acq_date")).otherwise(sent_date)),
        )
        .withColumn("frp", when(is_on_time, col("frp")))
        .withWatermark("event_time", f"{late_days} days")
        .groupBy(window("event_time", "1 day"), *CELL)
        .agg(*_fire_aggregates(), count_if(~is_on_time).alias("n_dropped"))
        .withColumn("n_detections", col("n_detections") - col("n_dropped"))
    )
    daily_totals = windowed_totals.select(
        utc_date("window.start").alias("acq_date"), *windowed_totals.columns[1:]
    )
    return start_append(table, daily_totals, checkpoint, pace)


def _fire_aggregates() -> list[Column]:
    frp = finite("frp")
    return [
        count("*").alias("n_detections"),
        count_if(frp >= HIGH_FRP_THRESHOLD).alias("n_high_frp"),
        F.sum(frp).alias("frp_sum"),
        F.max(frp).alias("frp_max"),
    ]


def _merge_episodes(episodes: DataFrame, max_step_days: int) -> DataFrame:
    """Merge a cell's episodes that overlap or are at most ``max_step_days`` apart.

    The input has at most two episodes per cell and date.
    """
    cell_window = day_window(*CELL, day="start_date")
    previous_max_end = F.max("end_date").over(
        cell_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_episode_start = previous_max_end.isNull() | (
        datediff("start_date", previous_max_end) > max_step_days
    )
    return (
        episodes.withColumn("opening", when(is_episode_start, col("start_date")))
        .withColumn("start_date", F.max("opening").over(cell_window))
        .groupBy(*CELL, "start_date")
        .agg(
            F.max("end_date").alias("end_date"),
            F.sum("n_detections").alias("n_detections"),
            F.max("frp_max").alias("frp_max"),
        )
        .withColumn("end_month", trunc("end_date", "month"))
    )
