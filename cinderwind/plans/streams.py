"""Streaming jobs that replay archived messages until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from cinderwind.feeds import FEEDS, FIRE, WEATHER, Feed
from cinderwind.operators.records import CELL
from cinderwind.operators.series import SERIES_FEATURES
from cinderwind.plans.ingest import union_feeds, load_messages
from cinderwind.sources.datasets import load
from cinderwind.sources.parquet_table import ParquetTable
from cinderwind.sources.topics import FileTopic
from cinderwind.streaming import fires, weather
from cinderwind.streaming.alerts import REPLAY_PARTITION_COLUMNS, start_alerts
from cinderwind.streaming.archive import split_by_message_time, restore_topic
from cinderwind.streaming.runner import BATCH_COLUMN
from cinderwind.streaming.silver import SilverStream, run_streams
from cinderwind.workspace import scratch_path

# Minimum number of micro-batches for stateful jobs, even when the archive is small.
_STATEFUL_BATCHES = 3


def fire_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate fire messages, add features and stream them into the date-partitioned silver table."""
    stream = _silver_stream(FIRE, spark, data_dir)
    stream.run()
    return stream.table.read()


def weather_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate weather messages, add features and stream them into the month-partitioned silver table."""
    stream = _silver_stream(WEATHER, spark, data_dir)
    stream.run()
    return stream.table.read()


def both_feeds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both silver streams in one application and return row counts per feed and partition."""
    streams = {
        name: _silver_stream(feed, spark, data_dir) for name, feed in FEEDS.items()
    }
    run_streams(streams.values())
    flag_columns = {"fire": "high_frp", "weather": "is_heatwave"}

    def summarize_partitions(feed: Feed) -> DataFrame:
        day = col("day") if "day" in feed.partition_by else lit(None).cast("int")
        partitions = (
            streams[feed.name].table.read().groupBy("year", "month", day.alias("day"))
        )
        return partitions.agg(
            count("*").alias("n_rows"),
            F.sum(flag_columns[feed.name]).alias("n_flagged"),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
        )

    return union_feeds(summarize_partitions)


def message_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages rejected by the silver streams, with the reason, so none are silently dropped."""
    quarantine_tables = {
        name: ParquetTable(spark, scratch_path(spark, f"{name}-quarantine"))
        for name in FEEDS
    }
    run_streams(
        [
            replace(
                _silver_stream(FEEDS[name], spark, data_dir),
                quarantine=quarantine_tables[name],
            )
            for name in FEEDS
        ]
    )
    return union_feeds(
        lambda feed: quarantine_tables[feed.name]
        .read()
        .drop("feed", "msg_key", "msg_value")
    )


def fire_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fire stream so that each detection is written once."""
    return _run_to_completion(
        fires.start_dedup,
        load_messages(FIRE, spark, data_dir),
        fires.DEDUP_PARTITION_COLUMNS,
    )


def fire_stream_cell_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain fire totals per cell over seven-day sliding windows, including arbitrarily late messages."""
    return _run_to_completion(
        fires.start_cell_windows,
        load_messages(FIRE, spark, data_dir),
        fires.WINDOWS_PARTITION_COLUMNS,
    )


def fire_stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize detections into fire episodes per cell, merging episodes that a late detection connects."""
    return _run_to_completion(
        fires.start_episodes,
        load_messages(FIRE, spark, data_dir),
        fires.EPISODES_PARTITION_COLUMNS,
    )


def fire_stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append final daily fire totals per cell, using a two-day watermark to keep state bounded."""
    base_path = scratch_path(spark, "closed-days")
    topic = FileTopic(spark, f"{base_path}/topic")
    table = ParquetTable(spark, f"{base_path}/table")
    for batch_df in split_by_message_time(
        load_messages(FIRE, spark, data_dir), _STATEFUL_BATCHES
    ):
        topic.restore(batch_df)
        fires.start_closed_days(
            topic, table, f"{base_path}/checkpoint"
        ).awaitTermination()
    return table.read()


def weather_stream_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain lag and rolling temperature features, recomputing them when reports arrive out of order."""
    features_df = _run_to_completion(
        weather.start_series_features,
        load_messages(WEATHER, spark, data_dir),
        weather.SERIES_PARTITION_COLUMNS,
    )
    return features_df.select("message_id", "station", "date_ts", *SERIES_FEATURES)


def weather_stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each station's latest report into a table of current conditions."""
    conditions_df = _run_to_completion(
        weather.start_current_conditions, load_messages(WEATHER, spark, data_dir)
    )
    return conditions_df.select(
        "station", "message_id", *conditions_df.drop("station", "message_id").columns
    )


def fire_weather_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the live feeds to alert on fires in a cell where a station reports extreme heat or wind."""
    base_path = scratch_path(spark, "alerts")
    fire_topic, trigger = restore_topic(
        load_messages(FIRE, spark, data_dir), f"{base_path}/fire", _STATEFUL_BATCHES
    )
    weather_topic, _ = restore_topic(
        load_messages(WEATHER, spark, data_dir),
        f"{base_path}/weather",
        _STATEFUL_BATCHES,
    )
    evidence_table, alerts_table = (
        ParquetTable(spark, f"{base_path}/{name}", REPLAY_PARTITION_COLUMNS)
        for name in ("evidence", "alerts")
    )
    stations_df = load(spark, data_dir, "stations")
    start_alerts(
        fire_topic,
        weather_topic,
        stations_df,
        evidence_table,
        alerts_table,
        f"{base_path}/checkpoint",
        trigger,
    ).awaitTermination()
    return alerts_table.read().select(
        "message_id", "acq_date", *CELL, "frp", "n_stations", "station"
    )


def _silver_stream(feed: Feed, spark: SparkSession, data_dir: str) -> SilverStream:
    base_path = scratch_path(spark, f"{feed.name}-silver")
    topic, trigger = restore_topic(
        load_messages(feed, spark, data_dir), f"{base_path}/topic"
    )
    table = ParquetTable(spark, f"{base_path}/table", feed.partition_by)
    return SilverStream(feed, topic, table, f"{base_path}/checkpoint", trigger)


def _run_to_completion(
    start: Callable[..., StreamingQuery],
    messages_df: DataFrame,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Run a streaming job over all messages and return its output without the partition and batch columns."""
    base_path = scratch_path(messages_df.sparkSession, "stream")
    topic, trigger = restore_topic(messages_df, f"{base_path}/topic", _STATEFUL_BATCHES)
    table = ParquetTable(messages_df.sparkSession, f"{base_path}/table", partition_by)
    start(topic, table, f"{base_path}/checkpoint", trigger).awaitTermination()
    return table.read().drop(*partition_by, BATCH_COLUMN)
