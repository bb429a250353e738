"""Ingestion jobs that publish records to topics and inspect topic contents."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cinderwind.analytics import feed_health
from cinderwind.feeds import FEEDS, FIRE, FIRE_COLUMNS, WEATHER, Feed
from cinderwind.operators.cleaning import cap_records
from cinderwind.operators.messages import (
    inspect_messages,
    parse_messages,
    utf8_text,
    with_fields,
)
from cinderwind.operators.publishing import (
    file_records,
    poll_records,
    publish_records,
    run_report,
)
from cinderwind.operators.skew import repartition_small_scan
from cinderwind.sources.datasets import load
from cinderwind.sources.topics import FileTopic
from cinderwind.workspace import scratch_path

# Approximate compressed CSV size of 1,000 records to clean and encode.
_MIN_CSV_BYTES_PER_TASK = 2**15


def fire_file_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the fire CSV files, publish the records keyed by date, and return the decoded messages."""
    return _publish_files(load(spark, data_dir, "fire_files"), FIRE)


def weather_file_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the weather CSV files, publish the records keyed by station, and return the decoded messages."""
    return _publish_files(load(spark, data_dir, "weather_files"), WEATHER)


def fire_poll_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records from each fire API poll, using its fallback file if the request failed."""
    polls = load(spark, data_dir, "fire_polls")
    files = load(spark, data_dir, "fire_files")
    return _publish_and_replay(poll_records(polls, files, FIRE), FIRE)


def weather_poll_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records from each weather API poll, using its fallback file if the request failed."""
    polls = load(spark, data_dir, "weather_polls")
    files = load(spark, data_dir, "weather_files")
    return _publish_and_replay(poll_records(polls, files, WEATHER), WEATHER)


def publish_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both feeds' polls and report the source and published volume for each run."""

    def publish_and_report(feed: Feed) -> DataFrame:
        polls = load(spark, data_dir, f"{feed.name}_polls")
        files = load(spark, data_dir, f"{feed.name}_files")
        topic = FileTopic(spark, scratch_path(spark, f"{feed.name}-topic"))
        publish_records(poll_records(polls, files, feed), feed, topic)
        return run_report(polls, files, topic.replay())

    return union_feeds(publish_and_report)


def fire_record_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically select the first 10,000 records of a publishing run and count those excluded."""
    capped = cap_records(load(spark, data_dir, "fire_detections"), ["record_id"])
    return capped.select("record_id", "send_no", "n_left_out", *FIRE_COLUMNS)


def fire_topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire fire topic as a batch of valid records for historical analysis and training."""
    return parse_messages(load(spark, data_dir, "fire_messages"), FIRE)


def topic_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw message keys and values from both topics as text for inspection."""
    return union_feeds(
        lambda feed: inspect_messages(load_messages(feed, spark, data_dir))
    )


def topic_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's JSON fields and value types to detect schema drift and fields dropped during decoding."""
    return union_feeds(
        lambda feed: feed_health.profile_json_fields(
            repartition_small_scan(load_messages(feed, spark, data_dir)), feed
        )
    )


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume and arrival lag per topic, for tuning watermarks and partitioning."""
    return union_feeds(
        lambda feed: feed_health.compute_arrival_lag(
            load_messages(feed, spark, data_dir), feed
        )
    )


def weather_sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit missing-value sentinels per weather field to find valid values that the shared list sets to null."""
    return feed_health.audit_sentinels(load(spark, data_dir, "weather_files"))


def load_messages(feed: Feed, spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, f"{feed.name}_messages")


def union_feeds(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for all feeds, with the feed name as the first column."""
    feed_dfs = (
        build_df(feed).select(lit(name).alias("feed"), "*")
        for name, feed in FEEDS.items()
    )
    return reduce(DataFrame.unionByName, feed_dfs)


def _publish_files(files: DataFrame, feed: Feed) -> DataFrame:
    return _publish_and_replay(
        file_records(repartition_small_scan(files, _MIN_CSV_BYTES_PER_TASK), feed), feed
    )


def _publish_and_replay(records: DataFrame, feed: Feed) -> DataFrame:
    topic = FileTopic(
        records.sparkSession, scratch_path(records.sparkSession, f"{feed.name}-topic")
    )
    feed_with_lineage, _ = publish_records(records, feed, topic)
    lineage_cols = [
        field.name for field in feed_with_lineage.fields if field not in feed.fields
    ]
    return with_fields(topic.replay(), feed_with_lineage.message_fields).select(
        *lineage_cols,
        utf8_text("msg_key").alias("msg_key"),
        *(field.name for field in feed.message_fields),
    )
