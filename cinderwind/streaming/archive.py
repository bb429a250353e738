"""Restore archived messages to a topic so that any streaming job can replay historical data."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from cinderwind.sources.topics import MAX_SEGMENT_MESSAGES, FileTopic
from cinderwind.streaming.runner import Pace
from cinderwind.workspace import scratch_path, task_slots

_MIN_SEGMENT_MESSAGES = 5_000


def restore_topic(
    messages_df: DataFrame, path: str, min_batches: int = 1
) -> tuple[FileTopic, Pace]:
    """Write the messages to a topic and return it with a trigger that consumes it in at least ``min_batches``.

    Each micro-batch has at most one full segment per task slot in the cluster.
    """
    num_slots = task_slots(messages_df.sparkSession)
    batch_size = min(
        max(1, math.ceil(messages_df.count() / min_batches)),
        num_slots * MAX_SEGMENT_MESSAGES,
    )
    segments_per_batch = min(num_slots, math.ceil(batch_size / _MIN_SEGMENT_MESSAGES))
    topic = FileTopic(
        messages_df.sparkSession,
        path,
        segment_messages=math.ceil(batch_size / segments_per_batch),
    )
    topic.restore(messages_df)
    return topic, Pace(max_messages=segments_per_batch * topic.segment_messages)


def split_by_message_time(
    messages_df: DataFrame, min_spans: int
) -> Iterator[DataFrame]:
    """Split messages into consecutive ``msg_time`` spans, for jobs that depend on arrival order.

    Each span has at most about one full segment per task slot, so it fits in one micro-batch with the default trigger.
    """
    spark = messages_df.sparkSession
    num_spans = max(
        min_spans,
        math.ceil(messages_df.count() / (task_slots(spark) * MAX_SEGMENT_MESSAGES)),
    )
    partitioned_df = messages_df.repartitionByRange(
        num_spans * task_slots(spark), "msg_time", "message_id"
    )
    spans_df = partitioned_df.withColumn(
        "span", (spark_partition_id() / task_slots(spark)).cast("int")
    )
    path = scratch_path(spark, "spans")
    spans_df.write.partitionBy("span").parquet(path)
    materialized_df = spark.read.schema(spans_df.schema).parquet(path)
    return (
        materialized_df.filter(col("span") == span_id) for span_id in range(num_spans)
    )
