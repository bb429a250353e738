"""Topics: append-only logs of keyed messages, backed by Kafka or a shared directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftleft,
)
from pyspark.sql.types import BinaryType, LongType, StructType, TimestampType

from cinderwind.sources.folders import Folder
from cinderwind.workspace import caching, task_slots

MESSAGE_SCHEMA = (
    StructType()
    .add("message_id", LongType())
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
    .add("msg_time", TimestampType())
)

MAX_SEGMENT_MESSAGES = 250_000

_MESSAGES_PER_SLOT = 1_000_000
_DELIVERY_DIGITS = 10
_START = "start"
_KAFKA_SCHEME = "kafka://"
_KAFKA_PARTITION_BITS = 16


class Topic(ABC):
    """A message log read as ``MESSAGE_SCHEMA`` rows. ``message_id`` is unique within the topic."""

    @abstractmethod
    def publish(self, messages_df: DataFrame) -> int:
        """Publish ``msg_key``/``msg_value`` rows and return their count. Raises if any cannot be written."""

    @abstractmethod
    def replay(self) -> DataFrame:
        """Read all current messages as a batch, without affecting any stream's offsets."""

    @abstractmethod
    def stream(
        self,
        checkpoint: str,
        starting_offsets: str = "earliest",
        max_messages: int | None = None,
    ) -> DataFrame:
        """Read the topic as a stream. ``starting_offsets`` applies only to a new ``checkpoint``.

        Each micro-batch is limited to ``max_messages``, which defaults to one million per task slot.
        """


class FileTopic(Topic):
    """A topic stored as Parquet segments of at most ``segment_messages`` each. Supports one publisher at a time.

    Each write (a delivery) creates a subdirectory named after its sequence number and the highest preceding message
    ID, so publishing only reads the latest one. Streams read whole segments, so a micro-batch has at least one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        segment_messages: int = MAX_SEGMENT_MESSAGES,
    ):
        self.spark = spark
        self.segment_messages = segment_messages
        self._folder = Folder(spark, path)

    def publish(self, messages_df: DataFrame) -> int:
        path, last_id = self._next_delivery()
        message_id = last_id + 1 + monotonically_increasing_id()
        self._write(
            messages_df.withColumns(
                {"message_id": message_id, "msg_time": current_timestamp()}
            ),
            path,
        )
        return self._read(path).count()

    def restore(self, messages_df: DataFrame) -> None:
        """Append archived messages, preserving their IDs and timestamps."""
        self._write(messages_df, self._next_delivery()[0])

    def replay(self) -> DataFrame:
        return self._read(self._deliveries_after(0))

    def stream(
        self,
        checkpoint: str,
        starting_offsets: str = "earliest",
        max_messages: int | None = None,
    ) -> DataFrame:
        checkpoint_dir = Folder(self.spark, checkpoint)
        if not checkpoint_dir.exists(_START):
            checkpoint_dir.write_text(
                _START,
                str(
                    self._newest()[0]
                    if _validate_start(starting_offsets) == "latest"
                    else 0
                ),
            )
        max_segments = max(
            1, get_batch_limit(self.spark, max_messages) // self.segment_messages
        )
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxFilesPerTrigger", max_segments
        )
        return reader.parquet(
            self._deliveries_after(int(checkpoint_dir.read_text(_START)))
        )

    def _newest(self) -> tuple[int, int]:
        """Return the latest delivery's 1-based sequence number and the highest message ID before it."""
        sequence_number, previous_max_id = max(
            self._folder.glob("[0-9]*_*"), default="0_0"
        ).split("_")
        return int(sequence_number), int(previous_max_id)

    def _next_delivery(self) -> tuple[str, int]:
        """Return the next delivery's path and the current highest message ID."""
        sequence_number, last_id = self._newest()
        if sequence_number:
            max_id = greatest(F.max("message_id"), lit(last_id))
            last_id = (
                self._read(self._delivery(sequence_number, last_id))
                .agg(max_id)
                .first()[0]
            )
        return self._delivery(sequence_number + 1, last_id), last_id

    def _delivery(self, sequence_number: int, previous_max_id: int) -> str:
        return f"{self._folder.path}/{sequence_number:0{_DELIVERY_DIGITS}}_{previous_max_id}"

    def _deliveries_after(self, sequence_number: int) -> str:
        """Build a glob for later deliveries by matching each prefix of the number followed by a higher digit."""
        digits = f"{sequence_number:0{_DELIVERY_DIGITS}}"
        patterns = (
            f"{digits[:index]}[{int(digit) + 1}-9]"
            for index, digit in enumerate(digits)
            if digit != "9"
        )
        return f"{self._folder.path}/{{{','.join(patterns)}}}*"

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(path)

    def _write(self, messages_df: DataFrame, path: str) -> None:
        messages_df.select(*MESSAGE_SCHEMA.names).write.option(
            "maxRecordsPerFile", self.segment_messages
        ).parquet(path)


class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, messages_df: DataFrame) -> int:
        records_df = messages_df.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        options = {"topic": self.name, "kafka.acks": "all", **self.options}
        with caching() as cache:
            cache(records_df).write.format("kafka").mode("append").options(
                **options
            ).save()
            return records_df.count()

    def replay(self) -> DataFrame:
        return self._load(
            self.spark.read, startingOffsets="earliest", endingOffsets="latest"
        )

    def stream(
        self,
        checkpoint: str,
        starting_offsets: str = "earliest",
        max_messages: int | None = None,
    ) -> DataFrame:
        limit = str(get_batch_limit(self.spark, max_messages))
        # If downtime exceeded the topic's retention, resume from the earliest available offset instead of failing.
        options = {
            "startingOffsets": _validate_start(starting_offsets),
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": limit,
        }
        return self._load(self.spark.readStream, **options)

    def _load(self, reader, **options: str) -> DataFrame:
        records_df = (
            reader.format("kafka")
            .options(**{"subscribe": self.name, **options, **self.options})
            .load()
        )
        return records_df.select(
            (shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")).alias(
                "message_id"
            ),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            col("timestamp").alias("msg_time"),
        )


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port/name``, or a file topic otherwise. ``options`` apply only to Kafka."""
    if not address.startswith(_KAFKA_SCHEME):
        return FileTopic(spark, address)
    bootstrap_servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (bootstrap_servers and name):
        raise ValueError(f"Expected kafka://host:port/name, got {address!r}.")
    return KafkaTopic(spark, bootstrap_servers, name, options)


def get_batch_limit(spark: SparkSession, max_messages: int | None) -> int:
    if max_messages is not None and max_messages < 1:
        raise ValueError("A batch must be allowed at least one message.")
    return max_messages or task_slots(spark) * _MESSAGES_PER_SLOT


def _validate_start(starting_offsets: str) -> str:
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError(
            f"A stream starts at 'earliest' or 'latest', not at {starting_offsets!r}."
        )
    return starting_offsets
