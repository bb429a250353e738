"""Test the options and data passed to Kafka and Delta, without requiring the real connectors."""

import json

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import lit
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from cinderwind.cli import main
from cinderwind.sources.delta_table import DeltaTable, partition_predicate
from cinderwind.sources.topics import MESSAGE_SCHEMA, FileTopic, open_topic
from tests.support import DEFAULT_MESSAGE_TIME, make_fires_df, make_df, values

# Dummy broker address; the tests never connect to it.
KAFKA_URL = "kafka://broker.invalid:9092/fires"


class FakeConnector:
    """Test double that returns ``rows`` for every read and records the options and the written DataFrame."""

    def __init__(self, monkeypatch):
        self.rows = None
        self.written = None
        self.asked = {}
        for io_class in (DataFrameReader, DataStreamReader, DataFrameWriter):
            monkeypatch.setattr(
                io_class,
                "format",
                lambda builder, name: self.note(builder, format=name),
            )
            monkeypatch.setattr(
                io_class,
                "option",
                lambda builder, key, value: self.note(builder, **{key: value}),
            )
            monkeypatch.setattr(
                io_class,
                "options",
                lambda builder, **options: self.note(builder, **options),
            )
        for io_class in (DataFrameReader, DataStreamReader):
            monkeypatch.setattr(io_class, "load", lambda *_: self.rows)
        monkeypatch.setattr(
            DataFrameWriter, "mode", lambda builder, mode: self.note(builder, mode=mode)
        )
        monkeypatch.setattr(
            DataFrameWriter,
            "save",
            lambda writer, *_, **options: self.save(writer, **options),
        )

    def save(self, writer, **options):
        self.written = self.note(writer, **options)._df

    def note(self, builder, **options):
        self.asked |= options
        return builder


@pytest.fixture
def connector(monkeypatch):
    return FakeConnector(monkeypatch)


def test_open_topic_accepts_path_and_rejects_url_without_topic(spark, tmp_path):
    assert isinstance(open_topic(spark, str(tmp_path)), FileTopic)
    with pytest.raises(ValueError):
        open_topic(spark, KAFKA_URL.rpartition("/")[0])


def test_kafka_records_become_messages_with_distinct_ids(spark, connector):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    connector.rows = make_df(
        spark,
        schema,
        [
            (None, b"{}", partition, offset, DEFAULT_MESSAGE_TIME)
            for partition in (0, 1)
            for offset in (0, 1)
        ],
    )
    replayed_df = open_topic(spark, KAFKA_URL).replay()
    assert (
        replayed_df.schema == MESSAGE_SCHEMA
        and len(set(values(replayed_df, "message_id"))) == 4
    )
    assert connector.asked == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "fires",
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
    }
    open_topic(spark, KAFKA_URL).stream("unused", "latest", max_messages=500)
    assert (
        connector.asked["startingOffsets"],
        connector.asked["maxOffsetsPerTrigger"],
    ) == ("latest", "500")


def test_cli_forwards_topic_options_to_kafka(spark, connector):
    connector.rows = make_df(
        spark,
        "key binary, value binary, partition int, offset long, timestamp timestamp",
        [],
    )
    main(
        [
            "--topic-option",
            "kafka.security.protocol",
            "SSL",
            "inspect",
            "--topic",
            KAFKA_URL,
        ]
    )
    assert connector.asked["kafka.security.protocol"] == "SSL"


def test_delta_append_enables_schema_evolution(spark, connector):
    DeltaTable(spark, "table", ["part"]).append(
        make_df(spark, "part int, n int", [(1, 1)])
    )
    assert connector.asked == {"format": "delta", "mode": "append", "mergeSchema": True}


def test_delta_rewrite_preserves_existing_rows_in_destination_partitions(
    spark, connector
):
    connector.rows = make_df(spark, "part int, n int", [(None, 1), (2, 2), (3, 3)])
    table = DeltaTable(spark, "table", ["part"])
    table.rewrite(
        connector.rows.filter("part IS NULL"), lambda df: df.withColumn("part", lit(2))
    )
    assert values(connector.written, "part", "n") == [(2, 1), (2, 2)]
    assert values(connector.rows.filter(connector.asked["replaceWhere"]), "n") == [1, 2]


def test_partition_predicate_escapes_values(spark):
    df = make_df(spark, "part string", [("it's \\",), ("other",), (None,)])
    assert values(df.filter(partition_predicate([Row(part="it's \\")])), "part") == [
        "it's \\"
    ]
    assert df.filter(partition_predicate([])).isEmpty()
