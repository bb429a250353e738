import random
from dataclasses import replace
from datetime import datetime, time, timezone
from pathlib import Path

import pytest

from cinderwind.feeds import WEATHER
from cinderwind.operators.cleaning import validate
from cinderwind.operators.messages import decode_messages
from cinderwind.operators.series import SERIES_FEATURES, series_features
from cinderwind.plans.statements import with_shared_views
from cinderwind.plans.streams import fire_stream_closed_windows, fire_stream_dedup
from cinderwind.sources.parquet_table import ParquetTable
from cinderwind.sources.topics import FileTopic
from cinderwind.streaming import fires, weather
from cinderwind.streaming.alerts import (
    LIVE_PARTITION_COLUMNS,
    REPLAY_PARTITION_COLUMNS,
    start_alerts,
)
from tests.support import (
    assert_same_rows,
    date_from_offset,
    fire,
    make_messages_df,
    run_sql,
    stations,
    unreadable,
    utc,
    values,
)


def remove_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a worst-case crash between a batch's writes and its commit."""
    commits_dir = Path(checkpoint, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    for file in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        file.unlink(missing_ok=True)


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, f"{tmp_path}/topic")


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/checkpoint"


@pytest.fixture
def deliver(spark, tmp_path, topic, checkpoint):
    """Return a helper that publishes payloads, runs a streaming query from its checkpoint and reads its output table."""
    sent_payloads = []

    def publish_and_run(
        start_query, partition_columns, payloads, crash=False, **message_kwargs
    ):
        topic.restore(
            make_messages_df(
                spark, payloads, first_id=len(sent_payloads) + 1, **message_kwargs
            )
        )
        sent_payloads.extend(payloads)
        table = ParquetTable(spark, f"{tmp_path}/view", partition_columns)
        if crash:
            start_query(topic, table, checkpoint).awaitTermination()
            remove_last_commit(checkpoint)
        start_query(topic, table, checkpoint).awaitTermination()
        return table.read()

    return publish_and_run


def make_fire_records(*offsets, **fields):
    return [
        fire(acq_date=str(date_from_offset(offset)), **fields) for offset in offsets
    ]


def make_weather_record(offset, station="a", **fields):
    return {
        "STATION": station,
        "DATE": f"{date_from_offset(offset)}T00:00:00",
        **fields,
    }


def assert_equals_batch_features(actual_df, topic):
    batch_df = series_features(
        validate(decode_messages(topic.replay(), WEATHER), WEATHER),
        ["date_ts", "message_id"],
    )
    assert_same_rows(
        actual_df.select("message_id", *SERIES_FEATURES),
        batch_df.select("message_id", *SERIES_FEATURES),
    )


def test_publish_assigns_increasing_message_ids(spark, topic):
    for text in ("first", "second"):
        assert topic.publish(make_messages_df(spark, [text] * 20).repartition(3)) == 20
    messages = values(topic.replay(), "message_id", "msg_value")
    assert (
        len(dict(messages)) == 40
        and [value for _, value in messages] == [b"first"] * 20 + [b"second"] * 20
    )


def test_existing_live_view_rejects_new_checkpoint(spark, tmp_path, topic, deliver):
    deliver(weather.start_current_conditions, (), [make_weather_record(5)])
    with pytest.raises(ValueError, match="count twice"):
        weather.start_current_conditions(
            topic, ParquetTable(spark, f"{tmp_path}/view"), f"{tmp_path}/another"
        )


def test_dedup_removes_duplicates_across_restarts(deliver):
    deliver(
        fires.start_dedup,
        fires.DEDUP_PARTITION_COLUMNS,
        [fire(frp=float("nan")), fire(frp=0.0), fire(ingested_at=1.0)],
    )
    duplicates = [fire(frp=float("nan")), fire(frp=-0.0), fire(ingested_at=2.0)]
    result_df = deliver(
        fires.start_dedup,
        fires.DEDUP_PARTITION_COLUMNS,
        [*duplicates, fire(satellite=" "), *make_fire_records(-9000)],
        crash=True,
    )
    assert values(result_df, "message_id") == [1, 2, 3, 7, 8]


@pytest.mark.parametrize(
    ("start", "layout", "n_rows"),
    [
        (fires.start_dedup, fires.DEDUP_PARTITION_COLUMNS, 12),
        (fires.start_cell_windows, fires.WINDOWS_PARTITION_COLUMNS, 30),
        (fires.start_episodes, fires.EPISODES_PARTITION_COLUMNS, 3),
        (weather.start_series_features, weather.SERIES_PARTITION_COLUMNS, 12),
    ],
)
def test_micro_batch_does_not_read_or_rewrite_old_partitions(
    tmp_path, deliver, start, layout, n_rows
):
    def make_payloads(*offsets):
        return [
            {**make_fire_records(offset)[0], **make_weather_record(offset)}
            for offset in offsets
        ]

    deliver(start, layout, make_payloads(-200, *range(60, 70)))
    with unreadable(f"{tmp_path}/view", "*=2023-*"):
        deliver(start, layout, make_payloads(110))
    assert deliver(start, layout, []).count() == n_rows


def test_dedup_keeps_one_message_per_distinct_record(spark, data_dir):
    valid_sql = """
        SELECT * EXCLUDE (ingested_at, kafka_timestamp)
        FROM decoded_fire SEMI JOIN valid_fire_messages USING (message_id)"""
    valid_df = spark.createDataFrame(run_sql(with_shared_views(valid_sql), data_dir))
    deduplicated_df = fire_stream_dedup(spark, data_dir)
    assert_same_rows(
        deduplicated_df.drop("message_id"), valid_df.drop("message_id").distinct()
    )
    assert_same_rows(
        deduplicated_df, valid_df.join(deduplicated_df, "message_id", "semi")
    )


def test_windows_count_replayed_batch_once(deliver):
    deliver(
        fires.start_cell_windows,
        fires.WINDOWS_PARTITION_COLUMNS,
        make_fire_records(3, frp=50.0),
    )
    result_df = deliver(
        fires.start_cell_windows,
        fires.WINDOWS_PARTITION_COLUMNS,
        make_fire_records(1),
        crash=True,
    )
    expected = [(1, 0, None)] * 2 + [(2, 1, 50.0)] * 5 + [(1, 1, 50.0)] * 2
    assert (
        values(result_df, "n_detections", "n_high_frp", "frp_sum", by="window_start")
        == expected
    )


def test_late_detection_merges_episodes_across_months(deliver):
    result_df = deliver(
        fires.start_episodes,
        fires.EPISODES_PARTITION_COLUMNS,
        make_fire_records(-60, 27, 29, 33, 36),
    )
    assert result_df.count() == 4
    result_df = deliver(
        fires.start_episodes,
        fires.EPISODES_PARTITION_COLUMNS,
        make_fire_records(31, 28),
        crash=True,
    )
    expected = [
        (date_from_offset(-60), date_from_offset(-60), 1),
        (date_from_offset(27), date_from_offset(33), 5),
        (date_from_offset(36), date_from_offset(36), 1),
    ]
    assert values(result_df, "start_date", "end_date", "n_detections") == expected


@pytest.fixture
def closed_after(deliver):
    """Return a helper that publishes detections at noon UTC on a given day offset and returns the closed daily windows."""

    def publish_and_get_closed_days(offset, payloads):
        sent_at = datetime.combine(date_from_offset(offset), time(12), timezone.utc)
        closed_days_df = deliver(fires.start_closed_days, (), payloads, sent=sent_at)
        return values(closed_days_df, "acq_date", "n_detections", "n_dropped")

    return publish_and_get_closed_days


def test_closed_day_is_appended_once_with_dropped_message_count(closed_after):
    assert closed_after(2, make_fire_records(0, 0, 2, 500)) == []
    assert closed_after(3, make_fire_records(0, 1, 3)) == [(date_from_offset(0), 2, 0)]
    assert closed_after(6, make_fire_records(6)) == [
        (date_from_offset(0), 2, 0),
        (date_from_offset(1), 1, 0),
        (date_from_offset(2), 1, 1),
        (date_from_offset(3), 1, 1),
    ]


def test_out_of_order_message_is_counted_only_while_window_is_open(closed_after):
    closed_after(1, make_fire_records(0))
    assert closed_after(3, make_fire_records(3)) == [(date_from_offset(0), 1, 0)]
    closed_after(1, make_fire_records(0, 1))
    assert closed_after(4, make_fire_records(4)) == [
        (date_from_offset(0), 1, 0),
        (date_from_offset(1), 1, 0),
    ]


def test_archive_replay_closes_days_over_multiple_batches_in_send_order(
    spark, tmp_path, monkeypatch
):
    for offset in (8, 0, 4, 2, 6, 1):
        messages_df = make_messages_df(
            spark,
            make_fire_records(offset) * 10,
            100 - 10 * offset,
            utc(2024, 1, 1 + offset),
        )
        messages_df.write.parquet(f"{tmp_path}/fire_messages.parquet", mode="append")
    monkeypatch.setattr(
        "cinderwind.plans.streams.scratch_path", lambda *_: f"{tmp_path}/work"
    )
    assert values(fire_stream_closed_windows(spark, str(tmp_path)), "acq_date") == [
        date_from_offset(n) for n in (0, 1, 2, 4)
    ]
    assert len(list(tmp_path.glob("work/checkpoint/commits/[0-9]"))) > 1


def test_late_reports_update_series_features_across_sparse_months(deliver, topic):
    for offsets, crash in (
        (range(0, 900, 25), False),
        ([410, 410, -5], True),
        ([412, 2000], False),
    ):
        payloads = [
            make_weather_record(offset, TEMP=float(offset % 17), PRCP=float(offset))
            for offset in offsets
        ]
        result_df = deliver(
            weather.start_series_features,
            weather.SERIES_PARTITION_COLUMNS,
            payloads,
            crash,
        )
    assert_equals_batch_features(result_df, topic)


def test_series_features_are_independent_of_arrival_order(deliver, topic):
    rng = random.Random(11)
    for _ in range(3):
        # Reporting frequency ranges from several reports a day to one every few months.
        spans = [rng.choice([3, 60, 2000]) for _ in range(60)]
        payloads = [
            make_weather_record(
                rng.randrange(span), str(span), TEMP=rng.choice([None, 1.5, 7.0])
            )
            for span in spans
        ]
        result_df = deliver(
            weather.start_series_features, weather.SERIES_PARTITION_COLUMNS, payloads
        )
    assert_equals_batch_features(result_df, topic)


def test_late_report_is_counted_but_does_not_replace_current_conditions(deliver):
    deliver(
        weather.start_current_conditions,
        (),
        [make_weather_record(5, TEMP=1.0), make_weather_record(5, "b", TEMP=1.0)],
    )
    result_df = deliver(
        weather.start_current_conditions,
        (),
        [make_weather_record(4, TEMP=2.0), make_weather_record(5, "b")],
        crash=True,
    )
    assert values(result_df, "station", "mean_temp", "n_reports") == [
        ("a", 1.0, 2),
        ("b", None, 2),
    ]


@pytest.mark.parametrize("layout", [LIVE_PARTITION_COLUMNS, REPLAY_PARTITION_COLUMNS])
def test_alerts_match_in_either_arrival_order_and_recover_from_crashes(
    spark, tmp_path, topic, checkpoint, layout
):
    weather_topic = FileTopic(spark, f"{tmp_path}/weather")
    evidence, alerts = (
        ParquetTable(spark, f"{tmp_path}/{name}", layout)
        for name in ("evidence", "alerts")
    )
    registry_df = stations(
        spark, {"a": (10.1, 20.1), "b": (10.9, 20.9), "far": (11.0, 20.5)}
    )

    def run_alerts_with_crash(fire_payloads, weather_payloads, first_id):
        topic.restore(make_messages_df(spark, fire_payloads, first_id))
        weather_topic.restore(make_messages_df(spark, weather_payloads, first_id))
        start_alerts(
            topic, weather_topic, registry_df, evidence, alerts, checkpoint
        ).awaitTermination()
        remove_last_commit(checkpoint)
        start_alerts(
            topic, weather_topic, registry_df, evidence, alerts, checkpoint
        ).awaitTermination()
        return values(alerts.read(), "message_id", "n_stations", "station")

    weather_records = [
        make_weather_record(0, "b", MAX=35),
        make_weather_record(2, "b", MXSPD=40),
        make_weather_record(1, "far", MAX=50),
    ]
    assert run_alerts_with_crash(
        make_fire_records(0, 1), weather_records, first_id=1
    ) == [(1, 1, "b")]
    weather_records = [
        make_weather_record(0, MAX=36),
        make_weather_record(0, MAX=37),
        make_weather_record(1, MAX=35),
        make_weather_record(2, "b", MXSPD=1),
    ]
    assert run_alerts_with_crash(
        make_fire_records(2, 3), weather_records, first_id=11
    ) == [(1, 2, "a"), (2, 1, "a"), (11, 1, "b")]
