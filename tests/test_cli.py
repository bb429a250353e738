import re
from pathlib import Path

import pytest

from cinderwind.cli import main
from cinderwind.plans.catalog import JOBS
from cinderwind.plans.statements import load_statements
from cinderwind.sources.parquet_table import ParquetTable
from cinderwind.sources.topics import FileTopic
from tests.support import date_from_offset, sample_data_dir, values


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temporary directory and returns the captured stdout."""

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_csv_to_predictions(spark, tmp_path, run):
    def read_table(name):
        return ParquetTable(spark, f"{tmp_path}/{name}").read()

    (tmp_path / "csv").mkdir()
    lines = [f"007,{date_from_offset(n)}T00:00:00,{n},{n + 5}" for n in range(60)] + [
        "007,2024-06-01,1,2",
        ",2024-06-01,1,2",
    ]
    (tmp_path / "csv" / "a.csv").write_text(
        "\n".join(["STATION,DATE,TEMP,MAX", *lines])
    )

    run(
        "files-to-gold weather --csv @csv --topic @topic --silver @silver --gold @gold --checkpoint @state"
    )
    assert read_table("gold").count() == 61
    publish_output = run("publish-files weather --csv @csv --topic @topic --cap 2")
    assert publish_output.splitlines() == [
        "The cap leaves out 60 records.",
        "Sent 2 records.",
    ]
    run("stream --weather @topic @silver @state --quarantine @rejects")
    assert values(read_table("rejects/weather"), "reason") == ["no_station"]
    assert '"STATION":"007"' in run("inspect --topic @topic --rows 2")
    run("compact --table @silver --into @archive")
    run("backfill --silver @archive")
    assert values(read_table("archive").groupBy("month").count(), "month", "count") == [
        (1, 33),
        (2, 29),
        (6, 1),
    ]
    run("gold weather --silver @archive --gold @gold --series")
    assert "temp_lag_7" in run("show --table @gold")

    train_output = run(
        "train weather --silver @silver --gold @gold --model @model --predictions @tested --leak-free"
    )
    assert "on silver" in train_output
    run("score weather --table @gold --model @model --predictions @scored")
    run(
        "score-stream weather --topic @topic --model @model --predictions @live --checkpoint @scoring"
    )
    assert read_table("scored").count() == read_table("live").count() == 63
    run(
        "live current-conditions --topic @topic --table @current --checkpoint @following"
    )
    assert values(read_table("current"), "station", "max_temp", "n_reports") == [
        ("007", 64, 62)
    ]


def test_publish_polls_replay_and_run_commands(spark, tmp_path, run):
    data_dir = sample_data_dir("sf0.001")
    run(
        f"publish-polls fire --polls {data_dir}/fire_polls.parquet --files {data_dir}/fire_files.parquet --topic @topic"
    )
    run("replay fire --topic @topic --output @replayed")
    run(f"run fire_poll_publish --data {data_dir} --output @published")
    assert (
        0
        < spark.read.parquet(f"{tmp_path}/replayed").count()
        <= spark.read.parquet(f"{tmp_path}/published").count()
    )


def test_maintenance_and_alert_commands(spark, tmp_path, run):
    data_dir = sample_data_dir("sf0.001")
    for feed in ("fire", "weather"):
        FileTopic(spark, f"{tmp_path}/{feed}").restore(
            spark.read.parquet(f"{data_dir}/{feed}_messages.parquet")
        )
    run(
        f"upsert-reports --topic @weather --table @current --archive {data_dir}/weather_observations.parquet"
    )
    run("upsert-reports --topic @weather --table @current --checkpoint @merging")
    run("stream --fire @fire @silver @state")
    run("tail --table @silver --checkpoint @tail")
    run("inspect --topic @fire --checkpoint @inspect")
    run(
        f"summarize-fires --history {data_dir}/fire_detections.parquet --summary @summary"
    )
    run(
        f"summarize-fires --history {data_dir}/fire_detections.parquet --summary @summary --arrivals @silver"
    )
    for name in ("current", "summary"):
        assert "inserted" in values(
            ParquetTable(spark, f"{tmp_path}/{name}").read(), "outcome"
        )
    source_args = f"--fire-topic @fire --weather-topic @weather --stations {data_dir}/stations.parquet"
    run(
        f"alerts {source_args} --evidence @evidence --table @alerts --checkpoint @alerting"
    )
    assert "n_stations" in run("show --table @alerts")


def test_batch_limit_can_be_overridden_per_feed(run, monkeypatch):
    started_streams = []
    monkeypatch.setattr("cinderwind.cli.run_streams", started_streams.extend)
    run(
        "stream --fire @a @b @c --weather @d @e @f --max-messages 1000 --weather-max-messages 500"
    )
    assert [stream.pace.max_messages for stream in started_streams] == [1000, 500]


def test_every_job_is_listed_and_documented(run):
    assert [line.partition(":")[0] for line in run("jobs").splitlines()] == list(JOBS)
    documented_names = re.findall(
        r"`(\w+)`", (Path(__file__).parent.parent / "README.md").read_text()
    )
    assert load_statements().keys() <= JOBS.keys() <= set(documented_names)
