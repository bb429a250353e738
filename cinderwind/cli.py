"""Run any stage on paths of your choice. A topic is a folder or kafka://host:port/name."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwind.feeds import FEEDS, WEATHER, Feed
from cinderwind.ml.forests import FORESTS, LEAKY_FEATURES, train_forest
from cinderwind.ml.store import load_model
from cinderwind.operators import layers, publishing
from cinderwind.operators.cleaning import COLUMN_SENTINELS, cap_records
from cinderwind.operators.messages import (
    decode_messages,
    inspect_messages,
    parse_messages,
)
from cinderwind.plans.catalog import JOBS
from cinderwind.session import DELTA_SETTINGS, build_session
from cinderwind.sources.delta_table import DeltaTable
from cinderwind.sources.parquet_table import ParquetTable
from cinderwind.sources.tables import Table
from cinderwind.sources.topics import Topic, open_topic
from cinderwind.streaming import fires, weather
from cinderwind.streaming.alerts import LIVE_PARTITION_COLUMNS, start_alerts
from cinderwind.streaming.runner import CONSOLE_ROWS, Pace, start_console
from cinderwind.streaming.scoring import start_scoring
from cinderwind.streaming.silver import (
    SilverStream,
    records_to_gold,
    run_streams,
    tail_table,
)
from cinderwind.workspace import temporary_scratch

TABLE_FORMATS = {"parquet": ParquetTable, "delta": DeltaTable}

# For each live view, the function that starts it and the partition columns of its table.
LIVE_VIEWS = {
    "dedup": (fires.start_dedup, fires.DEDUP_PARTITION_COLUMNS),
    "cell-windows": (fires.start_cell_windows, fires.WINDOWS_PARTITION_COLUMNS),
    "episodes": (fires.start_episodes, fires.EPISODES_PARTITION_COLUMNS),
    "closed-days": (fires.start_closed_days, ()),
    "current-conditions": (weather.start_current_conditions, ()),
    "series-features": (
        weather.start_series_features,
        weather.SERIES_PARTITION_COLUMNS,
    ),
}

_DEFAULT_INTERVAL = "30 seconds"


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings = DELTA_SETTINGS if args.format == "delta" else {}
    args.run(Commands(build_session(f"cinderwind {args.command}", settings), args))


class Commands:
    """One public method per command; its docstring is the command's help."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args
        self.feed = FEEDS.get(getattr(args, "feed", None))
        self.topic = self._topic(args.topic) if "topic" in args else None

    def publish_files(self) -> None:
        """Clean CSV files and publish their records."""
        self._publish(self._file_records())

    def publish_polls(self) -> None:
        """Publish the records of API polls, or of their fallback files."""
        polls = self.spark.read.parquet(self.args.polls)
        files = self.spark.read.parquet(self.args.files)
        records = publishing.poll_records(polls, files, self.feed, self.args.sentinels)
        self._publish(self._capped(records, "poll_id"))

    def inspect(self) -> None:
        """Show a topic's keys and values as text; with a checkpoint, as a stream."""
        checkpoint = self.args.checkpoint
        pace = self._pace()
        if checkpoint is None:
            self._deliver(inspect_messages(self.topic.replay()))
            return
        texts = inspect_messages(
            self.topic.stream(checkpoint, max_messages=pace.max_messages)
        )
        start_console(texts, checkpoint, pace, self.args.rows).awaitTermination()

    def replay(self) -> None:
        """Read a whole topic as one batch of valid records."""
        self._deliver(parse_messages(self.topic.replay(), self.feed))

    def stream(self) -> None:
        """Stream one or both topics into their silver tables."""
        streams = [
            self._silver_stream(feed)
            for name, feed in FEEDS.items()
            if getattr(self.args, name)
        ]
        if not streams:
            raise SystemExit("Give --fire, --weather or both.")
        run_streams(streams)

    def live(self) -> None:
        """Keep a live view of a topic up to date in a table."""
        start, layout = LIVE_VIEWS[self.args.view]
        table = self._table(self.args.table, layout)
        start(self.topic, table, self.args.checkpoint, self._pace()).awaitTermination()

    def alerts(self) -> None:
        """Alert on fires near stations that report extreme heat or wind."""
        args = self.args
        topics = [
            self._topic(address) for address in (args.fire_topic, args.weather_topic)
        ]
        tables = [
            self._table(path, LIVE_PARTITION_COLUMNS)
            for path in (args.evidence, args.table)
        ]
        stations = self.spark.read.parquet(args.stations)
        start_alerts(
            *topics, stations, *tables, args.checkpoint, self._pace()
        ).awaitTermination()

    def tail(self) -> None:
        """Follow a table on the console: its rows, then its appends."""
        tail_table(
            self._table(self.args.table), self.args.checkpoint, self._pace()
        ).awaitTermination()

    def show(self) -> None:
        """Show or export a table."""
        self._deliver(self._table(self.args.table).read())

    def gold(self) -> None:
        """Rebuild a gold table from silver."""
        if self.args.series and self.feed is not WEATHER:
            raise SystemExit("Only weather has series features.")
        layers.build_gold(
            self.feed, self._silver(), self._table(self.args.gold), self.args.series
        )

    def files_to_gold(self) -> None:
        """Take CSV files through topic, silver and gold in one run."""
        silver = self._silver()
        gold = self._table(self.args.gold)
        n_sent = records_to_gold(
            self._file_records(),
            self.feed,
            self.topic,
            silver,
            gold,
            self.args.checkpoint,
        )
        print(f"Sent {n_sent} records.")

    def compact(self) -> None:
        """Merge a table's small files, in place or into a copy."""
        table = self._table(self.args.table)
        if self.args.into:
            original = table
            table = self._table(self.args.into, table.partition_by)
            if table.path == original.path:
                raise SystemExit("The copy needs a path of its own.")
            table.overwrite(original.read())
        table.compact()

    def backfill(self) -> None:
        """Move date-only weather reports from silver's null partition to their months."""
        layers.backfill_dates(self._table(self.args.silver, WEATHER.partition_by))

    def upsert_reports(self) -> None:
        """Merge a weather topic into a table of one current report per station and day."""
        table = self._table(self.args.table, WEATHER.partition_by)
        if self.args.archive:
            layers.load_current_reports(
                table, self.spark.read.parquet(self.args.archive)
            )
        if self.args.checkpoint:
            weather.start_report_upserts(
                self.topic, table, self.args.checkpoint, self._pace()
            ).awaitTermination()
        else:
            layers.upsert_current_reports(
                table, decode_messages(self.topic.replay(), WEATHER)
            )

    def summarize_fires(self) -> None:
        """Build the daily fire summary from a table, or refresh the dates that new arrivals touch."""
        summary = self._table(self.args.summary, ["year"])
        history = self._table(self.args.history)
        if self.args.arrivals:
            arrivals = self._table(self.args.arrivals).read()
            layers.refresh_fire_summary(
                summary, layers.scan_matching_dates(history, arrivals), arrivals
            )
        else:
            layers.build_fire_summary(summary, history.read())

    def train(self) -> None:
        """Train, test and save a feed's forest, from silver or else gold."""
        forest = FORESTS[self.feed.name].without(
            *(LEAKY_FEATURES if self.args.leak_free else ())
        )
        sources = {"silver": self._silver(), "gold": self._table(self.args.gold)}
        run = train_forest(
            forest, sources, self.args.model, self._table(self.args.predictions)
        )
        print(f"Trained on {run.source}; test RMSE: {run.rmse}")

    def score(self) -> None:
        """Replace a predictions table by a saved model's scores for a silver or gold table."""
        model = load_model(self.spark, self.args.model)
        rows = self._table(self.args.table).read()
        self._table(self.args.predictions).overwrite(
            FORESTS[self.feed.name].score(model, rows)
        )

    def score_stream(self) -> None:
        """Append a saved model's score for every valid message of a topic."""
        args = self.args
        predictions = self._table(self.args.predictions)
        stream = start_scoring(
            self.feed,
            self.topic,
            args.model,
            predictions,
            args.checkpoint,
            self._pace(),
        )
        stream.awaitTermination()

    def run(self) -> None:
        """Run a ready-made job over a folder of input data sets."""
        with temporary_scratch(self.spark):
            self._deliver(JOBS[self.args.job](self.spark, self.args.data))

    def _topic(self, address: str) -> Topic:
        return open_topic(self.spark, address, dict(self.args.topic_option))

    def _publish(self, records: DataFrame) -> None:
        _, n_sent = publishing.publish_records(records, self.feed, self.topic)
        print(f"Sent {n_sent} records.")

    def _table(self, path: str, partition_by: Sequence[str] = ()) -> Table:
        return TABLE_FORMATS[self.args.format](self.spark, path, partition_by)

    def _silver(self) -> Table:
        return self._table(self.args.silver, self.feed.partition_by)

    def _silver_stream(self, feed: Feed) -> SilverStream:
        address, path, checkpoint = getattr(self.args, feed.name)
        topic = self._topic(address)
        table = self._table(path, feed.partition_by)
        rejects = (
            self._table(f"{self.args.quarantine}/{feed.name}")
            if self.args.quarantine
            else None
        )
        pace = self._pace(
            feed.interval, getattr(self.args, f"{feed.name}_max_messages")
        )
        return SilverStream(
            feed, topic, table, checkpoint, pace, self.args.start, rejects
        )

    def _pace(
        self, usual_interval: str = _DEFAULT_INTERVAL, own_limit: int | None = None
    ) -> Pace:
        interval = self.args.interval or (usual_interval if self.args.follow else None)
        return Pace(own_limit or self.args.max_messages, interval)

    def _file_records(self) -> DataFrame:
        args, feed = self.args, self.feed
        if args.csv:
            return self._capped(
                publishing.folder_records(self.spark, args.csv, feed, args.sentinels),
                "file_name",
            )
        files = self.spark.read.parquet(args.files)
        return self._capped(
            publishing.file_records(files, feed, args.sentinels), "file_id"
        )

    def _capped(self, records: DataFrame, origin: str) -> DataFrame:
        if self.args.cap is None:
            return records
        capped = cap_records(records, [origin, "record_no"], self.args.cap)
        print(
            f"The cap leaves out {capped.agg(F.max('n_left_out')).first()[0] or 0} records."
        )
        return capped.select(*records.columns)

    def _deliver(self, rows: DataFrame) -> None:
        if self.args.output:
            rows.write.parquet(self.args.output)
        else:
            rows.show(self.args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cinderwind", description=__doc__)
    parser.add_argument(
        "--format",
        choices=TABLE_FORMATS,
        default="parquet",
        help="how tables are stored",
    )
    parser.add_argument(
        "--topic-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option for Spark's Kafka connector; may be repeated",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the ready-made jobs.")

    def command(
        method: Callable, paths: str, *shared: ArgumentParser
    ) -> ArgumentParser:
        name = method.__name__.replace("_", "-")
        about = method.__doc__
        added = commands.add_parser(name, help=about, description=about, parents=shared)
        added.set_defaults(run=method)
        for path in paths.split():
            added.add_argument(f"--{path}", required=True)
        return added

    feed, cleaning, csv, pace, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    feed.add_argument("feed", choices=FEEDS)
    cleaning.add_argument(
        "--cap", type=int, help="publish only this many records of the run"
    )
    cleaning.add_argument(
        "--own-markers",
        dest="sentinels",
        action="store_const",
        const=COLUMN_SENTINELS,
        help="null only each weather measurement's own missing-value marker",
    )
    origin = csv.add_mutually_exclusive_group(required=True)
    origin.add_argument("--csv", help="a folder of CSV files")
    origin.add_argument(
        "--files", help="a Parquet table of file_id, received_at and csv_text"
    )
    pace.add_argument(
        "--follow",
        action="store_true",
        help="keep running instead of stopping when caught up",
    )
    pace.add_argument(
        "--interval", help="follow with this time between batches, such as '10 seconds'"
    )
    pace.add_argument("--max-messages", type=int, help="per batch and topic")
    output.add_argument(
        "--output", help="write Parquet to this new folder instead of showing rows"
    )
    output.add_argument(
        "--rows", type=int, default=CONSOLE_ROWS, help="how many rows to show"
    )

    command(Commands.publish_files, "topic", feed, csv, cleaning)
    command(Commands.publish_polls, "polls files topic", feed, cleaning)
    command(Commands.inspect, "topic", pace, output).add_argument("--checkpoint")
    command(Commands.replay, "topic", feed, output)
    stream = command(Commands.stream, "", pace)
    for name in FEEDS:
        stream.add_argument(
            f"--{name}", nargs=3, metavar=("TOPIC", "TABLE", "CHECKPOINT")
        )
        stream.add_argument(
            f"--{name}-max-messages", type=int, help="per batch of this feed alone"
        )
    stream.add_argument("--start", choices=("earliest", "latest"), default="earliest")
    stream.add_argument(
        "--quarantine", help="a folder for each feed's table of rejected messages"
    )
    command(Commands.live, "topic table checkpoint", pace).add_argument(
        "view", choices=LIVE_VIEWS
    )
    command(
        Commands.alerts,
        "fire-topic weather-topic stations evidence table checkpoint",
        pace,
    )
    command(Commands.tail, "table checkpoint", pace)
    command(Commands.show, "table", output)
    gold = command(Commands.gold, "silver gold", feed)
    gold.add_argument(
        "--series", action="store_true", help="add the lag and rolling weather features"
    )
    command(Commands.files_to_gold, "topic silver gold checkpoint", feed, csv, cleaning)
    command(Commands.compact, "table").add_argument(
        "--into", help="replace this other table by the compact copy"
    )
    command(Commands.backfill, "silver")
    upsert = command(
        Commands.upsert_reports, "topic table", pace
    ).add_mutually_exclusive_group()
    upsert.add_argument(
        "--checkpoint",
        help="merge only the messages that came since the last run with it",
    )
    upsert.add_argument(
        "--archive",
        help="first replace the table by the archived records in this Parquet",
    )
    summarize = command(Commands.summarize_fires, "history summary")
    summarize.add_argument(
        "--arrivals", help="a table of records that the history does not hold yet"
    )
    train = command(Commands.train, "silver gold model predictions", feed)
    train.add_argument(
        "--leak-free",
        action="store_true",
        help="omit the features computed from the label",
    )
    command(Commands.score, "table model predictions", feed)
    command(Commands.score_stream, "topic model predictions checkpoint", feed, pace)
    command(Commands.run, "data", output).add_argument(
        "job", choices=JOBS, metavar="JOB"
    )
    return parser
