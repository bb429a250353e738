"""Alerts for fires in cells where a station reports extreme heat or wind on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, trunc
from pyspark.sql.streaming import StreamingQuery

from cinderwind.feeds import WEATHER
from cinderwind.functions.numbers import finite
from cinderwind.operators.messages import decode_messages
from cinderwind.operators.records import CELL, get_dated_reports, get_located_stations
from cinderwind.operators.skew import salted_join
from cinderwind.operators.weather_features import HEAT_THRESHOLD, HIGH_WIND_THRESHOLD
from cinderwind.sources.tables import Table
from cinderwind.sources.topics import Topic
from cinderwind.streaming.fires import read_detection_stream
from cinderwind.streaming.runner import CATCH_UP_TRIGGER, Pace, start_table_updates
from cinderwind.workspace import caching

# Partition columns for the evidence and alert tables. A live micro-batch covers a day or two, so daily partitions
# limit how much it reads and rewrites. A replay micro-batch covers many days, so weekly partitions mean fewer files.
LIVE_PARTITION_COLUMNS = ("acq_date",)
REPLAY_PARTITION_COLUMNS = ("week_start",)

_CELL_DAY_KEY = ["acq_date", *CELL]


def start_alerts(
    fire_topic: Topic,
    weather_topic: Topic,
    stations_df: DataFrame,
    evidence_table: Table,
    alerts_table: Table,
    checkpoint: str,
    trigger: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Upsert one alert per matching fire message, with the count and lowest code of the stations with warnings.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict state and
    would pair every fire with every warning. Instead, both sides are appended to ``evidence_table``,
    and each micro-batch recomputes only the cells and days that it affects.
    """
    fires_df = read_detection_stream(fire_topic, f"{checkpoint}/fire", trigger).select(
        *_CELL_DAY_KEY, "message_id", "frp"
    )
    events_df = fires_df.unionByName(
        _read_warning_stream(weather_topic, f"{checkpoint}/weather", trigger),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with caching() as cache:
            new_evidence_df = cache(_build_evidence(cache(batch_df), stations_df))
            evidence_table.append_missing(
                new_evidence_df, [*_CELL_DAY_KEY, "station", "message_id"]
            )
            evidence_df = evidence_table.read(touched=new_evidence_df)
            warnings_df = _aggregate_warnings(evidence_df).join(
                new_evidence_df.select(*_CELL_DAY_KEY).distinct(), _CELL_DAY_KEY, "semi"
            )
            alerts_df = salted_join(
                _select_fires(evidence_df),
                warnings_df,
                _CELL_DAY_KEY,
                spread_by=["message_id"],
            )
            alerts_table.upsert(cache(alerts_df), ["message_id"])

    evidence_table.declare(_build_evidence(events_df, stations_df).schema)
    evidence_table.recover()
    existing_df = evidence_table.read()
    alerts_table.declare(
        _select_fires(existing_df)
        .join(_aggregate_warnings(existing_df), _CELL_DAY_KEY)
        .schema
    )
    return start_table_updates(
        alerts_table, events_df, process_batch, checkpoint, trigger
    )


def _read_warning_stream(topic: Topic, checkpoint: str, trigger: Pace) -> DataFrame:
    messages_df = topic.stream(checkpoint, max_messages=trigger.max_messages)
    reports_df = get_dated_reports(
        decode_messages(
            messages_df, WEATHER, ["station", "obs_date", "max_temp", "mxspd"]
        )
    )
    extreme_df = reports_df.filter(
        (finite("max_temp") >= HEAT_THRESHOLD)
        | (finite("mxspd") >= HIGH_WIND_THRESHOLD)
    )
    return extreme_df.select(col("obs_day").alias("acq_date"), "station")


def _build_evidence(events_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Union the fires with the warnings, deduplicated by station and day and assigned to the station's cell."""
    warnings_df = (
        events_df.select("station", "acq_date")
        .distinct()
        .join(get_located_stations(stations_df), "station")
    )
    evidence_df = _select_fires(events_df).unionByName(
        warnings_df.select(*_CELL_DAY_KEY, "station"), allowMissingColumns=True
    )
    return evidence_df.withColumn("week_start", trunc("acq_date", "week"))


def _select_fires(evidence_df: DataFrame) -> DataFrame:
    return evidence_df.filter(col("station").isNull()).drop("station")


def _aggregate_warnings(evidence_df: DataFrame) -> DataFrame:
    """Aggregate warnings to one row per cell and day."""
    return (
        evidence_df.filter(col("station").isNotNull())
        .groupBy(*_CELL_DAY_KEY)
        .agg(
            count_distinct("station").cast("int").alias("n_stations"),
            F.min("station").alias("station"),
        )
    )
