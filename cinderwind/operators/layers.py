"""Build and maintain the silver (validated records) and gold (latest features) tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    day,
    isnull,
    lit,
    make_date,
    month,
    struct,
    when,
    year,
)

from cinderwind.feeds import Feed
from cinderwind.functions.dates import parse_date
from cinderwind.functions.numbers import finite
from cinderwind.operators.cleaning import validate
from cinderwind.operators.records import CELL, get_dated_reports, get_valid_detections
from cinderwind.operators.series import series_features
from cinderwind.operators.weather_features import weather_dates, weather_features
from cinderwind.sources.tables import Table
from cinderwind.workspace import caching

REVISED_MEASUREMENTS = ("mean_temp", "max_temp", "min_temp", "prcp")

_REPORT_KEY = ["station", "obs_day", "year", "month"]
_PRECEDENCE = ("ingested_at", "from_topic", "source_id")


def build_silver_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Validate batch or streaming records and add the feed's features."""
    return feed.add_features(validate(records, feed))


def get_row_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a silver row: its record or message id, falling back to all columns."""
    return [
        name for name in ("record_id", "message_id") if name in df.columns
    ] or df.columns


def build_gold(
    feed: Feed, silver: Table, gold: Table, with_series: bool = False
) -> None:
    """Overwrite gold with a snapshot of silver, recomputing its features.

    This applies changed feature definitions to historical rows. ``with_series`` also adds the lag
    and rolling weather features, which cannot be computed from a stream of individual reports.
    """
    if silver.path == gold.path:
        raise ValueError("Gold needs a path of its own, or it would replace silver.")
    df = feed.add_features(silver.read())
    if with_series:
        tiebreakers = [
            name
            for name in get_row_key_columns(df)
            if name not in ("station", "date_ts")
        ]
        df = series_features(df, ["date_ts", *tiebreakers])
    gold.overwrite(df)


def scan_dates(silver: Table, start: date, end: date) -> DataFrame:
    """Read the rows dated from ``start`` to ``end`` inclusive, without opening files in other partitions."""
    dates = silver.spark.range((end - start).days + 1).select(
        date_add(lit(start), col("id").cast("int"))
    )
    return silver.read(touched=_day_partitions(dates.toDF("acq_date")))


def scan_matching_dates(history: Table, fires: DataFrame) -> DataFrame:
    """Read the partitions of ``history`` for the dates on which ``fires`` has detections."""
    return history.read(touched=_day_partitions(get_valid_detections(fires)))


def backfill_dates(silver: Table) -> None:
    """Move date-only weather reports from the null partition to their month partitions.

    Moved rows are flagged as ``repaired``. Only the null partition is rewritten; month partitions are appended to.
    """
    silver.recover()
    is_date_only = parse_date("obs_date").isNotNull()
    repairable = silver.read().filter(col("year").isNull() & is_date_only)
    if not repairable.isEmpty():
        silver.rewrite(
            repairable,
            lambda undated: weather_features(
                weather_dates(undated, allow_date_only=True)
            ).withColumn("repaired", is_date_only),
        )


def load_current_reports(table: Table, archive: DataFrame) -> None:
    """Overwrite the table with the latest archived report for each station and day."""
    table.overwrite(
        _latest_revisions(_to_revisions(archive, "record_id", from_topic=False))
    )


def upsert_current_reports(table: Table, decoded: DataFrame) -> None:
    """Upsert decoded weather messages into the current reports table, rewriting only the months that change.

    The most recently ingested report takes precedence. Ties prefer messages over archived records, then
    the highest id, which makes the upsert idempotent.
    """
    table.recover()
    with caching() as cache:
        incoming = cache(
            _latest_revisions(_to_revisions(decoded, "message_id", from_topic=True))
        )
        table.declare(incoming.schema)
        existing = table.read(touched=incoming).select(
            *_REPORT_KEY, struct(*_PRECEDENCE).alias("standing")
        )
        should_upsert = isnull("standing") | (struct(*_PRECEDENCE) > col("standing"))
        upserts = cache(
            incoming.join(existing, _REPORT_KEY, "left")
            .filter(should_upsert)
            .drop("standing")
        )
        if not upserts.isEmpty():
            table.rewrite(
                upserts, lambda stored: _latest_revisions(stored.unionByName(upserts))
            )


def build_fire_summary(table: Table, fires: DataFrame) -> None:
    """Rebuild the daily fire summary from all of ``fires``."""
    table.overwrite(
        _aggregate_daily_totals(get_valid_detections(fires)).withColumn(
            "outcome", lit("unchanged")
        )
    )


def refresh_fire_summary(table: Table, history: DataFrame, incoming: DataFrame) -> None:
    """Incrementally refresh the summary for the dates on which ``incoming`` has detections.

    Distinct cell counts are not additive, so those dates are fully recomputed, including their
    records in ``history``. ``outcome`` records whether a date's latest refresh inserted or updated it.
    """
    new = get_valid_detections(incoming).select("acq_date", *CELL, "frp")
    # Safe to collect: there is one row per distinct date, regardless of input volume.
    affected_dates = [
        row[0]
        for row in new.select(col("acq_date").cast("string")).distinct().collect()
    ]
    old = get_valid_detections(_filter_by_dates(history, affected_dates)).select(
        *new.columns, lit(True).alias("is_earlier")
    )
    outcome = when(bool_or("is_earlier"), "updated").otherwise("inserted")
    totals = _aggregate_daily_totals(
        new.unionByName(old, allowMissingColumns=True), outcome.alias("outcome")
    )
    with caching() as cache:
        table.upsert(cache(totals), ["acq_date"])


def _filter_by_dates(fires: DataFrame, dates: list[str]) -> DataFrame:
    """Filter silver rows by partition columns and raw records by date string; both filters are pushed down."""
    if "day" in fires.columns:
        return fires.filter(
            make_date("year", "month", "day").cast("string").isin(dates)
        )
    return fires.filter(col("acq_date").isin(dates))


def _day_partitions(df: DataFrame) -> DataFrame:
    return df.select(year("acq_date"), month("acq_date"), day("acq_date")).toDF(
        "year", "month", "day"
    )


def _to_revisions(reports: DataFrame, id_column: str, from_topic: bool) -> DataFrame:
    return get_dated_reports(reports).select(
        "station",
        "obs_day",
        year("obs_day").alias("year"),
        month("obs_day").alias("month"),
        finite("ingested_at").alias("ingested_at"),
        lit(from_topic).alias("from_topic"),
        col(id_column).alias("source_id"),
        *REVISED_MEASUREMENTS,
        lit("inserted" if from_topic else "kept").alias("outcome"),
    )


def _latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per station and day; ``outcome`` shows whether a message inserted or updated it."""
    latest = F.max(struct(*_PRECEDENCE, *REVISED_MEASUREMENTS))
    outcome = (
        when(col("is_new"), "inserted")
        .when(col("winner.from_topic"), "updated")
        .otherwise("kept")
    )
    return (
        revisions.groupBy(*_REPORT_KEY)
        .agg(
            latest.alias("winner"),
            bool_and(col("outcome") == "inserted").alias("is_new"),
        )
        .select(*_REPORT_KEY, "winner.*", outcome.alias("outcome"))
    )


def _aggregate_daily_totals(detections: DataFrame, *extra_aggs: Column) -> DataFrame:
    return detections.groupBy("acq_date", year("acq_date").alias("year")).agg(
        count("*").alias("n_detections"),
        count_distinct(*CELL).alias("n_cells"),
        F.sum(finite("frp")).alias("frp_sum"),
        F.max(finite("frp")).alias("frp_max"),
        *extra_aggs,
    )
