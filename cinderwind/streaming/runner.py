"""Helpers for configuring, starting and monitoring streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cinderwind.sources.folders import Folder
from cinderwind.sources.tables import Transform, Table

log = logging.getLogger(__name__)

# Records which micro-batch wrote each row in a table of running totals.
BATCH_COLUMN = "batch_no"

CONSOLE_ROWS = 20

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a streaming query.

    These settings affect results only when a watermark is applied to out-of-order messages.

    Attributes:
        max_messages: Maximum number of messages read from a topic per batch. The default limit
            scales with cluster size.
        interval: Processing-time trigger interval for a long-running query, such as ``30 seconds``.
            If unset, the query processes the available data and stops.
    """

    max_messages: int | None = None
    interval: str | None = None


CATCH_UP_TRIGGER = Pace()


def start_append(
    table: Table, stream_df: DataFrame, checkpoint: str, pace: Pace
) -> StreamingQuery:
    """Start appending a stream to a table, adding any missing columns to the table's schema."""
    return _start_query(
        table.sink(stream_df, _get_last_batch_number(stream_df, checkpoint)),
        checkpoint,
        pace,
    )


def start_foreach_batch(
    stream_df: DataFrame, handler: BatchHandler, checkpoint: str, pace: Pace
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its batch number.

    Spark replays the unfinished batch after a crash, so ``handler`` must be idempotent.
    """
    return _start_query(stream_df.writeStream.foreachBatch(handler), checkpoint, pace)


def start_table_updates(
    table: Table,
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Run ``start_foreach_batch`` for a declared table. This query must be the table's only writer."""
    table.recover()
    if _get_last_batch_number(stream_df, checkpoint) < 0 and not table.read().isEmpty():
        raise ValueError(
            f"{table.path} was built from another checkpoint, so messages would count twice."
        )
    return start_foreach_batch(stream_df, handler, checkpoint, pace)


def apply_batch_idempotently(
    table: Table, affected_df: DataFrame, transform: Transform, batch_no: int
) -> None:
    """Rewrite the affected partitions of running totals, unless they already contain this batch number."""
    if table.read(affected_df).filter(col(BATCH_COLUMN) == batch_no).isEmpty():
        table.rewrite(
            affected_df,
            lambda existing: with_batch_number(
                transform(existing.drop(BATCH_COLUMN)), batch_no
            ),
        )


def with_batch_number(df: DataFrame, batch_no: int = 0) -> DataFrame:
    return df.withColumn(BATCH_COLUMN, lit(batch_no).cast("long"))


def start_console(
    stream_df: DataFrame, checkpoint: str, pace: Pace, max_rows: int = CONSOLE_ROWS
) -> StreamingQuery:
    """Start printing each batch's row count and first rows. Spark's console sink would collect the whole batch."""

    def print_batch(batch_df: DataFrame, batch_no: int) -> None:
        print(f"Batch {batch_no}: {batch_df.count()} rows")
        batch_df.show(max_rows, truncate=False)

    return start_foreach_batch(stream_df, print_batch, checkpoint, pace)


def supervise_streams(
    query_factories: Mapping[str, Callable[[], StreamingQuery]],
) -> dict[str, dict]:
    """Start the named queries, wait for all of them to terminate, and return their final statuses.

    If a query fails or cannot start, the others are stopped and its error is raised.
    """
    queries = {}
    try:
        for name, start_query in query_factories.items():
            queries[name] = start_query()
            log.info("Stream %s started: %s", name, queries[name].status["message"])
        active_queries = list(queries.values())
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for name, query in queries.items():
            query.stop()
            log.info("Stream %s ended: %s", name, query.status["message"])
    return {name: query.status for name, query in queries.items()}


def _start_query(
    writer: DataStreamWriter, checkpoint: str, pace: Pace
) -> StreamingQuery:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _get_last_batch_number(stream_df: DataFrame, checkpoint: str) -> int:
    """Return the number of the last batch started from this checkpoint, or -1 if there is none."""
    return max(
        map(
            int, Folder(stream_df.sparkSession, f"{checkpoint}/offsets").glob("[0-9]*")
        ),
        default=-1,
    )
