"""Cleaning, type casting and validation of raw feed records."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    current_timestamp,
    greatest,
    lit,
    row_number,
    when,
)

from cinderwind.feeds import Feed, Field
from cinderwind.functions.dates import from_epoch_seconds, to_epoch_seconds
from cinderwind.functions.numbers import ColumnOrName
from cinderwind.functions.text import parse_decimal, strip

# Sentinel strings that sources use for missing values.
SENTINELS = ("9999.9", "999.9", "99.99", "999", "9999", "")

# The specific sentinel for each weather measurement. The shared list above also nulls out valid
# values, such as a station pressure of 999.9.
COLUMN_MISSING_MARKERS = {
    **dict.fromkeys(
        ("mean_temp", "dewp", "max_temp", "min_temp", "slp", "stp"), "9999.9"
    ),
    **dict.fromkeys(("visib", "wdsp", "mxspd", "gust", "sndp"), "999.9"),
    "prcp": "99.99",
}
COLUMN_SENTINELS = {
    name: (marker, "") for name, marker in COLUMN_MISSING_MARKERS.items()
}

MAX_RECORDS_PER_RUN = 10_000

Sentinels = Mapping[str, Sequence[str]]


def null_sentinels(
    df: DataFrame, columns: Sequence[str], overrides: Sentinels | None = None
) -> DataFrame:
    """Trim ``columns`` and replace missing-value sentinels with null.

    Sentinels are compared as strings, so ``999.90`` is kept. Columns named in ``overrides`` use their
    own sentinels instead of ``SENTINELS``.
    """
    sentinels = dict.fromkeys(columns, lit(list(SENTINELS)))
    sentinels |= {name: lit(list(values)) for name, values in (overrides or {}).items()}
    return df.withColumns({name: strip(name) for name in columns}).withColumns(
        {
            name: when(~array_contains(sentinels[name], col(name)), col(name))
            for name in columns
        }
    )


def coerce_types(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Cast numeric fields to their declared types. String fields are unchanged, so codes keep leading zeros."""
    return df.withColumns(
        {f.name: parse_decimal(f.name, f.kind) for f in fields if f.kind != "string"}
    )


def clean_cells(
    df: DataFrame, feed: Feed, sentinels: Sentinels | None = None
) -> DataFrame:
    """Convert a feed's raw CSV values to typed records, replacing sentinels with null."""
    return coerce_types(
        null_sentinels(df, [f.name for f in feed.fields], sentinels), feed.fields
    )


def stamp_ingestion(
    records: DataFrame, timestamp: ColumnOrName | None = None
) -> DataFrame:
    """Add ``ingested_at`` in fractional epoch seconds from ``timestamp``, defaulting to the current time."""
    return records.withColumn(
        "ingested_at",
        to_epoch_seconds(current_timestamp() if timestamp is None else timestamp),
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null. Unlike ``dropna``, it accepts NaN."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def with_timestamps(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse timestamps and derive partition columns without dropping any records."""
    return feed.add_dates(
        records.withColumn("ingested_at", from_epoch_seconds("ingested_at"))
    )


def validate(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse timestamps and keep records whose required fields are non-null. Value ranges are not checked."""
    required = [name for names in feed.required.values() for name in names]
    return with_timestamps(records, feed).filter(all_not_null(required))


def cap_records(
    records: DataFrame, order_by: Sequence[str], limit: int = MAX_RECORDS_PER_RUN
) -> DataFrame:
    """Return a run's first ``limit`` records, numbered by ``send_no``, with the dropped count in ``n_left_out``.

    Each task keeps only its own top ``limit`` rows, which avoids a global sort.
    """
    n_dropped = records.agg(greatest(count("*") - limit, lit(0))).scalar()
    capped = records.orderBy(*order_by).limit(limit)
    return capped.withColumns(
        {
            "send_no": row_number().over(Window.orderBy(*order_by)),
            "n_left_out": n_dropped,
        }
    )
