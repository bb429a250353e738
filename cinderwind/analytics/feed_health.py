"""Data quality reports on the raw feeds, exposing issues that cleaning and decoding would hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    datediff,
    inline,
    lit,
    map_keys,
    posexplode,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    when,
)

from cinderwind.feeds import WEATHER, Feed
from cinderwind.functions.dates import parse_date_prefix, utc_date
from cinderwind.functions.text import strip
from cinderwind.operators.cleaning import COLUMN_MISSING_MARKERS, SENTINELS
from cinderwind.operators.messages import JSON_STRING, decode_messages, with_json_object
from cinderwind.operators.quantiles import percentile_from_counts, with_running_count
from cinderwind.sources.csv_text import document_cells

# JSON numbers and strings are indistinguishable once parsed as text, so every string gets this prefix before parsing.
_STRING_MARKER = "s"

# Maps the first character of a parsed JSON value to its type. Any other value is a number.
_JSON_TYPES_BY_PREFIX = {
    _STRING_MARKER: "text",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def profile_json_fields(messages: DataFrame, feed: Feed) -> DataFrame:
    """Count messages per top-level JSON field and value type to detect schema drift.

    Decoding drops the fields where ``is_declared`` is false. If a message has duplicate keys, only
    the last occurrence is counted, consistent with decoding.
    """
    prefixed_json = regexp_replace(
        col("msg_value").cast("string"), f'"({JSON_STRING[1:]})', f'"{_STRING_MARKER}$1'
    )
    parsed = with_json_object(messages, prefixed_json, "members")
    keys = map_keys("members")
    has_later_duplicate = array_contains(
        F.slice("names", col("place") + 2, size("names")), col("field")
    )
    return (
        parsed.withColumn("names", when(size(array_distinct(keys)) < size(keys), keys))
        .select(
            "msg_time", "names", posexplode("members").alias("place", "field", "value")
        )
        .filter(col("names").isNull() | ~has_later_duplicate)
        .groupBy(
            substr("field", lit(2)).alias("field"),
            _infer_json_type(col("value")).alias("kind"),
        )
        .agg(
            count("*").alias("n_messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn(
            "is_declared",
            col("field").isin([field.source for field in feed.message_fields]),
        )
    )


def compute_arrival_lag(
    messages: DataFrame, feed: Feed, late_after_days: int = 2
) -> DataFrame:
    """Compute message counts, lag statistics and the number of distinct event dates per arrival day.

    ``n_event_dates`` is also the number of partitions that the day's messages are appended to.
    """
    arrival_day = utc_date("kafka_timestamp")
    lag = col("lag")
    dated_count = when(lag.isNotNull(), col("count"))
    return (
        decode_messages(messages, feed, [feed.date])
        .groupBy(
            arrival_day.alias("arrival_day"),
            datediff(arrival_day, parse_date_prefix(feed.date)).alias("lag"),
        )
        .count()
        .transform(with_running_count, ["arrival_day"], "lag", dated_count)
        .groupBy("arrival_day")
        .agg(
            F.sum("count").alias("n_messages"),
            F.sum(dated_count.otherwise(0)).alias("n_dated"),
            count(lag).alias("n_event_dates"),
            F.sum(when(lag > late_after_days, col("count")).otherwise(0)).alias(
                "n_late"
            ),
            percentile_from_counts("lag", 50).alias("median_lag"),
            percentile_from_counts("lag", 99).alias("p99_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def audit_sentinels(weather_files: DataFrame) -> DataFrame:
    """Count the missing-value sentinels per measurement.

    Rows where ``is_own_marker`` is false are likely valid values that the shared sentinel list nulls out;
    publishing with ``cleaning.COLUMN_SENTINELS`` preserves them.
    """
    fields = [field for field in WEATHER.fields if field.name in COLUMN_MISSING_MARKERS]
    cell_structs = [
        struct(
            lit(f.source).alias("field"),
            strip(f.name).alias("sentinel"),
            lit(COLUMN_MISSING_MARKERS[f.name]).alias("own_marker"),
        )
        for f in fields
    ]
    return (
        document_cells(weather_files.select("file_id", "csv_text"), "csv_text", fields)
        .select("file_id", inline(array(*cell_structs)))
        .filter(col("sentinel").isin(*SENTINELS))
        .groupBy("field", "sentinel", "own_marker")
        .agg(count("*").alias("n_cells"), count_distinct("file_id").alias("n_files"))
        .withColumn("is_own_marker", col("sentinel").isin(col("own_marker"), ""))
        .drop("own_marker")
    )


def _infer_json_type(value: Column) -> Column:
    types_by_prefix = create_map(
        *(lit(part) for entry in _JSON_TYPES_BY_PREFIX.items() for part in entry)
    )
    return coalesce(
        when(value.isNull(), "null"),
        types_by_prefix[substring(value, 1, 1)],
        lit("number"),
    )
