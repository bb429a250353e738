"""Serialize and deserialize records as keyed JSON messages.

A message is a row of ``message_id``, ``msg_key``, ``msg_value`` and ``msg_time``. All functions
support both batch and streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from cinderwind.feeds import Feed, Field
from cinderwind.functions.numbers import ColumnOrName, to_column
from cinderwind.operators.cleaning import validate

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

_STRICT_JSON = {"allowSingleQuotes": "false"}
_END_MARKER = "_seal"
_MAX_NESTING = 32


def utf8_text(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(to_column(data).cast("string"))


def encode_messages(records: DataFrame, feed: Feed) -> DataFrame:
    """Encode each record as a ``msg_key`` and a JSON object ``msg_value`` with explicit nulls."""
    record = struct(*(col(f.name).alias(f.source) for f in feed.message_fields))
    encoded = records.select(
        col(feed.key).cast("binary").alias("msg_key"),
        to_json(record, {"ignoreNullFields": "false"}).alias("msg_value"),
    )
    with_unquoted_nan = _replace_quoted_nan(
        col("msg_value"), feed.message_fields, "$1$2"
    )
    return encoded.withColumn("msg_value", with_unquoted_nan.cast("binary"))


def with_json_object(
    df: DataFrame, text: Column, name: str, fields: Sequence[Field] | None = None
) -> DataFrame:
    """Add ``text`` parsed as a struct of ``fields`` (default: a string map); null unless it is one valid JSON object.

    ``from_json`` ignores trailing content, so the text is wrapped in an array, followed by an end marker holding
    its hash. The marker is returned only if the parser read the whole text as one element. Extracting the object
    with a generator prevents each downstream filter from repeating the parse.
    """
    fields_ddl = "".join(f"`{f.source}` {f.kind}, " for f in fields or ())
    schema = (
        "map<string, string>"
        if fields is None
        else f"struct<{fields_ddl}{_END_MARKER} string>"
    )
    wrapped = concat(
        lit("["), "_text", lit(f',{{"{_END_MARKER}":"'), "_hash", lit('"}]')
    )
    is_fully_parsed = get("_objects", 1)[_END_MARKER] == col("_hash")
    return (
        df.withColumn("_text", text)
        .withColumn("_hash", xxhash64("_text").cast("string"))
        .withColumn("_objects", from_json(wrapped, f"array<{schema}>", _STRICT_JSON))
        .withColumn(
            name, explode_outer(when(is_fully_parsed, F.slice("_objects", 1, 1)))
        )
        .drop("_text", "_hash", "_objects")
    )


def with_fields(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a column for each payload field, and an ``is_object`` flag for whether the payload is well-formed.

    Names are case-sensitive. A field is null if the payload is malformed, omits it, or has a string where
    a number is expected. Numbers in string fields keep their literal text.
    """
    text = col("msg_value").cast("string")
    payload = col("_payload")
    values = {
        f.name: _preserve_number_literal(payload[f.source], text, f) for f in fields
    }
    return (
        with_json_object(
            messages, _replace_quoted_nan(text, fields, "$1null"), "_payload", fields
        )
        .withColumns({"is_object": payload.isNotNull(), **values})
        .drop("_payload")
    )


def decode_messages(
    messages: DataFrame, feed: Feed, columns: Sequence[str] | None = None
) -> DataFrame:
    """Decode each message into a typed record, without filtering. Pass ``columns`` to parse only those fields."""
    fields = [f for f in feed.message_fields if columns is None or f.name in columns]
    return with_fields(messages, fields).select(
        "message_id",
        *(f.name for f in fields),
        col("msg_time").alias("kafka_timestamp"),
    )


def parse_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Decode messages and return the valid records, with parsed timestamps and partition columns."""
    return validate(decode_messages(messages, feed), feed)


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Return message keys and values as readable text, without truncating or parsing them."""
    return messages.select(
        "message_id",
        utf8_text("msg_key").alias("key_text"),
        utf8_text("msg_value").alias("value_text"),
        octet_length("msg_value").alias("value_bytes"),
        "msg_time",
    )


def _preserve_number_literal(value: Column, json: Column, field: Field) -> Column:
    """Preserve the original number literal in a string field. Spark reformats non-integers, e.g. 85.50 to 85.5."""
    if field.kind != "string":
        return value
    key_pattern = rf'"{re.escape(field.source)}"\s*:\s*'
    token_pattern = rf'{JSON_STRING}|[^"{{}}\[\]]++'
    skip_pattern = token_pattern
    for _ in range(_MAX_NESTING):
        skip_pattern = rf"{token_pattern}|[{{\[](?:{skip_pattern})*+[}}\]]"
    # Scan the top-level members, so the capture group holds the key's last value if that value is a number.
    literal = regexp_extract(
        json, rf"\A\s*\{{(?:{key_pattern}(-?\d[\d.eE+-]*+|)|{skip_pattern})*+", 1
    )
    # The scan is slow, so skip it for the common case: small whole numbers such as 130.0 round-trip unchanged.
    looks_formatted = value.contains(".") | value.contains("Infinity") | (value == "0")
    may_be_reformatted = looks_formatted & json.rlike(
        rf"{key_pattern}(?!\d{{1,7}}\.0[^\deE])-?\d"
    )
    return coalesce(when(may_be_reformatted, nullif(literal, lit(""))), value)


def _replace_quoted_nan(
    json: Column, fields: Sequence[Field], replacement: str
) -> Column:
    """Replace ``"NaN"`` and ``"Infinity"`` in numeric fields: group 1 is the key prefix, group 2 the unquoted token.

    On the topics these values are unquoted and anything quoted is a string, whereas Spark writes
    them quoted and reads either form.
    """
    names = "|".join(re.escape(f.source) for f in fields if f.kind != "string")
    if not names:
        return json
    pattern = rf'("(?:{names})"\s*:\s*)"(NaN|[+-]?(?:Infinity|INF))"'
    may_match = (
        json.contains('NaN"') | json.contains('Infinity"') | json.contains('INF"')
    )
    return when(may_match, regexp_replace(json, pattern, replacement)).otherwise(json)
