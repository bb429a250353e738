"""All payloads in these tests are synthetic, including the malformed ones."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from cinderwind.analytics.feed_health import profile_json_fields
from cinderwind.feeds import FIRE, WEATHER, Field
from cinderwind.operators.messages import (
    decode_messages,
    encode_messages,
    inspect_messages,
    with_fields,
)
from tests.support import (
    assert_same_rows,
    make_fires_df,
    make_messages_df,
    physical_plan,
    make_reports_df,
    values,
)

NUMBERS = st.none() | st.floats(width=32)
TEXTS = st.none() | st.text(max_size=8) | st.sampled_from(["NaN", '"frp":"NaN"', "007"])


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.fixed_dictionaries(
            {"frp": NUMBERS, "latitude": NUMBERS, "satellite": TEXTS}
        ),
        min_size=20,
    )
)
def test_encode_decode_round_trip(spark, rows):
    feed_with_id = FIRE.with_fields(Field("record_id", "record_id", "bigint"))
    records_df = make_fires_df(spark, [*rows, {"frp": math.nan, "latitude": -math.inf}])
    decoded_df = with_fields(
        encode_messages(records_df, feed_with_id), feed_with_id.message_fields
    )
    assert_same_rows(decoded_df.select(records_df.columns), records_df)


def test_messages_use_source_names_and_explicit_nulls(spark):
    encoded_df = encode_messages(
        make_reports_df(spark, [{"station": "007", "max_temp": 1.5}, {}]), WEATHER
    )
    (null_key, _), (key, value) = values(encoded_df, "msg_key", "msg_value")
    assert (null_key, key) == (None, b"007")
    null_fields = {field.source: None for field in WEATHER.message_fields}
    assert json.loads(value) == null_fields | {"STATION": "007", "MAX": 1.5}


def test_invalid_field_becomes_null_without_affecting_other_fields(spark):
    payloads = [
        {"frp": invalid, "acq_time": 130.0}
        for invalid in ("12.5", "NaN", "", [1], {"frp": 1}, True)
    ]
    decoded_df = decode_messages(
        make_messages_df(spark, [*payloads, {"FRP": 1, "acq_time": "130.0"}]), FIRE
    )
    assert values(decoded_df, "frp", "acq_time") == [(None, "130.0")] * 7


def test_numbers_in_string_fields_decode_as_strings(spark):
    codes = [4217000017.0, 4217000017, 10000.0, 1e-05, "1.0E7", "E"]
    decoded_df = decode_messages(
        make_messages_df(spark, [{"STATION": code} for code in codes]), WEATHER
    )
    assert values(decoded_df, "station", by="message_id") == list(map(str, codes))


def test_numeric_literal_of_top_level_field_is_preserved_verbatim(spark):
    literals = [
        "85.50",
        "1e3",
        "9999999.0",
        "10000000.0",
        "1.0e1",
        "-0",
        "0",
        "1E+400",
        "0.10000000000000000001",
    ]
    cases = {f'{{"confidence" : {number}}}': number for number in literals}
    cases[
        '{"x": {"confidence": 1.5000}, "confidence": 1.50, "y": [{"confidence": 1.500}, "]"]}'
    ] = "1.50"
    cases['{"x": {"confidence": 1.50}, "confidence": "1.5"}'] = "1.5"
    cases['{"confidence": 2.00, "confidence": "2.0"}'] = "2.0"
    cases['{"confidence": 2.00, "note": "\\"{", "confidence": 3.00}'] = "3.00"
    assert values(
        decode_messages(make_messages_df(spark, cases), FIRE),
        "confidence",
        by="message_id",
    ) == list(cases.values())


def test_inspect_messages_replaces_invalid_utf8(spark):
    inspected_df = inspect_messages(
        make_messages_df(spark, [b"a\xff\xe2\x82b", "é\n", "", None])
    )
    expected = [("a��b", 5), ("é\n", 3), ("", 0), (None, None)]
    assert (
        values(inspected_df, "value_text", "value_bytes", by="message_id") == expected
    )


def test_field_profile_counts_last_occurrence_of_duplicate_key(spark):
    profile_df = profile_json_fields(
        make_messages_df(
            spark, ['{"frp": 1, "x": {"y": 1}, "frp": "1"}', '{"frp": NaN}', "[1]"]
        ),
        FIRE,
    )
    expected = [
        ("frp", "number", 1, True),
        ("frp", "text", 1, True),
        ("x", "object", 1, False),
    ]
    assert values(profile_df, "field", "kind", "n_messages", "is_declared") == expected


def test_field_profile_ignores_nested_fields_and_malformed_json(spark):
    valid_json = (
        '{"a":1,"x":{"b":1,"b":2},"":"true","q\\"":"[","t":false,"n":null,"l":["{"]}'
    )
    field_types = dict(
        values(
            profile_json_fields(
                make_messages_df(spark, [valid_json, '{"z":1}]']), FIRE
            ),
            "field",
            "kind",
        )
    )
    assert field_types == {
        "a": "number",
        "x": "object",
        "": "text",
        'q"': "text",
        "t": "boolean",
        "n": "null",
        "l": "array",
    }


def test_filters_do_not_duplicate_json_parsing(spark, data_dir):
    decoded_df = decode_messages(
        spark.read.parquet(f"{data_dir}/fire_messages.parquet"), FIRE
    )
    assert (
        physical_plan(decoded_df.filter("latitude > 0 AND frp > 0")).count("from_json")
        == 1
    )
