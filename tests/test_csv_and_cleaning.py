"""All CSV content in these tests is synthetic, including the malformed input."""

import csv
import io
import re

import pytest

from cinderwind.feeds import Field
from cinderwind.operators.cleaning import COLUMN_SENTINELS, cap_records, stamp_ingestion
from cinderwind.operators.messages import encode_messages
from cinderwind.sources.datasets import load
from tests.support import DEFAULT_MESSAGE_TIME, make_fires_df, make_df, utc, values

AB_FIELDS = [Field("A", "a", "string"), Field("B", "b", "string")]


def files(spark, *contents):
    return make_df(
        spark,
        "fire_files",
        [
            (n, "name.csv", DEFAULT_MESSAGE_TIME, text)
            for n, text in enumerate(contents)
        ],
    )


def test_ingestion_time_preserves_fractional_seconds(spark):
    df = make_df(spark, "at timestamp", [(utc(2023, 11, 14, 22, 13, 20, 250_000),)])
    assert values(stamp_ingestion(df, "at"), "ingested_at") == [1_700_000_000.25]
    assert values(stamp_ingestion(df), "ingested_at")[0] > 1_700_000_001


@pytest.mark.parametrize(
    "cap, expected",
    [(2, [(3, 1, 1), (5, 2, 1)]), (9, [(3, 1, 0), (5, 2, 0), (8, 3, 0)])],
)
def test_cap_keeps_the_first_records(spark, cap, expected):
    records_df = make_fires_df(spark, [{"record_id": n} for n in (8, 3, 5)])
    assert (
        values(
            cap_records(records_df, ["record_id"], cap),
            "record_id",
            "send_no",
            "n_left_out",
        )
        == expected
    )
