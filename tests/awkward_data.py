"""Small synthetic versions of every input dataset, for testing edge cases.

Values are sampled from short lists, so ties, duplicates and boundary values are frequent.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import SparkSession

from cinderwind.feeds import FIRE, WEATHER, Feed
from tests.support import make_df

NAN, INF = math.nan, math.inf

# Coordinates covering the equator, the antimeridian and the poles, with stations at or near them.
_PLACES = [
    (0.0, 0.0),
    (-0.5, 0.25),
    (10.5, 180.0),
    (10.5, -179.998),
    (90.0, 0.0),
    (-90.0, 40.0),
    (45.0, 7.0),
]
_STATIONS = {
    "001": (0.0, 0.125),
    "002": (0.0, -0.125),
    "003": (0.0, 0.125),
    "dateline": (10.5, -179.9),
    "pole": (89.9, 120.0),
    "south": (-0.5, 0.25),
    "É": (45.0, 7.0),
    "z": (45.0, 7.0),
    "lost": (-999.0, -999.0),
    "nowhere": (None, NAN),
}
_UNITS = ["metric", "imperial", None]
_STATUSES = [200, 399, 400, None]
_FALLBACK_FILE_IDS = [1, 2, 5, 99, None]
_BAD_DATES = [
    None,
    "",
    "2024-2-3",
    "2024-02-30",
    "2024/12/20",
    " 2024-12-20",
    "0000-01-01",
]
_TIMES = [
    "0000",
    "30.0",
    "0100",
    "2359",
    "2330",
    "2400",
    "1275.0",
    "-5.0",
    "7.5",
    "13:30",
    "",
    "NaN",
    None,
]


def write_edge_case_data(spark: SparkSession, output_dir: str) -> None:
    draw = random.Random(7)
    tables = {
        "fire_detections": [
            {"record_id": 3 * n - 50, **_random_fire(draw)} for n in range(1500)
        ],
        "weather_observations": [
            {"record_id": 3 * n - 50, **_random_report(draw)} for n in range(1500)
        ],
        "weather_readings": [_random_reading(draw) for _ in range(600)],
        "stations": [
            (code, None, *coordinates, None, draw.choice(_UNITS))
            for code, coordinates in _STATIONS.items()
        ],
    }
    for feed, make_record in ((FIRE, _random_fire), (WEATHER, _random_report)):
        tables[f"{feed.name}_messages"] = [
            (
                2 * n,
                draw.choice([None, b"", b"key"]),
                _random_payload(draw, feed, make_record),
                _random_timestamp(draw),
            )
            for n in range(500)
        ]
        tables[f"{feed.name}_files"] = [
            (
                n,
                "a.csv",
                _random_timestamp(draw),
                _random_csv(draw, feed, make_record, True),
            )
            for n in range(20)
        ]
        tables[f"{feed.name}_polls"] = [
            (
                n,
                _random_timestamp(draw),
                draw.choice(_STATUSES),
                _random_csv(draw, feed, make_record, False),
                draw.choice(_FALLBACK_FILE_IDS),
            )
            for n in range(40)
        ]
    for name, rows in tables.items():
        make_df(spark, name, rows).repartition(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def _random_date(draw: random.Random) -> date:
    if draw.random() < 0.25:
        return date(draw.choice([2023, 2024]), draw.randint(1, 12), 1) - timedelta(
            draw.randint(0, 1)
        )
    return date(2024, 12, 13) + timedelta(
        draw.choice([0, 2, 5, 6, 7, 8, 9, 10, 17, 18, 19, 20, 23, 24])
    )


def _random_timestamp(draw: random.Random) -> datetime:
    time_of_day = draw.choice([time(0), time(23, 59, 59, 999_999)])
    return datetime.combine(
        date(2024, 12, 18) + timedelta(draw.randint(0, 20)), time_of_day, timezone.utc
    )


def _random_number(draw: random.Random, *typical_values: float) -> float | None:
    return (
        draw.choice(typical_values)
        if draw.random() < 0.88
        else draw.choice([None, NAN, INF, -INF, -1.5, 0.0])
    )


def _random_epoch_seconds(draw: random.Random) -> float | None:
    return _random_number(draw, 1734652799.75, 1734652800.0, 1734652800.5, 1e18)


def _random_fire(draw: random.Random) -> dict:
    latitude, longitude = draw.choice(_PLACES)
    return {
        "latitude": _random_number(
            draw, latitude, latitude, latitude - 1 / 128, latitude + 1 / 256
        ),
        "longitude": _random_number(draw, longitude, longitude, longitude - 1 / 128),
        "brightness": _random_number(draw, 349.5, 350.0),
        "frp": _random_number(draw, 49.75, 50.0, 3.25),
        "confidence": draw.choice(
            ["l", "n", "h", "low", "nominal", "high", "High", " h", "85.0", None]
        ),
        "acq_date": (
            str(_random_date(draw)) if draw.random() < 0.92 else draw.choice(_BAD_DATES)
        ),
        "acq_time": draw.choice(_TIMES),
        "satellite": draw.choice(["A", "a", "B", "", None]),
        "instrument": "007",
        "daynight": draw.choice(["N", "D", "n", None]),
        "ingested_at": _random_epoch_seconds(draw),
    }


def _random_report(draw: random.Random) -> dict:
    suffix = draw.choice(
        ["T00:00:00"] * 6 + ["T23:59:59", "", "T24:00:00", " 00:00:00", "T00:00:00Z"]
    )
    return {
        **{field.name: _random_number(draw, 12.5, 1000.25) for field in WEATHER.fields},
        "station": draw.choice([*_STATIONS, *["001"] * 5, "001 ", "", None]),
        "obs_date": (
            f"{_random_date(draw)}{suffix}"
            if draw.random() < 0.92
            else draw.choice(_BAD_DATES)
        ),
        "frshtt": draw.choice(
            ["000000", "101010", "010101", "10000.0", "1111111", None]
        ),
        "mean_temp": _random_number(draw, -3.0, 20.5, 21.0, 36.0),
        "max_temp": _random_number(draw, 34.75, 35.0, 35.0, 41.0, 95.0),
        "min_temp": _random_number(draw, -0.25, 20.5, 38.0),
        "prcp": _random_number(draw, 0.0, 0.75, 1.0, 20.0),
        "mxspd": _random_number(draw, 39.5, 40.0),
        "sndp": None,
        "ingested_at": _random_epoch_seconds(draw),
    }


def _random_reading(draw: random.Random) -> dict:
    return {
        **_random_report(draw),
        "datatype": draw.choice(
            ["TMAX", "TMAX", "TMIN", "PRCP", "AWND", "tmax", "SNOW", None]
        ),
        "reading": _random_number(draw, 1.0, 2.0, 3.0),
        "attr_flags": draw.choice([",,A,0700", ",X,A,", "", "T", ", ,", None]),
        "fetched_at": datetime(2025, 1, draw.randint(1, 2), tzinfo=timezone.utc),
    }


def _random_payload(draw: random.Random, feed: Feed, make_record) -> bytes | None:
    record = make_record(draw)
    payload = {
        field.source: record[field.name]
        for field in feed.message_fields
        if draw.random() < 0.98
    }
    numeric_field = draw.choice(
        [field.source for field in feed.fields if field.kind == "float"]
    )
    overrides = [
        {numeric_field: "12.5"},
        {numeric_field: "NaN"},
        {numeric_field: [1]},
        {numeric_field.swapcase(): 1},
    ]
    overrides += [
        {"RH": 55.5},
        {"acq_time": 130.0},
        {"origin": {"STATION": "x"}},
        {"note": "é\n", "ok": True},
    ]
    text = json.dumps(
        payload | draw.choice(overrides + [{}] * 8),
        indent=draw.choice([None, 1]),
        ensure_ascii=False,
    )
    if draw.random() < 0.1:
        text = draw.choice(
            [
                None,
                "",
                " ",
                "{}",
                "null",
                "[1, 2]",
                f"[{text}]",
                text[:-1],
                text[:40],
                f"{text} x",
            ]
        )
    return None if text is None else text.encode()


def _random_csv(
    draw: random.Random, feed: Feed, make_record, quoted: bool
) -> str | None:
    fields = draw.sample(
        feed.fields, len(feed.fields) - draw.randint(0, 1)
    ) + draw.sample(feed.fields, 1)
    cell_formats = ["{}"] * 6 + [" {}\t"] + ['"{}"', '" {} "'] * quoted
    edge_case_values = [
        "9999.9",
        "999.9",
        "99.99",
        "999",
        "9999",
        "999.90",
        "+7",
        ".5",
        "1.2.3",
        "1f",
    ] + ['"a, ""b"""'] * quoted

    def format_row(record: dict) -> str:
        values = (
            "" if record[field.name] is None else record[field.name] for field in fields
        )
        cells = [
            (
                draw.choice(cell_formats).format(value)
                if draw.random() < 0.93
                else draw.choice(edge_case_values)
            )
            for value in values
        ]
        return ",".join(
            draw.choice([cells] * 8 + [cells[:3], [*cells, "surplus"], [], [" "]])
        )

    header = ",".join(
        draw.choice(["{}", ' "{}" ', '"{}"']).format(field.source) for field in fields
    )
    text = draw.choice(["\n", "\r\n"]).join(
        [header, *(format_row(make_record(draw)) for _ in range(15)), ""]
    )
    return draw.choice([text] * 8 + [text.rstrip(), header, "", None])
