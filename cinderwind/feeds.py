"""Fire and weather feed definitions. Publishing, streaming and table builds are parameterized by a ``Feed``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from cinderwind.operators.fire_features import fire_dates, fire_features
from cinderwind.operators.weather_features import weather_dates, weather_features


class Field(NamedTuple):
    """Maps a CSV header or JSON key (``source``) to a column ``name`` and its Spark data type (``kind``)."""

    source: str
    name: str
    kind: str


@dataclass(frozen=True)
class Feed:
    """Schema and processing configuration for a feed.

    Attributes:
        name: The feed name used in reports and on the command line.
        fields: The source schema: the measurements and labels of a record.
        key: The message key column.
        date: The string column that holds a record's event date.
        required: Maps each rejection reason to the columns that must not be null.
        partition_by: The partition columns of the silver table.
        interval: The trigger interval for a live stream.
        add_dates: Parses the record's date and derives the partition columns.
        add_features: Adds the feature columns to validated records.
    """

    name: str
    fields: tuple[Field, ...]
    key: str
    date: str
    required: Mapping[str, tuple[str, ...]]
    partition_by: tuple[str, ...]
    interval: str
    add_dates: Callable[[DataFrame], DataFrame]
    add_features: Callable[[DataFrame], DataFrame]

    @property
    def message_fields(self) -> tuple[Field, ...]:
        """The message schema: the record fields plus the producer's ingestion timestamp."""
        return (*self.fields, INGESTED_AT)

    def with_fields(self, *extra_fields: Field) -> Feed:
        """Return a copy of this feed with additional fields to decode and store."""
        return replace(self, fields=(*self.fields, *extra_fields))


INGESTED_AT = Field("ingested_at", "ingested_at", "double")

FIRE = Feed(
    name="fire",
    fields=(
        Field("latitude", "latitude", "float"),
        Field("longitude", "longitude", "float"),
        Field("brightness", "brightness", "float"),
        Field("frp", "frp", "float"),
        Field("confidence", "confidence", "string"),
        Field("acq_date", "acq_date", "string"),
        Field("acq_time", "acq_time", "string"),
        Field("satellite", "satellite", "string"),
        Field("instrument", "instrument", "string"),
        Field("daynight", "daynight", "string"),
    ),
    key="acq_date",
    date="acq_date",
    required={"no_coordinates": ("latitude", "longitude"), "bad_date": ("acq_date",)},
    partition_by=("year", "month", "day"),
    interval="30 seconds",
    add_dates=fire_dates,
    add_features=fire_features,
)

WEATHER = Feed(
    name="weather",
    fields=(
        Field("STATION", "station", "string"),
        Field("DATE", "obs_date", "string"),
        Field("DEWP", "dewp", "float"),
        Field("FRSHTT", "frshtt", "string"),
        Field("GUST", "gust", "float"),
        Field("MAX", "max_temp", "float"),
        Field("MIN", "min_temp", "float"),
        Field("MXSPD", "mxspd", "float"),
        Field("PRCP", "prcp", "float"),
        Field("SLP", "slp", "float"),
        Field("SNDP", "sndp", "float"),
        Field("STP", "stp", "float"),
        Field("TEMP", "mean_temp", "float"),
        Field("VISIB", "visib", "float"),
        Field("WDSP", "wdsp", "float"),
    ),
    key="station",
    date="obs_date",
    required={"no_station": ("station",)},
    partition_by=("year", "month"),
    interval="60 seconds",
    add_dates=weather_dates,
    add_features=weather_features,
)

FEEDS = {feed.name: feed for feed in (FIRE, WEATHER)}

FIRE_COLUMNS = tuple(field.name for field in FIRE.fields)
WEATHER_COLUMNS = tuple(field.name for field in WEATHER.fields)
MEASUREMENTS = tuple(field.name for field in WEATHER.fields if field.kind == "float")
