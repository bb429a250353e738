"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinderwind.session import build_session
from cinderwind.sources.datasets import SCHEMAS

DEFAULT_MESSAGE_TIME = datetime(2024, 12, 1, 12, tzinfo=timezone.utc)


def local_session() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("cinderwind-tests", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def unreadable(folder: str, partitions: str):
    """Temporarily corrupt the matching partitions' files, so the block fails if it reads or overwrites any of them."""
    originals = {
        file: file.read_bytes()
        for file in Path(folder.removeprefix("file:")).glob(f"{partitions}/*.parquet")
    }
    assert originals
    for file in originals:
        file.write_text("not Parquet")
    yield
    for file, content in originals.items():
        assert file.read_text() == "not Parquet"
        file.write_bytes(content)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts; missing keys become null. ``schema`` is DDL or an input dataset name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def date_from_offset(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(int(offset))


def fire(**values) -> dict:
    return {"latitude": 10.5, "longitude": 20.5, "acq_date": "2024-12-01", **values}


def make_report(station: str | None, offset: int, **values) -> dict:
    return {
        "station": station,
        "obs_date": f"{date_from_offset(offset)}T00:00:00",
        **values,
    }


def make_fires_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(
        spark,
        "fire_detections",
        ({"record_id": n, **row} for n, row in enumerate(rows, 1)),
    )


def make_reports_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(
        spark,
        "weather_observations",
        ({"record_id": n, **row} for n, row in enumerate(rows, 1)),
    )


def stations(
    spark: SparkSession, positions: Mapping[str, tuple], **units: str
) -> DataFrame:
    return make_df(
        spark,
        "stations",
        [
            (name, None, *coords, None, units.get(name))
            for name, coords in positions.items()
        ],
    )


def make_messages_df(
    spark: SparkSession,
    payloads: Iterable,
    first_id: int = 1,
    sent: datetime = DEFAULT_MESSAGE_TIME,
) -> DataFrame:
    """Build one message per payload. Dicts are serialized as JSON; text, bytes and None are used verbatim."""
    serialized = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    values = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in serialized
    )
    return make_df(
        spark,
        "fire_messages",
        [(n, None, value, sent) for n, value in enumerate(values, first_id)],
    )


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect one column as values or several as tuples, ordered by ``by`` if given, otherwise by ``columns``."""
    rows = df.orderBy(*([by] if by else columns)).select(*columns).toArrow().to_pylist()
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values()) for row in rows
    ]


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def great_circle_km(lat_a, lon_a, lat_b, lon_b):
    dlat = np.radians(np.subtract(lat_b, lat_a))
    dlon = np.radians(np.subtract(lon_b, lon_a))
    haversine = (
        np.sin(dlat / 2) ** 2
        + np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b)) * np.sin(dlon / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(haversine)))


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of a small graph."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in components.values()
        }.values()
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(df: DataFrame, metric_name: str) -> list[int]:
    """Execute the query and return the metric's value from every physical plan node that reports it."""
    df.collect()
    metric_values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.metrics().contains(metric_name):
            metric_values.append(node.metrics().apply(metric_name).value())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return metric_values


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring order. Only doubles are compared with a tolerance."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index in np.flatnonzero(~_values_match(actual[name], expected[name]))[
                :1
            ]:
                raise AssertionError(
                    f"{name} is {actual[name][index]} in {expected.slice(index, 1).to_pylist()}"
                )


def _values_match(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
    if not pa.types.is_floating(a.type):
        return np.array([x == y for x, y in zip(a.to_pylist(), b.to_pylist())])
    tolerance = 1e-8 if a.type == pa.float64() else 0
    is_close = np.isclose(
        a.to_numpy(), b.to_numpy(), rtol=tolerance, atol=tolerance, equal_nan=True
    )
    return is_close & (a.is_null().to_numpy() == b.is_null().to_numpy())


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Return an Arrow table with timezone-naive timestamps, sorted by all columns with the inexact doubles last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    names = sorted(
        table.column_names, key=lambda name: (table[name].type == pa.float64(), name)
    )
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.select(names)
    ]
    return pa.table(columns, names).sort_by([(name, "ascending") for name in names])
