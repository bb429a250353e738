"""Helpers for processing partitions in bounded-size chunks with NumPy and Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinderwind.workspace import register_pickle_by_value

CHUNK_ROWS = 1_000_000


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    """Regroup Arrow batches, in order, into tables of at most ``chunk_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        while n_buffered >= chunk_rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, chunk_rows)
            buffer = table.slice(chunk_rows).to_batches()
            n_buffered = n_buffered - chunk_rows
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def map_chunks(
    df: DataFrame,
    function: Callable[..., Mapping[str, np.ndarray]],
    schema: str,
    chunk_rows: int,
) -> DataFrame:
    """Apply ``function`` to each chunk. It takes one array per column and returns arrays matching ``schema``."""
    register_pickle_by_value()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_rows):
            yield pa.record_batch(
                function(*(values.to_numpy() for values in chunk.columns))
            )

    return df.mapInArrow(process_partition, schema)
