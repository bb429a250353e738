"""Helpers for passing texts to Python workers as size-bounded batches of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from cinderwind.operators.skew import estimate_bytes
from cinderwind.workspace import register_pickle_by_value

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2**22

_ROW_GROUP_BYTES = 2**27
_BYTES_WORTH_A_TASK = 2**20


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan that would leave most cores idle during expensive per-text processing.

    A row group is read by a single task, however finely Spark splits the file. A table with enough files or bytes
    to occupy half of the cores is returned unchanged, without a shuffle.
    """
    size_bytes = estimate_bytes(df)
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _BYTES_WORTH_A_TASK,
    )
    has_enough_splits = (
        2 * size_bytes >= n_tasks * _ROW_GROUP_BYTES
        or 2 * len(df.inputFiles()) >= n_tasks
    )
    return df if has_enough_splits else df.repartition(n_tasks)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of texts totalling at most ``slice_bytes``; an oversized text gets its own slice."""
    start, offsets = 0, flatten_text_bytes(texts)[1]
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_text_batches(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives binary arrays without nulls and must return one value per text."""
    register_pickle_by_value()

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, slice_bytes):
                yield func(texts[chunk])

    return arrow_udf(process_partition, result_type)(encode_utf8(text))
