"""Day-to-day state recurrences that cannot be expressed with window functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from cinderwind.operators.chunks import CHUNK_ROWS, iter_chunks
from cinderwind.workspace import register_pickle_by_value

Arrays = Mapping[str, np.ndarray]
StepFunction = Callable[[Arrays, Arrays], Arrays]


def apply_recurrence(
    df: DataFrame,
    key: str,
    order_col: str,
    input_cols: Sequence[str],
    initial_state: Mapping[str, float],
    step_fn: StepFunction,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply a recurrence per non-null key, ordered by ``order_col``, and add each row's updated state as columns.

    ``step_fn(state, inputs)`` returns the next state. It is vectorized across all series in a chunk,
    receiving arrays with one element per series. Null inputs are passed as NaN.
    """
    register_pickle_by_value()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_key, last_state = None, initial_state
        for chunk in iter_chunks(batches, chunk_rows):
            keys = chunk[key]
            start_offsets = np.append(
                0, np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy()) + 1
            )
            state = {
                name: np.full(len(start_offsets), float(value))
                for name, value in initial_state.items()
            }
            if keys[0].as_py() == last_key:
                for name, values in state.items():
                    values[0] = last_state[name]
            row_states = _compute_states(
                state,
                start_offsets,
                {name: chunk[name].to_numpy() for name in input_cols},
                step_fn,
            )
            last_key = keys[-1].as_py()
            last_state = {name: values[-1] for name, values in row_states.items()}
            for name, values in row_states.items():
                chunk = chunk.append_column(name, pa.array(values))
            yield from chunk.to_batches()

    schema = StructType(
        [*df.schema, *(StructField(name, DoubleType()) for name in initial_state)]
    )
    return (
        df.repartition(key)
        .sortWithinPartitions(key, order_col)
        .mapInArrow(process_partition, schema)
    )


def _compute_states(
    state: Arrays, start_offsets: np.ndarray, inputs: Arrays, step_fn: StepFunction
) -> Arrays:
    """Compute the state after each row for contiguous series beginning at ``start_offsets``."""
    n_rows = len(next(iter(inputs.values())))
    row_states = {name: np.empty(n_rows) for name in state}
    row_indices, end_offsets = start_offsets, np.append(start_offsets[1:], n_rows)
    while row_indices.size:
        state = step_fn(
            state, {name: values[row_indices] for name, values in inputs.items()}
        )
        for name, values in row_states.items():
            values[row_indices] = state[name]
        has_next = row_indices + 1 < end_offsets
        row_indices, end_offsets = row_indices[has_next] + 1, end_offsets[has_next]
        state = {name: values[has_next] for name, values in state.items()}
    return row_states
