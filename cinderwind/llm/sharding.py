"""Deterministic global shuffle into shards, using a Feistel permutation of the row numbers.

A row's shard and slot are computed from its row number, the row count and the seed. The mapping is
invertible, so a data loader can resume anywhere without storing the order. The cipher operates on a square
grid that covers the row range and uses cycle walking to stay within that range (Black and Rogaway, "Ciphers
with arbitrary finite domains"). Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from cinderwind.llm.ordering import assign_row_numbers

_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded bijection on the integers from 0 to ``size`` - 1."""

    size: int
    seed: int

    def forward(self, index: Column) -> Column:
        return self._walk(index, self._encrypt)

    def backward(self, position: Column) -> Column:
        return self._walk(position, self._decrypt)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def _walk(self, start: Column, cipher: Callable[[Column], Column]) -> Column:
        """Apply ``cipher`` until the value is below ``size`` again (cycle walking).

        A cycle visits each out-of-range value at most once, so their count bounds the number of extra steps.
        There are fewer than 2 * sqrt(size) such values, and only rows that map to one take the extra steps.
        """
        extra_steps = array_repeat(lit(0), self._side**2 - self.size)

        def step(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(cipher(value))

        def cycle_walk(value: Column) -> Column:
            return when(value < self.size, value).otherwise(
                aggregate(extra_steps, value, step)
            )

        return transform(array(cipher(start.cast("long"))), cycle_walk)[0]

    def _encrypt(self, value: Column) -> Column:
        def encrypt_round(block: Column, round_key: Column) -> Column:
            left, right = self._halves(block)
            return (
                right * self._side + (left + self._noise(round_key, right)) % self._side
            )

        return aggregate(sequence(lit(1), lit(_ROUNDS)), value, encrypt_round)

    def _decrypt(self, value: Column) -> Column:
        def decrypt_round(block: Column, round_key: Column) -> Column:
            left, right = self._halves(block)
            return (
                pmod(right - self._noise(round_key, left), self._side) * self._side
                + left
            )

        return aggregate(sequence(lit(_ROUNDS), lit(1)), value, decrypt_round)

    def _halves(self, block: Column) -> tuple[Column, Column]:
        return _integer_divide(block, self._side), block % self._side

    def _noise(self, round_key: Column, half: Column) -> Column:
        return pmod(xxhash64(lit(self.seed).cast("long"), round_key, half), self._side)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``row_number`` in ``doc_id`` order, and its shuffled ``shard`` and ``slot``.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on the rows and the
    seed, not on partitioning. Null ids sort last, ties on id are broken by a content hash, and duplicate rows
    each get their own slot. With fewer rows than shards, the last shards are empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered, n_rows = assign_row_numbers(
        docs, [asc_nulls_last("doc_id"), xxhash64(_serialize_row(docs))]
    )
    position = FeistelPermutation(n_rows, seed).forward(col("number"))
    permuted = numbered.select("row", "number", position.alias("position"))
    row = (
        col("row")
        .withField("row_number", col("number"))
        .withField("shard", (col("position") % n_shards).cast("int"))
        .withField("slot", _integer_divide(col("position"), n_shards))
    )
    return permuted.select(row.alias("row")).select("row.*")


def row_number_at(
    shard: Column, slot: Column, n_rows: int, n_shards: int, seed: int = 0
) -> Column:
    """Return the row number that ``assign_shards`` maps to the given shard and slot."""
    return FeistelPermutation(n_rows, seed).backward(
        slot.cast("long") * n_shards + shard
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write a new Parquet directory partitioned by shard, with rows sorted by slot."""
    assigned = assign_shards(docs, n_shards, seed)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _serialize_row(docs: DataFrame) -> Column:
    quoted = ("`{}`".format(name.replace("`", "``")) for name in docs.columns)
    return struct(*quoted).cast("string")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
