"""Join and partitioning utilities for handling data skew."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cinderwind.workspace import task_slots

ROWS_PER_TASK = 200_000

_SAMPLES_PER_TASK = 16
_MAX_HOT_KEYS = 10_000
_MIN_BYTES_PER_ROW = 4
_BYTES_WORTH_A_TASK = 2**18
_MIN_SPLIT_BYTES = 2**22
_STORED_BYTES_PER_TASK = 2**23
_UNKNOWN_BYTES = 2**63 - 1


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_capped_bytes(df: DataFrame) -> int:
    """Return ``estimate_bytes`` capped at the total size of the plan's known-size inputs.

    The optimizer multiplies input sizes for joins and treats unknown sizes as unbounded. That is safe for ruling
    out a broadcast, but would severely over-partition small data sets.
    """
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = (
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    return min(
        estimate_bytes(df), sum(size for size in leaf_sizes if size < _UNKNOWN_BYTES)
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count that keeps the stored bytes per task constant as ``df`` grows.

    Spark sizes tasks by compressed input, which gives too few tasks for steps that unpack or explode rows.
    """
    spark = df.sparkSession
    size_bytes = estimate_capped_bytes(df)
    if not size_bytes:
        return task_slots(spark)
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(size_bytes / _STORED_BYTES_PER_TASK),
    )


def repartition_small_scan(
    rows: DataFrame, min_bytes_per_task: int = _BYTES_WORTH_A_TASK
) -> DataFrame:
    """Repartition a scan across the available cores if its files are too small to give each core an input split.

    Use before expensive per-row operations. Large inputs are returned unchanged because Spark already splits them.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_bytes(rows)
    n_partitions = min(parallelism, size_bytes // min_bytes_per_task)
    return (
        rows.repartition(n_partitions)
        if n_partitions > 2 * math.ceil(size_bytes / _MIN_SPLIT_BYTES)
        else rows
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
    condition: Column | None = None,
    null_safe: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform an inner or left join on ``keys``, salting any hot keys in ``rows``.

    If ``lookup`` is within the session's broadcast threshold, Spark broadcasts it. Otherwise, sampling
    identifies keys with more than ``rows_per_task`` rows. Those rows are salted with a hash of
    ``spread_by``, and only their lookup rows are replicated for each salt value. Sampling affects
    partitioning only: the result is identical to an unsalted join.

    Disable ``may_broadcast`` for an exploded lookup, because Spark's size estimate ignores the added rows.
    """
    hot = (
        None
        if may_broadcast and _will_broadcast(lookup)
        else hot_keys(rows, keys, rows_per_task)
    )
    return join_with_hot_keys(
        rows, lookup, keys, hot, spread_by, how, condition, null_safe, may_broadcast
    )


def hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return the hash and shard count of the top ``_MAX_HOT_KEYS`` hot keys, or None if there are none."""
    if estimate_bytes(rows) < rows_per_task * _MIN_BYTES_PER_ROW:
        return None
    spark = rows.sparkSession
    shard_count = least(
        floor(count("*") / _SAMPLES_PER_TASK), lit(4 * task_slots(spark))
    )
    top_keys = (
        rows.select(xxhash64(*keys).alias("_hot_key"))
        .sample(min(1.0, _SAMPLES_PER_TASK / rows_per_task), seed=0)
        .groupBy("_hot_key")
        .agg(shard_count.alias("_shards"))
        .filter(col("_shards") > 1)
        .orderBy(desc("_shards"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    return broadcast(spark.createDataFrame(top_keys)) if top_keys.num_rows else None


def join_with_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    spread_by: Sequence[Column | str],
    how: str = "inner",
    condition: Column | None = None,
    null_safe: bool = False,
    may_broadcast: bool = True,
    after_shuffle: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> DataFrame:
    """Perform a ``salted_join`` with precomputed ``hot_keys``, so multiple joins of the same rows can reuse a sample.

    ``after_shuffle`` optionally takes one transform per side, to add columns that are cheaper to compute than to shuffle.
    """
    keys = list(keys)
    if hot is not None:
        shard_count = coalesce("_shards", lit(1))
        rows = _with_salt(rows, hot, keys, pmod(xxhash64(*spread_by), shard_count))
        lookup = _with_salt(
            lookup, hot, keys, explode(sequence(lit(0), shard_count - 1))
        )
        keys.append("_salt")
    if after_shuffle:
        rows, lookup = (
            transform(df.repartition(*keys))
            for transform, df in zip(after_shuffle, (rows, lookup))
        )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    equals = (lambda a, b: a.eqNullSafe(b)) if null_safe else operator.eq
    join_condition = reduce(
        operator.and_,
        (equals(col(key), col(alias)) for key, alias in key_aliases.items()),
    )
    join_condition = join_condition if condition is None else join_condition & condition
    lookup = lookup if may_broadcast else lookup.hint("merge")
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        "_salt", *key_aliases.values()
    )


def grid_join(
    requests: DataFrame,
    items: DataFrame,
    key: str,
    request_id_col: str,
    item_id_col: str,
) -> DataFrame:
    """Perform a many-to-many join of requests and items on ``key``, handling skew on both sides.

    Each key is partitioned into a grid: requests are hashed to a grid row and items to a grid column.
    Items are replicated only to grid rows containing a request, so every copy contributes to the result.
    """
    grid_size = math.isqrt(4 * task_slots(requests.sparkSession)) + 1
    requests = requests.withColumn("_row", pmod(F.hash(request_id_col), grid_size))
    occupied_grid_rows = requests.groupBy(key).agg(collect_set("_row").alias("_rows"))
    replicated_items = (
        salted_join(items, occupied_grid_rows, [key], spread_by=[item_id_col])
        .withColumn("_row", explode("_rows"))
        .withColumn("_column", pmod(F.hash(item_id_col), grid_size))
        .repartition(key, "_row", "_column")
    )
    replicated_requests = requests.withColumn(
        "_column", explode(sequence(lit(0), lit(grid_size - 1)))
    )
    return replicated_items.join(replicated_requests, [key, "_row", "_column"]).drop(
        "_rows", "_row", "_column"
    )


def _will_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_bytes(df) <= threshold


def _with_salt(
    df: DataFrame, hot: DataFrame, keys: list[str], salt: Column
) -> DataFrame:
    joined = df.join(hot, xxhash64(*keys) == col("_hot_key"), "left")
    return joined.withColumn("_salt", salt).drop("_hot_key", "_shards")
