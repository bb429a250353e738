"""Mix sources to target weights, using a sample balanced on each source's token and document counts.

The integer part of a source's sampling rate is each document's base copy count, and the fractional part is its
probability of one more copy. The cube method rounds these probabilities: first within hashed blocks, so that no task
holds an entire large source, then across the units left undecided, until one small landing phase remains per source.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cinderwind.llm.copies import explode_copies
from cinderwind.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from cinderwind.llm.identity import document_key, deduplicate_by_key
from cinderwind.llm.texts import word_count
from cinderwind.operators.skew import salted_join
from cinderwind.workspace import materialize, register_pickle_by_value

BLOCK_DOCS = 4096


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return the number of ``copies`` to sample of each row, with its ``key``, ``doc_id``, ``source`` and ``size``.

    ``weights`` gives a ``weight`` for each ``source``, and ``size`` defaults to the word count. ``budget_share``
    of the total size is allocated to the sources by weight. Each ``target`` is capped at ``max_repeats`` times the
    ``source_size``, and the excess is redistributed to the other sources. A source deviates from its target by less
    than its largest document, and the result is deterministic regardless of input partitioning.

    Null is treated as a regular source. A source with no weight or zero total size gets no copies. A null size counts
    as 0, and such documents are sampled at their source's rate. Duplicate rows are sampled separately.
    """
    if block_docs < 2 * LANDING_UNITS:
        raise ValueError(f"A block must hold at least {2 * LANDING_UNITS} documents.")
    size = word_count("text") if size is None else coalesce(size.cast("long"), lit(0))
    doc_sizes = docs.select(_mix_key().alias("key"), "source", size.alias("size"))
    doc_sizes = materialize(doc_sizes.groupBy(*doc_sizes.columns).count(), "sizes")
    source_size = F.sum(col("size") * col("count"))
    totals = doc_sizes.groupBy("source").agg(
        source_size.alias("source_size"), F.sum("count").alias("n_docs")
    )
    sources = _with_targets(totals, weights, budget_share, max_repeats)
    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(max_repeats)
    )
    n_blocks = ceil(col("n_docs") / block_docs)
    units = explode_copies(
        salted_join(doc_sizes, sources, ["source"], spread_by=["key"], null_safe=True)
    ).select(
        *("key", "source", "size", "source_size", "target"),
        floor(rate).alias("whole"),
        (rate - floor(rate)).alias("chance"),
        xxhash64(lit(seed), "key", "copy").alias("draw"),
        n_blocks.alias("n_blocks"),
    )
    copies = (col("whole") + col("chance")).cast("long")
    return _round_probabilities(units, block_docs).select(
        "key",
        "key.document.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by the number of copies that ``plan_mix`` assigned to it.

    Rows with the same id, text and source are deduplicated to one representative first.
    """
    copy_counts = plan.groupBy("key").agg(F.sum("copies").alias("count"))
    return explode_copies(
        copy_counts.join(deduplicate_by_key(docs, _mix_key()), "key")
    ).select("row.*")


def _mix_key() -> Column:
    return struct(document_key().alias("document"), "source")


def _with_targets(
    totals: DataFrame, weights: DataFrame, budget_share: float, max_repeats: float
) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise the size per unit weight until no new source is capped."""
    source_weights = weights.groupBy(col("source").alias("listed")).agg(
        F.max("weight").alias("weight")
    )
    sources = totals.join(
        source_weights, col("source").eqNullSafe(col("listed")), "left"
    )
    sources = materialize(sources.drop("listed"), "sources")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _round_probabilities(units: DataFrame, block_docs: int) -> DataFrame:
    """Round every ``chance`` to 0 or 1. Each pass leaves a few units per block undecided, then merges the blocks."""
    register_pickle_by_value()
    decided_dfs = []
    is_undecided = ~col("chance").isin(0, 1)
    while True:
        blocks = units.groupBy("source", pmod("draw", "n_blocks"))
        rounded = materialize(
            blocks.applyInArrow(_round_block_probabilities, units.schema.toNullable()),
            "mix",
        )
        decided_dfs.append(rounded.filter(~is_undecided))
        next_n_blocks = ceil(col("n_blocks") / (block_docs // LANDING_UNITS))
        units = rounded.filter(is_undecided).withColumn("n_blocks", next_n_blocks)
        if units.isEmpty():
            return reduce(DataFrame.union, decided_dfs)


def _round_block_probabilities(block: pa.Table) -> pa.Table:
    block = block.sort_by([("draw", "ascending"), ("size", "ascending")])
    sizes = block["size"].to_numpy()
    n_blocks = block["n_blocks"][0].as_py()
    rng = np.random.default_rng([block["draw"][0].as_py() % 2**64, n_blocks])
    probabilities = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if n_blocks == 1:
        probabilities = run_landing_phase(probabilities, sizes, rng)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probabilities)
    )
