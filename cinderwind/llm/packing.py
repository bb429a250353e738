"""Pack documents into training sequences using best-fit decreasing bin packing with conflict constraints.

A document is split only if it is longer than a sequence (Ding et al., "Fewer truncations improve language
modeling"). The pieces are hash-partitioned into groups of bounded size, which spreads any hot source or cluster
across all groups. Each group is packed in a single task, longest piece first.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cinderwind.llm.copies import explode_copies
from cinderwind.workspace import materialize, register_pickle_by_value

GROUP_PIECES = 8192

_BINS_PER_GROUP = 2**24


@dataclass(frozen=True)
class PackingRules:
    """Per-bin constraints: at most ``capacity`` tokens and ``max_sources`` sources, and no source pair in ``rivals``."""

    capacity: int = 2048
    max_sources: int = 4
    rivals: tuple[tuple[str | None, str | None], ...] = ()

    def __post_init__(self):
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError("A bin must have room for a token and a source.")


def pack_documents(
    docs: DataFrame,
    length: Column,
    cluster: Column,
    rules: PackingRules = PackingRules(),
    pieces_per_group: int = GROUP_PIECES,
) -> DataFrame:
    """Assign every token of every row to a bin, such that no bin holds two pieces of the same duplicate ``cluster``.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster``, ``copy``, the ``token_start`` in its
    document, ``n_tokens``, ``bin_id`` and ``bin_offset``. Bin ids are unique but not consecutive. Rows with the same
    id, source, cluster and length are numbered by ``copy`` and all packed. A null cluster never conflicts,
    null is treated as a regular source, and rows with a null or zero ``length`` are skipped. Ties between bins
    go to the one opened first, and the result is deterministic.
    """
    metadata = docs.select(
        "doc_id",
        "source",
        cluster.alias("cluster"),
        length.cast("long").alias("length"),
    )
    doc_counts = materialize(
        metadata.groupBy(*metadata.columns).count(), "lengths"
    ).filter(col("length") > 0)
    n_pieces = (
        doc_counts.agg(
            F.sum(col("count") * ceil(col("length") / rules.capacity))
        ).first()[0]
        or 0
    )
    starts = sequence(lit(0).cast("long"), col("length") - 1, lit(rules.capacity))
    pieces = explode_copies(doc_counts).withColumn("token_start", explode(starts))
    key_columns = ["doc_id", "source", "cluster", "copy", "token_start"]
    n_tokens = least(col("length") - col("token_start"), lit(rules.capacity))
    group_id = pmod(
        xxhash64(*key_columns), max(1, math.ceil(n_pieces / pieces_per_group))
    )
    pieces = pieces.select(
        *key_columns, n_tokens.alias("n_tokens"), group_id.alias("group")
    )
    register_pickle_by_value()

    def pack_group(group: pa.Table) -> pa.Table:
        tiebreak_columns = ["cluster", "source", "doc_id", "copy", "token_start"]
        group = group.sort_by(
            [
                ("n_tokens", "descending"),
                *((name, "ascending") for name in tiebreak_columns),
            ]
        )
        sizes, sources, clusters = (
            group[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        )
        bins, offsets = zip(*pack_best_fit(sizes, sources, clusters, rules))
        first_bin_id = group["group"][0].as_py() * _BINS_PER_GROUP
        packed = group.drop_columns("group").append_column(
            "bin_id", pa.array([first_bin_id + n for n in bins])
        )
        return packed.append_column("bin_offset", pa.array(offsets))

    schema = (
        pieces.drop("group")
        .schema.toNullable()
        .add("bin_id", "long")
        .add("bin_offset", "long")
    )
    return pieces.groupBy("group").applyInArrow(pack_group, schema)


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    rules: PackingRules,
) -> Iterator[tuple[int, int]]:
    """Yield the bin and offset of each piece, using the best-fitting compatible bin or opening a new one.

    Open bins are sorted by remaining capacity, and each tracks its sources and clusters in bitmaps.
    The search starts at the first bin with enough capacity and scans forward.
    """
    source_bits = {source: 1 << n for n, source in enumerate(dict.fromkeys(sources))}
    repeated_clusters = (
        cluster
        for cluster, count in Counter(clusters).items()
        if count > 1 and cluster is not None
    )
    cluster_bits = {cluster: 1 << n for n, cluster in enumerate(repeated_clusters)}
    conflict_masks = Counter()
    for source_a, source_b in rules.rivals:
        conflict_masks[source_a] |= source_bits.get(source_b, 0)
        conflict_masks[source_b] |= source_bits.get(source_a, 0)

    open_bins = []
    n_bins = 0
    previous = None
    resume_at = None
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit = source_bits[source]
        cluster_bit = cluster_bits.get(cluster, 0)
        conflict_mask = conflict_masks[source]
        # Bins that rejected the previous piece also reject an identical one, so duplicates skip rescanning them.
        start = bisect_left(
            open_bins, resume_at if (size, source, cluster_bit) == previous else (size,)
        )
        for index in range(start, len(open_bins)):
            remaining, bin_id, bin_sources, bin_clusters = open_bins[index]
            conflicts = bin_clusters & cluster_bit or bin_sources & conflict_mask
            if (
                not conflicts
                and (bin_sources | source_bit).bit_count() <= rules.max_sources
            ):
                del open_bins[index]
                break
        else:
            remaining = rules.capacity
            bin_id = n_bins
            bin_sources = 0
            bin_clusters = 0
            n_bins += 1
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    bin_sources | source_bit,
                    bin_clusters | cluster_bit,
                ),
            )
        previous = (size, source, cluster_bit) if cluster_bit else None
        resume_at = (remaining, bin_id)
        yield bin_id, rules.capacity - remaining
