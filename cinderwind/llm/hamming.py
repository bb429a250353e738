"""Cluster 64-bit fingerprints by Hamming distance, using the generalised pigeonhole principle.

Split the bits into m parts and give part i a threshold t_i of at least -1, such that the t_i + 1 add up to the
distance limit plus one. Two fingerprints within the limit are then within t_i on some part (Qin et al., "GPH:
similarity search in Hamming space"). Any such allocation finds every matching pair, so each fingerprint uses the
one with the lowest estimated cost, avoiding the parts where it would match many candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, posexplode, size

from cinderwind.operators.chunks import iter_chunks, map_chunks
from cinderwind.operators.graph import connected_components, label_components
from cinderwind.operators.skew import salted_join
from cinderwind.workspace import task_slots

N_BITS = 64

# Parts are split into segments of at most this width, so that exact value histograms stay small.
_SEGMENT_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 16
_MAX_POSTING_LIST_LENGTH = 256
_CHUNK_ROWS = 4096
_PROBES_PER_TASK = 1000


@dataclass(frozen=True)
class BitSegment:
    """A group of ``bits``; ``shares[value, d]`` is the fraction of fingerprints at exactly distance d from a value."""

    bits: tuple[int, ...]
    shares: np.ndarray


@dataclass(frozen=True)
class SearchPlan:
    """The segments of each part. Holds a few thousand numbers, regardless of the number of fingerprints."""

    parts: tuple[tuple[BitSegment, ...], ...]
    n_fingerprints: int
    max_distance: int

    def bits(self, part: int) -> list[int]:
        return [bit for segment in self.parts[part] for bit in segment.bits]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the probe and verification cost of each threshold t, indexed by ``[part, fingerprint, t + 1]``."""
        unpacked = _unpack_bits(fingerprints)
        distances = range(self.max_distance + 1)
        costs = np.zeros((len(self.parts), len(fingerprints), len(distances) + 1))
        for part, segments in enumerate(self.parts):
            shares, *other_shares = (
                segment.shares[_extract_bit_values(unpacked, segment.bits)]
                for segment in segments
            )
            for other in other_shares:
                shares = np.stack(
                    [
                        (shares[:, : d + 1] * other[:, d::-1]).sum(axis=1)
                        for d in distances
                    ],
                    axis=1,
                )
            n_probes = np.array([math.comb(len(self.bits(part)), d) for d in distances])
            costs[part, :, 1:] = np.cumsum(
                self.n_fingerprints * shares + _PROBE_COST * n_probes, axis=1
            )
        return costs


def find_hamming_components(
    fingerprints: DataFrame, max_distance: int, n_parts: int | None = None
) -> DataFrame:
    """Return each ``fingerprint`` that has a neighbour within ``max_distance`` bits, with its connected ``component``.

    The input must be deduplicated and is scanned several times. ``n_parts`` affects only the cost, and
    defaults to the cheapest value. Hot buckets are split into bounded posting lists and their probes are salted
    across tasks. Each task contracts the edges it verifies, so the pairs of a dense cluster are never shuffled.
    """
    fingerprints = fingerprints.select("fingerprint")
    plan = plan_search(fingerprints, max_distance, n_parts)
    probes = _generate_probes(
        fingerprints.repartition(task_slots(fingerprints.sparkSession), "fingerprint"),
        plan,
    )
    candidates = salted_join(
        probes,
        _build_posting_lists(fingerprints, plan),
        ["part", "value"],
        spread_by=["fingerprint"],
        rows_per_task=_PROBES_PER_TASK,
        may_broadcast=False,
    )
    query = col("fingerprint")
    neighbours = F.filter(
        "members",
        lambda other: (other < query)
        & (bit_count(other.bitwiseXOR(query)) <= max_distance),
    )
    verified = candidates.select(query, neighbours.alias("near")).filter(
        size("near") > 0
    )
    # A total order ensures that a retried task produces the same chunks, and therefore the same edges.
    edges = verified.sortWithinPartitions("fingerprint", "near").mapInArrow(
        _contract_edges, "a long, b long"
    )
    return connected_components(edges, col("a")).toDF("fingerprint", "component")


def plan_search(
    fingerprints: DataFrame, max_distance: int, n_parts: int | None = None
) -> SearchPlan:
    """Group correlated bits into parts and compute each segment's value histogram over all fingerprints."""
    cooccurrence = _sum_chunk_counts(
        fingerprints, _count_bit_pairs, N_BITS**2
    ).reshape(N_BITS, N_BITS)
    n_fingerprints = fingerprints.count()
    n_parts = n_parts or _choose_part_count(n_fingerprints, max_distance)
    parts = [
        [
            tuple(bits.tolist())
            for bits in np.array_split(part, math.ceil(len(part) / _SEGMENT_BITS))
        ]
        for part in group_correlated_bits(
            cooccurrence / max(n_fingerprints, 1), n_parts
        )
    ]
    segments = [bits for part in parts for bits in part]

    def compute_histograms(chunk: np.ndarray) -> np.ndarray:
        unpacked = _unpack_bits(chunk)
        return np.concatenate(
            [
                np.bincount(
                    _extract_bit_values(unpacked, bits), minlength=2**_SEGMENT_BITS
                )
                for bits in segments
            ]
        )

    shares = _sum_chunk_counts(
        fingerprints, compute_histograms, len(segments) << _SEGMENT_BITS
    ) / max(n_fingerprints, 1)
    segment_shares = dict(zip(segments, shares.reshape(len(segments), -1)))
    plan_parts = tuple(
        tuple(_build_segment(bits, segment_shares[bits], max_distance) for bits in part)
        for part in parts
    )
    return SearchPlan(plan_parts, n_fingerprints, max_distance)


def group_correlated_bits(cooccurrence: np.ndarray, n_parts: int) -> list[list[int]]:
    """Group bits into parts of near-equal width, greedily adding the unassigned bit most correlated with the part.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(covariance.diagonal().clip(min=1e-12))
    affinity = np.abs(covariance / np.outer(stddev, stddev)) * (1 - np.eye(N_BITS))
    unassigned, parts = list(range(N_BITS)), []
    for width in map(len, np.array_split(unassigned, n_parts)):
        part = []
        while len(part) < width:
            scores = (
                affinity[np.ix_(unassigned, part)].sum(axis=1)
                if part
                else affinity[np.ix_(unassigned, unassigned)].max(axis=1)
            )
            part.append(unassigned.pop(int(scores.argmax())))
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, indexed by ``[part, fingerprint]``, using dynamic programming over parts."""
    n_parts, n_fingerprints, n_budgets = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(n_budgets)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    allocation = np.empty((n_parts, n_fingerprints), np.int64)
    allocation[0] = n_budgets - 1
    for part in reversed(range(1, n_parts)):
        allocation[part] = choices[part - 1][np.arange(n_fingerprints), allocation[0]]
        allocation[0] -= allocation[part]
    return allocation - 1


def _choose_part_count(n_fingerprints: int, max_distance: int) -> int:
    """Choose the cheapest part count. Wider parts need more probes but yield fewer false positives on large inputs."""

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        budgets = map(len, np.array_split(range(max_distance + 1), n_parts))
        n_probes = sum(math.comb(width, d) for budget in budgets for d in range(budget))
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def _generate_probes(fingerprints: DataFrame, plan: SearchPlan) -> DataFrame:
    """For each ``fingerprint`` and ``part``, generate every ``value`` within the allocated threshold."""

    def enumerate_probes(chunk: np.ndarray) -> dict[str, np.ndarray]:
        probes = []
        for part, thresholds in enumerate(allocate_thresholds(plan.costs(chunk))):
            for distance in range(thresholds.max() + 1):
                queries = chunk[thresholds >= distance]
                masks = _flip_masks(plan.bits(part), distance)
                values = (
                    (queries & _bit_mask(plan.bits(part)))[:, None] ^ masks
                ).ravel()
                probes.append(
                    (
                        np.full(len(values), part, np.int32),
                        values,
                        np.repeat(queries, len(masks)),
                    )
                )
        return dict(
            zip(("part", "value", "fingerprint"), map(np.concatenate, zip(*probes)))
        )

    return map_chunks(
        fingerprints,
        enumerate_probes,
        "part int, value long, fingerprint long",
        _CHUNK_ROWS,
    )


def _build_posting_lists(fingerprints: DataFrame, plan: SearchPlan) -> DataFrame:
    """Build an inverted index from ``part`` and ``value`` to ``members``, split into lists of bounded length."""
    values = array(
        *(
            col("fingerprint").bitwiseAND(_bit_mask(plan.bits(part)))
            for part in range(len(plan.parts))
        )
    )
    entries = fingerprints.select(
        posexplode(values).alias("part", "value"), "fingerprint"
    )

    def group_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch["part"].to_numpy()
            value = batch["value"].to_numpy()
            is_start = np.arange(len(batch)) % _MAX_POSTING_LIST_LENGTH == 0
            is_start[1:] |= (part[1:] != part[:-1]) | (value[1:] != value[:-1])
            members = pa.ListArray.from_arrays(
                np.append(np.flatnonzero(is_start), len(batch)), batch["fingerprint"]
            )
            yield pa.record_batch(
                {"part": part[is_start], "value": value[is_start], "members": members}
            )

    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    return sorted_entries.mapInArrow(
        group_postings, "part int, value long, members array<long>"
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's edges with one edge from every fingerprint to the minimum of its local component."""
    for chunk in iter_chunks(batches, _CHUNK_ROWS):
        neighbours = chunk["near"].combine_chunks()
        queries = np.repeat(chunk["fingerprint"].to_numpy(), neighbours.value_lengths())
        nodes, endpoints = np.unique(
            np.concatenate([queries, neighbours.flatten()]), return_inverse=True
        )
        roots = nodes[label_components(len(nodes), endpoints.reshape(2, -1))]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _sum_chunk_counts(fingerprints: DataFrame, count, n_cells: int) -> np.ndarray:
    """Sum ``count(chunk)``, an array of length ``n_cells``, over all chunks of fingerprints."""

    def compute_sparse_counts(chunk: np.ndarray) -> dict[str, np.ndarray]:
        counts = count(chunk)
        return {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

    totals = (
        map_chunks(fingerprints, compute_sparse_counts, "cell long, n long", 2**17)
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), n_cells)


def _count_bit_pairs(chunk: np.ndarray) -> np.ndarray:
    unpacked = _unpack_bits(chunk).astype(np.float32)
    return (unpacked.T @ unpacked).astype(np.int64).ravel()


def _build_segment(
    bits: tuple[int, ...], shares: np.ndarray, max_distance: int
) -> BitSegment:
    values = np.arange(1 << len(bits))[:, None]
    by_distance = [
        shares[values ^ _flip_masks(range(len(bits)), d)].sum(axis=1)
        for d in range(max_distance + 1)
    ]
    return BitSegment(bits, np.stack(by_distance, axis=1))


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, N_BITS)


def _extract_bit_values(unpacked: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return unpacked[:, list(bits)] @ (1 << np.arange(len(bits)))


def _flip_masks(bits: Sequence[int], distance: int) -> np.ndarray:
    return np.array(
        [_bit_mask(flipped_bits) for flipped_bits in combinations(bits, distance)],
        np.int64,
    )


def _bit_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == N_BITS - 1 else 1 << bit for bit in bits)
