import itertools
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import collect_list

from cinderwind.llm import hamming
from cinderwind.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_components,
    plan_search,
)
from cinderwind.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, reference_components, physical_plan, values


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints: np.ndarray, max_distance: int) -> set[frozenset]:
    neighbor_pairs = np.argwhere(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    return {
        group
        for group in reference_components(
            fingerprints.tolist(), fingerprints[neighbor_pairs].tolist()
        )
        if len(group) > 1
    }


def make_clustered_fingerprints() -> np.ndarray:
    """Generate fingerprint chains and a dense cluster that differs only in its lowest 20 bits.

    Hamming distances between adjacent chain members fall both above and below the match threshold.
    """
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(-(2**63), 2**63, 150).tolist()
    for _ in range(900):
        flip_mask = np.bitwise_or.reduce(
            1 << rng.choice(64, rng.integers(1, 6), replace=False)
        )
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))] ^ int(flip_mask)
        )
    return np.unique([*fingerprints, *(fingerprints[0] ^ rng.integers(0, 2**20, 1500))])


def make_fingerprints_df(spark, fingerprints):
    return make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints.tolist()]
    )


def test_simhash_matches_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "go go go go go stop",
        generate_prose(1, 35_000),
    ]
    actual = values(
        documents(spark, texts).withColumn("bits", simhash("text")), "bits", by="doc_id"
    )
    assert [value % 2**64 for value in actual] == [
        reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "n_parts"), [(3, None), (3, 2), (4, 5), (0, None)]
)
def test_hamming_components_match_reference_for_any_part_count(
    spark, without_broadcasts, monkeypatch, max_distance, n_parts
):
    monkeypatch.setattr(hamming, "_PROBES_PER_TASK", 20)
    fingerprints = make_clustered_fingerprints()
    components_df = find_hamming_components(
        make_fingerprints_df(spark, fingerprints), max_distance, n_parts
    )
    groups = (
        components_df.groupBy("component").agg(collect_list("fingerprint")).collect()
    )
    assert {frozenset(members) for _, members in groups} == reference_groups(
        fingerprints, max_distance
    )


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(2).random((3, 50, 5)).cumsum(axis=2)
    feasible = [
        allocation
        for allocation in itertools.product(range(5), repeat=3)
        if sum(allocation) == 4
    ]
    for n, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            feasible, key=lambda allocation: costs[range(3), n, allocation].sum()
        )


def test_search_skips_unselective_parts_for_dense_cluster(spark):
    rng = np.random.default_rng(3)
    clustered = np.unique(rng.integers(0, 2**20, 60_000))
    uniform = rng.integers(-(2**63), 2**63, 2000)
    plan = plan_search(
        make_fingerprints_df(spark, np.concatenate([clustered, uniform])), 3, 3
    )
    assert (allocate_thresholds(plan.costs(clustered)).min(axis=0) == -1).all()
    assert (allocate_thresholds(plan.costs(uniform)).min(axis=0) == 0).mean() > 0.95


def test_correlated_bits_are_grouped_together():
    rng = np.random.default_rng(4)
    bits = np.tile(rng.integers(0, 2, (2000, 4)), 16) ^ (rng.random((2000, 64)) < 0.2)
    parts = group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(map(sorted, parts)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_part_count_decreases_for_large_corpora():
    assert [hamming._choose_part_count(n, 3) for n in (10**3, 10**6, 10**10)] == [
        3,
        3,
        2,
    ]


def test_keeps_one_row_per_near_duplicate_group(spark, without_broadcasts):
    long_text = generate_prose(5, 3000)
    other_text = generate_prose(6, 300)
    rows = [
        (9, long_text),
        (4, f"{long_text} end"),
        (7, long_text.encode().upper().decode()),
        (None, long_text),
    ]
    rows += [
        (2, other_text),
        (2, other_text),
        (2, generate_prose(7, 50)),
        (6, None),
        (5, ""),
        (8, " "),
        (None, generate_prose(8, 50)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = collect_sorted_rows(
        find_near_duplicate_groups(docs), "doc_id", "component_id"
    )
    groups = [(row["doc_id"], row["component_id"]) for row in actual]
    assert groups == [
        *[(2, 2)] * 3,
        (4, 4),
        (5, 5),
        (6, 5),
        (7, 4),
        (8, 5),
        (9, 4),
        (None, 4),
        (None, None),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and values(deduped_df, "doc_id") == [
        None,
        2,
        2,
        4,
        5,
    ]
    assert "hashpartitioning(cast(key" not in physical_plan(deduped_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
