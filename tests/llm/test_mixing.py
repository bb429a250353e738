from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cinderwind.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from cinderwind.llm.jobs import assign_cyclic_weights
from cinderwind.llm.mixing import apply_mix, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, values


def weights(spark, weight_by_source):
    return make_df(spark, "source string, weight double", weight_by_source.items())


@pytest.mark.parametrize(
    "sizes",
    [np.arange(3000) ** 2 % 7919, np.full(500, 7), np.r_[9000, np.zeros(60, int)]],
)
def test_flight_phase_preserves_totals_and_leaves_few_fractional_units(sizes):
    rng = np.random.default_rng(2)
    probs = rng.random(len(sizes))
    updated_probs = run_flight_phase(probs, sizes, rng)
    assert updated_probs.sum() == pytest.approx(
        probs.sum()
    ) and updated_probs @ sizes == pytest.approx(probs @ sizes)
    assert (
        updated_probs.min() >= 0
        and updated_probs.max() <= 1
        and (updated_probs % 1 > 0).sum() <= LANDING_UNITS
    )


def test_cube_sampling_preserves_inclusion_probabilities_and_balances_total_size():
    rng = np.random.default_rng(3)
    probs = rng.random(24)
    sizes = rng.lognormal(5, 1, 24).astype(int)
    samples = np.array(
        [
            run_landing_phase(run_flight_phase(probs, sizes, rng), sizes, rng)
            for _ in range(500)
        ]
    )
    assert set(samples.ravel()) == {0, 1}
    assert (
        np.abs(samples.mean(axis=0) - probs)
        < 4 * np.sqrt(probs * (1 - probs) / 500) + 0.002
    ).all()
    assert np.abs((samples - probs) @ sizes).max() < sizes.max()


def test_targets_are_capped_redistributed_and_met_over_multiple_passes(
    spark, without_broadcasts
):
    sources = ["hot"] * 1500 + ["small"] * 20 + ["mid"] * 180 + [None] * 300
    docs = documents(
        spark,
        [
            (n, "w " * (1 + n % 10 * 2), None, source)
            for n, source in enumerate(sources)
        ],
    )
    weights_df = weights(spark, {"hot": 1, "small": 3, "mid": 2, None: 1})
    plan = plan_mix(docs, weights_df, block_docs=40)
    totals_df = plan.groupBy("source", "source_size", "target").agg(
        F.sum(col("copies") * col("size")), F.sum("copies")
    )
    totals = {source: metrics for source, *metrics in totals_df.collect()}
    # Of the 20,000-word budget, "small" is capped at 600 and "mid" at 5,400; the other two split the rest evenly.
    for source, size, target in [
        ("hot", 15000, 7000),
        ("small", 200, 600),
        ("mid", 1800, 5400),
        (None, 3000, 7000),
    ]:
        assert totals[source][:2] == [size, pytest.approx(target)]
        assert (
            abs(totals[source][2] - target) < 19
            and abs(totals[source][3] - target / 10) <= 4
        )
    copies = values(plan, "copies", by="doc_id")
    assert (
        set(copies[:1500]) == {0, 1}
        and set(copies[1500:1700]) == {3}
        and set(copies[1700:]) == {2, 3}
    )
    assert (
        values(
            plan_mix(docs.repartition(5), weights_df, block_docs=40),
            "copies",
            by="doc_id",
        )
        == copies
    )
    assert values(plan_mix(docs, weights_df, seed=1), "copies", by="doc_id") != copies


def test_edge_case_rows_are_sampled_as_planned(spark):
    rows = [(n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, "twice", None, None)] * 2 + [
        (None, "no id", None, None),
        (21, "", None, "blank"),
    ]
    rows += [(22, "left out " * 200, None, "unlisted")]
    docs = with_conflicting_columns(documents(spark, rows))
    plan = plan_mix(docs, weights(spark, {"odd": 1, None: 1, "blank": 5}))
    assert Counter(values(plan, "doc_id", "size")) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "doc_id")) == {
        **dict.fromkeys(range(len(EDGE_CASE_TEXTS)), 3),
        20: 6,
        None: 3,
    }


def test_heavily_duplicated_row_is_sampled_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("cinderwind.llm.copies.COPIES_PER_RUN", 70)
    docs = documents(spark, [(1, "again", None, "a")] * 1000)
    plan = plan_mix(docs, weights(spark, {"a": 1}), budget_share=1.5, block_docs=100)
    assert (
        Counter(values(plan, "copies")) == {1: 500, 2: 500}
        and apply_mix(docs, plan).count() == 1500
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = documents(
        spark,
        [
            (n, "", None, source)
            for n, source in enumerate([None, "b", "🔥", "B", "￮", "b"])
        ],
    )
    actual = dict(values(assign_cyclic_weights(docs), "source", "weight"))
    assert actual == {"B": 1, "b": 2, "￮": 3, "🔥": 1, None: 2}


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs))).collect() == []
