import random
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cinderwind.llm.packing import PackingRules, pack_best_fit, pack_documents
from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns
from tests.support import make_df

SCHEMA = "doc_id long, source string, family long, tokens int"
RULES = PackingRules(capacity=20, max_sources=2, rivals=(("a", None),))
PIECE_STRATEGY = st.tuples(
    st.integers(1, 20),
    st.sampled_from(["a", "b", "c", None]),
    st.sampled_from([1, 2, 3, None]),
)


def satisfies_rules(pieces, rules):
    sources = {piece[1] for piece in pieces}
    clusters = [piece[2] for piece in pieces if piece[2] is not None]
    return (
        sum(piece[0] for piece in pieces) <= rules.capacity
        and len(sources) <= rules.max_sources
        and len(set(clusters)) == len(clusters)
        and not any(set(pair) <= sources for pair in rules.rivals)
    )


def reference_best_fit(pieces, rules):
    bins = []
    for piece in pieces:
        candidates = [
            (-sum(item[0] for item in items), n)
            for n, items in enumerate(bins)
            if satisfies_rules([*items, piece], rules)
        ]
        neg_load, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(piece)
        yield bin_id, -neg_load


@settings(max_examples=300, deadline=None)
@given(
    runs=st.lists(st.tuples(PIECE_STRATEGY, st.integers(1, 4)), min_size=1, max_size=25)
)
def test_best_fit_selects_fullest_compatible_bin(runs):
    pieces = [piece for piece, n_repeats in runs for _ in range(n_repeats)]
    assert list(pack_best_fit(*zip(*pieces), RULES)) == list(
        reference_best_fit(pieces, RULES)
    )


def test_packs_each_token_once_and_satisfies_rules(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choice(["a", "b", "c", None]), n if n % 3 else 0, rng.randint(1, 45))
        for n in range(600)
    ]
    rows += [(700, "a", 700, 5)] * 3 + [
        (None, None, None, 40),
        (701, "b", None, 5000),
        (702, "b", 1, 0),
        (703, "b", 1),
    ]
    docs = with_conflicting_columns(make_df(spark, SCHEMA, rows))

    def pack(df):
        return collect_sorted_rows(
            pack_documents(df, col("tokens"), col("family"), RULES, 300),
            "bin_id",
            "bin_offset",
        )

    packed = pack(docs)
    bins = defaultdict(list)
    spans_by_copy = defaultdict(list)
    for piece in packed:
        bins[piece["bin_id"]].append(piece)
        spans_by_copy[piece["doc_id"], piece["copy"]].append(
            (piece["token_start"], piece["n_tokens"])
        )
    lengths = {(row[0], 0): row[3] for row in rows[:-2]} | {(700, 1): 5, (700, 2): 5}
    expected_spans = {
        key: [(start, min(20, n - start)) for start in range(0, n, 20)]
        for key, n in lengths.items()
    }
    assert {
        key: sorted(spans) for key, spans in spans_by_copy.items()
    } == expected_spans
    for pieces in bins.values():
        assert satisfies_rules(
            [
                (piece["n_tokens"], piece["source"], piece["cluster"])
                for piece in pieces
            ],
            RULES,
        )
        assert [piece["bin_offset"] for piece in pieces] == [
            0,
            *accumulate(piece["n_tokens"] for piece in pieces),
        ][:-1]
    assert sum(lengths.values()) / (20 * len(bins)) > 0.97
    assert pack(docs.repartition(7)) == packed


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    assert (
        pack_documents(
            make_df(spark, SCHEMA, []), col("tokens"), col("family")
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        PackingRules(capacity=0)
