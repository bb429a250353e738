import itertools
import math

import numpy as np
import pytest

from cinderwind.llm.quality import (
    STATISTICS,
    evaluate_quality,
    filter_by_quality,
    compute_text_statistics,
)
from cinderwind.llm.robust import (
    SUBSET_SHARE,
    chi_square_quantile,
    fit_strata,
    find_mcd_subset,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, values


def test_text_statistics_match_hand_computed_values(spark):
    texts = ["a b c\n \na b c\n \na b c \né# <Ü> X", "go go go go", "go go go", None]
    stats_df = documents(spark, texts).select(
        "doc_id", compute_text_statistics("text").alias("counts")
    )
    assert [
        tuple(row["counts"][name] for name in STATISTICS)
        for row in collect_sorted_rows(stats_df)
    ] == [
        (11, 16, 3, 1, 4, 1, 9, 3),
        (4, 8, 0, 0, 1, 0, 4, 4),
        (3, 6, 0, 0, 1, 0, 0, 3),
        (0,) * 8,
    ]


def test_chi_square_quantiles_match_published_table():
    actual = [
        chi_square_quantile(*args)
        for args in [(0.95, 1), (0.975, 6), (0.999, 5), (0.5, 2)]
    ]
    assert actual == pytest.approx([3.841, 14.449, 20.515, 1.386], abs=1e-3)


def test_mcd_subset_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    ridge = 1e-3 * np.eye(2)
    points = np.vstack([rng.normal(size=(10, 2)), rng.normal(6, 2, (4, 2))])
    subsets = itertools.combinations(range(14), math.ceil(SUBSET_SHARE * 14))
    expected = min(
        subsets,
        key=lambda subset: np.linalg.det(
            np.cov(points[list(subset)].T, bias=True) + ridge
        ),
    )
    assert sorted(find_mcd_subset(points, ridge)) == list(expected)


def test_fit_is_robust_to_outliers_and_duplicates(spark, without_broadcasts):
    rng = np.random.default_rng(2)
    covariance = np.array([[1, 0.8], [0.8, 2]])
    points = [
        *rng.multivariate_normal([5, -1], covariance, 6000),
        *rng.normal([12, -9], 1, (2000, 2)),
    ]
    rows = (
        [("big", list(point)) for point in points]
        + [("big", [0, 0])] * 9000
        + [("tiny", [1, 2])]
    )
    vectors = make_df(spark, "stratum string, vector array<double>", rows)
    ((stratum, model),) = fit_strata(
        vectors, [0.01, 0.01], 10, block_vectors=1500
    ).collect()
    whitener = np.reshape(model.whitener, (2, 2))
    assert stratum == "big" and model.centre == pytest.approx([5, -1], abs=0.1)
    assert np.linalg.inv(whitener.T @ whitener) == pytest.approx(covariance, abs=0.15)


def test_quality_is_evaluated_per_stratum(spark):
    rows = [(n, generate_prose(n, 60 + n), "en", "web") for n in range(300)]
    rows += [
        (n, generate_prose(n, n - 240).upper(), None, "telegrams")
        for n in range(300, 400)
    ]
    rows += [(400, generate_prose(0, 70), "en", "web")] * 500 + [
        (401, generate_prose(1, 20_000), "en", "web"),
        (402, generate_prose(2, 90), "fr"),
    ]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted = [
        generate_prose(3, 90).upper(),
        generate_prose(4, 90).replace(" ", "$$$ "),
        generate_prose(5, 90).replace(" ", " | "),
        "buy now " * 40,
    ]
    rows += [
        (500 + n, text, "en", "web")
        for n, text in enumerate([*corrupted, *EDGE_CASE_TEXTS])
    ] + [(None, corrupted[1], "fr")]
    docs = with_conflicting_columns(documents(spark, rows))
    verdicts = evaluate_quality(docs, min_group=20)
    actual = collect_sorted_rows(verdicts)
    assert [row["kept"] for row in actual] == [
        row[0] is not None and row[0] < 500 for row in rows
    ]
    assert [row["base_failed"] for row in actual] == [
        len(split_words(row[1])) < 50 or row[1] == corrupted[3] for row in rows
    ]
    assert all((row["distance"] is None) == row["base_failed"] for row in actual)
    filtered_df = filter_by_quality(docs, verdicts)
    assert filtered_df.columns == docs.columns and values(filtered_df, "doc_id") == [
        row[0] for row in rows[:902]
    ]


def test_near_duplicate_majority_does_not_bias_model(spark):
    # The near-duplicates are synthetic texts, deliberately corrupted for this test.
    near_duplicates = [f"{generate_prose(0, 400).upper()} {n}" for n in range(900)]
    verdicts = evaluate_quality(
        documents(
            spark, [*(generate_prose(n, 100) for n in range(100)), *near_duplicates]
        )
    )
    assert values(verdicts, "kept", by="doc_id") == [True] * 100 + [False] * 900


def test_small_corpus_falls_back_to_base_rules(spark):
    verdicts = evaluate_quality(
        documents(spark, [generate_prose(1, 50), generate_prose(2, 49)])
    )
    assert values(verdicts, "kept", "distance", by="doc_id") == [
        (True, None),
        (False, None),
    ]
    assert evaluate_quality(documents(spark, [])).collect() == []
