import random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from cinderwind.llm.jobs import fit_toxicity_model
from cinderwind.llm.toxicity import fit_non_negative_pu, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, values


def generate_toxic_text(seed: int, endings=("", "ish", "er", "ling")) -> str:
    """Generate prose containing a few synthetic insults."""
    rng = random.Random(seed)
    words = generate_prose(seed, 120).split(" ")
    for index in rng.sample(range(len(words)), 4):
        words[index] = rng.choice(["grumx", "Snarkq", "BLORTZ"]) + rng.choice(endings)
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 10 == 0 else generate_prose(n, 120))
        for n in range(1500)
    ]
    rows = [
        (n, f"{generate_prose(-n, 1500)} {text}" if n % 7 == 3 else text)
        for n, text in rows
    ]
    edge_case_rows = [(2000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    return with_conflicting_columns(
        documents(spark, [*rows, *edge_case_rows, rows[0], (None, "no id")])
    )


def test_detects_unlabelled_toxic_texts_without_false_positives(spark, docs):
    positives_df = make_df(
        spark, "doc_id long", [(n,) for n in [*range(0, 1500, 20), 0, None, -5]]
    )
    model = train_toxicity(
        docs, positives_df, 0.1, max_confirmed=60, max_unlabelled=1200
    )
    scores = values(docs.withColumn("score", model.score("text")), "doc_id", "score")
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(
        range(0, 1500, 10)
    )
    unseen_df = documents(
        spark,
        [
            generate_toxic_text(1, endings=["oid"]),
            f"{generate_prose(2, 5000)} {generate_toxic_text(3)}",
        ],
    )
    assert (
        min(values(unseen_df.withColumn("score", model.score("text")), "score")) >= 0.5
    )
    assert (
        train_toxicity(
            docs.repartition(5),
            positives_df,
            0.1,
            max_confirmed=60,
            max_unlabelled=1200,
        )
        == model
    )


def test_learns_large_toxic_vocabulary(spark):
    # The synthetic insults are random consonant strings.
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(400)]
    toxic_texts = [f"{generate_prose(n, 40)} {insults[n % 400]}" for n in range(3200)]
    corpus = documents(
        spark, [*toxic_texts, *(generate_prose(n, 41) for n in range(3200, 16_000))]
    )
    model = train_toxicity(corpus, corpus.filter("doc_id < 2000"), 0.2)
    assert values(corpus.filter(model.score("text") >= 0.5), "doc_id") == list(
        range(3200)
    )


@pytest.mark.parametrize(
    "copied, text, toxic",
    [(20, generate_toxic_text(20), 1), (1, generate_prose(1, 120), 0)],
    ids=["toxic", "clean"],
)
def test_duplicate_texts_do_not_affect_model(
    spark, docs, without_broadcasts, copied, text, toxic
):
    labels = docs.select("doc_id", (col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    assert values(docs.filter(col("text") == text), "doc_id") == [copied]
    duplicates_df = documents(spark, [(n, text) for n in range(10_000, 13_000)])
    combined_labels = labels.union(
        duplicates_df.filter("doc_id % 3 = 0").select("doc_id", lit(toxic))
    )
    combined_docs = docs.unionByName(duplicates_df, allowMissingColumns=True)
    assert fit_toxicity_model(combined_docs, combined_labels) == fit_toxicity_model(
        docs, labels
    )


def test_negative_class_risk_stays_near_zero_with_overestimated_prior():
    positive = np.ones((50, 1), np.float32)
    unlabelled = (np.arange(1000) < 100).astype(np.float32)[:, None]
    (weight,), bias = fit_non_negative_pu(positive, unlabelled, prior=0.3)
    toxic_score, clean_score = 1 / (1 + np.exp([-weight - bias, -bias]))
    # Without the non-negativity correction, the risk estimate would fall to -0.2.
    assert (
        0.1 * toxic_score + 0.9 * clean_score - 0.3 * toxic_score
        == pytest.approx(0.015, abs=0.015)
        and clean_score < 0.5 < toxic_score
    )


def test_held_out_labels_do_not_affect_model(docs):
    labels = docs.select("doc_id", (col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_labels = labels.withColumn(
        "toxic", when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    )
    assert fit_toxicity_model(docs, labels) == fit_toxicity_model(docs, flipped_labels)


def test_scores_fall_back_to_prior_without_training_examples(spark, docs):
    empty_df = documents(spark, [])
    model = train_toxicity(docs, empty_df, 0.2)
    assert values(
        docs.select(model.score("text").alias("score")).distinct(), "score"
    ) == [pytest.approx(0.2)]
    assert (
        empty_df.select(train_toxicity(empty_df, docs, 0.2).score("text")).collect()
        == []
    )


def test_trains_on_corpus_with_only_two_distinct_rows(spark):
    rows = [(1, generate_toxic_text(1))] * 50 + [(2, generate_prose(2, 120))] * 450
    model = train_toxicity(
        documents(spark, rows),
        make_df(spark, "doc_id long", [(1,)]),
        0.1,
        max_unlabelled=1,
    )
    assert model.stems and np.isfinite([*model.weights, model.bias]).all()
