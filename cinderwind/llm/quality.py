"""Quality filtering: two fixed rules, followed by statistical outlier removal per language and source."""

from __future__ import annotations

import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    isnull,
    lit,
    log,
    rint,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from cinderwind.llm.identity import document_key, partition_salt, join_decisions
from cinderwind.llm.robust import (
    BLOCK_VECTORS,
    chi_square_quantile,
    fit_strata,
    squared_mahalanobis_distance,
)
from cinderwind.llm.texts import map_text_batches
from cinderwind.operators.skew import salted_join
from cinderwind.workspace import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "top_word_count",
)
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_WHITE_SPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)

# Each entry is (numerator, denominator, minimum standard deviation of the ratio's square root). Most of these
# ratios are near zero in clean prose, so the minimum standard deviation effectively sets the outlier threshold.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_capitals", "word_chars", 0.04),
    ("n_dup_lines", "n_lines", 0.2),
    ("n_repeat_words", "n_words", 0.15),
    ("top_word_count", "n_words", 0.04),
)
_MIN_WORD_LENGTH_SPREAD = 0.06
# Round vectors so that near-duplicates, like exact duplicates, usually share a vector and signature and count once.
_DECIMALS = 2
_CORPUS_STRATUM = ""


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct of the ``STATISTICS`` and a ``signature``, all 0 for an empty or null text.

    ``word_chars`` counts the code points in words. Only non-blank lines are counted, and a line is a duplicate if it
    equals an earlier one. ``n_repeat_words`` counts the words covered by any repeated word trigram. The signature
    hashes the lexicographically largest trigram, which near-duplicates usually share and unrelated texts do not.
    """
    names = [*STATISTICS, "signature"]

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            np.array(
                [_count_text_features(text) for text in texts.to_pylist()]
            ).T.copy(),
            names,
        )

    return map_text_batches(
        text, compute_batch_statistics, ", ".join(f"{name} long" for name in names)
    )


def evaluate_quality(
    docs: DataFrame,
    level: float = 0.9999,
    min_group: int = 60,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, statistics, ``base_failed``, Mahalanobis ``distance`` and ``kept`` flag.

    A text fails the base rules if it has too few words (including empty and null texts) or too many in repeated
    trigrams. Such texts get a null distance and are excluded from the fit. Other texts are kept if their squared
    distance from their (language, source) group is within the chi-square quantile at ``level``. Null is a regular
    group value. Groups with fewer than ``min_group`` distinct texts fall back to the corpus-wide model; if the corpus
    is also too small, the distance is null and the text is kept. Duplicates count once in the fit and all get the
    same decision.
    """
    stats = docs.select(
        _quality_key().alias("key"), compute_text_statistics("text").alias("counts")
    )
    stats = materialize(stats.select("key", "counts.*"), "text-statistics")
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    features = stats.withColumns(
        {
            "base_failed": base_failed,
            "vector": when(~base_failed, _feature_vector()),
            "stratum": col("key.group"),
        }
    )

    min_stddevs = [
        _MIN_WORD_LENGTH_SPREAD,
        *(min_stddev for _, _, min_stddev in _RATIO_FEATURES),
    ]
    both_strata = explode(array("stratum", lit(_CORPUS_STRATUM)))
    vectors = features.filter(~base_failed).select(
        both_strata.alias("stratum"), "vector", "signature"
    )
    models = fit_strata(vectors, min_stddevs, min_group, block_vectors)
    distance = sqrt(
        squared_mahalanobis_distance(col("vector"), col("model"), len(min_stddevs))
    )
    is_inlier = coalesce(
        col("distance") ** 2 <= chi_square_quantile(level, len(min_stddevs)), lit(True)
    )
    return (
        salted_join(
            features,
            models,
            ["stratum"],
            spread_by=["key", partition_salt()],
            how="left",
        )
        .withColumn("model", coalesce("model", _get_corpus_model(models)))
        .select(
            "key.document.doc_id",
            "key",
            *STATISTICS,
            "base_failed",
            distance.alias("distance"),
        )
        .withColumn("kept", ~col("base_failed") & is_inlier)
    )


def filter_by_quality(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` marked as kept, with all their columns."""
    rejected = decisions.filter(~col("kept")).select("key", "kept").distinct()
    return (
        join_decisions(docs, _quality_key(), rejected)
        .filter(isnull("kept"))
        .select("row.*")
    )


def _quality_key() -> Column:
    return struct(
        document_key().alias("document"),
        to_json(array("lang", "source")).alias("group"),
    )


def _feature_vector() -> Column:
    """Return the log of the mean word length and the square roots of the ratios, which are closer to Gaussian."""
    word_length = log(try_divide("word_chars", "n_words"))
    ratios = (
        sqrt(try_divide(numerator, denominator))
        for numerator, denominator, _ in _RATIO_FEATURES
    )
    return array(
        *(
            rint(value * 10**_DECIMALS) / 10**_DECIMALS
            for value in (word_length, *ratios)
        )
    )


def _get_corpus_model(models: DataFrame) -> Column:
    row = (
        models.filter(col("stratum") == _CORPUS_STRATUM)
        .select(to_json("model"))
        .first()
    )
    return from_json(
        lit(row[0] if row else None).cast("string"), models.schema["model"].dataType
    )


def _count_text_features(text: bytes) -> tuple[int, ...]:
    words = text.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITE_SPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(text) - len(text.translate(None, _CAPITALS)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(trigrams),
        max(Counter(words).values(), default=0),
        zlib.crc32(b" ".join(max(trigrams, default=()))),
    )


def _count_repeated_words(trigrams: list[tuple[bytes, ...]]) -> int:
    occurrences = Counter(trigrams)
    if len(occurrences) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(occurrences.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, np.ones(3)))
