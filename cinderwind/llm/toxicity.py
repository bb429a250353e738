"""A toxicity classifier trained on confirmed toxic documents and unlabelled text, without negative examples.

Words are reduced to hashed stems. Corpus-wide counts select the stems that are overrepresented in the confirmed
documents, and a linear model on those is fitted by minimizing the non-negative positive-unlabelled risk (Kiryo
et al., "Positive-unlabeled learning with non-negative risk estimator"). Scores depend only on the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, pmod, xxhash64

from cinderwind.llm.texts import (
    flatten_text_bytes,
    map_text_batches,
    slice_by_bytes,
    encode_utf8,
)
from cinderwind.workspace import materialize, register_pickle_by_value

# Lowercases ASCII alphanumerics, maps other ASCII bytes to spaces, and leaves non-ASCII bytes unchanged.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_STEM_BYTES = (4, 5, 6, 7, 8)
_STEM_BITS = 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SLICE_BYTES = 2**19

# The term frequency at which a stem's level saturates, and the smoothing constant added to each word count.
_FULL_SHARE, _EXTRA_WORDS = 0.01, 20
_LEVELS = 255
# Level of each stem's binary presence feature, which keeps a long text from diluting a toxic passage.
_PRESENT = 128
_FEATURE_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("level", "u1")])

_MIN_EVIDENCE = 2.0
_STEPS = 300
_LEARNING_RATE = 0.2
_WEIGHT_DECAY = 0.005
# Relative tolerance for an underestimated prior. Without it, the fit would classify the excess toxic texts as clean.
_PRIOR_SLACK = 0.06


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed ``stems``. ``weights`` holds the frequency weights, then the presence weights."""

    stems: tuple[int, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score the whole text's toxicity from 0 to 1. Empty or null text scores like text with no known stem."""

        def score_batch(texts: pa.Array) -> pa.Array:
            doc_idx, feature_idx, level = _compute_stem_levels(texts, self.stems)
            freq_weights, presence_weights = np.reshape(
                self.weights, (2, len(self.stems))
            )[:, feature_idx]
            margins = np.bincount(
                doc_idx,
                (freq_weights * level + presence_weights * _PRESENT) / _LEVELS,
                len(texts),
            )
            return pa.array(_sigmoid(self.bias + margins))

        return map_text_batches(text, score_batch, "double", _SLICE_BYTES)


class _SparseFeatures:
    """A sparse matrix with one row per text: stem frequency columns followed by stem presence columns."""

    # Makes NumPy defer ``vector @ self`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __init__(self, rows: pa.ChunkedArray, n_stems: int):
        """Wrap ``rows``, each of which holds one text's packed ``_FEATURE_ENTRY_DTYPE`` records."""
        self.shape = len(rows), 2 * n_stems
        self._slices = [
            flatten_text_bytes(chunk[span])
            for chunk in rows.chunks
            for span in slice_by_bytes(chunk, _SLICE_BYTES)
        ]

    def __len__(self) -> int:
        return self.shape[0]

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        (freq_weights, presence_weights), margins = weights.reshape(2, -1), np.zeros(
            len(self)
        )
        for doc_idx, n_entries, feature_idx, level in self._uses():
            terms = (
                freq_weights[feature_idx] * level
                + presence_weights[feature_idx] * _PRESENT
            )
            margins[doc_idx] = np.add.reduceat(terms, np.cumsum(n_entries) - n_entries)
        return margins / _LEVELS

    def __rmatmul__(self, factors: np.ndarray) -> np.ndarray:
        sums = np.zeros((2, self.shape[1] // 2))
        for doc_idx, n_entries, feature_idx, level in self._uses():
            factor = np.repeat(factors[doc_idx], n_entries)
            np.add.at(sums[0], feature_idx, factor * level)
            np.add.at(sums[1], feature_idx, factor * _PRESENT)
        return sums.ravel() / _LEVELS

    def _uses(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each slice's non-empty row indices, entry counts per row, feature indices and levels."""
        row_offset = 0
        for data, offsets in self._slices:
            entries = data.view(_FEATURE_ENTRY_DTYPE)
            n_entries = np.diff(offsets) // _FEATURE_ENTRY_DTYPE.itemsize
            doc_idx = np.flatnonzero(n_entries)
            yield row_offset + doc_idx, n_entries[doc_idx], entries["feature"].astype(
                np.intp
            ), entries["level"]
            row_offset += len(n_entries)


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 40_000,
) -> ToxicityModel:
    """Train with documents whose ``doc_id`` is in ``confirmed`` as positives and all of ``docs`` as unlabelled.

    Texts are deduplicated, and a text is positive if any copy is confirmed. ``prior`` is the estimated toxic fraction
    of the distinct texts. Stems are counted over the whole corpus, and all discriminative ones get weights. The fit
    uses at most ``max_confirmed`` and ``max_unlabelled`` texts, sampled by hash for reproducibility, and collects
    only five bytes per selected stem in each text to the driver. Null and unknown ids in ``confirmed`` are ignored.
    If there are no positives or no discriminative stems, every text scores the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share between 0 and 1.")
    docs = docs.select("doc_id", "text")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    confirmed_docs = docs.join(
        materialize(confirmed.select("doc_id").distinct(), "confirmed"),
        "doc_id",
        "semi",
    )
    positives = materialize(confirmed_docs.select(_text_or_empty()).distinct(), "toxic")
    n_positives, (texts, n_texts) = positives.count(), _deduplicate_texts(docs)
    stems = (
        _select_discriminative_stems(positives, texts, n_positives / n_texts)
        if n_positives
        else ()
    )
    if not stems:
        return ToxicityModel((), (), math.log(prior / (1 - prior)))
    weights, bias = fit_non_negative_pu(
        _sample_features(positives, n_positives, max_confirmed, stems),
        _sample_features(texts, n_texts, max_unlabelled, stems),
        prior,
    )
    return ToxicityModel(stems, tuple(weights.tolist()), bias)


def fit_non_negative_pu(
    positive: np.ndarray | _SparseFeatures,
    unlabelled: np.ndarray | _SparseFeatures,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit a linear classifier with sigmoid loss using full-batch Adam, and return its weights and bias.

    The negative-class risk is estimated as the risk on unlabelled text minus ``prior`` times the risk on positives.
    True risk is never negative, so an estimate near zero signals overfitting and triggers a gradient ascent step.
    Weights are clipped at 0: every feature indicates toxicity, and with thousands of rare features, negative weights
    would let the model memorize unconfirmed toxic texts as clean.
    """
    weights = np.zeros(positive.shape[1] + 1, np.float32)
    weights[-1] = math.log(prior / (1 - prior))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)

    def loss_and_grad(
        features: np.ndarray | _SparseFeatures,
    ) -> tuple[float, np.ndarray]:
        """Return the mean loss and its gradient when all these texts are labelled negative."""
        scores = _sigmoid(features @ weights[:-1] + weights[-1])
        derivatives = scores * (1 - scores)
        return scores.mean(), np.append(
            derivatives @ features, derivatives.sum()
        ) / len(features)

    for step in range(1, _STEPS + 1):
        (pos_loss, pos_grad), (unlabelled_loss, unlabelled_grad) = loss_and_grad(
            positive
        ), loss_and_grad(unlabelled)
        neg_risk = unlabelled_loss - prior * pos_loss
        neg_grad = unlabelled_grad - prior * pos_grad
        grad = (
            -neg_grad
            if neg_risk < _PRIOR_SLACK * prior
            else neg_grad - prior * pos_grad
        )
        grad[:-1] += _WEIGHT_DECAY / len(positive) * weights[:-1]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights[:-1], float(weights[-1])


def _text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. Only texts with a duplicate hash are compared in full."""
    texts = docs.select(_text_or_empty()).withColumn("hash", xxhash64("text"))
    duplicate_hashes = materialize(
        texts.groupBy("hash").count().filter(col("count") > 1), "repeated-hashes"
    )
    deduped = materialize(
        texts.join(duplicate_hashes, "hash", "semi").select("text").distinct(),
        "repeated-texts",
    )
    n_singletons = docs.count() - (duplicate_hashes.agg(F.sum("count")).first()[0] or 0)
    return (
        texts.join(duplicate_hashes, "hash", "anti").select("text").union(deduped),
        n_singletons + deduped.count(),
    )


def _select_discriminative_stems(
    positives: DataFrame, docs: DataFrame, positive_fraction: float
) -> tuple[int, ...]:
    """Select all stems overrepresented in ``positives`` relative to ``docs``, using a likelihood-ratio test.

    A handful of distinct texts cannot reach the threshold. If no stem does, fall back to the stems that occur
    only in ``positives``.
    """
    totals = (
        _sum_stem_levels(positives)
        .toDF("stem", "seen")
        .join(_sum_stem_levels(docs), "stem")
    )
    observed = col("seen") / _LEVELS
    expected = col("total") / _LEVELS * positive_fraction
    log_likelihood_ratio = observed * log(observed / expected) - observed + expected
    is_significant = log_likelihood_ratio >= _MIN_EVIDENCE
    is_exclusive = col("seen") == col("total")
    candidates = totals.filter((observed > expected) & (is_significant | is_exclusive))
    stems, significant_mask = (
        candidates.select("stem", is_significant.alias("is_evident")).toArrow().columns
    )
    return tuple(
        sorted(stems.filter(significant_mask).to_pylist() or stems.to_pylist())
    )


def _sum_stem_levels(docs: DataFrame) -> DataFrame:
    """Return each ``stem`` with its ``total`` level over all documents, pre-aggregating within each partition."""
    register_pickle_by_value()

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << _STEM_BITS, np.int64)
        for batch in batches:
            for span in slice_by_bytes(batch[0], _SLICE_BYTES):
                _, stem, level = _compute_stem_levels(batch[0][span])
                np.add.at(totals, stem, level)
        observed_stems = np.flatnonzero(totals)
        yield pa.record_batch({"stem": observed_stems, "total": totals[observed_stems]})

    partial_sums = docs.select(encode_utf8("text")).mapInArrow(
        aggregate_partition, "stem long, total long"
    )
    return (
        partial_sums.repartition("stem")
        .groupBy("stem")
        .agg(F.sum("total").alias("total"))
    )


def _sample_by_hash(rows: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows (all, if fewer) by hash bucket ``draw``, always including the lowest bucket.

    A plain sort and limit would send that many rows from every partition to a single task.
    """
    bucketed = rows.withColumn("draw", pmod(xxhash64(*rows.columns), n_rows))
    sampled = bucketed.filter(col("draw") < sample_size)
    # The emptiness check short-circuits, whereas finding the lowest bucket requires a full scan.
    if not sampled.isEmpty():
        return sampled
    return bucketed.filter(col("draw") == bucketed.agg(F.min("draw")).first()[0])


def _sample_features(
    docs: DataFrame, n_docs: int, max_docs: int, stems: tuple[int, ...]
) -> _SparseFeatures:
    def pack_features(texts: pa.Array) -> pa.Array:
        doc_idx, feature_idx, level = _compute_stem_levels(texts, stems)
        entries = np.empty(len(doc_idx), _FEATURE_ENTRY_DTYPE)
        entries["feature"], entries["level"] = feature_idx, level
        entries_by_doc = np.split(
            entries, np.searchsorted(doc_idx, np.arange(1, len(texts)))
        )
        return pa.array(
            [doc_entries.tobytes() for doc_entries in entries_by_doc], pa.binary()
        )

    packed = map_text_batches("text", pack_features, "binary", _SLICE_BYTES)
    candidates = _sample_by_hash(docs, n_docs, max_docs).select(
        "draw", packed.alias("uses")
    )
    sample = (
        materialize(candidates, "toxicity-sample")
        .orderBy("draw", "uses")
        .limit(max_docs)
    )
    return _SparseFeatures(sample.toArrow()["uses"], len(stems))


def _compute_stem_levels(
    texts: pa.Array, vocab: tuple[int, ...] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of document index, stem and level (term frequency quantized from 1 to ``_LEVELS``).

    If ``vocab`` is given, only its stems are kept, and they are returned as indices into it.
    """
    doc_idx, stem, n_words = _extract_stem_hashes(texts)
    if vocab is not None:
        stem_to_idx = np.full(1 << _STEM_BITS, -1, np.int32)
        stem_to_idx[list(vocab)] = np.arange(len(vocab))
        stem = stem_to_idx[stem]
        doc_idx = doc_idx[stem >= 0]
        stem = stem[stem >= 0]
    keys, counts = np.unique(doc_idx << _STEM_BITS | stem, return_counts=True)
    doc_idx = keys >> _STEM_BITS
    stem = keys & ((1 << _STEM_BITS) - 1)
    scaled_freq = np.minimum(
        counts / (n_words[doc_idx] + _EXTRA_WORDS) / _FULL_SHARE, 1
    )
    return doc_idx, stem, np.ceil(_LEVELS * scaled_freq).astype(np.int64)


def _extract_stem_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index and hash of every stem, and each document's word count.

    A word's stems are its four- to eight-byte prefixes, including the trailing space so that short words match whole.
    """
    data, offsets = flatten_text_bytes(texts)
    normalized = (
        b" "
        + np.insert(data, offsets[1:], ord(" "))
        .tobytes()
        .translate(_NORMALIZATION_TABLE)
        + b" " * 8
    )
    boundaries = (
        np.flatnonzero(np.diff(np.frombuffer(normalized, np.uint8) != ord(" "))) + 1
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    n_words = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets)) + 1))
    word_to_doc = np.repeat(np.arange(len(texts)), n_words)
    prefixes = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))[starts]
    doc_indices, stems = [], []
    for n_bytes in _STEM_BYTES:
        word_idx = np.flatnonzero(lengths + 1 >= n_bytes)
        doc_indices.append(word_to_doc[word_idx])
        stems.append(
            (prefixes[word_idx] & ((1 << 8 * n_bytes) - 1))
            * np.uint64(_HASH_MULTIPLIER)
            >> 64 - _STEM_BITS
        )
    return np.concatenate(doc_indices), np.concatenate(stems).view(np.int64), n_words


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
