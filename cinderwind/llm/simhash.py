"""Near-duplicate detection using connected components of SimHash fingerprints within a small Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from cinderwind.llm.hamming import N_BITS, find_hamming_components
from cinderwind.llm.identity import document_key, deduplicate_by_key, partition_salt
from cinderwind.llm.texts import map_text_batches
from cinderwind.operators.skew import salted_join
from cinderwind.workspace import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash as a long: the bits set in over half of the XXH64 hashes of the text's word shingles.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text with fewer than ``shingle_words``
    words forms a single shingle. A null text or one with no words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()),
            pa.int64(),
        )

    return map_text_batches(text, fingerprint_batch, "long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, so all texts without words share a component.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null.
    """
    fingerprints, representatives = _find_representatives(
        docs, shingle_words, max_distance
    )
    joined = salted_join(
        fingerprints,
        representatives.drop("key"),
        ["fingerprint"],
        spread_by=["key", partition_salt()],
    )
    return joined.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row per ``find_near_duplicate_groups`` component, choosing the lowest id."""
    _, representatives = _find_representatives(docs, shingle_words, max_distance)
    keys_to_keep = representatives.filter(col("key") == col("leader")).select("key")
    return (
        deduplicate_by_key(docs, document_key())
        .join(keys_to_keep, "key", "semi")
        .select("row.*")
    )


def _find_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and a lookup table of representatives.

    The lookup table maps each fingerprint to its minimum ``key`` and its component's minimum key (``leader``).
    """
    hashed = docs.select(
        document_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
    )
    hashed = materialize(hashed, "simhashes")
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct-simhashes",
    )
    components = materialize(
        distinct.join(find_hamming_components(distinct, max_distance), "fingerprint"),
        "linked",
    )
    min_keys = materialize(
        components.groupBy("component").agg(F.min("key").alias("leader")), "leaders"
    )
    lookup = salted_join(
        components, min_keys, ["component"], spread_by=["fingerprint"]
    ).select("fingerprint", "leader")
    return hashed, distinct.join(lookup, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "key")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    n_shingles = len(words) - width + 1
    votes = np.zeros(N_BITS, np.int64)
    for _ in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        votes += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, N_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * votes > n_shingles, bitorder="little").view("<i8")[0])
