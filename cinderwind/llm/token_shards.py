"""Searchable shards of a tokenized corpus, each a compressed file containing a wavelet matrix of its token ids.

Each shard is a single-row zstd Parquet file, so Spark's writer handles the commit and any Hadoop file system can
store it. The row contains the bit planes, the document ids and each document's end offset. Documents never span
shards, and the shards form one token sequence when ordered by ``part`` and ``start_in_part``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    exists,
    from_json,
    lit,
    spark_partition_id,
)
from tokenizers import Tokenizer

from cinderwind.llm.fragments import (
    FragmentCache,
    split_into_fragments,
    cache_per_worker,
    starts_at_boundary,
)
from cinderwind.llm.identity import document_key
from cinderwind.llm.ordering import sort_into_partitions, with_partition_offsets
from cinderwind.llm.texts import flatten_text_bytes, slice_by_bytes, encode_utf8
from cinderwind.llm.wavelet import WaveletMatrix, build_bit_planes
from cinderwind.workspace import register_pickle_by_value

SHARD_TOKENS = 2**22

_SCHEMA = "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_ends array<long>, planes array<binary>"
_FRAGMENTS_PER_CALL = 512


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize the texts, append ``eos_id`` to each, and write them to a new directory in ``doc_id`` order.

    A shard ends after the document that brings it to at least ``shard_tokens`` tokens, however long that document
    is. An empty or null text produces only the EOS token. Null ids sort last, ties on id are broken by text hash,
    and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(spark, tokenizer_path, TokenEncoder)
    register_pickle_by_value()

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        n_bits = max(encoder.highest_id, eos_id).bit_length()
        start = 0
        for shard_rows in _group_into_shards(
            _encode_rows(batches, encoder), shard_tokens
        ):
            partition_ids, doc_ids, tokens = zip(*shard_rows)
            text_ends = np.cumsum([len(ids) for ids in tokens])
            sequence = np.insert(np.concatenate(tokens), text_ends, eos_id)
            shard = {
                "part": pa.array(partition_ids[:1], pa.int32()),
                "start_in_part": [start],
                "n_tokens": [len(sequence)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_ends": [text_ends + np.arange(1, len(shard_rows) + 1)],
                "planes": [build_bit_planes(sequence, n_bits)],
            }
            yield pa.record_batch(shard)
            start += len(sequence)

    ordered = sort_into_partitions(docs.select("doc_id", "text"), [document_key()])
    shards = ordered.select(
        spark_partition_id(), "doc_id", encode_utf8("text")
    ).mapInArrow(build_shards, _SCHEMA)
    shards.write.option("maxRecordsPerFile", 1).option(
        "parquet.enable.dictionary", False
    ).parquet(path, compression="zstd")
    return TokenShards(spark, path)


@dataclass(frozen=True)
class TokenShards:
    """Reads and searches a directory of shards, each within one task. Positions are offsets from the corpus start."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""

        def unpack_documents(shard: _Shard) -> Iterator[Mapping]:
            bounds = np.concatenate([[0], shard.doc_ends])
            ids = shard.matrix.to_array().astype("<u4")
            buffers = [
                None,
                pa.py_buffer((ids.itemsize * bounds).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": pa.Array.from_buffers(pa.binary(), len(shard.doc_ids), buffers),
            }

        return _map_shards(
            self._shards(),
            unpack_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each distinct ``position``, omitting out-of-range positions.

        Bit planes are read only for shards that contain a requested position, so at most one shard per position.
        """
        targets = np.unique(np.array(positions, np.int64))
        shards = self._shards()
        targets_col = from_json(lit(str(targets.tolist())), "array<long>")
        has_target = exists(
            targets_col,
            lambda pos: (pos - col("start")).between(0, col("n_tokens") - 1),
        )
        parts, starts = (
            shards.filter(has_target)
            .agg(collect_set("part"), collect_set("start_in_part"))
            .first()
        )
        candidate_shards = shards.filter(
            col("part").isin(parts) & col("start_in_part").isin(starts)
        )

        def look_up_tokens(shard: _Shard) -> Iterator[Mapping]:
            shard_targets = targets[
                (targets >= shard.start) & (targets < shard.start + shard.matrix.length)
            ]
            yield {
                "position": shard_targets,
                "token_id": shard.matrix.access(shard_targets - shard.start),
            }

        return _map_shards(
            candidate_shards, look_up_tokens, "position long, token_id long"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` for each distinct ``token_id``."""
        target_ids = np.unique(np.array(token_ids, np.int64))

        def count_occurrences(shard: _Shard) -> Iterator[Mapping]:
            yield {
                "token_id": target_ids,
                "n": np.fromiter(
                    map(shard.matrix.count, target_ids.tolist()), np.int64
                ),
            }

        shard_counts = _map_shards(
            self._shards(), count_occurrences, "token_id long, n long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the ``position``, ``doc_id`` and in-document ``offset`` of every occurrence of each ``token_id``."""
        target_ids = sorted(set(token_ids))

        def find_occurrences(shard: _Shard) -> Iterator[Mapping]:
            doc_starts = np.concatenate([[0], shard.doc_ends])
            for token_id in target_ids:
                local_positions = shard.matrix.positions(token_id)
                doc_indices = np.searchsorted(shard.doc_ends, local_positions, "right")
                yield {
                    "token_id": np.full(len(local_positions), token_id),
                    "position": shard.start + local_positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": local_positions - doc_starts[doc_indices],
                }

        return _map_shards(
            self._shards(),
            find_occurrences,
            "token_id long, position long, doc_id long, offset long",
        )

    def _shards(self) -> DataFrame:
        shards = with_partition_offsets(
            self.spark.read.schema(_SCHEMA).parquet(self.path), col("n_tokens")
        )
        return shards.withColumn("start", col("part_start") + col("start_in_part"))


class TokenEncoder:
    """Per-worker encoder that caches each fragment's token ids to avoid tokenizing it again."""

    def __init__(self, definition: str):
        # Each task has one core, so prevent the tokenizer from starting a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = FragmentCache(self._encode_fragments, pa.large_binary())
        n_bytes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for (
            token_id,
            special_token,
        ) in self._tokenizer.get_added_tokens_decoder().items():
            n_bytes[token_id] = len(special_token.content.encode())
        self.highest_id = max(n_bytes)
        self._n_bytes = np.array(
            [n_bytes.get(token_id, 0) for token_id in range(self.highest_id + 1)]
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        fragments, text_offsets = split_into_fragments(texts)
        packed, offsets = flatten_text_bytes(self._memo.look_up(fragments))
        ids = packed.view(np.uint32)
        return np.split(ids, offsets[text_offsets[1:-1]] // ids.itemsize)

    def _encode_fragments(self, fragments: list[bytes]) -> Iterator[bytes]:
        """Yield each fragment's token ids, concatenating inputs where the tokenizer is guaranteed to split them."""
        starts = [
            i
            for i, frag in enumerate(fragments)
            if i % _FRAGMENTS_PER_CALL == 0 or not starts_at_boundary(frag)
        ]
        for start, stop in pairwise([*starts, len(fragments)]):
            batch = fragments[start:stop]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [b"".join(batch).decode()], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32)
            ends = np.searchsorted(
                self._n_bytes[ids].cumsum(), list(accumulate(map(len, batch))), "right"
            )
            yield from (
                ids[begin:end].tobytes() for begin, end in pairwise([0, *ends.tolist()])
            )


class _Shard:
    def __init__(self, start, n_tokens, doc_ids, doc_ends, planes):
        self.start = start.as_py()
        self.doc_ids = doc_ids.values
        self.doc_ends = doc_ends.values.to_numpy()
        self.matrix = WaveletMatrix(planes.as_py(), n_tokens.as_py())


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], Iterator[Mapping]], schema: str
) -> DataFrame:
    register_pickle_by_value()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield from map(pa.record_batch, func(_Shard(*row)))

    return shards.select(
        "start", "n_tokens", "doc_ids", "doc_ends", "planes"
    ).mapInArrow(process_partition, schema)


def _encode_rows(
    batches: Iterable[pa.RecordBatch], encoder: TokenEncoder
) -> Iterator[tuple]:
    for batch in batches:
        partition_ids, doc_ids, texts = batch.columns
        for chunk in slice_by_bytes(texts):
            yield from zip(
                partition_ids[chunk].to_pylist(),
                doc_ids[chunk].to_pylist(),
                encoder.encode(texts[chunk]),
            )


def _group_into_shards(
    rows: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    shard_rows, n_tokens = [], 0
    for partition_id, doc_id, ids in rows:
        shard_rows.append((partition_id, doc_id, ids))
        n_tokens += len(ids) + 1
        if n_tokens >= shard_tokens:
            yield shard_rows
            shard_rows, n_tokens = [], 0
    if shard_rows:
        yield shard_rows
