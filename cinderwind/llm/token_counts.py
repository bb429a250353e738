"""Exact BPE token counts without materializing tokens: a word's count is its byte length minus its merge count."""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from cinderwind.llm.fragments import (
    FragmentCache,
    split_into_fragments,
    cache_per_worker,
)
from cinderwind.llm.texts import map_text_batches

# Latin letters with an optional leading space form a single word, so most fragments can skip pre-tokenization.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# A heap entry packs a pair's merge rank into the high bits and its left symbol's position into the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def token_count(
    spark: SparkSession, text: Column | str, tokenizer_path: str | None = None
) -> Column:
    """Count the tokens that a byte-level BPE tokenizer produces for the full text.

    No BOS or EOS tokens are added, a special token in the text counts as one token, and an empty or null
    text has zero tokens. The fixed-size vocabulary is broadcast; rows are not shuffled.
    """
    get_counter = cache_per_worker(spark, tokenizer_path, TokenCounter)
    return map_text_batches(text, lambda texts: get_counter().count(texts), "long")


class TokenCounter:
    """Per-worker token counter that caches each fragment's count to avoid repeating BPE merges."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._symbol_of = config["model"]["vocab"]
        # Reserve a sentinel symbol that never merges, to mark word boundaries and removed positions.
        self._ranks_after = [{} for _ in range(max(self._symbol_of.values()) + 2)]
        self._merged = []
        for rank, pair in enumerate(config["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks_after[self._symbol_of[left]][self._symbol_of[right]] = (
                rank << _POSITION_BITS
            )
            self._merged.append(self._symbol_of[left + right])
        self._byte_symbols = [self._symbol_of[char] for char in _byte_alphabet()]
        special_tokens = sorted(
            (token["content"] for token in config.get("added_tokens", [])),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._memo = FragmentCache(
            lambda fragments: map(self._count_fragment, fragments), pa.int64()
        )

    def count(self, texts: pa.Array) -> pa.Array:
        fragments, text_offsets = split_into_fragments(texts)
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(self._memo.look_up(fragments).to_numpy())]
        )
        return pa.array(np.diff(cumulative_counts[text_offsets]))

    def _count_fragment(self, fragment: bytes) -> int:
        if _PLAIN_WORD.fullmatch(fragment.decode()):
            return len(fragment) - self._count_merges(
                [self._byte_symbols[byte] for byte in fragment]
            )
        segments = self._special.split(fragment.decode())
        total = len(segments) - 1
        for segment in segments:
            for word, _ in self._splitter.pre_tokenize_str(segment):
                total += len(word) - self._count_merges(
                    [self._symbol_of[char] for char in word]
                )
        return total

    def _count_merges(self, symbols: list[int]) -> int:
        """Count BPE merges, always merging the lowest-ranked adjacent pair, leftmost first on ties.

        Symbols are stored in a doubly linked list and candidate pairs in a min-heap, so even a multi-megabyte word
        takes O(n log n) time. Entries invalidated by a merge stay in the heap and are skipped when popped.
        """
        ranks_after = self._ranks_after
        length = len(symbols)
        sentinel = len(self._ranks_after) - 1
        symbols.append(sentinel)
        prev_index = list(range(-1, length))
        next_index = list(range(1, length + 1))
        heap = [
            rank | i
            for i in range(length)
            if (rank := ranks_after[symbols[i]].get(symbols[i + 1])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            right = next_index[left]
            if ranks_after[symbols[left]].get(symbols[right]) != entry - left:
                continue
            n_merges += 1
            merged = symbols[left] = self._merged[entry >> _POSITION_BITS]
            symbols[right] = sentinel
            predecessor = prev_index[left]
            successor = next_index[right]
            next_index[left], prev_index[successor] = successor, left
            if (rank := ranks_after[symbols[predecessor]].get(merged)) is not None:
                heappush(heap, rank | predecessor)
            if (rank := ranks_after[merged].get(symbols[successor])) is not None:
                heappush(heap, rank | left)
        return n_merges


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise the next unused one above U+00FF."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(char for char in alphabet if ord(char) > 255))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]
