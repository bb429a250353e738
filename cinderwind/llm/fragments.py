"""Split texts at guaranteed byte-level BPE token boundaries, so each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from cinderwind.llm.texts import flatten_text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ASCII_WORD_BYTES = (string.ascii_letters + string.digits).encode()
# UTF-8 lead bytes that never start a whitespace character.
_NON_SPACE_LEAD_BYTES = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_WORD_START_BYTES = _ASCII_WORD_BYTES + _NON_SPACE_LEAD_BYTES
_STARTS_WORD = np.isin(np.arange(256), list(_WORD_START_BYTES))
_ENDS_WORD = np.isin(np.arange(256), list(_ASCII_WORD_BYTES))

_MEMO_FRAGMENTS = 600_000
_MEMO_FRAGMENT_BYTES = 40

Tool = TypeVar("Tool")


def cache_per_worker(
    spark: SparkSession, path: str | None, build: Callable[[str], Tool]
) -> Callable[[], Tool]:
    """Return a getter for ``build(read_tokenizer(...))``, built once per Python worker and reused across tasks.

    Only the vocabulary, whose size does not depend on the data, is broadcast.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": read_tokenizer(spark, path)}
    )

    def get_or_build() -> Tool:
        if "tool" not in broadcast_state.value:
            broadcast_state.value["tool"] = build(broadcast_state.value["definition"])
        return broadcast_state.value["tool"]

    return get_or_build


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read a byte-level BPE tokenizer's JSON, by default from ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Local paths are read on the driver, and URIs with a scheme are read through Spark. Raises ``ValueError``
    if splitting text into fragments could change the tokenizer's output.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if "://" in path:
        definition = spark.read.text(path, wholetext=True).first().value
    else:
        with open(path, encoding="utf-8") as file:
            definition = file.read()
    if not _supports_fragment_splitting(json.loads(definition)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return definition


def split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the fragments of all texts in order, and the fragment offsets that delimit each text.

    The pre-tokenizer always splits before a word's leading space or newline, and between a word and a trailing
    period or comma. Texts are split at those boundaries; a fragment may contain further token boundaries.
    """
    data, text_offsets = flatten_text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_indices = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    is_boundary[whitespace_indices] = _STARTS_WORD[data[whitespace_indices + 1]]
    # Ignore the lookahead from a text's last byte, since it reads into the next text.
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = _ENDS_WORD[data[before_punctuation]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int64, copy=False)
    fragments = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return fragments, np.searchsorted(offsets, text_offsets)


def starts_at_boundary(fragment: bytes) -> bool:
    """Return whether the fragment starts at a split boundary regardless of the preceding text."""
    return (
        len(fragment) > 1 and fragment[0] in b" \n" and fragment[1] in _WORD_START_BYTES
    )


class FragmentCache:
    """Memoize ``compute`` per fragment, passing cache misses to it as valid UTF-8.

    The cache holds a bounded number of short fragments. It never evicts, since frequent fragments appear early.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable], result_type: pa.DataType
    ):
        self._compute = compute
        self._result_type = result_type
        self._known = {}

    def look_up(self, fragments: pa.Array) -> pa.Array:
        encoded = fragments.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, distinct))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        computed = self._compute(
            [
                distinct[index].decode(errors="replace").encode()
                for index in miss_indices
            ]
        )
        for index, result in zip(miss_indices, computed):
            results[index] = result
            if (
                len(self._known) < _MEMO_FRAGMENTS
                and len(distinct[index]) <= _MEMO_FRAGMENT_BYTES
            ):
                self._known[distinct[index]] = result
        return pa.array(results, self._result_type).take(encoded.indices)


def _supports_fragment_splitting(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(name) for name in unsupported_options)
        and not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(map(_is_single_fragment, definition.get("added_tokens", [])))
    )


def _is_single_fragment(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token.get(name) for name in ("single_word", "lstrip", "rstrip")
    )
    padded_token = pa.array([f" {added_token['content']}a".encode()])
    return not is_context_sensitive and len(split_into_fragments(padded_token)[0]) == 1
