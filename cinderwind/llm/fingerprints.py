"""Locality-sensitive hashing of whole texts: similar texts produce similar digests.

A five-byte window slides over the text, and six triplets per window are hashed into 128 buckets. The digest
stores the quartile of each bucket count in two bits, after a three-byte header: the logarithm of the length,
and the ratios of the first and second quartiles to the third. Based on Oliver et al., "TLSH - a locality
sensitive hash", but not compatible with TLSH digests. Hashing and comparison are row-wise and need no shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    conv,
    least,
    lit,
    shiftright,
    substring,
    when,
    zip_with,
)

from cinderwind.llm.texts import map_text_batches

N_BUCKETS = 128

_WINDOW = 5
# Each triplet is the window's first byte and the two at these offsets, so no two windows share a triplet.
_TRIPLETS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))
# Odd hash multipliers, one per triplet pattern. The top seven bits of the product are the bucket index.
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51)
_BLOCK_BYTES = 2**16

_HEADER_BYTES = 3
_LENGTH_STEPS_PER_DOUBLING = 4
_RATIO_STEPS = 16

# Cost per unit of difference in each header byte, and the maximum cost per byte.
_HEADER_COSTS = (2, 1, 1)
_MAX_HEADER_COST = 32
# Penalty for opposite quartiles, added to their distance of three.
_OPPOSITE_COST = 3
# Bucket counts of unrelated texts score 208 on average, so scores above this cap carry no information.
MAX_DIFFERENCE = 300

_LOW_BITS = 0x55555555


def fingerprint(text: Column | str) -> Column:
    """Compute the digest of a text as 70 hex digits.

    Trailing windows are zero-padded, so even a one-byte text has a digest. Empty or null text produces
    all zeros. A bucket count equal to a quartile boundary is assigned to the lower quartile.
    """
    return map_text_batches(
        text,
        lambda texts: pa.array(map(digest, texts.to_pylist()), pa.string()),
        "string",
    )


def difference(a: Column | str, b: Column | str) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DIFFERENCE``; null if either is null."""
    header_score = lit(0)
    for offset, cost in enumerate(_HEADER_COSTS):
        byte_diff = F.abs(
            _parse_hex_bytes(a, offset, 1) - _parse_hex_bytes(b, offset, 1)
        )
        header_score += least(byte_diff * cost, lit(_MAX_HEADER_COST))
    offsets = range(_HEADER_BYTES, _HEADER_BYTES + N_BUCKETS // 4, 4)
    codes_a, codes_b = (
        array(*(_parse_hex_bytes(column, offset, 4) for offset in offsets))
        for column in (a, b)
    )
    return aggregate(
        zip_with(codes_a, codes_b, _code_difference),
        header_score,
        lambda acc, x: acc + x,
        lambda total: when(total > MAX_DIFFERENCE, MAX_DIFFERENCE).otherwise(total),
    )


def digest_similarity(a: Column | str, b: Column | str) -> Column:
    """Return the similarity of two digests, from 0 to 1 (identical)."""
    return 1 - difference(a, b) / MAX_DIFFERENCE


def digest(text: bytes) -> str:
    counts = count_triplets(text)
    quartiles = np.sort(counts)[N_BUCKETS // 4 - 1 : -1 : N_BUCKETS // 4]
    codes = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    log_length = round(_LENGTH_STEPS_PER_DOUBLING * math.log2(1 + len(text)))
    ratios = _RATIO_STEPS * quartiles[:2] // max(quartiles[2], 1)
    return bytes([log_length, *ratios.tolist(), *codes.tolist()]).hex()


def count_triplets(text: bytes) -> np.ndarray:
    padded = np.frombuffer(text + bytes(_WINDOW - 1), np.uint8)
    counts = np.zeros(N_BUCKETS, np.int64)
    for start in range(0, len(text), _BLOCK_BYTES):
        block = padded[start : start + _BLOCK_BYTES + _WINDOW - 1].astype(np.uint32)
        n_windows = len(block) - _WINDOW + 1
        high, middle = block[:n_windows] << 16, block << 8
        for (second, third), multiplier in zip(_TRIPLETS, _MULTIPLIERS):
            triplets = (
                high
                | middle[second : second + n_windows]
                | block[third : third + n_windows]
            )
            counts += np.bincount(
                triplets * np.uint32(multiplier) >> 25, minlength=N_BUCKETS
            )
    return counts


def _parse_hex_bytes(
    hex_digits: Column | str, byte_offset: int, n_bytes: int
) -> Column:
    return conv(substring(hex_digits, 2 * byte_offset + 1, 2 * n_bytes), 16, 10).cast(
        "long"
    )


def _code_difference(a: Column, b: Column) -> Column:
    """Compute the total cost of sixteen pairs of packed two-bit codes using bitwise operations."""
    diff_bits = a.bitwiseXOR(b)
    low_bits = diff_bits.bitwiseAND(_LOW_BITS)
    high_bits = shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS)
    # Both bits flip between opposite codes (0, 3) and between adjacent codes (1, 2); only the latter have unequal bits.
    both_flipped = low_bits.bitwiseAND(high_bits)
    n_adjacent = bit_count(both_flipped.bitwiseAND(a.bitwiseXOR(shiftright(a, 1))))
    distance = bit_count(low_bits) + 2 * bit_count(high_bits) - 2 * n_adjacent
    return distance + _OPPOSITE_COST * (bit_count(both_flipped) - n_adjacent)
