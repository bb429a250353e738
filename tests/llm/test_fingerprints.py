import random

import numpy as np

from cinderwind.llm import fingerprints
from cinderwind.llm.fingerprints import (
    MAX_DIFFERENCE,
    difference,
    digest,
    fingerprint,
    digest_similarity,
    count_triplets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, values


def reference_difference(a: str, b: str) -> int:
    a, b = bytes.fromhex(a), bytes.fromhex(b)
    header_distance = sum(
        min(weight * abs(x - y), 32) for weight, x, y in zip((2, 1, 1), a, b)
    )
    code_diffs = [
        abs((x >> shift & 3) - (y >> shift & 3))
        for x, y in zip(a[3:], b[3:])
        for shift in (0, 2, 4, 6)
    ]
    return min(
        header_distance + sum(6 if diff == 3 else diff for diff in code_diffs),
        MAX_DIFFERENCE,
    )


def test_every_triplet_is_counted_once_across_blocks(monkeypatch):
    text = generate_prose(1, 60).encode()
    padded, expected = text + bytes(4), [0] * 128
    for start in range(len(text)):
        for (second, third), multiplier in zip(
            fingerprints._TRIPLETS, fingerprints._MULTIPLIERS
        ):
            triplet = int.from_bytes(
                bytes(padded[start + offset] for offset in (0, second, third)), "big"
            )
            expected[triplet * multiplier % 2**32 // 2**25] += 1
    monkeypatch.setattr(fingerprints, "_BLOCK_BYTES", 37)
    assert count_triplets(text).tolist() == expected


def test_digest_codes_match_triplet_count_quartiles():
    text = generate_prose(2, 20_000).encode()
    codes = np.array(
        [
            byte >> shift & 3
            for byte in bytes.fromhex(digest(text))[3:]
            for shift in (6, 4, 2, 0)
        ]
    )
    assert (np.diff(codes[np.argsort(count_triplets(text))]) >= 0).all()
    assert all(abs(n - 32) <= 1 for n in np.bincount(codes))


def test_fingerprint_handles_edge_case_and_duplicate_texts(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2))
    actual = values(
        docs.withColumn("digest", fingerprint("text")), "digest", by="doc_id"
    )
    assert actual == [digest((text or "").encode()) for text in EDGE_CASE_TEXTS * 2]
    assert (
        actual[0] == actual[1] == "0" * 70
        and len(set(actual)) == len(EDGE_CASE_TEXTS) - 1
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_difference_matches_reference_and_is_capped(spark):
    rng = random.Random(3)
    digests = [rng.randbytes(35).hex() for _ in range(40)] + [
        digest(generate_prose(n, 50 * n).encode()) for n in range(20)
    ]
    pairs = [
        *zip(digests, digests[1:]),
        ("00" * 35, "ff" * 35),
        (digests[0], digests[0]),
    ]
    rows = [(n, *pair) for n, pair in enumerate([*pairs, (None, "00" * 35)])]
    pairs_df = make_df(spark, "n int, a string, b string", rows)
    actual = values(pairs_df.withColumn("score", difference("a", "b")), "score", by="n")
    assert actual == [*(reference_difference(*pair) for pair in pairs), None]
    assert actual[-3:-1] == [MAX_DIFFERENCE, 0]


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_prose(4, 600)
    replacement = generate_prose(5, 600)
    variants = [
        text[: len(text) - n] + replacement[:n]
        for n in (0, 100, len(text) // 2, len(text))
    ]
    pairs_df = make_df(
        spark,
        "n int, a string, b string",
        [(n, text, variant) for n, variant in enumerate(variants)],
    )
    identical, lightly_edited, half_replaced, fully_replaced = values(
        pairs_df.withColumn("x", digest_similarity(fingerprint("a"), fingerprint("b"))),
        "x",
        by="n",
    )
    assert 1 == identical > lightly_edited > half_replaced > fully_replaced >= 0
