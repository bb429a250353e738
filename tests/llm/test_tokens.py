import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinderwind.llm import fragments
from cinderwind.llm.fragments import DEFAULT_TOKENIZER, read_tokenizer
from cinderwind.llm.texts import slice_by_bytes
from cinderwind.llm.token_counts import TokenCounter, token_count
from cinderwind.llm.token_shards import TokenEncoder, write_token_shards
from cinderwind.llm.wavelet import WaveletMatrix, build_bit_planes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import values

PIECES = [
    *" \n\t\r.,'!<|>aZé7ß漢🔥\x00\x1c\x85\xa0 　²×",
    "  ",
    "'s",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]
TRICKY_TEXT = st.lists(
    st.sampled_from(PIECES) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return TokenCounter(tokenizer_file.read_text())


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return TokenEncoder(tokenizer_file.read_text())


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TRICKY_TEXT, min_size=1, max_size=5))
def test_token_counts_and_ids_match_reference_tokenizer(
    counter, encoder, library_ids, texts
):
    text_bytes = pa.array([text.encode() for text in texts])
    expected = [library_ids(text) for text in texts]
    assert counter.count(text_bytes).to_pylist() == [len(ids) for ids in expected]
    assert [ids.tolist() for ids in encoder.encode(text_bytes)] == expected


def test_trailing_whitespace_is_tokenized_independently_of_next_text(
    counter, encoder, library_ids
):
    texts = ["", "  ", "a", "a\n\n", "", "the end \n", "7."]
    text_bytes = pa.array([text.encode() for text in texts])
    expected = [library_ids(text) for text in texts]
    assert counter.count(text_bytes).to_pylist() == [len(ids) for ids in expected]
    assert [ids.tolist() for ids in encoder.encode(text_bytes)] == expected


def test_batching_and_full_cache_do_not_affect_counts(
    tokenizer_file, library_ids, monkeypatch
):
    monkeypatch.setattr(fragments, "_MEMO_FRAGMENTS", 20)
    counter = TokenCounter(tokenizer_file.read_text())
    texts = [generate_prose(n, 10 * n) for n in range(30)]
    text_bytes = pa.array([text.encode() for text in texts])
    counts = [
        n
        for batch in slice_by_bytes(text_bytes, 1000)
        for n in counter.count(text_bytes[batch]).to_pylist()
    ]
    assert counts == [len(library_ids(text)) for text in texts]


def test_edge_case_texts_are_counted_without_truncation(
    spark, library_ids, tokenizer_file
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        generate_prose(1, 30_000),
        "a  <|endoftext|> b",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    counts_df = docs.withColumn(
        "n", token_count(spark, "text", tokenizer_file.as_uri())
    )
    assert values(counts_df, "n", by="doc_id") == [
        len(library_ids(text)) for text in texts
    ]
    assert documents(spark, []).select(token_count(spark, "text")).collect() == []


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(spark, str(tokenizer_file.with_name("word_bpe_49k.json")))


@pytest.mark.parametrize(
    ("length", "n_bits"), [(0, 3), (1, 1), (512, 4), (1025, 17), (150_000, 16)]
)
def test_wavelet_matrix_queries_match_source_array(length, n_bits):
    symbols = np.random.default_rng(length).zipf(1.3, length) * 7919 % (1 << n_bits)
    matrix = WaveletMatrix(build_bit_planes(symbols, n_bits), length)
    assert np.array_equal(matrix.to_array(), symbols) and np.array_equal(
        matrix.access(np.arange(length)), symbols
    )
    for symbol in {*symbols[:5].tolist(), 0, -1, (1 << n_bits) - 1, 1 << n_bits}:
        assert np.array_equal(
            matrix.positions(symbol), np.flatnonzero(symbols == symbol)
        )
        assert matrix.count(symbol) == (symbols == symbol).sum()
        assert (
            matrix.count(symbol, length // 3, length // 2)
            == (symbols[length // 3 : length // 2] == symbol).sum()
        )


def test_token_shards_round_trip_and_support_search(spark, tmp_path, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, 40) for n in range(60)),
        "<|endoftext|>",
    ]
    rows = [(3 * n - 20, text) for n, text in enumerate(texts)]
    rows = [*rows[:15], rows[14], *rows[15:], (None, "without an id")]
    docs = with_conflicting_columns(documents(spark, reversed(rows)))
    shards = write_token_shards(docs, str(tmp_path / "shards"), shard_tokens=400)

    expected = [[*library_ids(text), 0] for _, text in rows]
    actual = collect_sorted_rows(shards.documents(), "start")
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == expected
    assert [(row["doc_id"], row["n_tokens"]) for row in actual] == [
        (r[0], len(ids)) for r, ids in zip(rows, expected)
    ]
    assert [row["start"] for row in actual] == np.cumsum([0, *map(len, expected)])[
        :-1
    ].tolist()
    assert (
        len(list((tmp_path / "shards").glob("*.zstd.parquet")))
        == spark.read.parquet(shards.path).count()
        > 8
    )

    token_rows = [
        (token, row[0], offset)
        for row, ids in zip(rows, expected)
        for offset, token in enumerate(ids)
    ]
    positions = [0, 77, len(token_rows) - 1]
    query_ids = [0, 13, 50256, 49999]
    assert values(
        shards.tokens_at([*positions, -1, len(token_rows)]), "token_id", by="position"
    ) == [token_rows[n][0] for n in positions]
    occurrences = values(
        shards.occurrences(query_ids), "position", "token_id", "doc_id", "offset"
    )
    assert occurrences == [
        (n, *entry) for n, entry in enumerate(token_rows) if entry[0] in query_ids
    ]
    counts = dict(values(shards.counts(query_ids), "token_id", "n_occurrences"))
    assert counts == {
        token: sum(entry[0] == token for entry in token_rows) for token in query_ids
    }


def test_empty_corpus_writes_no_shards_and_existing_path_is_rejected(spark, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path / "none"))
        .documents()
        .collect()
        == []
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_shards(documents(spark, ["a"]), str(tmp_path / "none"))
