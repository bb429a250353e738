import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinderwind.llm.__main__ import main
from cinderwind.llm.fragments import DEFAULT_TOKENIZER
from cinderwind.llm.jobs import JOBS, load_documents
from cinderwind.llm.sharding import assign_shards
from cinderwind.llm.token_shards import TokenShards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, values


@pytest.fixture
def corpus(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_write_tokens_output_persists_after_command_exits(spark, corpus):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    main(
        [
            "write_tokens",
            corpus,
            f"{corpus}/tokens",
            "--tokenizer",
            tokenizer_path,
            "--end-id",
            "50256",
        ]
    )
    stored_ids = values(
        TokenShards(spark, f"{corpus}/tokens").documents(), "ids", by="doc_id"
    )
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in stored_ids] == [
        [*encoding.ids, 50256] for encoding in encodings
    ]


def test_write_shards_writes_complete_documents(spark, corpus):
    main(["write_shards", corpus, f"{corpus}/shards", "--shards", "2", "--seed", "5"])
    assert_same_rows(
        spark.read.parquet(f"{corpus}/shards"),
        assign_shards(load_documents(spark, corpus), 2, seed=5),
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) < set(capsys.readouterr().out.split())
