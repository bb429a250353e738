"""Tests for the built-in jobs and the pipeline, using the sample corpus and edge-case tables."""

import os
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from cinderwind.llm import jobs
from cinderwind.llm.__main__ import main
from cinderwind.llm.fragments import DEFAULT_TOKENIZER
from cinderwind.llm.statements import BASE_RULES_SQL, DEDUPLICATED_TEXTS_SQL
from cinderwind.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_simhash import reference_groups, reference_simhash
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import assert_same_rows, make_df, physical_plan, values


@pytest.fixture(scope="module")
def sample(data_dir):
    docs, labels = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id").sort_index()


@pytest.fixture
def result_of(spark, data_dir):
    return lambda job: job(spark, data_dir).toPandas().set_index("doc_id").sort_index()


def write_tables(spark, output_dir, docs, labels):
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_token_counts_shards_and_packing_match_tokenizer(sample, result_of):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    )
    ids = [np.array([*tokenizer.encode(text).ids, 0], "<u4") for text in sample.text]
    lengths = np.array([len(token_ids) for token_ids in ids])
    counts, index, packed = map(
        result_of, (jobs.token_counts, jobs.token_shard_index, jobs.packed_sequences)
    )
    assert (counts.n_tokens == lengths - 1).all() and (
        counts.over_limit == (lengths > 513)
    ).all()
    assert list(counts.n_bytes) == [len(text.encode()) for text in sample.text]
    assert (index.start == lengths.cumsum() - lengths).all() and list(
        index.ids_crc32
    ) == list(map(zlib.crc32, ids))
    assert (packed.groupby("doc_id").n_tokens.sum() == lengths).all()
    assert (
        lengths.sum() / packed.bin_id.nunique() > 0.99 * 2048
        and not packed.duplicated(["bin_id", "cluster"]).any()
    )


def test_simhash_groups_match_all_pairs_reference(spark, tmp_path, sample):
    input_dir = write_tables(
        spark,
        tmp_path,
        documents(spark, [*sample.text, *(sample.text + " and more")]),
        [],
    )
    groups = (
        jobs.simhash_groups(spark, input_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(groups.fingerprint[:50]) == [
        f"{reference_simhash(text):016x}" for text in sample.text[:50]
    ]
    fingerprints = np.array(
        [int(hex_digest, 16) for hex_digest in groups.fingerprint], np.uint64
    )
    components = {
        member: min(group)
        for group in reference_groups(np.unique(fingerprints), 3)
        for member in group
    }
    min_doc_ids = (
        groups.index.to_series()
        .groupby([str(components.get(fp, fp)) for fp in fingerprints.tolist()])
        .transform("min")
    )
    assert components and (groups.component_id == min_doc_ids).all()


def test_source_mix_meets_all_targets(sample, result_of):
    mix = result_of(jobs.source_mix)
    sources = mix.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert (
        list(mix["size"]) == [len(split_words(text)) for text in sample.text]
        and mix.copies.max() <= 3
    )
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert ((sources.taken - sources.target).abs() < sources["size"]).all()
    assert (sources.taken / sources.target - 1).abs().median() < 0.01


def test_toxicity_predictions_match_held_out_labels(sample, result_of):
    scored = result_of(jobs.toxicity_scores)
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in sample.index
    ]
    test_mask = scored.held_out & sample.toxic.notna()
    positive_rate = scored.predicted[test_mask].groupby(sample.toxic[test_mask]).mean()
    assert positive_rate[0] < 0.03 and positive_rate[1] > 0.8


def test_quality_verdicts_match_unseen_labels(sample, result_of):
    verdicts = result_of(jobs.quality_verdicts)
    pass_rate = verdicts.kept[~verdicts.base_failed].groupby(sample.quality).mean()
    assert (
        pass_rate[0] < 0.05
        and pass_rate[1] > 0.99
        and not verdicts.kept[verdicts.base_failed].any()
    )


def test_base_rules_and_line_dedup_match_reference_sql(spark, tmp_path, sample):
    input_dir = write_tables(
        spark, tmp_path, documents(spark, [*sample.text, *EDGE_CASE_TEXTS]), []
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{input_dir}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        for job, sql in [
            (jobs.quality_verdicts, BASE_RULES_SQL),
            (jobs.deduplicated_lines, DEDUPLICATED_TEXTS_SQL),
        ]:
            expected = pa.table(conn.sql(sql))
            assert_same_rows(
                job(spark, input_dir).select(*expected.column_names), expected
            )


def test_sharding_and_line_dedup_use_only_native_operators(spark, data_dir):
    shards = jobs.shuffled_shards(spark, data_dir)
    lines = jobs.deduplicated_lines(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", physical_plan(shards) + physical_plan(lines)
    )
    assert values(shards.groupBy("shard").count(), "shard", "count") == [
        (n, lines.count() / 40) for n in range(40)
    ]


def test_pipeline_applies_each_stage(spark, tmp_path):
    shared_text = generate_prose(1000, 60)
    long_line = generate_prose(1001, 3000, words_per_line=3000)
    rows = [
        (
            n,
            generate_toxic_text(n) if n % 10 == 0 else generate_prose(n, 120),
            None,
            "ab"[n % 3 % 2],
        )
        for n in range(600)
    ]
    rows += [
        (600, f"{shared_text}\nfirst"),
        (601, f"second\n{shared_text}"),
        (602, shared_text),
        (603, long_line),
    ]
    rows += [
        (604, f"{long_line} more"),
        rows[1],
        *enumerate(EDGE_CASE_TEXTS, 700),
        (None, "without an id"),
    ]
    labels = [(n, int(n % 10 == 0)) for n in range(400)] + [(401, None), (None, 1)]
    input_dir = write_tables(
        spark, tmp_path, with_conflicting_columns(documents(spark, rows)), labels
    )

    stage_dfs = [jobs.load_documents(spark, input_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    input_ids, non_toxic_ids, line_dedup_ids, near_dedup_ids, mixed_ids = (
        values(df, "doc_id") for df in stage_dfs[:-1]
    )
    assert set(input_ids) - set(non_toxic_ids) == set(range(0, 600, 10)) and set(
        non_toxic_ids
    ) - set(line_dedup_ids) == {602}
    assert values(stage_dfs[2].where("doc_id = 601"), "text", "n_chars") == [
        ("second", 6)
    ]
    assert set(line_dedup_ids) - set(near_dedup_ids) == {604, 701, 702} and len(
        set(near_dedup_ids)
    ) == len(near_dedup_ids)
    assert set(mixed_ids) < set(near_dedup_ids) and mixed_ids.count(603) == 3
    assert values(stage_dfs[-1].where("token_start = 0"), "doc_id") == mixed_ids


def test_cli_commands_handle_empty_tables(spark, tmp_path):
    base_dir = write_tables(spark, tmp_path, documents(spark, []), [])
    corpus_pipeline.main([base_dir, f"{base_dir}/packed"])
    main(["document_fingerprints", base_dir, f"{base_dir}/digests"])
    assert spark.read.parquet(f"{base_dir}/packed").select("bin_id").isEmpty()
    assert spark.read.parquet(f"{base_dir}/digests").select("fingerprint").isEmpty()
