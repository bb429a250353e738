"""Data skew tests: duplicates that dominate a table must be spread across tasks, even if identical in every column."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from cinderwind.llm.line_dedup import remove_repeated_lines
from cinderwind.llm.ordering import sort_into_partitions
from cinderwind.llm.quality import evaluate_quality, filter_by_quality
from cinderwind.llm.sharding import assign_shards
from cinderwind.llm.simhash import find_near_duplicate_groups
from cinderwind.llm.token_shards import write_token_shards
from cinderwind.operators import skew
from cinderwind.workspace import materialize
from tests.llm.corpus import documents, generate_prose
from tests.support import configured, values

N_OTHERS, N_REPEATS, REPEATED_ID = 40, 1600, 99
PASSAGE = generate_prose(1000, 60)


@pytest.fixture
def docs(spark, without_broadcasts, monkeypatch):
    original_hot_keys = skew.hot_keys
    monkeypatch.setattr(
        skew, "hot_keys", lambda df, keys, _: original_hot_keys(df, keys, 16)
    )
    rows = [
        (0, PASSAGE),
        *((n, generate_prose(n, 60 if n % 2 else 20)) for n in range(1, N_OTHERS)),
    ]
    rows += [(REPEATED_ID, f"{generate_prose(1001, 120)}\n{PASSAGE}")] * N_REPEATS
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield materialize(documents(spark, rows).repartition(8), "documents")


def max_partition_fraction(df):
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_line_dedup_handles_skew(docs):
    deduped_df = remove_repeated_lines(docs)
    assert (
        values(deduped_df.filter("n_lines_removed > 0"), "doc_id", "text")
        == [(REPEATED_ID, generate_prose(1001, 120))] * N_REPEATS
    )
    assert max_partition_fraction(deduped_df) < 0.6


def test_simhash_grouping_handles_skew(docs):
    groups = find_near_duplicate_groups(docs)
    assert values(groups, "component_id") == [
        *range(N_OTHERS),
        *[REPEATED_ID] * N_REPEATS,
    ]
    assert max_partition_fraction(groups) < 0.6


def test_quality_evaluation_and_filter_handle_skew(docs):
    verdicts = evaluate_quality(docs)
    filtered_df = filter_by_quality(docs, verdicts)
    assert values(filtered_df, "doc_id") == [
        0,
        *range(1, N_OTHERS, 2),
        *[REPEATED_ID] * N_REPEATS,
    ]
    assert (
        max_partition_fraction(verdicts) < 0.6
        and max_partition_fraction(filtered_df) < 0.6
    )


def test_shard_row_numbering_handles_skew(docs):
    assert max_partition_fraction(sort_into_partitions(docs, ["doc_id"])) < 0.6
    ids = [*range(N_OTHERS), *[REPEATED_ID] * N_REPEATS]
    assert values(assign_shards(docs, 7), "row_number", "doc_id") == list(
        enumerate(ids)
    )


def test_token_sharding_handles_skew(spark, docs, tmp_path):
    shards = write_token_shards(docs, str(tmp_path / "tokens"))
    ids, starts, lengths = zip(
        *values(shards.documents(), "doc_id", "start", "n_tokens", by="start")
    )
    assert list(ids) == [*range(N_OTHERS), *[REPEATED_ID] * N_REPEATS]
    assert list(starts) == [0, *accumulate(lengths[:-1])]
    assert max(values(spark.read.parquet(shards.path), "n_tokens")) < 0.6 * sum(lengths)
