import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cinderwind.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import physical_plan, values


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=7)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(col("id"))
    )
    round_trip_df = permuted_df.withColumn(
        "back", permutation.backward(col("position"))
    )
    positions, restored_ids = zip(*values(round_trip_df, "position", "back", by="id"))
    assert sorted(positions) == list(restored_ids) == list(range(size))
    if size > 1000:
        assert (
            abs(np.corrcoef(positions, restored_ids)[0, 1])
            < 0.05
            > abs(np.corrcoef(positions[1:], positions[:-1])[0, 1])
        )


def test_permutation_supports_a_trillion_rows(spark):
    permutation = FeistelPermutation(10**12 + 1, seed=1)
    permuted_df = spark.range(10**12 - 500, 10**12 + 1).withColumn(
        "position", permutation.forward(col("id"))
    )
    assert permuted_df.where(
        (permutation.backward(col("position")) != col("id"))
        | (col("position") > 10**12)
    ).isEmpty()


def test_shard_assignment_is_balanced_contiguous_deterministic_and_invertible(spark):
    rows = [(7 * n - 50, EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)]) for n in range(95)]
    rows += [(6, "same id"), (1, "twice"), (1, "twice"), (None, "a"), (None, "b")]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "shard", lit("old")
    )
    sharded_df = assign_shards(docs, 8)
    assert sharded_df.columns == [*docs.columns, "row_number", "slot"]
    assert not re.search("Python|Arrow|Pandas", physical_plan(sharded_df))
    assignments = values(sharded_df, "shard", "slot", "doc_id", "text")
    assert [assignment[:2] for assignment in assignments] == sorted(
        (n % 8, n // 8) for n in range(100)
    )
    assert Counter(assignment[2:] for assignment in assignments) == Counter(rows)
    assert values(sharded_df, "doc_id", by="row_number") == [
        *sorted(row[0] for row in rows[:-2]),
        None,
        None,
    ]
    assert sharded_df.where(
        row_number_at(col("shard"), col("slot"), 100, 8) != col("row_number")
    ).isEmpty()
    assert (
        values(assign_shards(docs.repartition(3), 8), "shard", "slot", "doc_id", "text")
        == assignments
    )
    assert (
        values(assign_shards(docs, 8, seed=1), "shard", "slot", "doc_id", "text")
        != assignments
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(documents(spark, map(str, range(30))), str(tmp_path / "out"), 3)
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(10))


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert values(assign_shards(documents(spark, "ab"), 40), "shard", "slot") == [
        (0, 0),
        (1, 0),
    ]
    assert assign_shards(documents(spark, []), 40).collect() == []
