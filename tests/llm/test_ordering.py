from pyspark.sql.functions import desc, spark_partition_id

from cinderwind.llm import ordering
from cinderwind.workspace import task_slots
from tests.support import values


def n_parts(df):
    return (
        ordering.sort_into_partitions(df, ["id"])
        .select(spark_partition_id())
        .distinct()
        .count()
    )


def test_partition_count_scales_up_to_limit_without_changing_row_numbers(
    spark, monkeypatch
):
    slots = task_slots(spark)
    df = spark.range(300 * slots)
    assert n_parts(df) == slots
    monkeypatch.setattr(ordering, "PART_BYTES", 100 * 8)
    assert n_parts(df) == 3 * slots
    numbered_df, n_rows = ordering.assign_row_numbers(df, [desc("id")])
    assert values(numbered_df.select("row.id", "number"), "id", by="number") == list(
        reversed(range(n_rows))
    )
    monkeypatch.setattr(ordering, "MAX_PARTS", 5)
    assert n_parts(df) == 5
