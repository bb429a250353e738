from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from cinderwind.analytics.table_health import compact_with_report, build_fallback_report
from cinderwind.feeds import FIRE, WEATHER
from cinderwind.operators import layers
from cinderwind.operators.messages import decode_messages
from cinderwind.sources.folders import Folder
from cinderwind.sources.parquet_table import ParquetTable
from cinderwind.sources.tables import TableNotFoundError, read_with_fallback
from tests.support import (
    assert_same_rows,
    fire,
    make_fires_df,
    make_df,
    make_messages_df,
    make_report,
    make_reports_df,
    unreadable,
    values,
)


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "a table"), ["part"])


def rows(spark, *pairs):
    return make_df(spark, "part string, n int", pairs)


def content(table):
    return values(table.read(), "part", "n")


@contextmanager
def stopped_in_the_swap(after_it: bool = False):
    """Inject a failure just before the staged partition swap (just after if `after_it`) and expect the block to raise."""
    original_swap_in = ParquetTable._swap_in

    def simulate_crash(*args):
        if after_it:
            original_swap_in(*args)
        raise OSError("The machine went down.")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "_swap_in", simulate_crash)
        yield


def test_rewrite_replaces_only_affected_partitions(spark, table):
    table.append(rows(spark, ("a", 1), ("b/c: d%", 2), (None, 3), ("e", 4)))
    unaffected_files = set(
        table.read(touched=rows(spark, ("a", 0), ("e", 0))).inputFiles()
    )
    table.rewrite(
        rows(spark, ("b/c: d%", 0), (None, 0)),
        lambda existing_df: existing_df.withColumn("part", lit("a")),
    )
    assert content(table) == [("a", 1), ("a", 2), ("a", 3), ("e", 4)]
    assert len(unaffected_files) == 2 and unaffected_files < set(
        table.read().inputFiles()
    )
    assert spark.read.parquet(table.path).count() == 4 and not Folder(
        spark, f"{table.path}.staged"
    ).glob("*")


def test_append_supports_schema_evolution(spark, table):
    table.append(rows(spark, ("a", 1)))
    table.append(rows(spark, ("a", 2)).withColumn("extra", lit("x")))
    table.append(rows(spark, ("a", 3)))
    assert values(ParquetTable(spark, table.path).read(), "n", "extra") == [
        (1, None),
        (2, "x"),
        (3, None),
    ]


def test_overwrite_replaces_rows_and_schema_but_rejects_non_table_path(
    spark, tmp_path, table
):
    table.append(rows(spark, ("a", 1)).withColumn("old", lit(0)))
    table.overwrite(rows(spark, ("b", 2)))
    with pytest.raises(FileExistsError):
        ParquetTable(spark, str(tmp_path)).overwrite(rows(spark))
    assert table.read().columns == ["part", "n"] and content(table) == [("b", 2)]


def test_only_missing_rows_are_appended(spark, table):
    table.append(rows(spark, ("a", 1), (None, None)))
    table.append_missing(
        rows(spark, ("a", 1), ("a", 2), (None, None), ("b", 1)), ["part", "n"]
    )
    assert content(table) == [(None, None), ("a", 1), ("a", 2), ("b", 1)]


def test_task_failure_during_rewrite_leaves_table_unchanged(spark, table):
    table.append(rows(spark, ("a", 1), ("b", 2)))
    failing_expr = when(col("n") == 2, raise_error("lost")).otherwise(5)
    with pytest.raises(PySparkException):
        table.rewrite(
            table.read(), lambda existing_df: existing_df.withColumn("n", failing_expr)
        )
    table.recover()
    assert content(table) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("layout", [["part"], []])
def test_next_writer_completes_swap_interrupted_after_deleting_old_files(
    spark, tmp_path, layout
):
    table = ParquetTable(spark, f"{tmp_path}/table", layout)
    table.append(rows(spark, ("a", 1), ("b", 2)))
    with stopped_in_the_swap():
        table.rewrite(
            table.read(), lambda existing_df: existing_df.withColumn("n", col("n") * 10)
        )
    for file in (tmp_path / "table").rglob("*.parquet"):
        file.unlink()
    for n in (3, 4):
        ParquetTable(spark, table.path, layout).append(rows(spark, ("a", n)))
    assert content(table) == [("a", 3), ("a", 4), ("a", 10), ("b", 20)]


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_crash(
    spark, table
):
    table.append(rows(spark, ("tidy", 0)))
    for n in range(3):
        table.append(rows(spark, ("a", n), (None, n)))
    original_rows = content(table)
    unfragmented_files = values(table.files().filter("part = 'tidy'"), "path")
    with stopped_in_the_swap():
        table.compact()
    assert content(table) == original_rows and table.files().count() == 7

    ParquetTable(spark, table.path).compact()
    assert content(table) == original_rows and values(table.files(), "part") == [
        None,
        "a",
        "tidy",
    ]
    compacted_files = values(table.files(), "path")
    table.compact()
    assert (
        values(table.files(), "path") == compacted_files
        and unfragmented_files[0] in compacted_files
    )


def test_compaction_splits_large_partition_evenly(spark, tmp_path):
    table = ParquetTable(spark, f"{tmp_path}/table")
    table.append(
        spark.range(60_000, numPartitions=12).select(xxhash64("id").alias("n"))
    )
    table.compact(target_bytes=sum(values(table.files(), "length")) // 3 + 1)
    file_sizes = values(table.files(), "length")
    assert (
        len(file_sizes) == 3
        and max(file_sizes) < 1.1 * min(file_sizes)
        and table.read().distinct().count() == 60_000
    )


def test_fallback_reads_first_existing_table(spark, tmp_path):
    missing, empty, populated = (
        ParquetTable(spark, str(tmp_path / name))
        for name in ("missing", "empty", "full")
    )
    populated.append(rows(spark, ("a", 1)))
    empty.append(rows(spark))
    assert read_with_fallback({"silver": missing, "gold": populated})[0] == "gold"
    assert read_with_fallback({"silver": empty, "gold": populated})[0] == "silver"
    (tmp_path / "bare").mkdir()
    with pytest.raises(TableNotFoundError, match="silver .* gold"):
        read_with_fallback(
            {"silver": missing, "gold": ParquetTable(spark, f"{tmp_path}/bare")}
        )


def test_externally_written_parquet_keeps_its_partitioning(spark, table):
    rows(spark, ("a", 1)).write.partitionBy("n").parquet(table.path)
    external_table = ParquetTable(spark, table.path, ["part"])
    external_table.append(rows(spark, ("b", 2)))
    assert external_table.partition_by == ("n",) and content(external_table) == [
        ("a", 1),
        ("b", 2),
    ]


def test_gold_can_be_rebuilt_without_modifying_silver(spark, tmp_path):
    silver = ParquetTable(spark, f"{tmp_path}/silver", WEATHER.partition_by)
    gold = ParquetTable(spark, f"{tmp_path}/gold")
    silver.append(
        layers.build_silver_rows(
            make_reports_df(
                spark, [make_report("a", n, mean_temp=float(n)) for n in range(3)]
            ),
            WEATHER,
        )
    )
    files = silver.read().inputFiles()
    layers.build_gold(WEATHER, silver, gold, with_series=True)
    assert values(gold.read(), "temp_lag_1", by="record_id") == [None, 0, 1]
    layers.build_gold(WEATHER, silver, gold)
    assert_same_rows(spark.read.parquet(gold.path), silver.read())
    assert silver.read().inputFiles() == files
    with pytest.raises(ValueError, match="path of its own"):
        layers.build_gold(
            WEATHER, silver, ParquetTable(spark, f"file:{tmp_path}/silver/")
        )


def test_compaction_and_fallback_reports(spark, tmp_path):
    silver = ParquetTable(spark, f"{tmp_path}/silver", WEATHER.partition_by)
    for first_id in (1, 3):
        records = [
            {**make_report("a", 0), "record_id": first_id},
            {"station": str(first_id), "record_id": first_id + 1},
        ]
        silver.append(
            layers.build_silver_rows(make_reports_df(spark, records), WEATHER)
        )
    report_df = compact_with_report(silver)
    assert values(report_df, *report_df.columns) == [
        (None, None, 2, 2, 2, 4, 2, 1),
        (2024, 1, 2, 1, 1, 3, 2, 1),
    ]
    assert tuple(build_fallback_report({"silver": silver}).first()) == (
        "silver",
        4,
        3,
        4,
    )


def test_scan_dates_prunes_partitions_outside_range(spark, tmp_path):
    silver = ParquetTable(spark, str(tmp_path), FIRE.partition_by)
    dates = ["2024-12-30", "2024-12-31", "2025-01-01", "2025-01-31"]
    silver.append(
        layers.build_silver_rows(
            make_fires_df(spark, [fire(acq_date=date_str) for date_str in dates]), FIRE
        )
    )
    with unreadable(silver.path, "*/month=12/day=30"), unreadable(
        silver.path, "*/month=1/day=31"
    ):
        assert values(
            layers.scan_dates(silver, date(2024, 12, 31), date(2025, 1, 1)), "record_id"
        ) == [2, 3]


@pytest.mark.parametrize(("after_the_swap", "month"), [(False, None), (True, 7)])
def test_backfill_is_resumable_and_idempotent(spark, tmp_path, after_the_swap, month):
    silver = ParquetTable(spark, f"{tmp_path}/silver", WEATHER.partition_by)
    dates = ["2024-07-01T06:00:00", "2024-07-02", "2024-02-30"]
    silver.append(
        layers.build_silver_rows(
            make_reports_df(
                spark, [{"station": "a", "obs_date": date_str} for date_str in dates]
            ),
            WEATHER,
        )
    )
    with stopped_in_the_swap(after_the_swap):
        layers.backfill_dates(silver)
    assert values(silver.read(), "record_id", "month") == [
        (1, 7),
        (2, month),
        (3, None),
    ]

    layers.backfill_dates(silver)
    files = sorted(silver.read().inputFiles())
    layers.backfill_dates(silver)
    assert values(silver.read(), "day", "season", by="record_id") == [
        (1, "summer"),
        (2, "summer"),
        (None, "autumn"),
    ]
    assert (
        values(silver.read().filter("repaired"), "record_id") == [2]
        and sorted(silver.read().inputFiles()) == files
    )


def test_upsert_is_idempotent(spark, tmp_path):
    table = ParquetTable(spark, f"{tmp_path}/table", WEATHER.partition_by)
    layers.load_current_reports(
        table,
        make_reports_df(
            spark, [make_report(name, 0, ingested_at=5.0) for name in "abc"]
        ),
    )
    ingestion_times = {"a": 4.0, "b": 5.0, "d": None}
    updates_df = make_messages_df(
        spark,
        [
            {"STATION": name, "DATE": "2024-01-01", "ingested_at": ingested_at}
            for name, ingested_at in ingestion_times.items()
        ],
    )
    for _ in range(2):
        layers.upsert_current_reports(table, decode_messages(updates_df, WEATHER))
        assert values(table.read(), "outcome", by="station") == [
            "kept",
            "updated",
            "kept",
            "inserted",
        ]


def test_upsert_rewrites_only_changed_month_partitions(spark, tmp_path):
    table = ParquetTable(spark, f"{tmp_path}/table", WEATHER.partition_by)
    layers.load_current_reports(
        table,
        make_reports_df(
            spark, [make_report("a", offset, ingested_at=5.0) for offset in (0, 31, 60)]
        ),
    )
    february_files = list(tmp_path.glob("table/*/month=2/*.parquet"))
    updates = [
        {"STATION": "a", "DATE": f"2024-0{month}-01", "ingested_at": ingested_at}
        for month, ingested_at in [(2, 4.0), (3, 6.0)]
    ]
    with unreadable(table.path, "*/month=1"):
        layers.upsert_current_reports(
            table, decode_messages(make_messages_df(spark, updates), WEATHER)
        )
    assert values(table.read(), "outcome", by="obs_day") == ["kept", "kept", "updated"]
    assert list(tmp_path.glob("table/*/month=2/*.parquet")) == february_files


def test_summary_refresh_prunes_unaffected_history_and_summary_partitions(
    spark, tmp_path
):
    history = ParquetTable(spark, f"{tmp_path}/history", FIRE.partition_by)
    summary = ParquetTable(spark, f"{tmp_path}/summary", ["year"])
    history.append(
        layers.build_silver_rows(
            make_fires_df(spark, [fire(acq_date="2023-05-05"), fire()]), FIRE
        )
    )
    full_history_df = history.read()
    incoming_df = make_fires_df(spark, [fire()])
    layers.build_fire_summary(summary, full_history_df)
    with unreadable(history.path, "year=2023/*/*"), unreadable(
        summary.path, "year=2023"
    ):
        for history_df in (
            full_history_df,
            layers.scan_matching_dates(history, incoming_df),
        ):
            layers.refresh_fire_summary(summary, history_df, incoming_df)
    assert values(summary.read(), "n_detections", by="acq_date") == [1, 2]


def test_incremental_summary_refresh_matches_full_rebuild(spark, tmp_path):
    refreshed, rebuilt = (
        ParquetTable(spark, f"{tmp_path}/{name}", ["year"])
        for name in ("refreshed", "rebuilt")
    )
    history_df = make_fires_df(
        spark,
        [
            fire(acq_date=date_str, frp=1.0)
            for date_str in ("2023-05-05", "2024-01-01", "2024-12-01")
        ],
    )
    incoming_df = make_fires_df(
        spark, [fire(frp=2.0), fire(latitude=0.0), fire(acq_date="2025-01-01")]
    )
    layers.build_fire_summary(rebuilt, history_df.union(incoming_df))
    layers.build_fire_summary(refreshed, history_df)
    for _ in range(2):
        layers.refresh_fire_summary(refreshed, history_df, incoming_df)
        assert values(refreshed.read(), "outcome", by="acq_date") == [
            "unchanged",
            "unchanged",
            "updated",
            "inserted",
        ]
        assert_same_rows(
            refreshed.read().drop("outcome"), rebuilt.read().drop("outcome")
        )
