"""Tests for stored tables: overwrites, late-arriving batches and failed writes."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from reportflow.operators.latest import latest_version
from reportflow.plans.prices import PriceStore
from reportflow.runtime.location import Location
from reportflow.runtime.scratch import materialize, passing_scratch, get_shared_folder
from reportflow.sources.partitioned import PartitionedTable
from reportflow.sources.stored import AppendTable, UpsertTable, SnapshotTable, store
from reportflow.streaming.reports import stream_cancellation_rate
from tests.support import assert_rows, append_input_file, make_df, write_tables

SCHEMA = "key string, version int, value string"


def corrupt_files(folder, pattern):
    """Overwrite matching files with synthetic invalid bytes so that any job reading them fails."""
    assert [path.write_bytes(b"spoilt") for path in folder.glob(pattern)]


def test_snapshot_can_be_overwritten_from_itself_and_cleared(spark, tmp_path):
    initial_df = store(spark.range(3), tmp_path)
    assert_rows(store(initial_df.filter("id > 1"), tmp_path), [(2,)])
    assert initial_df.count() == 3

    table = SnapshotTable(spark, tmp_path)
    assert_rows(spark.read.parquet(table.current_folder()), [(2,)])
    table.clear()
    assert table.read().isEmpty()
    assert [Path(folder).name for folder in table.superseded()] == [
        "00000001-full",
        "00000002-full",
    ]


def test_table_path_supports_special_characters(spark, tmp_path):
    table = UpsertTable(spark, tmp_path / "reports [2024] {a,b} 5%", SCHEMA, ["key"])
    table.replace(make_df(spark, [("a", 1, "x")], SCHEMA))
    table.upsert(make_df(spark, [("b", 1, "y")], SCHEMA))
    assert_rows(table.read(), [("a", 1, "x"), ("b", 1, "y")])


def test_failed_write_preserves_existing_rows_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    store(spark.range(2), tmp_path)
    with pytest.raises(PySparkException, match="stopped"):
        store(
            spark.range(5).select(raise_error("stopped").cast("long").alias("id")),
            tmp_path,
        )
    assert_rows(SnapshotTable(spark, tmp_path).read(), [(0,), (1,)])
    assert_rows(store(spark.range(1), tmp_path), [(0,)])
    assert (tmp_path / "notes.txt").exists()


def test_missing_table_reads_empty_with_schema_and_raises_without(spark, tmp_path):
    assert not SnapshotTable(spark, tmp_path / "t").exists()
    assert SnapshotTable(spark, tmp_path / "t", SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, tmp_path / "t").read()


def test_compaction_preserves_appended_rows(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id bigint")
    table.append(spark.range(2))
    table.compact()
    table.append(spark.range(1))
    assert_rows(table.read(), [(0,), (0,), (1,)])


def test_upsert_keeps_highest_version_regardless_of_arrival_order(
    spark, tmp_path, either_plan
):
    table = UpsertTable(spark, tmp_path, SCHEMA, ["key"], ["version"])
    table.replace(
        make_df(
            spark,
            [("a", 5, "kept"), ("b", 1, "old"), ("c", 1, "alone"), (None, 1, "old")],
            SCHEMA,
        )
    )
    batch_df = make_df(
        spark,
        [
            ("a", 4, "late"),
            ("b", 3, None),
            ("b", 2, "x"),
            (None, 2, "new"),
            ("d", 1, "new"),
        ],
        SCHEMA,
    )
    table.upsert(batch_df)
    table.upsert(batch_df)
    expected = [
        ("a", 5, "kept"),
        ("b", 3, None),
        ("c", 1, "alone"),
        (None, 2, "new"),
        ("d", 1, "new"),
    ]
    assert_rows(table.read(), expected)

    with pytest.raises(ValueError, match="pending changes"):
        SnapshotTable(spark, tmp_path).read()
    table.compact()
    assert_rows(SnapshotTable(spark, tmp_path).read(), expected)


def test_delete_removes_all_rows_for_key_and_preserves_other_duplicates(
    spark, tmp_path
):
    table = UpsertTable(spark, tmp_path, SCHEMA, ["key"])
    table.replace(
        make_df(spark, [("a", 1, "x"), ("b", 1, "x"), ("c", 1, "x")] * 2, SCHEMA)
    )
    table.delete(make_df(spark, [("a",), ("c",), ("absent",)], "key string"))
    table.upsert(make_df(spark, [("c", 0, "back")], SCHEMA))
    assert_rows(table.read(), [("b", 1, "x"), ("b", 1, "x"), ("c", 0, "back")])


def test_multi_row_upsert_replaces_entire_version_and_is_idempotent(spark, tmp_path):
    table = UpsertTable(
        spark, tmp_path, SCHEMA, ["key"], ["version"], pick=latest_version
    )
    latest_rows = [("a", 2, "p"), ("a", 2, "p")]
    for rows in (
        [("a", 1, "x"), ("a", 1, "y"), ("a", 1, "z")],
        latest_rows,
        latest_rows,
        [("a", 0, "late")],
    ):
        table.upsert(make_df(spark, rows, SCHEMA))
    assert_rows(table.read(), latest_rows)


def test_upsert_compacts_after_batch_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "COMPACT_AFTER_BATCHES", 2)
    table = UpsertTable(spark, tmp_path, SCHEMA, ["key"])
    for version in range(4):
        table.upsert(make_df(spark, [("a", version, "x")], SCHEMA))
    assert_rows(spark.read.parquet(table.current_folder()), [("a", 3, "x")])


def test_read_filters_by_keys(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, SCHEMA, ["key"])
    table.upsert(make_df(spark, [("a", 1, "x"), ("b", 1, "x"), ("c", 1, "x")], SCHEMA))
    table.settle()
    assert table.current_folder()
    table.upsert(make_df(spark, [("b", 2, "y"), ("c", 2, "y")], SCHEMA))
    assert_rows(
        table.read(make_df(spark, [("a",), ("b",)], "key string")),
        [("a", 1, "x"), ("b", 2, "y")],
    )


def test_replace_and_append_only_affect_matching_partitions(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path / "[t]", SCHEMA, col("version"))
    table.append(make_df(spark, [("a", 1, "kept"), ("b", 2, "replaced")], SCHEMA))
    table.replace(make_df(spark, [("c", 2, "new")], SCHEMA))
    table.append(make_df(spark, [("d", 2, "added")], SCHEMA))
    table.replace(make_df(spark, [], SCHEMA))
    assert_rows(table.read(), [("a", 1, "kept"), ("c", 2, "new"), ("d", 2, "added")])
    assert_rows(table.read({"1", "3"}), [("a", 1, "kept")])


def test_price_refresh_does_not_read_or_rewrite_other_month_partitions(spark, tmp_path):
    price_store = PriceStore(spark, tmp_path)
    history = [
        ("A", date(2024, month, 1), 1.0, datetime(2024, 4, 1)) for month in (1, 2, 3)
    ]
    price_store.refresh(make_df(spark, history, "daily_prices"))
    corrupt_files(tmp_path, "prices/*/part=2024-0[13]-01/*.parquet")
    price_store.refresh(
        make_df(
            spark, [("A", date(2024, 2, 2), 2.0, datetime(2024, 4, 2))], "daily_prices"
        )
    )
    assert [path.name for path in tmp_path.glob("prices/00000002-full/part=*")] == [
        "part=2024-02-01"
    ]
    assert_rows(
        price_store.prices.read({"2024-02-01"}).select("price"), [(1.0,), (2.0,)]
    )


def test_trip_batch_does_not_read_other_date_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", trip_users=[(1, "No", "client"), (1, "No", "driver")]
    )
    trips = [
        (trip_id, 1, 1, 1, "completed", date(2013, 10, day))
        for trip_id, day in enumerate([1, 2, 2])
    ]
    append_input_file(data_dir, "trips", trips[:2])
    stream_cancellation_rate(spark, data_dir, tmp_path)
    corrupt_files(tmp_path, "daily_cancellations_trips/*/part=2013-10-01/*.parquet")
    append_input_file(data_dir, "trips", trips[1:])
    assert_rows(
        stream_cancellation_rate(spark, data_dir, tmp_path).select("rated_trips"),
        [(1,), (2,)],
    )


def test_scratch_cleanup_removes_only_temporary_results(spark):
    outer_df = materialize(spark.range(3))
    with passing_scratch(spark) as retain:
        temp_files = materialize(outer_df).inputFiles()
        retained_df = retain(materialize(outer_df))
    assert temp_files and not any(Location(spark, path).exists() for path in temp_files)
    assert retained_df.count() == outer_df.count() == materialize(outer_df).count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
