"""Crash recovery and idempotency tests: restarted jobs must not lose or duplicate rows."""

import time

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)

from reportflow.cli import JOBS
from reportflow.plans import scheduled
from reportflow.plans.files import stage_source_files
from reportflow.plans.files_sql import STAGE_SOURCE_FILES
from reportflow.plans.metadata_sql import FILE_METADATA_UPDATE
from reportflow.plans.prices import PriceStore
from reportflow.plans.stock_refresh import StockReport
from reportflow.plans.stock_refresh_sql import SCHEDULED_STOCK_REPORT
from reportflow.plans.stocks_sql import DAILY_STOCK_REPORT
from reportflow.sources import workbook_writer
from reportflow.sources.files import write_each, write_files
from reportflow.sources.manifest import Manifest
from reportflow.sources.stored import UpsertTable, VersionedTableFolder
from reportflow.sources.tables import read_table
from reportflow.statement import WorkbookSettings
from reportflow.streaming.results_sql import STREAM_CANCELLATION_RATE
from tests import awkward, handmade
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_input_file,
    run_sql,
    write_tables,
)

STREAMED_TABLES = {
    "stream_cancellation_rate": "trips",
    "stream_customers_without_orders": "shop_orders",
    "stream_daily_products": "activities",
    "stream_metadata_fields": "metadata_updates",
    "stream_monthly_returns": "daily_prices",
    "stream_trailing_returns": "daily_prices",
    "stream_workbook_ingest": "library_files",
}


class Crash(Exception):
    pass


@pytest.fixture
def crash_after_write(monkeypatch):
    """Inject a single crash after a job's nth write, when the data is stored but progress is not yet recorded."""

    def inject_crash(write_count):
        original_write = VersionedTableFolder._write
        remaining = iter(range(write_count - 1, -1, -1))

        def write_then_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            if next(remaining, None) == 0:
                raise Crash

        monkeypatch.setattr(VersionedTableFolder, "_write", write_then_crash)

    return inject_crash


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_resumes_after_crash(
    spark, awkward_dir, tmp_path, crash_after_write, name, table
):
    job = JOBS[name]
    tables = awkward.build_edge_case_tables()
    output_dir = tmp_path / "out"
    rows = tables.pop(table)[::-1]
    data_dir = write_tables(tmp_path / "in", **tables)

    append_input_file(data_dir, table, rows[::2])
    job(spark, data_dir, output_dir)
    append_input_file(data_dir, table, rows[1::2] + rows[:20:2])
    crash_after_write(2 if name == "stream_workbook_ingest" else 1)
    with pytest.raises(StreamingQueryException, match="Crash"):
        job(spark, data_dir, output_dir)
    assert_rows(job(spark, data_dir, output_dir), job(spark, awkward_dir).collect())

    written_paths = sorted(output_dir.glob("*/0*"))
    job(spark, data_dir, output_dir)
    assert sorted(output_dir.glob("*/0*")) == written_paths


@pytest.mark.parametrize(
    ("name", "table"),
    [*STREAMED_TABLES.items(), ("stream_header_alerts", "library_files")],
)
def test_stream_ingests_rows_added_to_single_file_source(
    spark, awkward_dir, tmp_path, name, table
):
    job = JOBS[name]
    tables = awkward.build_edge_case_tables()
    output_dir = tmp_path / "out"
    data_dir = write_tables(
        tmp_path / "in", **(tables | {table: tables[table][: len(tables[table]) // 4]})
    )
    job(spark, data_dir, output_dir)
    write_tables(tmp_path / "in", **{table: tables[table]})
    assert_rows(job(spark, data_dir, output_dir), job(spark, awkward_dir).collect())

    written_paths = sorted(output_dir.rglob("*.parquet"))
    job(spark, data_dir, output_dir)
    assert sorted(output_dir.rglob("*.parquet")) == written_paths


@pytest.mark.parametrize("deliveries", [[[0, 1]], [[1], [0]]])
def test_corrupt_upload_is_quarantined_even_if_immediately_superseded(
    spark, tmp_path, deliveries
):
    # Synthetic test data: the first upload is deliberately corrupt.
    contents = [b"broken", handmade.workbook(Data=[[], ["Column1"], ["x"]])]
    for ids in deliveries:
        append_input_file(
            tmp_path,
            "library_files",
            [(n, awkward.SOURCE, "Report", None, None, contents[n]) for n in ids],
        )
    assert_rows(
        JOBS["stream_workbook_ingest"](spark, tmp_path, tmp_path / "out").select(
            "upload_id"
        ),
        [(1,)],
    )
    quarantine = UpsertTable(
        spark,
        tmp_path / "out/conformed_rows_quarantine",
        "upload_id bigint",
        ["upload_id"],
    )
    assert_rows(quarantine.read(), [(0,)])


def test_crash_after_ledger_write_does_not_double_count_trips(
    spark, awkward_dir, tmp_path, crash_after_write
):
    crash_after_write(4)
    with pytest.raises(StreamingQueryException, match="Crash"):
        JOBS["stream_cancellation_rate"](spark, awkward_dir, tmp_path)
    resumed_df = JOBS["stream_cancellation_rate"](spark, awkward_dir, tmp_path)
    assert_matches_sql(resumed_df, awkward_dir, STREAM_CANCELLATION_RATE)


def test_stock_job_resumes_after_crash_at_any_write(
    spark, awkward_dir, tmp_path, crash_after_write
):
    # Each run has five writes. The first crash occurs in the second run, and each retry gets one write further.
    for write_count in (7, 3, 4, 5):
        crash_after_write(write_count)
        with pytest.raises(Crash):
            JOBS["scheduled_stock_report"](spark, awkward_dir, tmp_path)
    for _ in range(2):
        run_log_df = JOBS["scheduled_stock_report"](spark, awkward_dir, tmp_path)
        assert_matches_sql(run_log_df, awkward_dir, SCHEDULED_STOCK_REPORT)
    report_df = StockReport(spark, tmp_path).report.read()
    assert_matches_sql(
        report_df.select(report_df.columns[:7]), awkward_dir, DAILY_STOCK_REPORT
    )


def test_replayed_batch_does_not_duplicate_alerts(spark, awkward_dir, tmp_path):
    expected = JOBS["stream_header_alerts"](spark, awkward_dir, tmp_path).collect()
    commits = sorted(tmp_path.glob("streams/*/checkpoint/commits/[0-9]*"))
    assert len(commits) >= 3
    # Without its commit file, Spark treats the last micro-batch as incomplete and replays it.
    for path in commits[-1].parent.glob(f"*{commits[-1].name}*"):
        path.unlink()
    assert_rows(JOBS["stream_header_alerts"](spark, awkward_dir, tmp_path), expected)


def test_stream_restores_session_config_and_stops_queries(spark, awkward_dir):
    original_conf = spark.conf.getAll
    JOBS["stream_metadata_fields"](spark, awkward_dir)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


@pytest.mark.parametrize(
    "name", ["daily_price_refresh", "file_store_upsert", "file_metadata_update"]
)
def test_batch_load_resumes_after_crash(
    spark, awkward_dir, tmp_path, crash_after_write, name
):
    crash_after_write(2)
    with pytest.raises(Crash):
        JOBS[name](spark, awkward_dir, tmp_path)
    assert_rows(
        JOBS[name](spark, awkward_dir, tmp_path),
        JOBS[name](spark, awkward_dir).collect(),
    )


def test_write_files_is_idempotent_on_task_retry(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")

    files_df = spark.range(40, numPartitions=2).selectExpr(
        "string(id) AS file_name", "binary(string(id)) AS file_bytes"
    )
    write_results_df = write_files(
        files_df.mapInArrow(fail_on_first_attempt, files_df.schema), tmp_path
    )
    assert_rows(write_results_df, [(str(n), None) for n in range(40)])
    assert {path.name: path.read_text() for path in tmp_path.glob("[0-9]*")} == {
        str(n): str(n) for n in range(40)
    }


def test_partial_workbook_is_not_published_on_task_failure(
    spark, tmp_path, monkeypatch
):
    def write_with_task_failure(lines_df, *args):
        failure_expr = when(
            monotonically_increasing_id() % 2**33 > 25_000, raise_error("executor lost")
        )
        return write_each(
            lines_df.withColumn("xml", failure_expr.otherwise(col("xml"))), *args
        )

    monkeypatch.setattr(workbook_writer, "write_each", write_with_task_failure)
    (tmp_path / "a").write_bytes(b"earlier")
    df = spark.range(40_000).withColumn("file_name", lit("a"))
    with pytest.raises(PySparkException, match="executor lost"):
        workbook_writer.write_workbooks(
            [workbook_writer.TableBlock(df, "S", ["id"], order_by=["id"])], tmp_path
        )
    # Wait for the Python worker, which keeps running briefly after its task fails.
    time.sleep(3)
    assert (tmp_path / "a").read_bytes() == b"earlier"


def test_invalid_prices_are_quarantined_once(spark, awkward_dir, tmp_path):
    price_store = PriceStore(spark, tmp_path)
    for _ in range(2):
        price_store.refresh(read_table(spark, awkward_dir, "daily_prices"))
    invalid_sql = "SELECT DISTINCT * FROM daily_prices WHERE NOT coalesce(isfinite(price) AND price > 0, false)"
    assert_matches_sql(price_store.quarantine.read(), awkward_dir, invalid_sql)


def test_metadata_updates_are_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    manifest = Manifest(spark, tmp_path / "fields")
    updates_df = read_table(spark, awkward_dir, "metadata_updates")
    manifest.load(read_table(spark, awkward_dir, "library_files"))
    for batch_df in (
        updates_df.filter("update_id > 80"),
        updates_df,
        updates_df.filter("update_id < 40"),
    ):
        manifest.apply(batch_df)
    assert_matches_sql(manifest.fields(), awkward_dir, FILE_METADATA_UPDATE)
    unmatched_sql = "SELECT DISTINCT * FROM metadata_updates ANTI JOIN library_files USING (folder, file_name)"
    assert run_sql(awkward_dir, unmatched_sql).fetchall()
    assert_matches_sql(manifest.failures.read(), awkward_dir, unmatched_sql)


def test_staging_clears_previous_run_output(spark, awkward_dir, tmp_path):
    draft_settings = WorkbookSettings(
        source_folder="SourceFilePath/Drafts", name_text=""
    )
    assert not stage_source_files(
        spark, awkward_dir, tmp_path, settings=draft_settings
    ).isEmpty()
    assert_matches_sql(
        stage_source_files(spark, awkward_dir, tmp_path),
        awkward_dir,
        STAGE_SOURCE_FILES,
    )


def test_scheduled_job_fails_on_unwritable_file_and_recovers(
    spark, awkward_dir, tmp_path
):
    expected = scheduled.scheduled_workbook_etl(spark, awkward_dir).collect()
    names = sorted(row.file_name for row in expected if row.status == "published")
    blocked_path = (
        tmp_path
        / "TargetFilePath/TargetFolder"
        / next(name for name in names if name.endswith(".xlsx"))
    )
    blocked_path.mkdir(parents=True)
    with pytest.raises(OSError, match=blocked_path.name):
        scheduled.scheduled_workbook_etl(spark, awkward_dir, tmp_path)
    assert (
        Manifest(spark, tmp_path / "target_manifest").fields().count() == len(names) - 1
    )

    blocked_path.rmdir()
    assert_rows(
        scheduled.scheduled_workbook_etl(spark, awkward_dir, tmp_path), expected
    )
    assert_rows(
        Manifest(spark, tmp_path / "target_manifest").fields().select("file_name"),
        zip(names),
    )
    assert len(list(blocked_path.parent.iterdir())) == len(names)
