"""Test the command-line interface."""

from datetime import date

import pytest

from reportflow.cli import JOBS, main
from reportflow.sources.stored import SnapshotTable
from tests.support import assert_rows


def test_every_job_has_help(capsys):
    for args in [[], *[[name] for name in JOBS]]:
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
    assert "--source-folder" in capsys.readouterr().out


def test_report_is_written_under_job_name(spark, awkward_dir, tmp_path):
    main(
        [
            "daily_cancellation_rate",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--first-day",
            "2013-10-03",
        ]
    )
    assert_rows(
        SnapshotTable(spark, tmp_path / "daily_cancellation_rate").read().select("day"),
        [(date(2013, 10, 3),)],
    )


def test_list_arguments_are_passed_to_job(spark, awkward_dir, tmp_path):
    main(
        [
            "daily_stock_report",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--months",
            "2",
            "24",
        ]
    )
    assert SnapshotTable(spark, tmp_path / "daily_stock_report").read().columns[3:] == [
        "return_2m",
        "return_24m",
    ]


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path, capsys):
    main(
        [
            "stage_source_files",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--name-text",
            "[",
            "--show",
            "1",
        ]
    )
    assert_rows(
        SnapshotTable(spark, tmp_path / "staging").read().select("file_name"),
        [("_Report [v2] 5%.XLSX",)],
    )
    assert "sha256" in capsys.readouterr().out


def test_snapshot_exports_streaming_table_as_plain_parquet(
    spark, awkward_dir, tmp_path
):
    main(
        [
            "stream_daily_products",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--snapshot",
        ]
    )
    snapshot_dir = SnapshotTable(
        spark, tmp_path / "stream_daily_products_snapshot"
    ).current_folder()
    assert_rows(
        spark.read.parquet(snapshot_dir),
        JOBS["daily_distinct_products"](spark, awkward_dir).collect(),
    )


@pytest.mark.parametrize(
    ("job", "column", "since"),
    [
        ("daily_price_refresh", "fetched_at", "2023-06-01"),
        ("file_store_upsert", "upload_id", "150"),
    ],
)
def test_since_option_limits_load_to_recent_rows(
    spark, awkward_dir, tmp_path, job, column, since
):
    main(
        [
            job,
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--since",
            since,
            "--batches",
            "1",
            "--snapshot",
        ]
    )
    recent_rows = (
        JOBS[job](spark, awkward_dir, batches=1)
        .filter(f"{column} >= '{since}'")
        .collect()
    )
    assert recent_rows
    assert_rows(SnapshotTable(spark, tmp_path / f"{job}_snapshot").read(), recent_rows)
