"""Test reports against hand-calculated values to catch bugs that the reference SQL might share."""

import math
import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

from reportflow.cli import JOBS, main
from reportflow.plans.stocks_sql import DAILY_STOCK_REPORT
from reportflow.sources.stored import SnapshotTable
from reportflow.statement import SheetLayout
from tests import handmade
from tests.awkward import SOURCE
from tests.support import assert_matches_sql, assert_rows, write_tables


def make_datetime(day, month=1):
    return datetime(2024, month, day)


def test_price_correction_uses_time_final_price_took_effect(
    spark, tmp_path, either_plan
):
    trade_date = date(2024, 1, 1)
    fetches_by_symbol = {
        "confirmed": [
            (10.0, make_datetime(1)),
            (11.0, make_datetime(3)),
            (11.0, make_datetime(1, 3)),
        ],
        "wavering": [
            (10.0, make_datetime(1)),
            (12.0, make_datetime(2)),
            (9.0, make_datetime(4)),
            (12.0, make_datetime(6)),
            (5.0, make_datetime(6)),
        ],
        "restored": [
            (10.0, make_datetime(1)),
            (11.0, make_datetime(2)),
            (10.0, make_datetime(3)),
            (None, make_datetime(4)),
        ],
    }
    prices = [
        (symbol, trade_date, *fetch)
        for symbol, fetches in fetches_by_symbol.items()
        for fetch in fetches
    ]
    expected = [
        ("confirmed", trade_date, 10.0, 11.0, 0.1, 2),
        ("wavering", trade_date, 10.0, 12.0, 0.2, 5),
    ]
    assert_rows(
        JOBS["price_corrections"](spark, write_tables(tmp_path, daily_prices=prices)),
        expected,
    )


def test_overview_sheet_retains_and_flags_price_outliers(spark, tmp_path):
    series_by_symbol = {
        "SHORT": [100.0, 120.0, 90.0],
        "SPIKE": [10.0] * 100 + [1000.0] + [10.0] * 99,
    }
    dates = [date(2024, 1, 1) + timedelta(n) for n in range(200)]
    prices = [
        (symbol, dates[n], price, make_datetime(1))
        for symbol, series in series_by_symbol.items()
        for n, price in enumerate(series)
    ]
    low_volatility, high_volatility = (
        statistics.stdev(returns) * math.sqrt(252)
        for returns in ([0.2, -0.25], [99, -0.99] + [0] * 197)
    )
    expected = [
        (
            "SHORT",
            dates[2],
            90.0,
            -0.25,
            120.0,
            90.0,
            None,
            None,
            low_volatility,
            -0.1,
            None,
            -0.25,
            0,
        ),
        (
            "SPIKE",
            dates[199],
            10.0,
            0.0,
            1000.0,
            10.0,
            10.0,
            14.95,
            high_volatility,
            0.0,
            None,
            -0.99,
            2,
        ),
    ]
    assert_rows(
        JOBS["stock_formula_report"](
            spark, write_tables(tmp_path, daily_prices=prices)
        ),
        expected,
    )


def test_funnel_counts_users_who_complete_steps_in_order(spark, tmp_path):
    journeys = [
        "view click click click signup purchase",
        "view click purchase signup",
        "view signup click purchase",
        "click view",
        "click purchase",
    ]
    steps = [
        (user_id, event_type, make_datetime(day))
        for user_id, journey in enumerate(journeys)
        for day, event_type in enumerate(journey.split(), 1)
    ]
    data_dir = write_tables(
        tmp_path,
        events=[
            (event_id, event_time, user_id, event_type, 2.5, '{"k": 7}')
            for event_id, (user_id, event_type, event_time) in enumerate(steps)
        ]
        * 2,
        campaign_events=[
            (event_id, 7, *step, 250) for event_id, step in enumerate(steps)
        ]
        * 2,
        campaigns=[
            (7, "Spring", "email", 900, None, None),
            (8, "Unseen", None, 5, None, None),
        ],
    )
    funnel = (4, 3, 2, 1, 3 / 4, 2 / 3, 1 / 2)
    totals = (
        "7",
        date(2024, 1, 1),
        date(2024, 1, 6),
        5,
        4,
        4,
        7,
        3,
        4,
        0,
        Decimal(10),
        0.8,
        2.5,
        2.0,
    )
    assert_rows(JOBS["marketing_campaign_report"](spark, data_dir), [totals + funnel])
    expected = [
        (7, "Spring", "email", 900, *funnel, 450.0, 900.0),
        (8, "Unseen", None, 5, 0, 0, 0, 0, *[None] * 5),
    ]
    assert_rows(JOBS["campaign_funnel"](spark, data_dir), expected)


def test_purchase_is_attributed_to_clicks_in_lookback_window(spark, tmp_path):
    clicks = [
        (9, make_datetime(1) - timedelta.resolution),
        (1, make_datetime(1)),
        (2, make_datetime(5)),
        (1, make_datetime(9)),
        (3, make_datetime(31)),
    ]
    events = [
        (event_id, campaign_id, 1, "click", event_time, None)
        for event_id, (campaign_id, event_time) in enumerate(clicks)
    ]
    events += [
        (10, 5, 1, "purchase", make_datetime(31), 1000),
        (11, 5, 2, "purchase", make_datetime(31), -30),
    ]
    expected = [("first", 1, 1.0, 1000.0), ("last", 3, 1.0, 1000.0)]
    expected += [
        ("linear", 1, 0.5, 500.0),
        ("linear", 2, 0.25, 250.0),
        ("linear", 3, 0.25, 250.0),
    ]
    expected += [(model, None, 1.0, -30.0) for model in ("first", "last", "linear")]
    assert_rows(
        JOBS["campaign_attribution"](
            spark, write_tables(tmp_path, campaign_events=events * 2)
        ),
        expected,
    )


def test_spend_is_prorated_by_day_and_revenue_uses_purchase_month(spark, tmp_path):
    campaigns = [
        (1, "a", "email", 400, date(2024, 1, 31), date(2024, 2, 3)),
        (2, "b", "email", 70, None, None),
    ]
    events = [(1, 1, 1, "purchase", make_datetime(9, 2), 600)] * 2 + [
        (2, 1, 1, "purchase", make_datetime(1, 3), 5)
    ]
    expected = [
        ("email", date(2024, 1, 1), 1, 100.0, 0, Decimal(0), 0.0),
        ("email", date(2024, 2, 1), 1, 300.0, 1, Decimal(600), 2.0),
        ("email", date(2024, 3, 1), 0, 0.0, 1, Decimal(5), None),
        ("email", None, 1, 70.0, 0, Decimal(0), 0.0),
    ]
    data_dir = write_tables(tmp_path, campaigns=campaigns, campaign_events=events)
    assert_rows(JOBS["channel_monthly_spend"](spark, data_dir), expected)


def test_late_arriving_price_restates_dependent_rows(spark, tmp_path):
    dates = [date(2024, 1, 1) + timedelta(n) for n in range(23)]
    prices = [("A", trade_date, 10.0, make_datetime(1, 2)) for trade_date in dates]
    job = JOBS["scheduled_stock_report"]
    output_dir = tmp_path / "out"
    assert (
        job(
            spark, write_tables(tmp_path, daily_prices=prices), output_dir, cutoffs=()
        ).count()
        == 23
    )
    late_price = ("A", dates[0], 20.0, make_datetime(1, 2))
    change_log_df = job(
        spark,
        write_tables(tmp_path, daily_prices=[*prices, late_price]),
        output_dir,
        cutoffs=(),
    )
    expected = [(dates[0], "restated", 20.0, None), (dates[21], "restated", 10.0, -0.5)]
    assert_rows(
        change_log_df.filter("run_no = 2").select(
            "trade_date", "change", "price", "return_1m"
        ),
        expected,
    )


def test_daily_report_from_stored_prices_matches_reference_sql(
    spark, awkward_dir, tmp_path
):
    JOBS["daily_price_refresh"](spark, awkward_dir, tmp_path)
    report_df = JOBS["daily_stock_report"](
        spark, "unused", tmp_path, prices_dir=str(tmp_path)
    )
    assert_matches_sql(report_df, awkward_dir, DAILY_STOCK_REPORT)


def test_scheduled_job_uses_custom_layout(spark, tmp_path):
    content = handmade.workbook(
        Data=[["1234567"], ["Checked"], [], ["Other", "Cost_Centre"], ["x", "North"]]
    )
    data_dir = write_tables(
        tmp_path,
        library_files=[(1, SOURCE, "Report", None, None, content)],
        code_mappings=[],
    )
    layout = SheetLayout(header_row=3, expected_width=2, columns=["Cost Centre"])
    run_log_df = JOBS["scheduled_workbook_etl"](
        spark, data_dir, tmp_path, layout=layout
    )
    assert_rows(run_log_df, [("Report", "published", "1234567", 2, 1, "1234567")])
    published_sheets = handmade.read(
        (tmp_path / "TargetFilePath/TargetFolder/Report").read_bytes()
    )
    assert published_sheets["Sheet1"] == [["1234567"], [], ["Cost Centre"], ["North"]]


def test_cli_routes_sheets_by_layout(spark, tmp_path):
    rows = [
        ("f", "known", 0, ["Due_Date"]),
        ("f", "known", 1, ["soon"]),
        ("f", "unknown", 0, ["Other"]),
    ]
    layout_json = '{"layout_name": "tasks", "header_row": 0, "expected_width": 2, "columns": ["Due Date"]}'
    path_args = [
        "--input",
        write_tables(tmp_path, sheet_rows=rows),
        "--output",
        str(tmp_path),
    ]
    main(["route_sheets_by_layout", *path_args, "--layouts", layout_json])
    tasks_df = SnapshotTable(spark, tmp_path / "tasks_rows").read()
    assert_rows(tasks_df.select("width_status", "due_date"), [("missing", "soon")])
    assert_rows(
        SnapshotTable(spark, tmp_path / "layout_quarantine").read(), [("f", "unknown")]
    )


def test_duplicate_line_totals_exclude_footer_rows(spark, tmp_path):
    lines = [
        ["Title"],
        ["Column1", "Column4"],
        ["a", "1.50"],
        ["b", "2"],
        ["a", "1.50", None],
        ["a", "1.50"],
        [],
    ]
    rows = [("f", "Data", *row) for row in enumerate([*lines, ["b", "2"]])]
    duplicates_df = JOBS["repeated_statement_lines"](
        spark, write_tables(tmp_path, sheet_rows=rows)
    )
    assert_rows(duplicates_df, [("f", "Data", ["a", "1.50"], 2, 5, 3, Decimal(3))])


def test_counts_distinct_update_requests_for_unknown_files(spark, tmp_path):
    files = [
        (upload_id, folder, "a", None, None, None)
        for upload_id, folder in enumerate(["Inbox", "Archive"])
    ]
    request_keys = [
        (1, "Inbox", "a"),
        (2, "Drafts", "a"),
        (2, "Drafts", "a"),
        (3, "Drafts", "a"),
        (4, "Inbox", "b"),
    ]
    requests = [(*key, "Owner", "x", make_datetime(key[0])) for key in request_keys]
    data_dir = write_tables(tmp_path, library_files=files, metadata_updates=requests)
    expected = [
        ("Drafts", "a", 2, make_datetime(3), "Archive"),
        ("Inbox", "b", 1, make_datetime(4), None),
    ]
    assert_rows(JOBS["metadata_update_failures"](spark, data_dir), expected)
