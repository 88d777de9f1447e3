"""Physical plan tests covering predicate pushdown, shuffles and data skew."""

import inspect
import re
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, lit, spark_partition_id

from reportflow.cli import JOBS
from reportflow.operators.joins import lookup_join, not_in
from reportflow.operators.library import get_latest_source_uploads
from reportflow.operators.ranking import dense_rank, top_k_with_ties
from reportflow.operators.returns import monthly_returns
from reportflow.operators.sheets import trim_footer, headers
from reportflow.operators.windows import RunningSum, with_window_columns
from reportflow.runtime.session import temporary_settings
from reportflow.runtime.sizing import check_broadcast, is_within_broadcast_threshold
from reportflow.sources import workbook_writer
from reportflow.sources.files import write_each, get_written_files
from reportflow.sources.tables import read_table
from reportflow.sources.workbook_writer import TableBlock, write_workbooks
from reportflow.statement import DEFAULT_SETTINGS
from tests.support import write_tables

ROW_COUNT = 90_000
# These jobs decode workbooks or detect outliers, which built-in Spark functions cannot do.
PYTHON_WORKER_JOBS = {
    "metadata_code_audit",
    "price_outlier_screen",
    "stock_formula_report",
    "workbook_sheet_rows",
    "workbook_titles",
}
# These jobs run iteratively, so they have no single query plan.
ITERATIVE_JOBS = {
    "cancellation_risk_model",
    "resolve_replaced_codes",
    "symbol_return_clusters",
}
PURE_QUERIES = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
    and name not in ITERATIVE_JOBS
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    # The checksum stops Spark from pruning columns and the operators that compute them.
    tasks = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(task[1] for task in tasks) / sum(task[1] for task in tasks)


@pytest.fixture
def skewed(spark, large_plans):
    """Yield a DataFrame where half the rows have key 0, with partition coalescing disabled to mimic large data."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.range(ROW_COUNT, numPartitions=8).selectExpr(
            "id", "if(id % 2 = 0, 0, id) AS key"
        )


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_plans_avoid_cross_joins_and_single_partition_sorts(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Sort [^\n]*\n[^\n]*Exchange SinglePartition", plan)
    assert bool(re.search("Arrow|Pandas", plan)) == (name in PYTHON_WORKER_JOBS)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        (
            "daily_cancellation_rate",
            "GreaterThanOrEqual(request_at,2013-10-01)",
            "trip_id",
        ),
        ("header_name_suggestions", "EqualTo(row_idx,1)", "file_name"),
        ("benchmark_outperformance", "EqualTo(symbol,^BENCH)", "bit_or"),
        ("customers_without_orders", "IsNotNull(customer_id)", "order_id"),
        ("metadata_code_audit", "StringContains(file_name,Report)", "modified_at"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, sample_dir, name, pushed, unread):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert pushed in plan
    assert unread not in plan


def test_monthly_returns_use_one_shuffle(spark, sample_dir):
    assert (
        get_physical_plan(
            monthly_returns(read_table(spark, sample_dir, "daily_prices"))
        ).count("Exchange")
        == 1
    )


def test_unsalted_join_puts_hot_key_in_one_task(skewed):
    assert largest_task_share(skewed.join(skewed.groupBy("key").count(), "key")) > 0.5


def test_lookup_join_distributes_hot_key(skewed):
    assert (
        largest_task_share(lookup_join(skewed, skewed.groupBy("key").count(), ["key"]))
        < 0.25
    )


def test_lookup_join_distributes_duplicate_rows(skewed):
    duplicates_df = skewed.repartition(64).select("key")
    assert (
        largest_task_share(
            lookup_join(duplicates_df, skewed.groupBy("key").count(), ["key"])
        )
        < 0.25
    )


def test_windows_distribute_skewed_group(skewed):
    assert (
        largest_task_share(
            with_window_columns(skewed, ["key"], ["id"], n=RunningSum(lit(1)))
        )
        < 0.25
    )


def test_ranking_distributes_tied_rows(skewed):
    team_df = skewed.withColumn("team", lit("all"))
    assert largest_task_share(dense_rank(team_df, ["team"], "key")) < 0.25
    top_k_df = top_k_with_ties(
        team_df.withColumn("key", -col("key")), ["team"], "key", 3
    )
    assert re.search("WindowGroupLimit .* Partial", get_physical_plan(top_k_df))
    assert largest_task_share(top_k_df) < 0.25


def test_trim_footer_distributes_large_sheet(skewed):
    df = skewed.selectExpr(
        "string(key) AS file_name",
        "'s' AS sheet_name",
        "id AS row_idx",
        "array('x') AS cells",
    )
    assert largest_task_share(trim_footer(df)) < 0.25


def test_not_in_does_not_broadcast_keys(skewed):
    assert re.search(
        "SortMergeJoin .* LeftAnti",
        get_physical_plan(not_in(skewed, skewed.where("id > 9"), "key")),
    )


def test_broadcast_decision_uses_measured_size(spark):
    large_df = spark.range(200_000)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert check_broadcast(large_df.groupBy(expr("id % 10 AS digit")).count())[1]
        assert not check_broadcast(large_df)[1]
        long_strings_df = large_df.where("id < 100").selectExpr(
            "id", "repeat('x', 10000) AS text"
        )
        assert not check_broadcast(long_strings_df)[1]


def test_highly_compressed_headers_are_not_broadcast(spark, tmp_path):
    cells_sql = "transform(sequence(1, 30), n -> 'Column' || n) AS cells"
    df = spark.range(600_000).selectExpr(
        "string(id) AS file_name", "'Data' AS sheet_name", "1L AS row_idx", cells_sql
    )
    df.write.parquet(str(tmp_path / "sheet_rows.parquet"))
    headers_df = headers(read_table(spark, tmp_path, "sheet_rows"))
    assert (
        is_within_broadcast_threshold(headers_df) and not check_broadcast(headers_df)[1]
    )


def test_uploads_in_single_large_row_group_are_decoded_on_all_cores(spark, tmp_path):
    # Synthetic test data: the file contents are random bytes.
    uploads = [
        (n, "f", str(n), None, None, Random(n).randbytes(13_000)) for n in range(1000)
    ]
    decoded_df = JOBS["workbook_sheet_rows"](
        spark, write_tables(tmp_path, library_files=uploads)
    )
    assert largest_task_share(decoded_df) < 1.1 / spark.sparkContext.defaultParallelism


def test_file_contents_are_filtered_at_scan_and_not_salted(
    spark, sample_dir, large_plans
):
    uploads_df = get_latest_source_uploads(
        read_table(spark, sample_dir, "library_files"), DEFAULT_SETTINGS
    )
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(uploads_df.where("file_bytes IS NULL"))
    assert "IsNull(file_bytes)" in plan and "_salt" not in plan


def test_file_store_is_read_without_salting(spark, awkward_dir, large_plans):
    assert "_salt" not in get_physical_plan(
        JOBS["file_store_upsert"](spark, awkward_dir)
    )


def test_only_requested_files_are_hashed(spark, sample_dir, either_plan):
    plan = get_physical_plan(JOBS["fetch_files_by_name"](spark, sample_dir))
    assert plan.rindex("sha2(") < plan.index("LeftSemi")


def test_column_profile_joins_rows_once(spark, sample_dir, large_plans):
    assert (
        get_physical_plan(JOBS["approx_column_profile"](spark, sample_dir)).count(
            "SortMergeJoin [file_name"
        )
        == 1
    )


@pytest.fixture
def sorted_lines(monkeypatch, large_plans):
    """Capture the DataFrame of rendered rows passed to the write tasks on each workbook writer call."""
    calls = []

    def write_each_spy(df, *args):
        calls.append(df)
        return write_each(df, *args)

    monkeypatch.setattr(workbook_writer, "write_each", write_each_spy)
    return calls


@pytest.mark.parametrize(
    ("value", "rows"),
    [("id", 100), ("repeat('x', 2000)", 4), ("array_repeat('x', 40)", 4)],
)
def test_task_size_stays_bounded_with_many_workbooks(
    spark, tmp_path, monkeypatch, sorted_lines, value, rows
):
    task_bytes = 100_000
    num_files = 50 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(workbook_writer, "_TASK_BYTES", task_bytes, raising=False)
    df = spark.range(num_files * rows).selectExpr(
        f"string(id % {num_files}) AS file_name", f"{value} AS value"
    )
    assert (
        get_written_files(
            write_workbooks([TableBlock(df, "S", ["value"])], tmp_path)
        ).count()
        == num_files
    )
    tasks = (
        sorted_lines[0]
        .groupBy(spark_partition_id())
        .agg(F.sum(length("xml")), F.max("is_last"))
        .collect()
    )
    assert max(task[1] for task in tasks) < 2.5 * task_bytes


def test_single_table_rows_are_sorted_once(spark, tmp_path, sorted_lines):
    df = spark.range(10).selectExpr("string(id % 2) AS file_name", "id")
    write_workbooks([TableBlock(df, "S", ["id"], order_by=["id"])], tmp_path)
    assert (
        get_physical_plan(sorted_lines[0]).partition("Exchange")[0].count("Sort [") == 1
    )
