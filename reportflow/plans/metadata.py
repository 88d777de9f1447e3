"""Jobs that update, track and audit the metadata fields of library files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, try_element_at, when

from reportflow.functions.metadata import build_patch_body
from reportflow.operators.joins import lookup_join
from reportflow.operators.library import FILE_KEY, get_latest_source_uploads
from reportflow.operators.mappings import look_up
from reportflow.operators.statements import filter_valid_workbooks, get_head_row_cells
from reportflow.operators.windows import Lead, Lag, RunningSum, with_window_columns
from reportflow.runtime.scratch import resolve_output_folder
from reportflow.sources.manifest import FIELD_KEY, REQUEST_ORDER, Manifest
from reportflow.sources.tables import read_table
from reportflow.sources.workbook_reader import inspect_workbooks
from reportflow.statement import (
    DEFAULT_SETTINGS,
    TITLE_ROW,
    WorkbookSettings,
    item_number,
)

__all__ = [
    "file_metadata_update",
    "metadata_code_audit",
    "metadata_field_history",
    "metadata_patch_bodies",
    "metadata_update_failures",
]


def file_metadata_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all update requests to the library's stored ``manifest`` and return its fields.

    Each field takes the value of its latest request, even if null; other fields are unchanged. Requests
    for unknown files are skipped and logged to the ``manifest_failures`` table.
    """
    manifest = Manifest(spark, f"{resolve_output_folder(spark, output_dir)}/manifest")
    manifest.load(read_table(spark, data_dir, "library_files"))
    manifest.apply(read_table(spark, data_dir, "metadata_updates"))
    return manifest.fields()


def metadata_update_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested files that are missing from the library, with request count and latest request time.

    ``found_in`` is the first other folder containing a file of that name, which suggests an incorrect path.
    """
    files = read_table(spark, data_dir, "library_files").select(*FILE_KEY).distinct()
    unmatched = (
        read_table(spark, data_dir, "metadata_updates")
        .groupBy(*FILE_KEY)
        .agg(
            count_distinct("update_id").alias("requests"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .join(files, list(FILE_KEY), "left_anti")
    )
    return lookup_join(
        unmatched,
        files.groupBy("file_name").agg(F.min("folder").alias("found_in")),
        ["file_name"],
    )


def metadata_patch_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON body for each distinct update request. No requests are sent."""
    body = build_patch_body(col("field_name"), col("field_value"))
    requests = (
        read_table(spark, data_dir, "metadata_updates").drop("sent_at").distinct()
    )
    return requests.select("update_id", *FILE_KEY, body.alias("body"))


def metadata_field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each file's fields. The current version has a null ``valid_to``.

    A request that repeats the previous value does not create a new version.
    """
    requests = read_table(spark, data_dir, "metadata_updates").distinct()
    # Wrap the value in a struct to distinguish a null previous value from no previous request.
    value = struct("field_value")
    changes = (
        with_window_columns(requests, FIELD_KEY, REQUEST_ORDER, before=Lag(value))
        .filter(~value.eqNullSafe(col("before")))
        .drop("before")
    )
    versions = with_window_columns(
        changes,
        FIELD_KEY,
        REQUEST_ORDER,
        version=RunningSum(lit(1)),
        valid_to=Lead(col("sent_at")),
    )
    valid_from = col("sent_at").alias("valid_from")
    return versions.select(
        *FIELD_KEY, "version", "update_id", "field_value", valid_from, "valid_to"
    )


def metadata_code_audit(
    spark: SparkSession, data_dir: str, *, settings: WorkbookSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each source workbook's code field with the code mapped to its item number."""
    current = col("current_code")
    expected = col("expected_code")
    code_tag = try_element_at("meta_fields", lit(settings.code_field)).alias(
        "current_code"
    )
    sources = get_latest_source_uploads(
        read_table(spark, data_dir, "library_files"), settings, code_tag
    )
    items = filter_valid_workbooks(
        inspect_workbooks(sources, settings.data_sheet, TITLE_ROW + 1)
    ).select(
        "file_name",
        item_number(get_head_row_cells(TITLE_ROW)).alias("item_number"),
        current,
    )
    status = (
        when(expected.isNull(), "unmapped")
        .when(current.isNull(), "untagged")
        .when(current == expected, "ok")
        .otherwise("wrong")
    )
    return (
        look_up(
            items,
            "item_number",
            read_table(spark, data_dir, "code_mappings"),
            "metadata_code",
        )
        .withColumn(
            "expected_code",
            when(col("lookup_status") == "matched", col("metadata_code")),
        )
        .select("file_name", "item_number", expected, current, status.alias("status"))
    )
