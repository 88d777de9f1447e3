"""Storage for the metadata fields of library files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    explode_outer,
    lit,
    localtimestamp,
    when,
)

from reportflow.operators.joins import lookup_join
from reportflow.operators.latest import latest_row
from reportflow.operators.library import FILE_KEY
from reportflow.sources.stored import UpsertTable
from reportflow.sources.tables import SCHEMAS

FIELD_KEY = (*FILE_KEY, "field_name")
# Ordering columns used to select the latest update request for a field.
REQUEST_ORDER = ("sent_at", "update_id")


class Manifest:
    """A metadata table at ``path`` with one row per file and field, plus a failure log at ``<path>_failures``.

    Fields set by the upload have a null ``update_id``. A file with no fields has one placeholder row
    with a null ``field_name`` to record that it exists.
    """

    def __init__(self, spark: SparkSession, path: str):
        update_schema = SCHEMAS["metadata_updates"]
        self.table = UpsertTable(
            spark, path, f"{update_schema}, uploaded boolean", FIELD_KEY, REQUEST_ORDER
        )
        self.failures = UpsertTable(
            spark, f"{path}_failures", update_schema, ["update_id"]
        )

    def load(self, uploads_df: DataFrame) -> None:
        """Overwrite the manifest with the ``meta_fields`` of each file's latest upload."""
        latest_df = latest_row(
            uploads_df.select(*FILE_KEY, "upload_id", "meta_fields"),
            FILE_KEY,
            ["upload_id"],
        )
        self.table.replace(
            latest_df.select(
                *FILE_KEY,
                explode_outer("meta_fields").alias("field_name", "field_value"),
                lit(None).cast("timestamp_ntz").alias("sent_at"),
                lit(None).cast("long").alias("update_id"),
                lit(True).alias("uploaded"),
            )
        )

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert field updates and log those for unknown files as failures. Idempotent and order-independent."""
        existing_df = self.table.read()
        files_df = existing_df.select(*FILE_KEY).distinct()
        self.failures.upsert(lookup_join(updates_df, files_df, FILE_KEY, "left_anti"))
        latest_df = lookup_join(
            latest_row(updates_df, FIELD_KEY, REQUEST_ORDER),
            files_df,
            FILE_KEY,
            "left_semi",
        )
        self.table.upsert(
            latest_df.join(
                existing_df.select(*FIELD_KEY, "uploaded"), list(FIELD_KEY), "left"
            )
        )

    def tag(
        self, files_df: DataFrame, folder: str, field_name: str, value: Column
    ) -> None:
        """Upsert one field with the current timestamp for files just written to ``folder``, adding any new files."""
        self.table.upsert(
            files_df.select(
                lit(folder).alias("folder"),
                "file_name",
                lit(field_name).alias("field_name"),
                value.alias("field_value"),
                convert_timezone(None, lit("UTC"), localtimestamp()).alias("sent_at"),
                lit(None).cast("long").alias("update_id"),
                lit(True).alias("uploaded"),
            )
        )

    def fields(self) -> DataFrame:
        """Return each field's value and update outcome: ``kept``, ``replaced`` or ``added``."""
        outcome = (
            when(col("update_id").isNull(), "kept")
            .when(col("uploaded"), "replaced")
            .otherwise("added")
        )
        fields_df = self.table.read().filter(col("field_name").isNotNull())
        return fields_df.select(*FIELD_KEY, "field_value", outcome.alias("outcome"))
