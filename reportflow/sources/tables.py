"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from reportflow.runtime.location import Location, escape_glob_path

SCHEMAS = {
    "departments": "department_id bigint, department_name string",
    "employees": "employee_id bigint, employee_name string, salary bigint, department_id bigint",
    "trips": (
        "trip_id bigint, client_id bigint, driver_id bigint, city_id bigint, status string, request_at date"
    ),
    "trip_users": "users_id bigint, banned string, user_role string",
    "shop_customers": "customer_id bigint, customer_name string",
    "shop_orders": "order_id bigint, customer_id bigint",
    "activities": "sell_date date, product string",
    "daily_prices": "symbol string, trade_date date, price double, fetched_at timestamp_ntz",
    "library_files": (
        "upload_id bigint, folder string, file_name string, modified_at timestamp_ntz, "
        "meta_fields map<string,string>, file_bytes binary"
    ),
    "sheet_rows": "file_name string, sheet_name string, row_idx bigint, cells array<string>",
    "code_mappings": (
        "row_idx bigint, item_code string, item_name string, metadata_code string, replaced_by string"
    ),
    "metadata_updates": (
        "update_id bigint, folder string, file_name string, field_name string, field_value string, "
        "sent_at timestamp_ntz"
    ),
    "campaigns": (
        "campaign_id bigint, campaign_name string, channel string, spend_cents bigint, start_date date, end_date date"
    ),
    "campaign_events": (
        "event_id bigint, campaign_id bigint, user_id bigint, event_type string, event_at timestamp_ntz, "
        "revenue_cents bigint"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so no files are opened for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob_path(table_path(data_dir, name))
    )


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the tables found in ``data_dir`` as temporary views and return their names."""
    existing_tables = [
        name for name in SCHEMAS if Location(spark, table_path(data_dir, name)).exists()
    ]
    for name in existing_tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return existing_tables
