"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from reportflow.runtime.location import Location, escape_glob_path
from reportflow.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_ROW_GROUP_BYTES = 128 << 20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        escape_glob_path(table_path(data_dir, table_name))
    )


def read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table whose rows are expensive to process.

    A single file no larger than a Parquet row group would be read by one task, so it is repartitioned
    to the default parallelism.
    """
    df = read_corpus(spark, data_dir, table_name)
    location = Location(spark, table_path(data_dir, table_name))
    if location.is_file() and location.size_bytes() <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
