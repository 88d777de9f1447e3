"""Tests that joins preserve non-key columns regardless of their names."""

from pyspark.sql.functions import col, lit

from reportflow.operators.joins import lookup_join
from tests.support import assert_rows, make_df

EDGE_CASE_COLUMN_NAMES = (
    "_key",
    "_SALT",
    "_salt_",
    "_pieces",
    "_right_code",
    "unit.price",
    "odd`name",
)


def test_lookup_join_preserves_columns_with_internal_names_or_special_characters(
    spark, either_plan
):
    fact_df = spark.range(3000).select(
        (col("id") % 2).alias("code"),
        *[lit(name).alias(name) for name in EDGE_CASE_COLUMN_NAMES]
    )
    joined_df = lookup_join(
        fact_df, make_df(spark, [(0, "even")], "code bigint, label string"), ["code"]
    )
    assert joined_df.columns == ["code", *EDGE_CASE_COLUMN_NAMES, "label"]
    assert_rows(
        joined_df,
        [(0, *EDGE_CASE_COLUMN_NAMES, "even"), (1, *EDGE_CASE_COLUMN_NAMES, None)]
        * 1500,
    )
