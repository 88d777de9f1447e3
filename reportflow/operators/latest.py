"""Deduplicate versioned records, keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from reportflow.operators.joins import lookup_join, unique_join


def latest_row(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return one row per key: the one with the highest ``version`` columns, compared left to right.

    Partial aggregation keeps one row per key in each task before the shuffle, so hot keys cause no skew.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*version)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*rows.columns)


def latest_version(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return all rows of each key's highest ``version``.

    Only the key and version columns are needed to find it, which suits versions with many rows.
    """
    latest_df = latest_row(rows.select(*keys, *version), keys, version)
    return lookup_join(
        rows, latest_df, [*keys, *version], "left_semi", nulls_match=True
    )


def without_superseded(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Like ``latest_row``, but for large rows such as file contents. Assumes one row per key and version.

    There are usually few superseded versions, so anti-joining them avoids shuffling the payload.
    """
    versions_df = rows.select(*keys, *version)
    superseded_df = versions_df.subtract(latest_row(versions_df, keys, version))
    return unique_join(
        rows, superseded_df, versions_df.columns, "left_anti", nulls_match=True
    )
