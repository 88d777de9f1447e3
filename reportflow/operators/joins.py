"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reportflow.runtime.scratch import materialize_and_measure
from reportflow.runtime.sizing import check_broadcast, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
# Salt buckets hash to arbitrary partitions, so keep them much smaller than a shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 16
_REPEAT_CHUNK = 65_536


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to a ``dim_df`` with few rows per key.

    The dimension is broadcast if it passes the size check. Otherwise hot keys are detected by sampling
    and salted: their fact rows are spread over several tasks and their dimension rows are replicated
    to each. Sampling affects only partitioning, never the result.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``sample_from`` is a DataFrame with
    roughly the same keys as ``fact_df`` that is cheaper to scan, such as its source table.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join.")
    dim_df, can_broadcast = check_broadcast(dim_df)
    if can_broadcast:
        return join_on(fact_df, broadcast(dim_df), keys, how, nulls_match=nulls_match)

    # Cast the join keys to common types so that both sides identify the same hot keys.
    key_schema = fact_df.select(*keys).union(dim_df.select(*keys)).schema
    key = struct(
        *[
            col(field.name).cast(field.dataType).alias(field.name)
            for field in key_schema
        ]
    ).alias("_key")
    hot_keys_df = _find_hot_keys(
        (fact_df if sample_from is None else sample_from).select(key)
    )
    key_col, buckets_col, salt_col = (
        unique_column_name(name, fact_df, dim_df)
        for name in ("_key", "_pieces", "_salt")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        broadcast_df = broadcast(hot_keys_df.toDF(key_col, buckets_col))
        joined_df = df.select("*", key.alias(key_col)).join(
            broadcast_df, key_col, "left"
        )
        return joined_df.withColumn(salt_col, salt).drop(key_col, buckets_col)

    # The partition ID spreads even exact duplicates and, unlike a random number, is stable across retries.
    row_hash = xxhash64(
        spark_partition_id(),
        *[_quoted_col(name) for name, dtype in fact_df.dtypes if "map<" not in dtype],
    )
    num_buckets = coalesce(buckets_col, lit(1))
    salted_fact_df = add_salt(
        fact_df, when(num_buckets > 1, pmod(row_hash, num_buckets)).otherwise(0)
    )
    salted_dim_df = add_salt(dim_df, explode(sequence(lit(0), num_buckets - 1)))
    return join_on(
        salted_fact_df, salted_dim_df, [*keys, salt_col], how, nulls_match=nulls_match
    ).drop(salt_col)


def unique_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on keys that are unique on both sides and so cannot be skewed. Broadcasts ``right`` if it fits."""
    right, can_broadcast = check_broadcast(right)
    return join_on(
        left,
        broadcast(right) if can_broadcast else right,
        keys,
        how,
        nulls_match=nulls_match,
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    nulls_match: bool,
) -> DataFrame:
    """Join on same-named key columns and keep the left side's, optionally using null-safe equality."""
    right_keys = {key: unique_column_name(f"_right_{key}", left, right) for key in keys}
    condition = [
        (
            col(key).eqNullSafe(col(right_key))
            if nulls_match
            else col(key) == col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def full_lookup_join(fact_df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Perform a full outer join. ``key`` comes from the dimension, so it is null for unmatched fact rows.

    Spark can neither broadcast a full join nor split its skewed partitions, so this unions a left
    lookup join with the unmatched dimension rows.
    """
    joined_df = lookup_join(fact_df, dim_df.withColumn("_matched_key", col(key)), [key])
    joined_df = joined_df.withColumn(key, col("_matched_key")).drop("_matched_key")
    return joined_df.unionByName(
        not_exists(dim_df, fact_df, key), allowMissingColumns=True
    )


def not_exists(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return rows of ``left`` with no matching key in ``right``. Null keys never match, so those rows are kept."""
    return lookup_join(left, right.select(key).dropna().distinct(), [key], "left_anti")


def not_in(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return rows of ``left`` whose key is ``NOT IN`` the non-null keys of ``right``.

    As in SQL, rows with a null key are kept only if there are no keys to compare against. Native
    ``NOT IN`` is avoided because Spark broadcasts its subquery regardless of size.
    """
    has_keys = right.select(key).dropna().exists()
    return not_exists(left.filter(col(key).isNotNull() | ~has_keys), right, key)


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Emit each row ``times`` times (at least once), exploding in chunks to keep array sizes bounded."""
    chunks_df = df.withColumn(
        "_remaining", explode(sequence(times, lit(1), lit(-_REPEAT_CHUNK)))
    )
    chunk = sequence(lit(1), least("_remaining", lit(_REPEAT_CHUNK)))
    return chunks_df.withColumn("_copy", explode(chunk)).drop("_remaining", "_copy")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _find_hot_keys(keys_df: DataFrame) -> DataFrame:
    """Return each ``_key`` too frequent for one salt bucket, with its bucket count in ``_pieces``.

    A hot key makes up over ``1 / total_buckets`` of the sample, so there are fewer than ``total_buckets``
    of them at any data volume. The counts are materialized so both sides of the join see the same values.
    """
    total_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        keys_df.sparkSession
    )
    sample_df = keys_df.sample(_SAMPLE_FRACTION, seed=0)
    counts_df, metrics = materialize_and_measure(
        sample_df.groupBy("_key").count(), total=F.sum("count")
    )
    rows_per_bucket = max((metrics["total"] or 0) / total_buckets, 1)
    hot_keys_df = counts_df.filter(col("count") > int(rows_per_bucket))
    return hot_keys_df.select(
        "_key", ceil(col("count") / rows_per_bucket).alias("_pieces")
    )
