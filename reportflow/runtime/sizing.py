"""Size checks for choosing between small-data and large-data query plans.

All checks use ``spark.sql.autoBroadcastJoinThreshold``. Setting it to -1 forces the large-data
plans everywhere; the results are the same either way.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from reportflow.runtime.scratch import materialize, materialize_and_measure

# Approximate compression ratio, needed because Spark applies its threshold to compressed file sizes.
_ROW_BYTES_PER_FILE_BYTE = 8
_WORD_BYTES = 8


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate total input size from plan statistics without running a job. Unknown sizes give a very large value."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def is_within_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within Spark's broadcast threshold."""
    return estimate_input_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse if its inputs are large; otherwise leave it to be recomputed."""
    return df if is_within_broadcast_threshold(df) else materialize(df)


def check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``df`` and whether it is small enough to broadcast.

    With large inputs, ``df`` is materialized and measured in one pass, since an aggregate of a large table
    can be any size. The materialized copy is returned to avoid recomputation. Data with variable-length
    columns is measured even if its inputs are small, since their compression ratio is unbounded.
    """
    max_bytes = _get_broadcast_threshold(df.sparkSession) * _ROW_BYTES_PER_FILE_BYTE
    if max_bytes < 0:
        return df, False
    size = F.sum(
        sum((_estimate_field_bytes(field) for field in df.schema), lit(_WORD_BYTES))
    )
    if not is_within_broadcast_threshold(df):
        materialized_df, metrics = materialize_and_measure(df, size=size)
        return materialized_df, (metrics["size"] or 0) <= max_bytes
    return (
        df,
        not any(map(_is_variable_length, df.schema))
        or (df.agg(size).collect()[0][0] or 0) <= max_bytes,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _is_variable_length(field: StructField) -> bool:
    return isinstance(
        field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if not _is_variable_length(field):
        return lit(_WORD_BYTES)
    length = octet_length(col(field.name).cast("string")).cast("long")
    return coalesce(length, lit(0)) + _WORD_BYTES
