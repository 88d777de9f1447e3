"""Dense ranking within groups.

Only a group's distinct values are ranked, and the ranks are then joined back to the rows. This avoids
skew from large groups or heavily tied values. Null ranks below every other value.
The input is read twice, so pass it through ``materialize_if_large`` if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from reportflow.operators.joins import lookup_join
from reportflow.operators.windows import RunningSum, with_window_columns


def dense_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str = "rank"
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of distinct higher values in the row's group."""
    distinct_values = df.select(*keys, value_col).distinct()
    ranked = with_window_columns(
        distinct_values,
        keys,
        [value_col],
        descending=True,
        **{rank_col: RunningSum(lit(1))}
    )
    return lookup_join(df, ranked, [*keys, value_col], nulls_match=True)


def top_k_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the rows with one of their group's ``k`` highest distinct values, along with their rank.

    Each task emits only its local top ``k`` values per group before the final ranking.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc(value_col))
    top_values = (
        df.select(*keys, value_col)
        .distinct()
        .withColumn(rank_col, F.dense_rank().over(rank_window))
        .filter(col(rank_col) <= k)
        .withColumn(rank_col, col(rank_col).cast("long"))
    )
    return lookup_join(df, top_values, [*keys, value_col], "inner", nulls_match=True)
