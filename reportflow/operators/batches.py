"""Split a table's history into consecutive batches."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def split_into_range_batches(
    df: DataFrame, column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal-width ranges of a non-null integer, date or timestamp column.

    Each batch is a plain range filter, so predicate pushdown can skip the other batches' row groups.
    """
    range_col = col(column)
    data_type = df.schema[column].dataType
    low, high = df.agg(F.min(range_col), F.max(range_col)).first()
    if low is None:
        return [df]
    bounds = [
        lit(str(low + (high - low) * i // num_batches)).cast(data_type)
        for i in range(num_batches)
    ]
    batches = [
        df.filter((range_col >= start) & (range_col < end))
        for start, end in pairwise(bounds)
    ]
    return [*batches, df.filter(range_col >= bounds[-1])]
