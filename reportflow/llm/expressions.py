"""Helpers for column expressions and small literal DataFrames."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    from_json,
    get,
    inline,
    lit,
    size,
    transform,
    when,
)

from reportflow.functions.literals import array_literal


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row rather than once per element inside a lambda."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a non-null struct as columns, overwriting columns with the same names.

    A generator evaluates the struct once per row, whereas a projection would be inlined into downstream filters.
    """
    field_names = df.select(inline(F.array(struct_col))).columns
    max_name_length = max(map(len, df.columns))
    temp_names = [f"{'_' * max_name_length}{name}" for name in field_names]
    expanded = df.select("*", inline(F.array(struct_col)).alias(*temp_names))
    return expanded.drop(*field_names).withColumnsRenamed(
        dict(zip(temp_names, field_names, strict=True))
    )


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def running_totals(values: Column) -> Column:
    """Return inclusive prefix sums of an integer array. Uses stride doubling, as appending would copy the array."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        next_sums = transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )
        return when(stride < size(sums), next_sums).otherwise(sums)

    return aggregate(
        array_literal([1 << bit for bit in range(31)], "int"), values, add_shifted
    )


def count_at_most(bounds: Sequence, value: Column, element_type: str) -> Column:
    """Count the ``bounds`` that are at most ``value`` using binary search. ``bounds`` must be sorted ascending."""
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )
    array = array_literal(bounds, element_type)

    def binary_search(target: Column) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda pos, step: when(
                get(array, pos + step - 1) <= target, pos + step
            ).otherwise(pos),
        )

    return let(value, binary_search)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or plans embedded in the query plan, so reading it starts no Python worker."""
    parsed = from_json(
        lit(json.dumps(list(rows))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))
