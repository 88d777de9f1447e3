"""Window functions over ordered groups that may be too large for one task.

A standard window sends each group to a single task. Here the rows are first range-partitioned by
(group, order). The window is evaluated within each partition and then corrected with a carry value
from the group's other partitions: their sum, the preceding value or the following value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from reportflow.operators.joins import join_on
from reportflow.runtime.scratch import materialize
from reportflow.runtime.sizing import (
    is_within_broadcast_threshold,
    get_shuffle_partitions,
)


@dataclass(frozen=True)
class RunningSum:
    """The sum of a non-null ``value`` from the group's first row through the current row."""

    value: Column

    def summary(self, sort_key: Column, descending: bool) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def result(self, rows: WindowSpec, carry: Column) -> Column:
        local_sum = F.sum(self.value).over(
            rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return local_sum + coalesce(carry, lit(0))


@dataclass(frozen=True)
class Total:
    """The sum of a non-null ``value`` over the whole group."""

    value: Column

    def summary(self, sort_key: Column, descending: bool) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    def result(self, rows: WindowSpec, carry: Column) -> Column:
        return coalesce(carry, self.carry(self.value, rows))


@dataclass(frozen=True)
class Lag:
    """The previous row's ``value``; null for the group's first row."""

    value: Column

    def summary(self, sort_key: Column, descending: bool) -> Column:
        return (min_by if descending else max_by)(self.value, sort_key)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return lag(summary).over(window)

    def result(self, rows: WindowSpec, carry: Column) -> Column:
        return when(lag(lit(True)).over(rows), lag(self.value).over(rows)).otherwise(
            carry
        )


@dataclass(frozen=True)
class Lead:
    """The next row's ``value``; null for the group's last row."""

    value: Column

    def summary(self, sort_key: Column, descending: bool) -> Column:
        return (max_by if descending else min_by)(self.value, sort_key)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return lead(summary).over(window)

    def result(self, rows: WindowSpec, carry: Column) -> Column:
        return when(lead(lit(True)).over(rows), lead(self.value).over(rows)).otherwise(
            carry
        )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    descending: bool = False,
    **measures: RunningSum | Total | Lag | Lead,
) -> DataFrame:
    """Add one column per measure, computed within each group of ``keys`` ordered by ``order_cols``.

    ``order_cols`` must be unique within a group. Null keys form a group, and null sorts below every value.
    """
    sort_exprs = [desc(name) if descending else asc(name) for name in order_cols]
    if is_within_broadcast_threshold(rows):
        group_window = Window.partitionBy(*keys).orderBy(*sort_exprs)
        return rows.withColumns(
            {name: m.result(group_window, lit(None)) for name, m in measures.items()}
        )

    # Range boundaries are sampled, so materialize to keep partition ids stable for both readers and any retry.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *sort_exprs).withColumn(
            "_block", spark_partition_id()
        )
    )
    carry_measures = {f"_carry_{name}": measure for name, measure in measures.items()}
    carry_window = Window.partitionBy(*keys).orderBy("_block")
    carry_values = (
        partitioned.groupBy(*keys, "_block")
        .agg(
            *[
                m.summary(struct(*order_cols), descending).alias(name)
                for name, m in carry_measures.items()
            ]
        )
        .withColumns(
            {
                name: m.carry(col(name), carry_window)
                for name, m in carry_measures.items()
            }
        )
        .withColumn("_is_cut", count("*").over(Window.partitionBy(*keys)) > 1)
        .filter("_is_cut")
        .drop("_is_cut")
    )
    # Only a partition's first and last groups can be split, so at most two rows per partition are broadcast.
    joined = join_on(
        partitioned,
        broadcast(carry_values),
        [*keys, "_block"],
        "left",
        nulls_match=True,
    )
    joined = joined.repartitionById(get_shuffle_partitions(rows.sparkSession), "_block")
    local_window = Window.partitionBy(*keys, "_block").orderBy(*sort_exprs)
    results = {
        name: m.result(local_window, col(f"_carry_{name}"))
        for name, m in measures.items()
    }
    return joined.withColumns(results).drop("_block", *carry_measures)
