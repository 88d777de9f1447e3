"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Each step is an aggregation and a lookup join, so high-degree nodes do not cause task skew.
The edge count never increases, and the number of steps is logarithmic in the longest path length.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, when

from reportflow.operators.joins import lookup_join
from reportflow.runtime.scratch import materialize, materialize_and_measure


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    The two columns of ``raw_edges`` are the endpoints of an undirected edge. Duplicate edges count once;
    self-loops and edges with a null endpoint are ignored.
    """
    oriented = raw_edges.select(
        greatest(*raw_edges.columns).alias("high"),
        F.least(*raw_edges.columns).alias("low"),
    )
    edges, metrics = materialize_and_measure(
        oriented.filter("high > low"), links=count("*")
    )
    is_forest = has_converged = not metrics["links"]
    while not has_converged:
        # Once every node has at most one smaller neighbour, large-star steps preserve that invariant.
        if not is_forest:
            edges, is_forest = _apply_step(_small_star, edges)
        edges, is_flat = _apply_step(_large_star, edges)
        has_converged = is_forest and is_flat
    return materialize(
        edges.select(col("high").alias("node"), col("low").alias("root")).distinct()
    )


def _apply_step(
    step: Callable[[DataFrame, DataFrame], DataFrame], edges: DataFrame
) -> tuple[DataFrame, bool]:
    """Apply one step and return the resulting edges and whether they are all unchanged."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    updated_edges, metrics = materialize_and_measure(
        step(edges, min_neighbours), moved=count_if("moved")
    )
    return updated_edges, not metrics["moved"]


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    is_changed = col("low") != col("least")
    return lookup_join(edges, least, ["high"]).select(
        when(is_changed, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        is_changed.alias("moved"),
    )


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return lookup_join(edges, least.withColumnRenamed("high", "low"), ["low"]).select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )
