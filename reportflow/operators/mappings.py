"""Item code lookups against a manually maintained mapping sheet.

A mapping has one row per entry, with its position ``row_idx``, a key column and value columns. Codes
are normalised before comparison, and duplicate codes resolve to their first entry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    min_by,
    raise_error,
    struct,
    when,
)

from reportflow.functions.codes import is_unfilled, normalize_code
from reportflow.operators.joins import lookup_join
from reportflow.runtime.scratch import materialize_and_measure

# Successor lookups per materialized pass. Each pass multiplies the path length by this value plus one.
_LOOKUPS_PER_PASS = 3


def deduplicate_mapping(
    mapping: DataFrame, value_col: str, key_col: str = "item_code"
) -> DataFrame:
    """Return the first ``mapped`` value per normalised ``code``, with a ``conflict`` flag if entries disagree."""
    value_struct = struct(value_col)
    return (
        mapping.filter(col(key_col).isNotNull())
        .groupBy(normalize_code(col(key_col)).alias("code"))
        .agg(
            min_by(value_col, "row_idx").alias("mapped"),
            (F.min(value_struct) != F.max(value_struct)).alias("conflict"),
        )
    )


def look_up(
    df: DataFrame,
    code_col: str,
    mapping: DataFrame,
    value_col: str,
    key_col: str = "item_code",
    *,
    strict: bool = False,
) -> DataFrame:
    """Look up each row's ``code_col`` in the mapping and add ``value_col`` and ``lookup_status``.

    The status is ``matched``, ``fallback`` if the entry holds a placeholder, or ``unmatched`` if there
    is no entry. In the last two cases the value defaults to the original code. With ``strict``, an
    unmatched code fails the job instead.
    """
    lookup = deduplicate_mapping(mapping, value_col, key_col).select(
        col("code").alias("_code"),
        col("mapped").cast("string").alias("_mapped"),
        when(is_unfilled(col("mapped")), "fallback")
        .otherwise("matched")
        .alias("lookup_status"),
    )
    joined = lookup_join(
        df.withColumn("_code", normalize_code(col(code_col))), lookup, ["_code"]
    )
    status = col("lookup_status")
    original_code = col(code_col).cast("string")
    result = when(status == "matched", col("_mapped"))
    if strict:
        unmatched_error = raise_error(
            format_string("The mapping has no entry for the code %s.", original_code)
        )
        result = result.when(status.isNull(), unmatched_error)
    return joined.select(
        *df.columns,
        result.otherwise(original_code).alias(value_col),
        coalesce(status, lit("unmatched")).alias("lookup_status"),
    )


def resolve_successor_chains(
    mapping: DataFrame, successor_col: str = "replaced_by", key_col: str = "item_code"
) -> DataFrame:
    """Resolve each replaced ``code`` to the ``final_code`` of its successor chain and count the ``hops``.

    If the chain contains a cycle, both are null and ``loops`` is true.

    Each pass self-joins the current paths, so their length grows geometrically and the number of passes
    is logarithmic in the longest chain. While any acyclic path is unresolved, the one nearest to its end
    resolves in the next pass; if a pass resolves none, all remaining paths contain cycles.
    """
    paths = (
        deduplicate_mapping(mapping, successor_col, key_col)
        .filter(col("mapped").isNotNull())
        .select(
            "code",
            normalize_code(col("mapped")).alias("reached"),
            lit(1).cast("long").alias("hops"),
            lit(False).alias("ended"),
        )
    )
    prev_resolved_count = 0
    while True:
        paths, counts = materialize_and_measure(
            _extend(paths), ended=count_if("ended"), all=count("*")
        )
        if counts["ended"] in (prev_resolved_count, counts["all"]):
            break
        prev_resolved_count = counts["ended"]
    is_resolved = col("ended")
    return paths.select(
        "code",
        when(is_resolved, col("reached")).alias("final_code"),
        when(is_resolved, col("hops")).alias("hops"),
        (~is_resolved).alias("loops"),
    )


def _extend(paths: DataFrame) -> DataFrame:
    next_paths = paths.select(
        col("code").alias("reached"), struct("reached", "hops", "ended").alias("onward")
    )
    extended = paths
    for _ in range(_LOOKUPS_PER_PASS):
        extended = lookup_join(extended, next_paths, ["reached"]).select(
            "code",
            coalesce("onward.reached", "reached").alias("reached"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
    return extended
