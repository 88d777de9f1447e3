"""Bin-pack document chunks (pieces) into as few training sequences as possible, without splitting them further.

Pieces longer than a third of the capacity fit at most two per sequence and are paired greedily. The rest are
placed with best-fit decreasing. Pieces of equal length are interchangeable, so the plan for the whole corpus
is computed from the length histogram, whose size is bounded by the capacity rather than the corpus size.
Spark then ranks the pieces within each length and joins them to the plan to get their positions.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
)

from reportflow.functions.literals import array_literal
from reportflow.llm.expressions import create_literal_df
from reportflow.runtime.scratch import materialize
from reportflow.runtime.sizing import get_shuffle_partitions

_SALT_BUCKETS_PER_PARTITION = 16
_PLAN_SCHEMA = "length long, first_rank long, pieces long, first_sequence long, per_sequence long, filled long"


class Placement(NamedTuple):
    """Assignment of equal-length, consecutively ranked pieces to consecutive sequences with the same fill level."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    filled: int


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within it, both zero-based with no gaps.

    ``keys`` determine the placement of equal-length pieces; rows with null or duplicate keys are still placed.
    Rows whose length is null or outside 1 to ``capacity`` get null in both columns. Other columns pass through,
    unless an output column of the same name replaces them. Empty input returns an empty DataFrame.
    """
    length = col("length").cast("long")
    materialized_df = materialize(pieces.drop("sequence_id", "offset"))
    valid_df = materialized_df.filter(length.between(1, capacity))
    histogram = dict(valid_df.groupBy(length).count().collect())
    placements = (
        placement._asdict() for placement in plan_packing(histogram, capacity)
    )
    plan_df = create_literal_df(pieces.sparkSession, placements, _PLAN_SCHEMA)

    ranked_df = _rank_within_length(
        valid_df, keys, [histogram.get(size, 0) for size in range(capacity + 1)]
    )
    index = col("rank") - col("first_rank")
    joined_df = ranked_df.join(broadcast(plan_df), "length").filter(
        (index >= 0) & (index < col("pieces"))
    )
    packed_df = joined_df.select(
        "row.*",
        (
            col("first_sequence") + call_function("div", index, col("per_sequence"))
        ).alias("sequence_id"),
        (col("filled") + index % col("per_sequence") * length).alias("offset"),
    )
    invalid_df = materialized_df.filter(length.isNull() | ~length.between(1, capacity))
    return packed_df.unionByName(invalid_df, allowMissingColumns=True)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: the concatenated token ``ids``, plus piece ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences_df = (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
    )
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute the placements from a histogram of piece lengths."""
    planner = _PackingPlanner(histogram, capacity)
    lengths_desc = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths_desc if 3 * length > capacity]
    for length in large_lengths:
        planner.match(
            length,
            (
                candidate
                for candidate in large_lengths
                if candidate <= min(length, capacity - length)
            ),
        )
    for length in lengths_desc[len(large_lengths) :]:
        planner.best_fit(length)
    return planner.placements


def _rank_within_length(
    pieces: DataFrame, keys: Sequence[str], counts: list[int]
) -> DataFrame:
    """Return each piece as a ``row`` struct with its ``length`` and its zero-based ``rank`` within that length.

    To avoid skew, frequent lengths are salted into several buckets (``lane``) that are ranked separately.
    Beyond one bucket per length, the bucket count is bounded by a multiple of the shuffle partition count.
    """
    rows_per_bucket = (
        sum(counts)
        // (_SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(pieces.sparkSession))
        + 1
    )
    n_buckets = [-(-count // rows_per_bucket) for count in counts]
    offsets = [0, *accumulate(n_buckets)]
    length = col("length").cast("int")
    bucket = array_literal(offsets, "int")[length] + pmod(
        F.hash(*keys), array_literal(n_buckets, "int")[length]
    )
    bucket_sizes = dict(pieces.groupBy(bucket).count().collect())
    first_ranks = [
        rank
        for start, stop in pairwise(offsets)
        if stop > start
        for rank in accumulate(
            (bucket_sizes.get(bucket_id, 0) for bucket_id in range(start, stop - 1)),
            initial=0,
        )
    ]
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("lane").orderBy(*[col("row")[key] for key in keys])
        )
        - 1
    )
    salted_df = pieces.select(
        struct("*").alias("row"),
        length.cast("long").alias("length"),
        bucket.alias("lane"),
    )
    return salted_df.withColumn(
        "rank", array_literal(first_ranks, "long")[col("lane")] + rank_in_bucket
    )


class _PackingPlanner:
    """Incremental packing plan builder. Sequences with the same fill level are tracked together as id ranges."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._histogram = histogram
        self._waiting = dict(histogram)
        self._opened = 0
        self._gaps: list[int] = []
        self._sequences_by_gap: dict[int, list[range]] = defaultdict(list)

    def match(self, length: int, candidate_lengths) -> None:
        """Open a sequence for each unplaced piece of a large length, pairing it with the longest candidate left."""
        for candidate in candidate_lengths:
            if not self._waiting[length]:
                return
            n_pairs = min(
                self._waiting[length],
                self._waiting[candidate] // (2 if candidate == length else 1),
            )
            if sequences := self._open(n_pairs):
                gap = self._put(length, sequences, self._capacity, 1)
                self._offer(sequences, self._put(candidate, sequences, gap, 1))
        if sequences := self._open(self._waiting[length]):
            self._offer(sequences, self._put(length, sequences, self._capacity, 1))

    def best_fit(self, length: int) -> None:
        """Place pieces of this length in the smallest gaps that fit. A gap stays the best fit until it is too small."""
        while n_unplaced := self._waiting[length]:
            gap_index = bisect_left(self._gaps, length)
            gap = (
                self._gaps.pop(gap_index)
                if gap_index < len(self._gaps)
                else self._capacity
            )
            per_sequence = min(gap // length, n_unplaced)
            n_sequences = n_unplaced // per_sequence
            sequences = (
                self._open(n_sequences)
                if gap == self._capacity
                else self._sequences_by_gap[gap].pop()
            )
            self._offer(sequences[n_sequences:], gap)
            self._offer(
                sequences[:n_sequences],
                self._put(length, sequences[:n_sequences], gap, per_sequence),
            )

    def _open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def _put(self, length: int, sequences: range, gap: int, per_sequence: int) -> int:
        """Record a placement and return the remaining capacity per sequence."""
        rank = self._histogram[length] - self._waiting[length]
        n_pieces = len(sequences) * per_sequence
        self.placements.append(
            Placement(
                length,
                rank,
                n_pieces,
                sequences.start,
                per_sequence,
                self._capacity - gap,
            )
        )
        self._waiting[length] -= n_pieces
        return gap - per_sequence * length

    def _offer(self, sequences: range, gap: int) -> None:
        if sequences and gap:
            insort(self._gaps, gap)
            self._sequences_by_gap[gap].append(sequences)
