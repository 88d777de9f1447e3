"""Tests comparing joins, ranks and windows with brute-force results, under small- and large-data plans."""

from collections import defaultdict
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reportflow.operators.batches import split_into_range_batches
from reportflow.operators.joins import (
    full_lookup_join,
    lookup_join,
    not_exists,
    not_in,
    repeat_rows,
)
from reportflow.operators.latest import latest_row, latest_version
from reportflow.operators.lists import collect_distinct_values
from reportflow.operators.ranking import dense_rank, top_k_with_ties
from reportflow.operators.windows import (
    Lead,
    Lag,
    RunningSum,
    Total,
    with_window_columns,
)
from reportflow.runtime.session import temporary_settings
from tests.support import assert_rows, make_df

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
pairs = st.lists(
    st.tuples(st.none() | st.integers(0, 2), st.none() | st.integers(-4, 9)),
    min_size=12,
    max_size=60,
)

# Skewed fact rows: a third share one hot key, and another third have a null key.
FACTS = [(n, [7, None, n][n % 3]) for n in range(9000)]
DIMENSION = [(7, "hot"), (7, "hot again"), (None, "no key"), (2, None), (-1, "unused")]


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that even small groups span several blocks."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join(spark, either_plan, how, nulls_match):
    expected = []
    for fact in FACTS:
        labels = [
            label
            for key, label in DIMENSION
            if key == fact[1] and (nulls_match or key is not None)
        ]
        expected += {
            "left": [(*fact, label) for label in labels or [None]],
            "inner": [(*fact, label) for label in labels],
            "left_semi": [fact] if labels else [],
            "left_anti": [] if labels else [fact],
        }[how]
    fact_df = make_df(spark, FACTS, "id int, key int")
    dim_df = make_df(spark, DIMENSION, "key int, label string")
    assert_rows(
        lookup_join(fact_df, dim_df, ["key"], how, nulls_match=nulls_match), expected
    )


@pytest.mark.parametrize("key_type", ["bigint", "double", "string"])
def test_lookup_join_across_key_types(spark, large_plans, key_type):
    dim_df = make_df(spark, [(7,)], "key int").select(col("key").cast(key_type))
    assert (
        lookup_join(
            make_df(spark, FACTS, "id int, key int"), dim_df, ["key"], "inner"
        ).count()
        == 3000
    )


def test_lookup_join_respects_case_insensitive_collation(spark, either_plan):
    fact_df = spark.range(9000).selectExpr(
        "id", "collate(if(id % 2 = 0, 'HOT', 'Hot'), 'UTF8_LCASE') AS key"
    )
    dim_df = spark.range(1).selectExpr("collate('hot', 'UTF8_LCASE') AS key")
    assert lookup_join(fact_df, dim_df, ["key"], "inner").count() == 9000


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_full_lookup_join_keeps_unmatched_rows_from_both_sides(spark, either_plan):
    fact_df = make_df(spark, [("a", 1), ("b", 9), ("c", None)], "name string, key int")
    dim_df = make_df(
        spark, [(1, "one"), (2, "two"), (None, "none")], "key int, label string"
    )
    assert_rows(
        full_lookup_join(fact_df, dim_df, "key"),
        [
            ("a", 1, "one"),
            ("b", None, None),
            ("c", None, None),
            (None, 2, "two"),
            (None, None, "none"),
        ],
    )


@pytest.mark.parametrize(
    ("buyers", "absent", "certainly_absent"),
    [([1, 1, None], "BBC", "BB"), ([None], "ABBC", "ABBC"), ([], "ABBC", "ABBC")],
)
def test_not_exists_and_not_in_differ_only_on_null_keys(
    spark, buyers, absent, certainly_absent
):
    customers_df = make_df(
        spark, [(1, "A"), (2, "B"), (3, "B"), (None, "C")], "id int, name string"
    )
    orders_df = make_df(spark, zip(buyers), "id int")
    assert_rows(not_exists(customers_df, orders_df, "id").select("name"), absent)
    assert_rows(not_in(customers_df, orders_df, "id").select("name"), certainly_absent)


def test_repeat_rows_across_chunks(spark):
    counts = [1, 2, 65_535, 65_536, 65_537, 200_000]
    repeated_df = repeat_rows(make_df(spark, zip(counts), "n bigint"), col("n"))
    assert_rows(repeated_df.groupBy("n").count(), [(n, n) for n in counts])


@few_examples
@given(rows=pairs)
def test_dense_rank_and_top_k_with_ties(spark, either_plan, many_blocks, rows):
    def compute_rank(group, value):
        return 1 + len(
            {
                v
                for g, v in rows
                if g == group and v is not None and (value is None or v > value)
            }
        )

    expected = [(*row, compute_rank(*row)) for row in rows]
    source_df = make_df(spark, rows, "team int, score int")
    assert_rows(dense_rank(source_df, ["team"], "score"), expected)
    assert_rows(
        top_k_with_ties(source_df, ["team"], "score", 3),
        [row for row in expected if row[2] <= 3],
    )


@pytest.mark.parametrize("descending", [False, True])
@few_examples
@given(rows=pairs)
def test_window_columns_across_block_boundaries(
    spark, either_plan, many_blocks, descending, rows
):
    indexed_rows = [
        (group, position, value) for position, (group, value) in enumerate(rows)
    ]
    groups = defaultdict(list)
    for row in reversed(indexed_rows) if descending else indexed_rows:
        groups[row[0]].append(row)
    expected = []
    for group_rows in groups.values():
        values = [None, *(row[2] for row in group_rows), None]
        positions = [row[1] for row in group_rows]
        for i, row in enumerate(group_rows):
            expected.append(
                (
                    *row,
                    sum(positions[: i + 1]),
                    sum(positions),
                    values[i],
                    values[i + 2],
                )
            )

    result_df = with_window_columns(
        make_df(spark, indexed_rows, "team int, position int, value int"),
        ["team"],
        ["position"],
        descending=descending,
        so_far=RunningSum(col("position")),
        total=Total(col("position")),
        before=Lag(col("value")),
        after=Lead(col("value")),
    )
    assert_rows(result_df, expected)


def test_latest_row_and_version(spark, either_plan):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("a", 2, 2, None),
        (None, None, 1, "x"),
    ]
    source_df = make_df(spark, rows, "key string, major int, minor int, value string")
    assert_rows(latest_row(source_df, ["key"], ["major", "minor"]), rows[3:])
    assert_rows(latest_version(source_df, ["key"], ["major", "minor"]), rows[2:])


def test_collect_distinct_values_counts_null_but_omits_it_from_list(spark):
    rows = [
        (1, "pear"),
        (1, "Plum"),
        (1, "pear"),
        (1, None),
        (2, None),
        (None, "fig"),
        (3, ""),
    ]
    assert_rows(
        collect_distinct_values(
            make_df(spark, rows, "day int, product string"), ["day"], "product"
        ),
        [(1, 3, "Plum, pear"), (2, 1, None), (None, 1, "fig"), (3, 1, "")],
    )


def test_range_batches_contain_every_row_once_in_order(spark):
    timestamps = [datetime(2024, 3, day, 2, 30, 0, day) for day in range(1, 32)]
    batches = split_into_range_batches(
        make_df(spark, zip(timestamps), "at timestamp_ntz"), "at", 3
    )
    batch_timestamps = [sorted(row.at for row in batch.collect()) for batch in batches]
    assert all(batch_timestamps)
    assert [
        timestamp for batch in batch_timestamps for timestamp in batch
    ] == timestamps
