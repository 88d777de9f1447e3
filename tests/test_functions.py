"""Edge case tests for column expressions."""

import json
import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from reportflow.functions.arithmetic import (
    approx_distinct,
    rounded_ratio,
    simple_return,
)
from reportflow.functions.cells import (
    pad_or_truncate,
    is_blank,
    parse_amount,
    parse_date,
    parse_quantity,
)
from reportflow.functions.codes import is_unfilled, normalize_code
from reportflow.functions.headers import (
    clean_name,
    label_columns,
    find_closest_name,
    width_status,
)
from reportflow.plans.metadata import metadata_patch_bodies
from tests.support import assert_rows, make_df, records


@pytest.fixture
def check(spark):
    """Return a helper asserting that a single-column function maps each input to its expected output."""

    def assert_cases(column_func, data_type, cases):
        input_df = make_df(spark, [(value,) for value, _ in cases], f"x {data_type}")
        assert [
            tuple(row) for row in input_df.select("x", column_func(col("x"))).collect()
        ] == cases

    return assert_cases


def test_rounded_ratio_rounds_exact_quotient_half_up(spark):
    counts = [
        (numerator, denominator)
        for denominator in range(1, 201)
        for numerator in range(denominator + 1)
    ]
    counts.append((23 * 2**57 - 1, 40 * 2**57))
    ratios_df = make_df(spark, [*counts, (0, 0)], "a bigint, b bigint").select(
        rounded_ratio(col("a"), col("b"))
    )
    expected = [
        math.floor(Fraction(100 * a, b) + Fraction(1, 2)) / 100 for a, b in counts
    ]
    assert [row[0] for row in ratios_df.collect()] == [*expected, None]


def test_simple_return_is_null_for_zero_or_null_base(check):
    check(
        lambda base: simple_return(lit(3.0), base),
        "double",
        [(2.0, 0.5), (0.0, None), (None, None)],
    )


def test_approx_distinct_counts_empty_string(spark):
    df = make_df(spark, zip(["", "", None, "a"]), "x string")
    assert df.agg(approx_distinct(col("x"))).first()[0] == 2


def test_is_blank_matches_only_empty_or_all_null_rows(check):
    check(
        is_blank,
        "array<string>",
        [([], True), ([None, None], True), ([None, ""], False), ([" "], False)],
    )


def test_pad_or_truncate(check):
    cases = [([], [None, None]), (["a"], ["a", None]), ([None, "b", "c"], [None, "b"])]
    check(lambda cells: pad_or_truncate(cells, lit(2)), "array<string>", cases)


def test_parse_date(check):
    valid = [
        (" 2024-02-29 ", date(2024, 2, 29)),
        ("45313", date(2024, 1, 22)),
        ("00000", date(1899, 12, 30)),
    ]
    invalid = [
        "2023-02-29",
        "2024-1-05",
        "0000-01-01",
        "2024-01-05 10:00",
        "4531",
        "45313\n",
        "٤٥٣١٣",
        "",
        None,
    ]
    check(parse_date, "string", valid + [(text, None) for text in invalid])


def test_parse_quantity(check):
    invalid = ["+4", "1.0", "12 pcs", "1234567890", "\t1", "-"]
    check(
        parse_quantity, "string", [(" -007 ", -7)] + [(text, None) for text in invalid]
    )


def test_parse_amount(check):
    valid = [("-0.5", Decimal("-0.50")), ("9" * 16 + ".99", Decimal("9" * 16 + ".99"))]
    check(
        parse_amount,
        "string",
        valid + [(text, None) for text in [".5", "1.", "1.005", "1e3", "9" * 17]],
    )


def test_normalize_code(check):
    integers = [("007", "7"), (" +7 ", "7"), ("-0", "0"), ("-012", "-12")]
    unchanged = ["7.0", "7\n", "\t7", " AB", "0" * 18 + "7", "", None]
    check(normalize_code, "string", integers + [(text, text) for text in unchanged])


def test_is_unfilled(check):
    filled = [(text, False) for text in ["00", "0.00", " 0", "0\n", "", None]]
    check(is_unfilled, "string", [("0", True), ("0.0", True), ("FaLsE", True), *filled])


def test_clean_name_collapses_up_to_four_spaces_into_one(check):
    cases = [("_" * n + "a", " " * math.ceil(n / 4) + "a") for n in range(19)]
    check(
        lambda name: clean_name(name, ["_"]),
        "string",
        [*cases, ("a\t\tb _", "a\t\tb "), (None, None)],
    )


@pytest.mark.parametrize(
    ("patterns", "literal", "expected"),
    [
        ([r"\d+", "b"], False, "a. (c)"),
        (["."], True, "a b12(c)"),
        (["(c"], True, "a.b12 )"),
        ([], False, "a.b12(c)"),
    ],
)
def test_clean_name_with_regex_and_literal_patterns(check, patterns, literal, expected):
    check(
        lambda name: clean_name(name, patterns, literal=literal),
        "string",
        [("a.b12(c)", expected)],
    )


def test_label_columns(check):
    case = (
        ["a", None, "a", "a.1", None, "a", "A"],
        ["a", "Unnamed: 1", "a.1", "a.1", "Unnamed: 4", "a.2", "A"],
    )
    check(label_columns, "array<string>", [case, ([], [])])


def test_width_status(check):
    check(
        lambda count: width_status(count, 30),
        "int",
        [(29, "missing"), (30, "ok"), (31, "too_many")],
    )


def test_find_closest_name_uses_character_distance_and_prefers_first_candidate(check):
    cases = [
        ("COST", "Cost"),
        ("Cos🎁🎁", "Cost"),
        ("xost", "Cost"),
        ("Pöst", "Post"),
        ("Coxxx", None),
    ]
    check(
        lambda name: find_closest_name(name, ["Cost", "Post"], 2)["suggestion"],
        "string",
        cases,
    )


def test_patch_bodies_round_trip_through_json(spark, data_dir):
    expected = {
        r["update_id"]: (
            r["update_id"],
            r["folder"],
            r["file_name"],
            {r["field_name"]: r["field_value"]},
        )
        for r in records(data_dir, "metadata_updates")
    }
    rows = metadata_patch_bodies(spark, data_dir).collect()
    assert_rows([(*row[:-1], json.loads(row.body)) for row in rows], expected.values())
