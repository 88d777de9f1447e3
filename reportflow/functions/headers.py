"""Expressions for sheet headers. Headers vary by sheet, so each is an array of nullable column names."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    concat,
    levenshtein,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    when,
)

from reportflow.functions.literals import array_literal


def clean_name(
    name: Column, patterns: Sequence[str], *, literal: bool = False
) -> Column:
    """Replace each match of ``patterns`` with a space, then collapse each run of n spaces to ceil(n / 4).

    This equals replacing double spaces with single ones twice: four spaces become one and five become two.
    Names are not trimmed. ``patterns`` are Java regular expressions, or plain strings if ``literal`` is set.
    """
    if literal:
        patterns = [
            "".join(rf"\x{{{ord(char):x}}}" for char in pattern) for pattern in patterns
        ]
    if any(patterns):
        name = regexp_replace(name, "|".join(filter(None, patterns)), " ")
    return regexp_replace(name, " {2,4}", " ")


def clean_header(
    header: Column, patterns: Sequence[str], *, literal: bool = False
) -> Column:
    """Apply ``clean_name`` to every name in a header, preserving nulls."""
    return transform(header, lambda name: clean_name(name, patterns, literal=literal))


def label_columns(header: Column) -> Column:
    """Label each column, using ``Unnamed: <index>`` for a null name and ``<name>.<k>`` for the k-th duplicate."""

    def build_label(name: Column, index: Column) -> Column:
        prior_occurrences = index - size(array_remove(F.slice(header, 1, index), name))
        return (
            when(name.isNull(), concat(lit("Unnamed: "), index))
            .when(array_position(header, name) > index, name)
            .otherwise(concat(name, lit("."), prior_occurrences))
        )

    return transform(header, build_label)


def nullify_duplicate_names(header: Column) -> Column:
    """Replace duplicate names with null, keeping the first occurrence."""
    return transform(
        header, lambda name, index: when(array_position(header, name) > index, name)
    )


def find_header_positions(header: Column, names: Sequence[str]) -> Column:
    """Return the first 1-based position of each of ``names`` in the header, or 0 if absent."""

    def find_positions(bound_header: Column) -> Column:
        return transform(
            array_literal(names),
            lambda name: array_position(bound_header, name).cast("int"),
        )

    # Bind the header to a lambda argument so it is evaluated once rather than once per name.
    return transform(array(header), find_positions)[0]


def width_status(column_count: Column, expected: int) -> Column:
    """Classify a column count as ``missing``, ``ok`` or ``too_many``."""
    return (
        when(column_count < expected, "missing")
        .when(column_count == expected, "ok")
        .when(column_count > expected, "too_many")
    )


def find_closest_name(
    name: Column, candidates: Sequence[str], max_distance: int
) -> Column:
    """Return the closest candidate as ``suggestion`` with its edit ``distance``, or null if over ``max_distance``.

    Matching is ASCII case-insensitive, and ties go to the earlier candidate.
    """

    def to_ascii_lower(text: Column) -> Column:
        return translate(text, string.ascii_uppercase, string.ascii_lowercase)

    def score_candidate(candidate: Column, index: Column) -> Column:
        distance = levenshtein(to_ascii_lower(name), to_ascii_lower(candidate)).cast(
            "long"
        )
        return when(
            distance <= max_distance,
            struct(
                distance.alias("distance"),
                index.alias("order"),
                candidate.alias("suggestion"),
            ),
        )

    return array_min(transform(array_literal(candidates), score_candidate))
