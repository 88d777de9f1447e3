"""Test the filtered containment join against a brute-force comparison of every block with every template."""

from itertools import pairwise
from random import Random

import pytest

from reportflow.llm.license_templates import NOTICES, PHRASES, Template
from reportflow.llm.licenses import scan_licenses
from reportflow.llm.queries import license_scan
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    documents,
    lower_ascii,
    generate_text,
    read_texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows

STRIDE = 32


def tokenize_words(text):
    return WORD_PATTERN.findall(lower_ascii(text))


def find_template_matches(text, templates, min_percent):
    words, matches = tokenize_words(text), []
    for block_start in range(0, len(words), STRIDE):
        block_bigrams = set(pairwise(words[block_start : block_start + 2 * STRIDE + 1]))
        for template in templates:
            template_words = tokenize_words(template.text)
            template_bigrams = set(pairwise(template_words))
            starts = (
                range(block_start, block_start + STRIDE) if template.verbatim else ()
            )
            positions = [
                start
                for start in starts
                if words[start : start + len(template_words)] == template_words
            ]
            if positions or (
                not template.verbatim
                and 100 * len(block_bigrams & template_bigrams)
                >= min_percent * len(template_bigrams)
            ):
                matches.append(
                    (
                        block_start,
                        template.label,
                        len(block_bigrams & template_bigrams) / len(template_bigrams),
                        positions,
                    )
                )
    return sorted(matches)


def compute_expected_phrase_report(doc_id, text):
    words = tokenize_words(text)
    phrases = [(phrase.label, phrase.text.split()) for phrase in PHRASES]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, ngram in phrases
        if words[start : start + len(ngram)] == ngram
    ]
    positions = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


@pytest.mark.parametrize("min_percent", [50, 80, 100])
def test_candidate_filters_preserve_all_matches(spark, min_percent):
    rng = Random(min_percent)

    def make_text(num_words):
        return " ".join(rng.choices("abcdefghi", weights=range(9, 0, -1), k=num_words))

    templates = [
        Template(f"t{n}", make_text(rng.randint(2, 4 if n < 6 else 20)), n < 6)
        for n in range(20)
    ]
    rows = [(n, make_text(rng.randint(0, 150))) for n in range(100)]
    result_rows = scan_licenses(
        documents(spark, rows), templates, min_percent=min_percent
    ).collect()
    expected = {
        doc_id: find_template_matches(text, templates, min_percent)
        for doc_id, text in rows
    }
    assert {
        row.doc_id: list(map(tuple, row.matches)) for row in result_rows
    } == expected
    assert sum(map(len, expected.values())) > 100


def test_counts_phrases_once_at_any_offset(spark, tmp_path):
    rows = [(n, "w " * n + "ALL\nRights, reserved cc-BY cc by") for n in range(100)]
    rows += [
        (100, "rights reserved, all rights"),
        (101, "all rights"),
        (102, "reserved"),
        (103, "ácc by"),
        (104, None),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    report_df = license_scan(spark, corpus_dir)
    assert_rows(
        report_df.select(report_df.columns[:6]),
        [compute_expected_phrase_report(*row) for row in rows],
    )


def test_detects_edited_and_line_wrapped_notice(spark):
    notice = next(
        template.text
        for template in NOTICES
        if template.text.startswith("Permission is hereby")
    )
    edited_notice = notice.replace("any person", "any human").replace(", ", ",\n * ")
    rows = [
        (1, f"{generate_text(1, 45)} {edited_notice} {generate_text(2, 500)}"),
        (2, "Released under the Apache License, Version 2.0."),
    ]
    matches_by_doc = {
        row.doc_id: row.matches
        for row in scan_licenses(documents(spark, rows)).collect()
    }
    assert {match.label for match in matches_by_doc[1]} == {"mit"} and 0.8 <= max(
        match.containment for match in matches_by_doc[1]
    ) < 1
    assert {match.label for match in matches_by_doc[2]} == {"apache-2.0"}


def test_returns_one_result_per_edge_case_row(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "cc by"),
        (40, "cc by"),
        (41, generate_text(1, 50_000) + " cc by"),
    ]
    result_rows = scan_licenses(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    actual = [
        (row.doc_id, row.n_words, sum(len(match.places) for match in row.matches))
        for row in result_rows
    ]
    assert_rows(actual, [compute_expected_phrase_report(*row)[:3] for row in rows])
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="words each"):
        scan_licenses(documents(spark, []), [Template("short", "MIT")])


def test_license_scan_report_on_sample_data(spark, sample_dir):
    report_rows = license_scan(spark, sample_dir).collect()
    texts = dict(read_texts(sample_dir))
    assert_rows(
        [row[:6] for row in report_rows],
        [compute_expected_phrase_report(*row) for row in texts.items()],
    )
    for row in report_rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert ("mit" in row.labels) == ("the MIT License" in texts[row.doc_id])
        assert (0.8 <= row.score <= 1) if row.labels else row.score == 0
