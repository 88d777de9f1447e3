"""Test k-nearest-neighbour scoring against brute-force search, and check its accuracy on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from reportflow.llm.quality_classifier import (
    _compute_tfidf_vectors,
    fit_neighbours,
    score_by_neighbours,
)
from reportflow.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, make_df, records

# Synthetic data: odd IDs are clean prose, and even IDs are deliberately low quality.
ROWS = [
    (
        n,
        (
            generate_text(n, 40)
            if n % 2
            else generate_text(n, 40).upper().replace(" ", "!! ")
        ),
    )
    for n in range(100, 220)
]


def labels(spark, rows):
    return make_df(spark, rows, "doc_id bigint, label int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_scores_are_weighted_votes_of_nearest_neighbours(spark):
    docs_df = documents(spark, ROWS)
    model = fit_neighbours(
        docs_df, labels(spark, [(n, int(n % 3 == 0)) for n, _ in ROWS]), max_examples=50
    )
    assert len(model.examples) == 50
    scores = dict(score_by_neighbours(docs_df, model, neighbours=5).collect())
    for doc_id, text in ROWS:
        embedding = (
            _compute_tfidf_vectors(pa.array([text]), model.weights)[0] @ model.basis
        )
        similarities = model.examples @ embedding / np.linalg.norm(embedding)
        nearest = np.argsort(similarities)[-5:]
        assert scores[doc_id] == pytest.approx(
            np.average(model.labels[nearest], weights=similarities[nearest]), abs=1e-6
        )


def test_score_includes_all_tied_neighbours(spark):
    docs_df = documents(spark, [(n, "the same text") for n in range(4)])
    model = fit_neighbours(docs_df, labels(spark, [(0, 1), (1, 1), (2, 1), (3, 0)]))
    assert_rows(
        score_by_neighbours(docs_df, model, neighbours=1), [(n, 0.75) for n in range(4)]
    )


def test_edge_case_rows_and_labels(spark):
    docs_df = with_conflicting_columns(documents(spark, ROWS + EDGE_CASE_ROWS))
    label_rows = [(n, n % 2) for n, _ in ROWS[:60]] * 2 + [
        (None, 1),
        (3, None),
        (4, 7),
        (0, 1),
        (12345, 0),
    ]
    model = fit_neighbours(docs_df, labels(spark, label_rows))
    scores = score_by_neighbours(docs_df, model).collect()
    assert len(model.examples) == 60 and len(scores) == len(ROWS + EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in scores)
    assert [dict(scores)[n] for n in (0, 1, 2, 200, 201)] == [0, 0, 0, 0, 1]


def test_empty_labels_and_empty_input(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    empty_df = documents(spark, [])
    assert_rows(
        score_by_neighbours(docs_df, fit_neighbours(docs_df, labels(spark, []))),
        [(1, 0.5), (2, 0.0)],
    )
    assert score_by_neighbours(
        empty_df, fit_neighbours(empty_df, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    quality_by_id = {
        label["doc_id"]: label["quality"] for label in records(sample_dir, "labels")
    }
    report = quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in report
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in report
            if row.held_out and quality_by_id.get(row.doc_id) == label
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id), 0)
        for doc_id, label in quality_by_id.items()
    ]
    docs = [
        (doc["doc_id"], doc["text"], None, None, None)
        for doc in records(sample_dir, "documents")
    ]
    assert_rows(
        quality_scores(
            spark, write_corpus(tmp_path, documents=docs, labels=flipped_labels)
        ),
        report,
    )
