"""Document quality scoring with k-nearest neighbours (k-NN) in a latent semantic space.

Each text is a TF-IDF vector over three feature groups: hashed words, word shapes (case and punctuation) and
word repeat distances. IDF weights are computed over the whole corpus. The top singular vectors of the labelled
examples span the latent space. The example vectors are broadcast, documents are compared against all of them
by blockwise matrix multiplication, and each score is a similarity-weighted vote of the nearest examples.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from reportflow.llm.batches import (
    WHITE_SPACE,
    WordBatch,
    split_words,
    text_slices,
    utf8,
)
from reportflow.runtime.scratch import materialize

# Byte classes for word shapes. Unlisted bytes, such as lower-case letters and non-ASCII bytes, share class 0.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_NUM_WORD_TERMS = 640
_NUM_SHAPE_TERMS = _NUM_BYTE_CLASSES**3
_NUM_REPEAT_TERMS = 9
_FEATURE_GROUP_OFFSETS = np.cumsum(
    [0, _NUM_WORD_TERMS, _NUM_SHAPE_TERMS, _NUM_REPEAT_TERMS]
)
_NUM_TERMS = int(_FEATURE_GROUP_OFFSETS[-1])
_BLOCK_PRODUCTS = 1 << 20
_TIE_MARGIN = 1e-9


class NeighbourModel(NamedTuple):
    """Fitted k-NN model: IDF weights, the latent space basis, and the training examples' unit vectors and labels."""

    weights: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    *,
    dimensions: int = 48,
    max_examples: int = 6_000,
) -> NeighbourModel:
    """Fit a k-NN model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``) for a subset of them.

    IDF weights are computed over all of ``docs``. At most ``max_examples`` labelled documents are sampled by
    id hash, which bounds the size of the broadcast model. Labels other than 0 and 1, null ids and texts with no
    words are excluded from the examples. Ids are deduplicated by taking the mean label and the maximum text.
    """
    weights = _compute_idf_weights(docs)

    def vectorise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            vectors = _compute_tfidf_vectors(batch["text"], weights).astype(np.float32)
            yield batch.drop_columns("text").append_column(
                "vector", pa.array([row.tobytes() for row in vectors])
            )

    sample_df = _sample_examples(docs, labels, max_examples)
    rows = (
        sample_df.mapInArrow(
            vectorise_batches, "doc_id long, label double, vector binary"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float32).reshape(
        -1, _NUM_TERMS
    )
    has_words = vectors.any(axis=1)
    vectors = vectors[has_words].astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(vectors.T @ vectors)
    basis = np.ascontiguousarray(eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:])
    return NeighbourModel(
        weights,
        basis,
        _normalize_rows(vectors @ basis),
        rows["label"].to_numpy()[has_words],
    )


def score_by_neighbours(
    docs: DataFrame, model: NeighbourModel, *, neighbours: int = 9
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``), returning ``doc_id`` and ``score``.

    The score is the similarity-weighted mean label of the nearest examples, including all ties for last place,
    and depends only on the full text. Null or blank texts score 0. Other texts score 0.5 if no example is similar
    or the model has no examples. Rows with null or duplicate ids are still scored. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, basis, examples, labels = broadcast_model.value
        block_rows = max(_BLOCK_PRODUCTS // max(len(examples), 1), 1)
        for batch in text_slices(batches):
            vectors = _compute_tfidf_vectors(batch["text"], weights)
            blocks = np.split(
                _normalize_rows(vectors @ basis),
                range(block_rows, len(vectors), block_rows),
            )
            scores = np.concatenate(
                [
                    _compute_knn_scores(block @ examples.T, labels, neighbours)
                    for block in blocks
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": np.round(scores * vectors.any(axis=1), 6),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _compute_knn_scores(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    n_rows, n_examples = similarities.shape
    scores = np.full(n_rows, 0.5)
    if n_examples:
        kth = max(n_examples - neighbours, 0)
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _TIE_MARGIN, _TIE_MARGIN
        )
        row_ids, example_ids = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), n_examples
        )
        weights = similarities[row_ids, example_ids]
        totals = np.bincount(row_ids, weights, n_rows)
        np.divide(
            np.bincount(row_ids, weights * labels[example_ids], n_rows),
            totals,
            out=scores,
            where=totals > 0,
        )
    return scores


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_id = col("doc_id").cast("long").alias("doc_id")
    label = col("label").cast("double")
    valid_labels_df = (
        labels.filter(label.isin(0, 1)).groupBy(doc_id).agg(avg(label).alias("label"))
    )
    matched_df = materialize(
        valid_labels_df.join(docs.select(doc_id), "doc_id", "left_semi")
    )
    # Downsample first so that the final top-k does not collect max_examples rows from every task.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    downsampled_df = matched_df.filter(
        sample_key <= (2 * max_examples + 100) / max(matched_df.count(), 1)
    )
    sample_df = downsampled_df.orderBy(sample_key, "doc_id").limit(max_examples)
    texts_df = docs.select(doc_id, "text").join(broadcast(sample_df), "doc_id")
    return texts_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _compute_idf_weights(docs: DataFrame) -> np.ndarray:
    """Compute smoothed inverse document frequencies. An extra sentinel term holds the total document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_TERMS + 1, np.int64)
        for batch in text_slices(batches):
            doc_freqs += np.append(
                np.count_nonzero(_count_terms(batch["text"]), axis=0), len(batch)
            )
        yield pa.record_batch({"term": np.arange(_NUM_TERMS + 1), "holders": doc_freqs})

    doc_freqs = np.zeros(_NUM_TERMS + 1)
    partial_counts_df = docs.select("text").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    for term, n_docs in partial_counts_df.groupBy("term").sum("holders").collect():
        doc_freqs[term] = n_docs
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _compute_tfidf_vectors(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies, L2-normalising each feature group to weight them equally."""
    feature_groups = np.hsplit(
        np.sqrt(_count_terms(texts)) * weights, _FEATURE_GROUP_OFFSETS[1:-1]
    )
    return np.hstack([_normalize_rows(group) for group in feature_groups])


def _count_terms(texts: pa.Array) -> np.ndarray:
    words = split_words(utf8(texts), WHITE_SPACE, lower=False)
    row_offsets = np.repeat(np.arange(len(texts)) * _NUM_TERMS, words.counts)
    feature_groups = (
        (words.hashes() % np.uint64(_NUM_WORD_TERMS)).view(np.int64),
        _compute_word_shapes(words),
        _compute_repeat_distances(words),
    )
    counts = sum(
        np.bincount(
            row_offsets + terms + group_offset, minlength=len(texts) * _NUM_TERMS
        )
        for terms, group_offset in zip(
            feature_groups, _FEATURE_GROUP_OFFSETS[:-1], strict=True
        )
    )
    return counts.reshape(len(texts), _NUM_TERMS)


def _compute_word_shapes(words: WordBatch) -> np.ndarray:
    """Encode the classes of each word's first byte and last two bytes as a shape id."""
    class_by_byte = np.zeros(256, np.int64)
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        class_by_byte[list(chars.encode())] = class_id
    if not len(words.codes):
        return class_by_byte[:0]
    _, offsets, data = words.vocabulary.buffers()
    bounds, data = np.frombuffer(
        offsets, np.int64, len(words.vocabulary) + 1
    ), np.frombuffer(data, np.uint8)
    first, last = bounds[:-1], bounds[1:] - 1
    classes = [
        class_by_byte[data[positions]]
        for positions in (first, np.maximum(last - 1, first), last)
    ]
    return np.ravel_multi_index(classes, [_NUM_BYTE_CLASSES] * 3)[words.codes]


def _compute_repeat_distances(words: WordBatch) -> np.ndarray:
    """Return each word's distance to its previous occurrence in the text, or 0 if none is in the lookback window."""
    doc_word_keys = (
        np.repeat(np.arange(len(words.counts)) << 32, words.counts) | words.codes
    )
    distances = np.zeros(len(doc_word_keys), np.int64)
    for distance in reversed(range(1, _NUM_REPEAT_TERMS)):
        distances[distance:][
            doc_word_keys[distance:] == doc_word_keys[:-distance]
        ] = distance
    return distances


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
