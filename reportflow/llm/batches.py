"""Size-limited Arrow batching and vectorized word splitting."""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from reportflow.runtime.session import temporary_settings

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_ROWS_PER_MEGABYTE = 512
# Slightly below the slice size, because Spark closes a batch only after the row that exceeds the limit.
_BATCH_BYTES = 2_000_000


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to about one slice for jobs run inside this context.

    The JVM and the Python worker buffer each batch several times off-heap, and both retain that memory
    after the task. With documents, Spark's default of 10,000 rows per batch takes tens of megabytes.
    """
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )


def text_slices(
    batches: Iterator[pa.RecordBatch], max_mb: int = 2
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_mb`` MiB of ``text``. An oversized text gets its own slice."""
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + (max_mb << 20), "right"))
                - 1
                - start
            )
            n_rows = min(max(rows_within_limit, 1), max_mb * _ROWS_PER_MEGABYTE)
            yield batch.slice(start, n_rows)
            start += n_rows


@dataclass(frozen=True)
class WordBatch:
    """The flattened, dictionary-encoded words of a batch of texts.

    The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``. ``codes`` index into ``vocabulary``,
    the distinct words as bytes, so Python processes each distinct word only once per batch.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    word_edges: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def byte_range(self, text_idx: int, start: int, stop: int) -> tuple[int, int]:
        """Return the UTF-8 byte range of words ``start:stop`` within a text."""
        spans = self.word_edges[self.bounds[text_idx] :]
        return int(spans[start, 0] - self.text_starts[text_idx]), int(
            spans[stop - 1, 1] - self.text_starts[text_idx]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocab = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            self.codes
        ]

    def places_in(self, word_to_id: dict[bytes, int]) -> np.ndarray:
        """Return each word's id in ``word_to_id``, or -1 if absent."""
        vocab = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.array([word_to_id.get(word, -1) for word in vocab], np.int64)[
            self.codes
        ]


def utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_words(texts: list[bytes], separators: bytes, *, lower: bool) -> WordBatch:
    """Split texts on ``separators``, which must include a space. ``lower`` lowercases ASCII letters only."""
    data = b" ".join([b"", *texts, b""])
    data = data.lower() if lower else data
    word_mask = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    spans = np.flatnonzero(word_mask[1:] != word_mask[:-1]).reshape(-1, 2)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(spans[:, 1] - spans[:, 0])),
        pa.py_buffer(data.translate(None, separators)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(spans), buffers
    ).dictionary_encode()
    starts = sizes_to_offsets([len(text) + 1 for text in texts])
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(spans[:, 0], starts),
        spans,
        starts,
    )


def split_alphanumeric_words(text: bytes) -> list[bytes]:
    """Split a single text into lowercase alphanumeric words."""
    return (
        text.lower()
        .translate(bytes.maketrans(NON_ALPHANUMERIC, b" " * len(NON_ALPHANUMERIC)))
        .split()
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
