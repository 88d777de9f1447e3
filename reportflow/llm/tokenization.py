"""Tokenize documents and split them into chunks that fit a training sequence."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from reportflow.llm.batches import (
    WHITE_SPACE,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    text_slices,
    utf8,
)

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 16 << 20
_WORDS_PER_LIST = 16_384
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_ENDINGS = ("", *".,;:!?")
_WHITESPACE_PROBE_TEXT = "It's a  test,\tof\n\nwhite\r\nspace 12 3 . ! \v\f end"


def default_tokenizer() -> str:
    """Return the path of the word-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_file: str,
    *,
    max_length: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize ``docs_df`` (``doc_id``, ``text``), append ``eos_token_id``, and split documents over ``max_length``.

    Returns one row per chunk: ``doc_id``, the chunk index ``piece``, its ``start`` offset in the document, its
    ``length``, and its token ``ids`` as little-endian unsigned 32-bit integers. ``tokenizer_file`` is the path
    of a ``tokenizers`` library file on the driver.

    A null or empty text produces one chunk containing only ``eos_token_id``. Every row is tokenized independently
    and without truncation, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces no rows.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Python workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer.to_str()}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _BatchEncoder(Tokenizer.from_str(state["definition"]))
        for batch in text_slices(batches):
            ids, offsets = state["encoder"].encode(utf8(batch["text"]))
            yield _pieces(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                max_length,
            )
            # Each slice copies the word cache, and Arrow's memory pool would otherwise retain the old copies' memory.
            pa.default_memory_pool().release_unused()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs_df.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, schema
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts)
    chunk_indices = concat_ranges(np.zeros_like(counts), counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * max_length, max_length
    )
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(chunk_lengths) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(chunk_lengths), buffers
            ).cast(pa.binary()),
        }
    )


class _BatchEncoder:
    """Encodes batches of texts, caching token ids per distinct word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._word_by_word = self._ids(_WHITESPACE_PROBE_TEXT) == [
            token
            for word in _WHITESPACE_PROBE_TEXT.split()
            for token in self._ids(word)
        ]
        self._model = tokenizer.model
        self._ending_ids = {ending: self._ids(ending) for ending in _ENDINGS}
        self._spelling = self._letter_spelling()
        letters = "".join(map(chr, self._spelling))
        self._plain_word = re.compile(
            f"([{letters}]+)([{''.join(_ENDINGS)}]?)" if letters else "(?!)"
        )
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets delimiting the texts."""
        if not self._word_by_word:
            return _encode_each(texts, self._ids)
        words = split_words(texts, WHITE_SPACE, lower=False)
        ids_per_word = self._look_up(words.vocabulary).take(words.codes)
        return (
            ids_per_word.values.to_numpy().astype(ID_TYPE, copy=False),
            ids_per_word.offsets.to_numpy()[words.bounds],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        while self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            # Frequent words are cached early, so evict the newer half.
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        # It is cheaper to build the hash table on the small batch vocabulary and probe it with the larger cache.
        batch_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )

        id_arrays = [self._known_ids]
        for start in range(0, len(new_words), _WORDS_PER_LIST):
            word_slice = new_words[start : start + _WORDS_PER_LIST].to_numpy(
                zero_copy_only=False
            )
            ids, offsets = _encode_each(word_slice, self._word_ids)
            id_arrays.append(pa.LargeListArray.from_arrays(offsets, ids))
        self._known_words, self._known_ids = pa.concat_arrays(
            [self._known_words, new_words]
        ), pa.concat_arrays(id_arrays)
        return self._known_ids.take(cache_indices)

    def _word_ids(self, word: str) -> list[int]:
        """Encode a word. Plain-letter words skip normalisation and pre-tokenization, which cost more than the model."""
        if match := self._plain_word.fullmatch(word):
            tokens = self._model.tokenize(match[1].translate(self._spelling))
            return [token.id for token in tokens] + self._ending_ids[match[2]]
        return self._ids(word)

    def _letter_spelling(self) -> dict[int, str]:
        """Map each letter to its normalised form; return an empty map if letter sequences may be split before the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if pre_tokenizer is None or any(
            set(token) <= {*_LATIN_LETTERS, *_ENDINGS} for token in added_tokens
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [
                pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
            ]

        char_map = {
            ord(letter): pre_tokenize(letter)[0]
            for letter in _LATIN_LETTERS
            if len(pre_tokenize(letter)) == 1
        }
        probe = "".join(map(chr, [*char_map, *reversed(char_map)]))
        is_valid = all(
            pre_tokenize(probe + ending)
            == [probe.translate(char_map), *pre_tokenize(ending)]
            for ending in _ENDINGS
        )
        return char_map if is_valid else {}

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _encode_each(
    texts: Iterable[bytes], encode: Callable[[str], list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [encode(text.decode(errors="replace")) for text in texts]
    return np.fromiter(chain.from_iterable(encoded), ID_TYPE), sizes_to_offsets(
        list(map(len, encoded))
    )
