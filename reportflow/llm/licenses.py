"""Detect license notices with an exact set-containment join between text blocks and templates.

Tokens are word bigrams, which distinguish "under the MIT License" from "under the Apache License".
Blocks overlap by 50% and the longest template fits in half a block, so no notice is lost at a block boundary
and line breaks do not matter. Tokens are ordered by corpus frequency. A block is joined to a template only
on one of the template's rarest tokens (prefix filter), and is verified only if it has enough tokens both
in total (length filter) and from that token onward (positional filter).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    least,
    map_keys,
    map_values,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from reportflow.functions.literals import array_literal
from reportflow.llm.batches import (
    NON_ALPHANUMERIC,
    WordBatch,
    split_alphanumeric_words,
    split_words,
    text_slices,
    utf8,
)
from reportflow.llm.expressions import create_literal_df, expand_struct
from reportflow.llm.license_templates import NOTICES, PHRASES, Template
from reportflow.runtime.scratch import materialize

# Templates are broadcast to every task, and each index entry holds all tokens of its template.
MAX_TEMPLATES = 2_000
MAX_TEMPLATE_WORDS = 128

_MIN_STRIDE = 32
_INDEX_SCHEMA = "token int, place int, needed int, label string, verbatim boolean, wanted array<int>, run array<int>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    *,
    min_percent: int = 80,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` in text order for each row of ``docs`` (``doc_id``, ``text``).

    A block matches if it contains at least ``min_percent`` of a template's tokens, or the exact word sequence
    of a verbatim template. Each match has the block's ``first_word``, the template's ``label``, the fraction of
    its tokens found (``containment``), and the start positions of a verbatim template (``places``), each
    reported in only one match. Word positions are zero-based.

    Texts are never truncated. Null or empty text has no words and no matches. Each input row yields one output
    row, even if its ID is null or duplicated. Other columns are ignored, and empty input yields empty output.
    """
    template_bigrams = [
        list(pairwise(split_alphanumeric_words(template.text.encode())))
        for template in templates
    ]
    if not 0 < len(template_bigrams) <= MAX_TEMPLATES or not all(
        0 < len(bigrams) < MAX_TEMPLATE_WORDS for bigrams in template_bigrams
    ):
        raise ValueError(
            f"Give 1 to {MAX_TEMPLATES} templates of 2 to {MAX_TEMPLATE_WORDS} words each."
        )
    token_ids = {
        bigram: token
        for token, bigram in enumerate(
            sorted({bigram for bigrams in template_bigrams for bigram in bigrams})
        )
    }
    token_sequences = [
        [token_ids[bigram] for bigram in bigrams] for bigrams in template_bigrams
    ]
    stride = max(_MIN_STRIDE, *map(len, token_sequences))

    tokenized_docs = materialize(
        _split_into_blocks(docs, list(token_ids), stride).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    blocks = tokenized_docs.select("row", inline("blocks")).withColumn(
        "tokens", array_distinct(map_values("token_at"))
    )
    token_ranks = _rank_tokens_by_frequency(blocks, len(token_ids))
    prefix_index = create_literal_df(
        docs.sparkSession,
        _build_prefix_index(templates, token_sequences, token_ranks, min_percent),
        _INDEX_SCHEMA,
    )
    block_matches = _join_templates(blocks, token_ranks, prefix_index, stride)

    match = struct("first_word", "label", "containment", "places")
    matches_by_row = block_matches.groupBy("row").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    matches = coalesce(
        "matches", array().cast(matches_by_row.schema["matches"].dataType)
    )
    return tokenized_docs.join(matches_by_row, "row", "left").select(
        "doc_id", "n_words", matches.alias("matches")
    )


def _split_into_blocks(
    docs: DataFrame, bigrams: list[tuple[bytes, bytes]], stride: int
) -> DataFrame:
    """Split each document into blocks, keeping only template tokens since no others contribute to an overlap."""
    vocabulary = {
        word: word_id
        for word_id, word in enumerate(
            sorted({word for bigram in bigrams for word in bigram})
        )
    }
    bigram_keys = np.array(
        [
            vocabulary[first] * len(vocabulary) + vocabulary[second]
            for first, second in bigrams
        ]
    )

    def find_tokens(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        word_ids = words.places_in(vocabulary)
        offsets = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        candidate_keys = word_ids[offsets] * len(vocabulary) + word_ids[offsets + 1]
        tokens = np.minimum(
            np.searchsorted(bigram_keys, candidate_keys), len(bigram_keys) - 1
        )
        is_token = (bigram_keys[tokens] == candidate_keys) & (
            words.owners(offsets) == words.owners(offsets + 1)
        )
        return offsets[is_token], tokens[is_token]

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(utf8(batch["text"]), NON_ALPHANUMERIC, lower=True)
            blocks = _build_block_array(words, *find_tokens(words), stride)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": words.counts, "blocks": blocks}
            )

    schema = "doc_id long, n_words long, blocks array<struct<first_word long, token_at map<long, int>>>"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        build_blocks, schema
    )


def _build_block_array(
    words: WordBatch, offsets: np.ndarray, tokens: np.ndarray, stride: int
) -> pa.Array:
    """Assign each token to the block whose first half contains it, and to the preceding block."""
    doc_indices = words.owners(offsets)
    positions = offsets - words.bounds[doc_indices]
    aligned_starts = positions - positions % stride
    entries = np.hstack(
        [
            np.stack([doc_indices, aligned_starts - shift, positions, tokens])
            for shift in (0, stride)
        ]
    )
    entries = entries[:, entries[1] >= 0]
    doc_indices, block_starts, positions, tokens = entries[
        :, np.lexsort(entries[2::-1])
    ]
    boundaries = np.flatnonzero(
        (np.diff(doc_indices, prepend=-1) != 0)
        | (np.diff(block_starts, prepend=-1) != 0)
    )
    token_maps = pa.MapArray.from_arrays(
        np.r_[boundaries, len(doc_indices)],
        positions - block_starts,
        tokens.astype(np.int32),
    )
    blocks = pa.StructArray.from_arrays(
        [block_starts[boundaries], token_maps], ["first_word", "token_at"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices[boundaries], np.arange(len(words.bounds))), blocks
    )


def _rank_tokens_by_frequency(blocks: DataFrame, n_tokens: int) -> list[int]:
    """Rank the template tokens by the number of corpus blocks that contain them, rarest first."""
    counts = dict(blocks.select(explode("tokens")).groupBy("col").count().collect())
    return np.argsort(
        np.argsort([counts.get(token, 0) for token in range(n_tokens)], stable=True)
    ).tolist()


def _build_prefix_index(
    templates: Sequence[Template],
    token_sequences: list[list[int]],
    token_ranks: list[int],
    min_percent: int,
) -> Iterator[dict]:
    """Yield an index entry per template prefix token. A block with none of them cannot reach the minimum overlap."""
    for template, sequence in zip(templates, token_sequences, strict=True):
        ranked_tokens = sorted({token_ranks[token] for token in sequence})
        min_overlap = (
            len(ranked_tokens)
            if template.verbatim
            else max(-(-len(ranked_tokens) * min_percent // 100), 1)
        )
        entry = {
            "needed": min_overlap,
            "label": template.label,
            "verbatim": template.verbatim,
            "wanted": ranked_tokens,
            "run": sequence,
        }
        for position, token in enumerate(
            ranked_tokens[: len(ranked_tokens) - min_overlap + 1]
        ):
            yield {"token": token, "place": position, **entry}


def _join_templates(
    blocks: DataFrame, token_ranks: list[int], prefix_index: DataFrame, stride: int
) -> DataFrame:
    rank_lookup = array_literal(token_ranks, "int")
    ranked_blocks = blocks.withColumn(
        "tokens", sort_array(transform("tokens", lambda token: rank_lookup[token]))
    )
    probes = ranked_blocks.select("*", posexplode("tokens").alias("position", "token"))
    min_overlap = col("needed")
    length_filter = size("tokens") >= min_overlap
    positional_filter = (
        least(size("tokens") - col("position"), size("wanted") - col("place"))
        >= min_overlap
    )
    candidates = probes.join(broadcast(prefix_index), "token").filter(
        length_filter & positional_filter
    )

    shared_tokens = array_intersect("tokens", "wanted").alias("shared")
    with_overlap = expand_struct(
        candidates,
        struct(shared_tokens, _find_verbatim_positions(stride).alias("places")),
    )
    # A pair may join on several tokens; deduplicate by keeping only the row for its first shared token.
    verified = with_overlap.filter(
        (size("shared") >= min_overlap) & (array_min("shared") == col("token"))
    )
    matched = verified.filter(~col("verbatim") | (size("places") > 0))
    return matched.withColumn("containment", size("shared") / size("wanted"))


def _find_verbatim_positions(stride: int) -> Column:
    """Return the word positions of verbatim template matches that start in the first half of the block."""

    def is_match_start(position: Column) -> Column:
        actual_tokens = transform(
            "run", lambda _, offset: try_element_at("token_at", position + offset)
        )
        return col("verbatim") & (position < stride) & (actual_tokens == col("run"))

    return transform(
        F.filter(map_keys("token_at"), is_match_start),
        lambda position: position + col("first_word"),
    )
