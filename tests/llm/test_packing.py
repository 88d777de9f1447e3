"""Test token chunks against the reference tokenizer and the packing plan against sequential bin packing."""

import os
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reportflow.llm import tokenization
from reportflow.llm.packing import assemble_sequences, pack_pieces, plan_packing
from reportflow.llm.queries import sequence_packing
from reportflow.llm.tokenization import default_tokenizer, tokenize_and_chunk
from reportflow.runtime.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenization._BatchEncoder(tokenizer)


def tokenize_into_chunks(rows, tokenizer, chunk_size=2048):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            chunk = ids[start : start + chunk_size]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def compute_expected_fills(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large_lengths:
        fills.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if fills[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            fills[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_validated_fills(placements):
    """Check (sequence, offset, length) placements for gaps and overlaps, and return the sorted sequence lengths."""
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 12)), max_size=14))
def test_plan_matches_sequential_packing(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    plan = plan_packing(Counter(lengths), 30)
    slots = [(run, index) for run in plan for index in range(run.pieces)]
    placements = [
        (
            run.first_sequence + index // run.per_sequence,
            run.filled + index % run.per_sequence * run.length,
            run.length,
        )
        for run, index in slots
    ]
    assert get_validated_fills(placements) == compute_expected_fills(lengths, 30)
    ranks = sorted((run.length, run.first_rank + index) for run, index in slots)
    assert ranks == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )


def test_plan_stays_small_for_a_trillion_chunks():
    assert (
        len(
            plan_packing(
                {length: 10**11 // length + length for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


@given(
    st.lists(
        st.text(
            st.sampled_from("aB's1.é\u0301\u030cJΣ😀\x01\x1c\x85\xa0 \n\t"), max_size=30
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    actual = [
        ids[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoding_matches_tokenizer_for_all_latin_letter_pairs(tokenizer, encoder):
    letters = tokenization._LATIN_LETTERS
    text = " ".join(
        first + second + "." * (ord(second) % 2)
        for first in letters
        for second in letters
    )
    assert len(encoder._spelling) > 200
    assert (
        encoder.encode([text.encode()])[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_full_word_cache_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", 2000)
    for text in [generate_text(seed % 3, 200) for seed in range(9)]:
        assert (
            encoder.encode([text.encode()])[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunking_edge_case_rows(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [
        *EDGE_CASE_ROWS,
        (50, "a " * 2047),
        (51, "a " * 2048),
        (52, "a <|endoftext|>b"),
    ]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, rows)), path
    )
    assert_rows(chunks_df, tokenize_into_chunks(rows, Tokenizer.from_file(path)))


def test_packing_preserves_duplicate_and_invalid_chunks(spark):
    packable = (
        [(None, None, 3)] * 5 + [(1, 0, 4)] * 5 + [(n, 0, 10) for n in range(300)]
    )
    invalid = [(7, 0, None), (8, 0, 0), (9, 0, 11)]
    chunks_df = with_conflicting_columns(
        make_df(spark, packable + invalid, "doc_id bigint, piece int, length int")
    )
    packed = (
        pack_pieces(chunks_df, capacity=10)
        .select("sequence_id", "offset", "length", "rank")
        .collect()
    )
    assert_rows(
        [row for row in packed if row.offset is None],
        [(None, None, row[2], "extra") for row in invalid],
    )
    fills = get_validated_fills(row[:3] for row in packed if row.offset is not None)
    assert fills == compute_expected_fills([row[2] for row in packable], 10)
    assert pack_pieces(
        tokenize_and_chunk(documents(spark, []), default_tokenizer())
    ).isEmpty()


def test_skewed_length_is_distributed_across_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_df = pack_pieces(
            spark.range(8000).selectExpr("id AS doc_id", "0 AS piece", "100 AS length")
        )
        partition_sizes = Counter(
            row[0]
            for row in packed_df.selectExpr("spark_partition_id()", "offset").collect()
        )
    assert max(partition_sizes.values()) < 2000


def test_sequences_contain_chunks_at_assigned_offsets(spark):
    docs_df = documents(spark, [(n, generate_text(n, n)) for n in range(1, 40)])
    packed_df = pack_pieces(
        tokenize_and_chunk(docs_df, default_tokenizer(), max_length=64), capacity=64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
            and len(sequence.ids) <= 4 * 64
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_report_on_sample_data(spark, sample_dir, tokenizer):
    report = sequence_packing(spark, sample_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in tokenize_into_chunks(read_texts(sample_dir), tokenizer)
    ]
    assert_rows([row[:5] for row in report], expected)
    fills = get_validated_fills(
        (row.sequence_id, row.offset, row.length) for row in report
    )
    assert fills == compute_expected_fills([row.length for row in report], 2048)
    assert len(fills) <= 1.005 * sum(fills) / 2048 + 1
