"""Test suffix automaton decontamination against a brute-force n-gram lookup."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reportflow.llm.decontamination import find_contamination
from reportflow.llm.queries import benchmark_overlap
from reportflow.llm.suffix_automaton import SuffixAutomaton
from reportflow.llm.tables import SCHEMAS, read_corpus
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    documents,
    lower_ascii,
    get_physical_plan,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


def benchmark(spark, rows):
    return make_df(spark, rows, SCHEMAS["benchmark"])


def compute_expected_overlaps(rows, items, window=10):
    """Yield each document's ID, word count, matched word count and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = WORD_PATTERN.findall(lower_ascii(text))
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    widths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = WORD_PATTERN.findall(lower_ascii(text))
        matched_positions = set()
        matched_item_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_item_ids)


@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=12), max_size=5),
    st.lists(st.integers(-1, 2), max_size=40),
    st.integers(1, 5),
)
def test_automaton_reports_every_window_with_longest_match(items, words, window):
    def occurs_in(ngram, item):
        return any(
            item[start : start + len(ngram)] == ngram for start in range(len(item))
        )

    def get_longest_match_length(stop):
        return max(
            stop - start
            for start in range(stop)
            if any(occurs_in(words[start:stop], item) for item in items)
        )

    automaton = SuffixAutomaton.of(items, window)
    actual = {
        (position, match_length, item_idx)
        for position, match_length, state, width in automaton.stream(words)
        for item_idx in automaton.windows[state][width]
    }
    expected = {
        (stop - 1, get_longest_match_length(stop), item_idx)
        for item_idx, item in enumerate(items)
        for stop in range(min(window, len(item)), len(words) + 1)
        if occurs_in(words[stop - min(window, len(item)) : stop], item)
    }
    assert actual == expected


@pytest.mark.parametrize("shard_words", [40, 10_000])
def test_matches_are_independent_of_shard_size(spark, shard_words):
    rng = Random(0)

    def make_text(num_words):
        return "".join(
            rng.choice("aBcé") + rng.choice([" ", ", ", "\n"]) for _ in range(num_words)
        )

    items = [(n, make_text(rng.randint(3, 14))) for n in range(5, 17)]
    rows = [(n % 90, make_text(rng.randint(0, 60))) for n in range(100)] * 2
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        window=6,
        shard_words=shard_words,
    )
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        compute_expected_overlaps(rows, items, 6),
    )
    assert result_df.columns[:2] == ["doc_id", "text"] and len(result_df.columns) == 9


def test_automata_are_built_and_loaded_on_executors(spark, monkeypatch):
    items = [(n, generate_text(n, 12)) for n in range(9)]
    rows = [(n, f"{generate_text(-n - 1, 30)} {text}") for n, text in items]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, items).repartition(4)
    with monkeypatch.context() as patch:
        patch.setattr(type(benchmark_df), "toLocalIterator", None)
        patch.setattr(type(spark.sparkContext), "broadcast", None)
        result_df = find_contamination(docs_df, benchmark_df, shard_words=60)
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        compute_expected_overlaps(rows, items),
    )


def test_removes_spans_until_no_matches_remain(spark):
    passage = generate_text(1, 14)
    clean_text = generate_text(2, 40)
    halves = passage.split()[:7], passage.split()[7:]
    rows = [
        (1, f"Ünï {clean_text} {passage} (end)"),
        (2, f"{clean_text} {' '.join(halves[0])} What is two? {' '.join(halves[1])}"),
        (3, f"Q: {passage}"),
        (4, f"{clean_text} {' '.join(passage.split()[:9])}"),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(1, passage), (2, "what is TWO")])
    )
    expected = [
        (f"Ünï {clean_text} \n. (end)", [[41, 55]], 14, True),
        (f"{clean_text} \n.", [[47, 50]], 3, True),
        ("Q: \n.", [[1, 15]], 14, False),
        (rows[3][1], [], 0, True),
    ]
    assert_rows(
        result_df.select("clean_text", "spans", "longest_match", "kept"), expected
    )


@pytest.mark.parametrize("shard_words", [4, 10_000])
def test_removes_nested_passages_regardless_of_shard_size(
    spark, either_plan, shard_words
):
    items = [(1, "red green"), (2, "one two"), (3, "up down")]
    rows = [
        (1, "Keep red one up down two green this"),
        (2, "Keep up red green down this"),
        (3, "red two"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows * 2))
    result_df = find_contamination(
        docs_df, benchmark(spark, items), shard_words=shard_words
    )
    expected = [
        (1, 2, "Keep \n this"),
        (2, 2, "Keep \n this"),
        (3, 0, "red two"),
        (4, 0, None),
    ]
    assert_rows(
        result_df.select("doc_id", "n_hit", "clean_text", "`a.b`"),
        [(*row, "extra") for row in expected] * 2,
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, " ?! "),
        (None, "one"),
        *[(3, "again again")] * 2,
        (4, generate_text(1, 60_000)[-200:]),
    ]
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        benchmark(spark, items),
    )
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        compute_expected_overlaps(EDGE_CASE_ROWS, items),
    )
    assert result_df.filter(
        "n_hit = 0 AND NOT (kept AND clean_text <=> text AND earlier = 'extra')"
    ).isEmpty()


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert (
        find_contamination(documents(spark, [(1, "a")]), benchmark(spark, []))
        .first()
        .clean_text
        == "a"
    )


def test_filtering_scans_once_without_a_shuffle(spark, sample_dir):
    result_df = find_contamination(
        *[read_corpus(spark, sample_dir, name) for name in ("documents", "benchmark")]
    )
    plan = get_physical_plan(result_df.filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_benchmark_overlap_report_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in compute_expected_overlaps(
            read_texts(sample_dir), read_texts(sample_dir, "benchmark")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        [row[:6] for row in benchmark_overlap(spark, sample_dir).collect()], expected
    )
