"""Test sketches against their theoretical properties and clustering against brute-force pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from reportflow.llm import near_duplicates, queries, setsketch
from reportflow.llm.batches import sizes_to_offsets
from reportflow.llm.components import connected_components
from reportflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WHITESPACE_TOKEN_PATTERN,
    documents,
    lower_ascii,
    get_physical_plan,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


def compute_expected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find(src), find(dst)])
        parent[high] = low
    return {node: find(node) for node in nodes}


def cluster_by_brute_force(rows):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = WHITESPACE_TOKEN_PATTERN.findall(lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    for doc_id in shingles.keys() - {None}:
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    components = compute_expected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def generate_near_duplicates(seed):
    """Generate near-duplicate chains around the similarity threshold, exact duplicates, and texts sharing a passage."""
    rng, texts = Random(seed), []
    for length in (12, 25, 40, 70, 150):
        variants = [generate_text(seed + length, length).split()]
        for _ in range(80):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                i = rng.randrange(len(variant))
                variant[i : i + rng.randint(0, 1)] = [
                    f"w{rng.randrange(1000)}"
                ] * rng.randint(0, 1)
            variants.append(variant)
        texts += map(" ".join, variants)
    texts += [
        f"{generate_text(7, 60)} {generate_text(1000 + n, rng.randint(1, 40))}"
        for n in range(150)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def sketch_sets(*sets):
    return setsketch.sketch(
        setsketch.mix64(np.concatenate(sets).astype(np.uint64)),
        sizes_to_offsets(list(map(len, sets))),
    )


def test_sketches_are_mergeable_and_batch_independent():
    left, right, union = sketch_sets(np.arange(3), np.arange(2, 5000), np.arange(5000))
    assert (setsketch.merge(left, right) == union).all()
    assert (sketch_sets(np.arange(3))[0] == left).all() and left.all()
    assert not sketch_sets(np.arange(0))[0].any()


@pytest.mark.parametrize(
    ("left_size", "right_size", "common"), [(7, 7, 6), (300, 400, 300), (500, 500, 100)]
)
def test_collision_rates_and_estimates_match_jaccard_similarity(
    left_size, right_size, common
):
    starts = np.arange(300) * 10_000
    left = sketch_sets(*[start + np.arange(left_size) for start in starts])
    right = sketch_sets(
        *[start + left_size - common + np.arange(right_size) for start in starts]
    )
    similarity = common / (left_size + right_size - common)
    estimate, rejection_score = setsketch.estimate_jaccard(
        left, right, np.full(300, left_size), np.full(300, right_size), 0.75
    )
    same_bucket = setsketch.band_keys(left)[0] == setsketch.band_keys(right)[0]
    assert (left == right).mean() == pytest.approx(similarity, abs=0.01)
    assert same_bucket.mean() == pytest.approx(similarity**4, abs=0.02)
    assert estimate.mean() == pytest.approx(similarity, abs=0.01)
    assert estimate.std() <= 1.02 * (left == right).mean(axis=1).std()
    assert (
        rejection_score.max() < 10 if similarity >= 0.75 else rejection_score.min() > 50
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, either_plan):
    rng = Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:], strict=False), *[(999, n) for n in range(500, 900)]]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    components = compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        make_df(
            spark, [*edges, *edges[:5], (None, 3), (2000, 2000)], "a bigint, b bigint"
        )
    )
    assert_rows(
        actual_df, [(node, root) for node, root in components.items() if node != root]
    )


def test_groups_match_brute_force(spark, either_plan):
    rows = generate_near_duplicates(0)
    assert_rows(
        near_duplicate_groups(documents(spark, rows)), cluster_by_brute_force(rows)
    )


def test_exact_join_finds_pairs_missed_by_neighbour_search(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "_best_pairs", lambda pairs, _: pairs.filter("high % 5 = 0")
    )
    rows = generate_near_duplicates(1)
    assert_rows(
        near_duplicate_groups(documents(spark, rows)), cluster_by_brute_force(rows)
    )


def test_comparison_count_is_linear_for_skewed_groups(spark, monkeypatch):
    original_verify = near_duplicates._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    copied = generate_text(1, 80)
    edited = generate_text(2, 120)
    quoted = generate_text(3, 60)
    text_triples = [
        (copied, f"{edited} edit{n}", f"{quoted} {generate_text(10 + n, 25)}")
        for n in range(2000)
    ]
    rows = list(enumerate(text for texts in text_triples for text in texts))
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert_rows(
        groups_df.select("doc_id", "component_id"),
        [(n, n if n % 3 == 2 else n % 3) for n, _ in rows],
    )
    assert sum(pair_counts) <= len(rows)


def test_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(9, 104).split()
    rows = [
        *EDGE_CASE_ROWS,
        (50, None),
        (51, "ONE"),
        (52, "again " * 5),
        (53, generate_text(2, 30)),
        (54, "one one"),
    ]
    rows += [
        (60, " ".join(words)),
        (61, " ".join(words[:79])),
        (62, " ".join(words[26:])),
    ]
    expected = cluster_by_brute_force(rows)
    assert [row[2] for row in expected[-3:]] == [60, 60, 62]
    assert_rows(
        near_duplicate_groups(with_conflicting_columns(documents(spark, rows))),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark, either_plan):
    text = generate_text(0, 50)
    rows = [
        (2, text),
        (2, text),
        (3, text.encode().upper().decode()),
        (None, text),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, text), (None, text), (4, None), (5, "")],
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(n, generate_text(n // 2, 30)) for n in range(6)])
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert_rows(deduplicated_df.select("doc_id"), [(0,), (2,), (4,)])


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_report_on_sample_data(spark, sample_dir):
    assert_rows(
        queries.near_duplicates(spark, sample_dir),
        cluster_by_brute_force(read_texts(sample_dir)),
    )
