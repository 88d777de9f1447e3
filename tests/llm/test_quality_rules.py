"""Test line rules, and check quality metrics against a pure Python reference. The low-quality lines are synthetic."""

from collections import Counter
from random import Random

from pyspark.sql.functions import col

from reportflow.llm.quality_rules import apply_quality_rules, first_failed_line_rule
from reportflow.llm.queries import quality_rules
from reportflow.llm.tables import read_corpus
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WHITESPACE_TOKEN_PATTERN,
    documents,
    get_physical_plan,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows, records

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(doc_id, text):
    text = text or ""
    words = WHITESPACE_TOKEN_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WHITESPACE_TOKEN_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_on_edge_case_and_repetitive_texts(spark):
    rng = Random(0)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "#\t"], k=n)))
        for n in range(100, 300)
    ]
    rows += [(n, "a " * n) for n in range(4, 12)]
    result_df = apply_quality_rules(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        result_df.select(METRIC_COLUMNS),
        [compute_expected_metrics(*row) for row in rows],
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    assert result_df.select("`a.b`", "score").distinct().collect() == [
        ("extra", "extra")
    ]


def test_returns_first_failed_rule_for_each_line(spark):
    expected = [
        ("A plain sentence.", None),
        ("It ends early. And trails off", None),
        ('She said "no!" Why? Really!', None),
        ("It costs $5 & tax.", None),
        ("We know that 3 > 2.", None),
        ("これは文です。", None),
        ("  ", None),
        ("Home | News | About us.", "navigation"),
        ("Shop > Shoes > Boots", "navigation"),
        ("« Back to top", "navigation"),
        ("This site uses cookies.", "boilerplate"),
        ("© 2020 Someone. ALL RIGHTS RESERVED.", "boilerplate"),
        (generate_text(0, 50) + " It also discusses the privacy policy.", None),
        ("no sentence ends here", "punctuation"),
        ("BUY!! NOW!! CHEAP!!", "punctuation"),
        ("Win### big$$$ today. Yes***", "punctuation"),
    ]
    lines_df = documents(spark, [(0, line) for line, _ in expected])
    assert_rows(lines_df.select("text", first_failed_line_rule(col("text"))), expected)


def test_removes_failing_lines_and_rejects_documents_with_excessive_loss(spark):
    valid_line = "a b c d e f g h i j k l m no."
    assert len(valid_line) == 29
    rows = [(1, f"Home | News\n{generate_text(1, 40)}\n\n{generate_text(2, 40)}")]
    rows += [(2, f"{valid_line}.\n{'x' * 20}"), (3, f"{valid_line}\n{'x' * 20}")]
    expected = [
        (1, f"{generate_text(1, 40)}\n\n{generate_text(2, 40)}", 11, True),
        (2, f"{valid_line}.", 20, True),
        (3, valid_line, 20, False),
    ]
    result_df = apply_quality_rules(documents(spark, rows))
    assert_rows(
        result_df.select("doc_id", "clean_text", "lost_chars", "kept"), expected
    )


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_filtering_splits_each_text_once_without_python_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        apply_quality_rules(read_corpus(spark, sample_dir, "documents")).filter("kept")
    )
    assert plan.count("split(") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_report_on_sample_data(spark, sample_dir):
    report = quality_rules(spark, sample_dir).collect()
    assert_rows(
        [[row[name] for name in METRIC_COLUMNS] for row in report],
        [compute_expected_metrics(*row) for row in read_texts(sample_dir)],
    )
    quality_by_id = {
        label["doc_id"]: label["quality"] for label in records(sample_dir, "labels")
    }
    correct = [
        row.kept == quality_by_id[row.doc_id]
        for row in report
        if row.doc_id in quality_by_id and not row.base_failed
    ]
    assert sum(correct) >= 0.99 * len(correct)
