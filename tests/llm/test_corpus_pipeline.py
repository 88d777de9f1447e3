"""Test the corpus pipeline stages individually and end to end. The credential used here is fake."""

import re

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from reportflow.llm import decontamination, near_duplicates, tokenization
from reportflow.llm.batches import text_slices
from reportflow.llm.tables import SCHEMAS
from reportflow.llm.tokenization import default_tokenizer
from reportflow.runtime.scratch import materialize
from reportflow.sources import files
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_packing import tokenize_into_chunks
from tests.support import assert_rows, make_df
from tests.test_scale import get_physical_plan

ALL_IDS = [doc_id for doc_id, _ in EDGE_CASE_ROWS]
RETAINED_IDS_BY_STAGE = {
    "quality_rules": [8, None, -5, 2**62, 40, 40],
    "near_duplicates": ALL_IDS[:-1],
    "decontamination": ALL_IDS,
    "secret_scan": ALL_IDS,
    "packing": ALL_IDS,
}


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_text = generate_text(1, 200)
    benchmark_text = generate_text(2, 20)
    secret = "7c1e09b4a6f25d38e0c47b91f3a8d6520be974c1"
    texts = {
        1: "too short.",
        2: f"Home | News | About\n{clean_text}",
        3: f"{clean_text} Some more.",
        4: f"{generate_text(3, 80)} {benchmark_text}",
        5: benchmark_text,
        6: f'{generate_text(4, 50)} token = "{secret}"',
        7: generate_text(5, 3000),
    }
    docs = [(doc_id, text, "en", "crawl", len(text)) for doc_id, text in texts.items()]
    packed_df = run(
        spark, write_corpus(tmp_path, documents=docs, benchmark=[(1, benchmark_text)])
    )
    retained_docs = [
        (2, clean_text),
        (4, f"{generate_text(3, 80)} \n."),
        (6, texts[6].replace(secret, "[SECRET]")),
        (7, texts[7]),
    ]
    expected = tokenize_into_chunks(
        retained_docs, Tokenizer.from_file(default_tokenizer())
    )
    assert_rows(packed_df.select("doc_id", "piece", "start", "length", "ids"), expected)


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    docs_df = make_df(
        spark,
        [(*row, None, None, None) for row in EDGE_CASE_ROWS],
        SCHEMAS["documents"],
    )
    result_df = stage(spark, with_conflicting_columns(docs_df), write_corpus(tmp_path))
    if name == "packing":
        assert_rows(
            result_df.where("piece = 0").select("doc_id"),
            [(doc_id,) for doc_id in RETAINED_IDS_BY_STAGE[name]],
        )
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_rows(
            result_df,
            [
                (doc_id, dict(EDGE_CASE_ROWS)[doc_id], None, None, None)
                for doc_id in RETAINED_IDS_BY_STAGE[name]
            ],
        )


def test_recomputes_n_chars_when_text_changes(spark):
    docs_df = make_df(
        spark,
        [(1, f"Menu\n{generate_text(1, 30)}", "en", "crawl", 0)],
        SCHEMAS["documents"],
    )
    assert dict(STAGES)["quality_rules"](spark, docs_df, "").first().n_chars == len(
        generate_text(1, 30)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("name", "module"),
    [
        ("near_duplicates", near_duplicates),
        ("decontamination", decontamination),
        ("packing", tokenization),
    ],
)
def test_python_workers_receive_small_arrow_batches(
    spark, tmp_path, monkeypatch, name, module
):
    small_batch_rows = spark.sparkContext.accumulator(0)
    large_batch_rows = spark.sparkContext.accumulator(0)

    def text_slices_spy(batches):
        for batch in batches:
            (small_batch_rows if batch.nbytes <= 2 << 20 else large_batch_rows).add(
                len(batch)
            )
            yield from text_slices([batch])

    monkeypatch.setattr(module, "text_slices", text_slices_spy)
    columns = (
        "id AS doc_id",
        "repeat('word ', 2000) AS text",
        "'en' AS lang",
        "'crawl' AS source",
        "10000L AS n_chars",
    )
    docs_df = spark.range(600, numPartitions=1).selectExpr(*columns)
    dict(STAGES)[name](spark, docs_df, write_corpus(tmp_path)).count()
    assert (small_batch_rows.value >= 600, large_batch_rows.value) == (True, 0)


def test_benchmark_materialization_uses_one_python_worker_per_task(
    spark, tmp_path, monkeypatch
):
    python_operator_counts = []

    def materialize_spy(df):
        python_operator_counts.append(
            len(re.findall("InArrow|InPandas|EvalPython", get_physical_plan(df)))
        )
        return materialize(df)

    monkeypatch.setattr(files, "materialize", materialize_spy)
    docs_df = make_df(
        spark,
        [(n, generate_text(n, 20), "en", "crawl", 0) for n in (1, 2)],
        SCHEMAS["documents"],
    )
    result_df = dict(STAGES)["decontamination"](
        spark, docs_df, write_corpus(tmp_path, benchmark=[(1, generate_text(1, 20))])
    )
    assert_rows(result_df.select("doc_id"), [(2,)])
    assert python_operator_counts == [1]
