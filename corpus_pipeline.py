"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact, pack.

Each stage takes a SparkSession, the previous stage's full output, and the directory of the corpus tables.
All stages except the last return the ``documents`` schema, with ``n_chars`` recomputed where the text changed.
Extra input columns are dropped regardless of name. Nulls in ``doc_id``, ``lang``, ``source`` and ``n_chars``
pass through, texts are processed in full regardless of length, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from reportflow.llm.batches import limit_arrow_batch_size
from reportflow.llm.decontamination import find_contamination
from reportflow.llm.near_duplicates import drop_near_duplicates
from reportflow.llm.packing import pack_pieces
from reportflow.llm.quality_rules import apply_quality_rules
from reportflow.llm.secret_examples import generate_synthetic_findings
from reportflow.llm.secret_scan import fit_secret_forest, scan_secrets
from reportflow.llm.tables import DOCUMENT_COLUMNS, read_corpus, read_texts
from reportflow.llm.tokenization import default_tokenizer, tokenize_and_chunk
from reportflow.runtime.scratch import materialize, eager_shuffle_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty texts. Duplicates are kept."""
    return _replace_text(
        apply_quality_rules(docs.select(*DOCUMENT_COLUMNS)).filter("kept"), "clean_text"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with no words or a null id are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Null, empty and duplicate texts are kept."""
    with limit_arrow_batch_size(spark):
        scanned = find_contamination(
            docs.select(*DOCUMENT_COLUMNS), read_corpus(spark, sf_dir, "benchmark")
        )
        return materialize(_replace_text(scanned.filter("kept"), "clean_text"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials. No rows are dropped, and null or empty texts are unchanged."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    return _replace_text(
        scan_secrets(docs.select(*DOCUMENT_COLUMNS), forest, path="source"),
        "redacted_text",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with token ``ids`` and packed positions. Null or empty text yields only an end token."""
    with limit_arrow_batch_size(spark):
        packed = pack_pieces(tokenize_and_chunk(docs, default_tokenizer())).withColumn(
            "ids_crc32", crc32("ids")
        )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]
_MATERIALIZED_STAGES = {decontaminate}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_texts(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            result = stage(spark, docs, sf_dir)
            docs = result if stage in _MATERIALIZED_STAGES else materialize(result)
    return docs


def _replace_text(docs: DataFrame, text_col: str) -> DataFrame:
    n_chars = when(col(text_col) != col("text"), length(text_col)).otherwise(
        col("n_chars")
    )
    return docs.withColumns({"text": col(text_col), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )
