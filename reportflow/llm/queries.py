"""Reports that run each operator over its full corpus table, returning one row per document, page or piece."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    flatten,
    ifnull,
    length,
    lit,
    sha1,
    sha2,
    size,
    sort_array,
    to_json,
)

from reportflow.llm.decontamination import find_contamination
from reportflow.llm.html_extraction import extract_main_text
from reportflow.llm.licenses import scan_licenses
from reportflow.llm.near_duplicates import near_duplicate_groups
from reportflow.llm.packing import pack_pieces
from reportflow.llm.quality_classifier import fit_neighbours, score_by_neighbours
from reportflow.llm.quality_rules import LINE_RULES, apply_quality_rules
from reportflow.llm.secret_examples import generate_synthetic_findings
from reportflow.llm.secret_scan import fit_secret_forest, scan_secrets
from reportflow.llm.tables import read_corpus, read_texts
from reportflow.llm.tokenization import default_tokenizer, tokenize_and_chunk
from reportflow.llm.url_filter import classify_urls, create_rule_table
from reportflow.llm.warc import (
    get_quarantine_log,
    read_warc,
    resolve_revisits,
    with_page_fields,
    write_warc,
)
from reportflow.runtime.scratch import materialize, resolve_output_folder
from reportflow.sources.stored import SnapshotTable

__all__ = [
    "benchmark_overlap",
    "html_main_text",
    "license_scan",
    "near_duplicates",
    "quality_rules",
    "quality_scores",
    "secret_scan",
    "sequence_packing",
    "url_verdicts",
    "warc_round_trip",
]

# Rules applied by the URL report, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, the number of lines removed per rule, and whether it is kept."""
    quality_df = apply_quality_rules(read_texts(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    line_cols = ["n_lines", *[f"n_{rule}_lines" for rule in LINE_RULES], "lost_chars"]
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept", *line_cols)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences whose notices it contains.

    ``n_base``, ``base_labels``, ``first_word`` and ``last_word`` describe exact phrase matches. ``labels`` lists
    all templates contained in any block, and ``score`` is their maximum containment.
    """
    scanned_df = scan_licenses(read_texts(spark, data_dir, "documents"))
    positions = flatten("matches.places")
    exact_matches = F.filter("matches", lambda match: size(match["places"]) > 0)
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(positions).cast("long").alias("n_base"),
        array_min(positions).alias("first_word"),
        array_max(positions).alias("last_word"),
        _concat_distinct(exact_matches["label"]).alias("base_labels"),
        _concat_distinct(col("matches.label")).alias("labels"),
        ifnull(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 75% five-word shingle similarity, and keep the first of each group."""
    return near_duplicate_groups(read_texts(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document and return the findings with the redacted text.

    The random forest is trained on synthetic findings, and the ``source`` column is used as the file path.
    """
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    return scan_secrets(
        read_texts(spark, data_dir, "documents"), forest, path="source"
    ).select(
        "doc_id",
        "n_candidates",
        size("secrets").cast("long").alias("n_secrets"),
        (size("secrets") > 0).alias("has_secret"),
        to_json("secrets").alias("secrets"),
        "redacted_text",
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    texts_df = extract_main_text(read_texts(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def quality_scores(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.7
) -> DataFrame:
    """Score each document's quality with the k-NN classifier, holding out a quarter of the labels."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_texts(spark, data_dir, "documents")
    labels = (
        read_corpus(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= min_score).cast("int")
    scored_df = score_by_neighbours(docs, fit_neighbours(docs, labels))
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the number of overlapping words and of matched items."""
    overlap_df = find_contamination(
        read_texts(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_concat_distinct(col("item_ids")), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        size("spans").cast("long").alias("n_spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, chunking long ones, and report a checksum of each piece's token ids."""
    pieces = tokenize_and_chunk(
        read_texts(spark, data_dir, "documents"), default_tokenizer()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the record metadata for each page.

    Writes the archives to ``warc``, their manifest to ``warc_manifest`` and any gaps to ``warc_quarantine``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    manifest_df = write_warc(
        read_texts(spark, data_dir, "pages"), f"{output_path}/warc"
    )
    SnapshotTable(spark, f"{output_path}/warc_manifest").replace(manifest_df)

    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records_df = with_page_fields(
        read_warc(manifest_df, f"{output_path}/warc")
    ).withColumns(payload_cols)
    metadata_df = materialize(records_df.drop("fields", "payload"))
    SnapshotTable(spark, f"{output_path}/warc_quarantine").replace(
        get_quarantine_log(metadata_df)
    )
    return resolve_revisits(metadata_df, list(payload_cols))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the longest matching rule. Unmatched URLs are allowed."""
    return classify_urls(
        read_corpus(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def _concat_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
