"""Detect and remove benchmark passages by streaming each document through a suffix automaton.

Each task loads the automaton, so the corpus is not shuffled. The benchmark is split into size-limited
shards, whose automata are built on executors and written to the shared directory. The corpus is scanned
against each shard, and the results are independent of the sharding.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from reportflow.functions.literals import array_literal
from reportflow.llm.batches import (
    NON_ALPHANUMERIC,
    WordBatch,
    sizes_to_offsets,
    split_alphanumeric_words,
    concat_ranges,
    split_words,
    text_slices,
    utf8,
)
from reportflow.llm.expressions import expand_struct
from reportflow.llm.suffix_automaton import SuffixAutomaton
from reportflow.operators.joins import lookup_join, unique_column_name
from reportflow.runtime.location import Location
from reportflow.runtime.scratch import materialize, new_scratch_path
from reportflow.sources.files import (
    Folder,
    PendingFile,
    require_all_written,
    write_each,
)

_RESULT_SCHEMA = (
    "struct<n_words long, n_hit long, longest_match long, item_ids array<string>, spans array<array<long>>, "
    "clean_text string>"
)
_RESULT_TYPE = pa.struct(
    {
        **dict.fromkeys(["n_words", "n_hit", "longest_match"], pa.int64()),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.list_(pa.int64())),
        "clean_text": pa.string(),
    }
)

# Directory URI and file name of a serialized shard.
_ShardFile = tuple[str, str]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 10,
    max_hit_percent: int = 50,
    shard_words: int = 500_000,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and the benchmark ``items`` (``item_id``, ``text``).

    Words are alphanumeric, with ASCII letters lowercased. A word is a hit if it is part of a match that is
    ``window`` words long or covers an entire item. Adds ``n_words``, ``n_hit``, the ``longest_match`` among the
    hits, ``item_ids`` as sorted strings, the matched ``spans`` as half-open word ranges, and
    ``clean_text``, with each span replaced by a newline. ``kept`` is true unless more than
    ``max_hit_percent`` of the words are hits. New matches created by removing a span are also
    removed, so ``clean_text`` contains no matches.

    Each text is scanned in full and independently, so duplicates get the same result and empty input produces
    empty output. A null text has no words, stays null and is kept. Items with no words never match, items with
    the same id count as one, and a null id is treated as an empty string. Other columns pass through, including
    nulls, unless overwritten by a result column of the same name.
    """
    shards = _build_shards(items, window, shard_words)
    result_col = unique_column_name("found", docs)
    scanned = _scan(docs, shards, result_col)
    if len(shards) > 1:
        scanned = _rescan_until_clean(scanned, shards, result_col)
    derived_columns = {
        "clean_text": coalesce("clean_text", "text"),
        "kept": 100 * col("n_hit") <= max_hit_percent * col("n_words"),
    }
    return (
        expand_struct(scanned, col(result_col))
        .drop(result_col)
        .withColumns(derived_columns)
    )


def _scan(docs: DataFrame, shards: list[_ShardFile], result_col: str) -> DataFrame:
    """Add each text's matches across all shards as ``result_col``. Only matches are materialized between passes."""
    digest_col = unique_column_name("digest", docs)
    *early_passes, last_pass = (
        _make_scan_udf(shard, is_only=len(shards) == 1)("text", result_col)
        for shard in shards
    )
    df = docs.withColumn(result_col, lit(None).cast(_RESULT_SCHEMA))
    for scan_expr in early_passes:
        scanned = df.select(
            sha2("text", 256).alias(digest_col), scan_expr.alias(result_col)
        )
        without_text = col(result_col).withField("clean_text", lit(None).cast("string"))
        matches = (
            scanned.filter(col(result_col)["n_hit"] > 0)
            .withColumn(result_col, without_text)
            .distinct()
        )
        df = lookup_join(
            docs.withColumn(digest_col, sha2("text", 256)),
            materialize(matches),
            [digest_col],
        )
    return df.withColumn(result_col, last_pass).drop(digest_col)


def _rescan_until_clean(
    scanned: DataFrame, shards: list[_ShardFile], result_col: str
) -> DataFrame:
    """Rescan modified texts until no matches remain, since removing a span can create a new match in any shard."""
    new_text = col(result_col)["clean_text"]
    clean_docs = scanned.filter(new_text.isNull())
    pending = materialize(
        scanned.filter(new_text.isNotNull()).select(
            struct("*").alias("row"), new_text.alias("text")
        )
    )
    while not pending.isEmpty():
        rescanned = materialize(_scan(pending, shards, "again"))
        updated_row = (
            col("row").withField(f"{result_col}.clean_text", col("text")).alias("row")
        )
        clean_docs = clean_docs.union(
            rescanned.filter("again.n_hit = 0").select(updated_row).select("row.*")
        )
        pending = rescanned.filter("again.n_hit > 0").select(
            "row", col("again.clean_text").alias("text")
        )
    return clean_docs


def _build_shards(items: DataFrame, window: int, shard_words: int) -> list[_ShardFile]:
    """Write one automaton per ``shard_words`` benchmark words, and at least one. Each task builds one at a time.

    Building and writing share one Python operator. A second operator would start another worker per task,
    which the executor would keep alive and whose memory would grow like the other workers' in later jobs.
    """

    def build_shard(records: list[dict]) -> tuple:
        vocab: dict[bytes, int] = {}
        encoded = [
            [
                vocab.setdefault(word, len(vocab))
                for word in split_alphanumeric_words(item["text"])
            ]
            for item in records
        ]
        min_match_words = min([window, *map(len, encoded)])
        return (
            [item["item_id"] for item in records],
            vocab,
            min_match_words,
            tuple(SuffixAutomaton.of(encoded, window)),
        )

    def generate_shard_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[PendingFile]:
        for batch in batches:
            for shard_id, records in zip(*batch.columns, strict=True):
                yield f"shard-{shard_id}", partial(
                    pickle.dump, build_shard(records.as_py())
                )

    spark = items.sparkSession
    sharded_items, n_shards = _assign_shards(items, shard_words)
    # Add a placeholder row so an empty benchmark still produces one shard.
    padded = sharded_items.unionByName(
        spark.range(0, 1, numPartitions=1).toDF("shard"), allowMissingColumns=True
    )
    item_struct = when(col("text").isNotNull(), struct("item_id", "text"))
    grouped = (
        padded.repartition(n_shards, "shard")
        .groupBy("shard")
        .agg(collect_list(item_struct).alias("items"))
    )
    shard_dir = new_scratch_path(spark)
    write_results = write_each(grouped, shard_dir, generate_shard_files)
    require_all_written(write_results)
    uri = Location(spark, shard_dir).uri()
    return sorted((uri, result.file_name) for result in write_results.collect())


def _assign_shards(items: DataFrame, shard_words: int) -> tuple[DataFrame, int]:
    """Return the items that contain words, with a ``shard`` column, and an upper bound on the shard count.

    Each item is assigned by the global offset of its first word and is never split across shards.
    """

    def add_word_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_words = 0
        for batch in text_slices(batches):
            bounds = total_words + sizes_to_offsets(
                [len(split_alphanumeric_words(text)) for text in utf8(batch["text"])]
            )
            total_words = bounds[-1]
            yield batch.append_column("start", pa.array(bounds[:-1])).append_column(
                "stop", pa.array(bounds[1:])
            )

    normalized = items.selectExpr(
        "ifnull(string(item_id), '') AS item_id", "binary(text) AS text"
    )
    indexed = normalized.mapInArrow(
        add_word_offsets, "item_id string, text binary, start long, stop long"
    )
    indexed = materialize(
        indexed.withColumn("task", spark_partition_id()).filter("stop > start")
    )
    totals = dict(indexed.groupBy("task").max("stop").collect())
    offsets = sizes_to_offsets(
        [totals.get(partition, 0) for partition in range(max(totals, default=0) + 1)]
    ).tolist()
    shard_id = floor(
        (array_literal(offsets, "bigint")[col("task")] + col("start")) / shard_words
    )
    return indexed.select("item_id", "text", shard_id.alias("shard")), max(
        -(-offsets[-1] // shard_words), 1
    )


@dataclass
class _DocumentMatches:
    """Matches between one document and the benchmark items."""

    spans: list[list[int]] = field(default_factory=list)
    item_ids: set[str] = field(default_factory=set)
    longest_match: int = 0

    def merged_spans(self) -> list[list[int]]:
        merged: list[list[int]] = []
        for start, stop in sorted(self.spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], stop)
            else:
                merged.append([start, stop])
        return merged


class _ShardMatcher:
    """Matcher for one shard of benchmark items."""

    def __init__(
        self,
        item_ids: list[str],
        vocab: dict[bytes, int],
        min_match_words: int,
        automaton: tuple,
    ):
        self._item_ids = item_ids
        self._known = vocab
        self._shortest = min_match_words
        self._automaton = SuffixAutomaton(*automaton)

    def hits(self, words: WordBatch) -> dict[int, _DocumentMatches]:
        """Return matches keyed by text index, omitting texts with no matches."""
        word_ids = np.insert(words.places_in(self._known), words.bounds[1:], -1)
        starts = words.bounds + np.arange(len(words.bounds))
        # Out-of-vocabulary words reset the automaton, so scan only in-vocabulary runs long enough to match.
        runs = np.flatnonzero(np.diff(word_ids >= 0, prepend=False)).reshape(-1, 2)
        runs = runs[runs[:, 1] - runs[:, 0] >= self._shortest]
        scan_positions = concat_ranges(runs[:, 0], runs[:, 1] - runs[:, 0] + 1)
        text_indices = np.searchsorted(starts, scan_positions, "right") - 1
        stops = scan_positions - starts[text_indices] + 1

        matches = defaultdict(_DocumentMatches)
        windows = set()
        for position, match_length, state, width in self._automaton.stream(
            word_ids[scan_positions].tolist()
        ):
            text_idx = text_indices.item(position)
            stop = stops.item(position)
            matches[text_idx].spans.append([stop - width, stop])
            matches[text_idx].longest_match = max(
                matches[text_idx].longest_match, match_length
            )
            windows.add((text_idx, state, width))
        for text_idx, state, width in windows:
            matches[text_idx].item_ids.update(
                self._item_ids[idx] for idx in self._automaton.windows[state][width]
            )
        return matches

    def remove(self, text: bytes, spans: list[list[int]], *, until_clean: bool) -> str:
        """Remove the word ``spans`` from ``text``. With ``until_clean``, also remove any new matches this creates."""
        words = split_words([text], NON_ALPHANUMERIC, lower=True)
        while spans:
            offsets = [
                0,
                *(offset for span in spans for offset in words.byte_range(0, *span)),
                len(text),
            ]
            text = b"\n".join(
                text[start:stop]
                for start, stop in zip(offsets[::2], offsets[1::2], strict=True)
            )
            if not until_clean:
                break
            words = split_words([text], NON_ALPHANUMERIC, lower=True)
            spans = self.hits(words)[0].merged_spans()
        return text.decode(errors="replace")


def _make_scan_udf(shard_file: _ShardFile, *, is_only: bool):
    """Build a UDF that takes a text and its result from earlier shards. ``clean_text`` is null if nothing matches.

    If ``is_only`` is set, the shard contains every item, so the UDF can finish cleaning without another pass.
    """

    def scan(column_batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        uri, file_name = shard_file
        with Folder.at(uri).open(file_name) as stream:
            matcher = _ShardMatcher(*pickle.loads(stream.read()))
        for texts, prior_results in column_batches:
            slices = text_slices(
                [pa.record_batch({"text": texts, "earlier": prior_results})]
            )
            yield pa.array(
                [
                    row
                    for batch in slices
                    for row in _scan_batch(matcher, batch, is_only)
                ],
                _RESULT_TYPE,
            )

    # Mark as nondeterministic so Spark does not duplicate the UDF call in every filter on its result.
    return arrow_udf(scan, _RESULT_SCHEMA).asNondeterministic()


def _scan_batch(
    matcher: _ShardMatcher, batch: pa.RecordBatch, until_clean: bool
) -> Iterator[tuple]:
    texts = utf8(batch["text"])
    words = split_words(texts, NON_ALPHANUMERIC, lower=True)
    matches_by_row = matcher.hits(words)
    for row_idx, (n_words, prior) in enumerate(
        zip(words.counts.tolist(), batch["earlier"].to_pylist(), strict=True)
    ):
        matches = matches_by_row[row_idx]
        if prior:
            matches.spans += prior["spans"]
            matches.item_ids.update(prior["item_ids"])
            matches.longest_match = max(matches.longest_match, prior["longest_match"])
        spans = matches.merged_spans()
        n_hit = sum(stop - start for start, stop in spans)
        clean_text = (
            matcher.remove(texts[row_idx], spans, until_clean=until_clean)
            if spans
            else None
        )
        yield n_words, n_hit, matches.longest_match, sorted(
            matches.item_ids
        ), spans, clean_text
