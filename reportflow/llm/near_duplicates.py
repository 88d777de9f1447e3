"""Group near-duplicate documents using SetSketch LSH, verifying candidates against full shingle sets.

1. Sketch every document and deduplicate documents with identical shingle sets.
2. Assign the distinct documents to LSH buckets by register band. Pair only adjacent documents in each sorted bucket.
3. Estimate each pair's similarity by maximum likelihood, and verify each document's best pairs.
4. A bucket that still spans several groups may contain more matches. Run its members through an exact
   prefix-filtered join that pairs only documents from different groups: first the group representatives,
   then the remaining members of groups that have not merged.

No bucket is capped or expanded into all of its pairs. A match is missed only if its two documents share no
band, which happens for 3 in 10 million pairs at a similarity of 0.75 and far fewer at higher similarities.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from reportflow.llm import setsketch
from reportflow.llm.batches import (
    WHITE_SPACE,
    limit_arrow_batch_size,
    split_words,
    text_slices,
    utf8,
)
from reportflow.llm.components import connected_components
from reportflow.operators.joins import lookup_join
from reportflow.runtime.scratch import (
    materialize,
    materialize_and_measure,
    passing_scratch,
    eager_shuffle_cleanup,
)

# A pair that meets the similarity threshold exceeds this log-likelihood ratio with probability below 1e-9.
_MAX_LOG_LIKELIHOOD_RATIO = 21.0
_PREFIX_COLUMNS = ("doc_id", "group", "size", "left")
_GROUP_COLUMNS = ("group", "other_group")


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    Two documents match if the Jaccard similarity of their word shingles, after ASCII lowercasing, is at
    least ``min_percent``. Shingles are compared by 64-bit hashes. ``component_id`` is the smallest ID in a
    document's connected component, and the document with that ID is marked ``kept``.

    A text shorter than ``shingle_words`` forms a single shingle. Rows with null or blank text, or a null ID,
    match nothing and are kept. Duplicate rows each get the same result; different texts with the same ID share
    their matches. Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    if not 70 <= min_percent <= 100:
        raise ValueError(
            "The bands find similarities from 70 to 100 percent reliably, but no lower ones."
        )
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("long"), "text")
    is_matchable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    with eager_shuffle_cleanup(spark), limit_arrow_batch_size(spark), passing_scratch(
        spark
    ) as materialize_result:
        sketches = materialize(_compute_sketches(docs, shingle_words))
        distinct_sketches = materialize(
            sketches.filter(is_matchable)
            .groupBy("fingerprint", "n_shingles", "registers")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        roots = _cluster_distinct_docs(
            docs, distinct_sketches, shingle_words, min_percent
        )
        fingerprint_roots = (
            distinct_sketches.join(roots, "doc_id", "left")
            .filter(col("root").isNotNull() | (col("copies") > 1))
            .select("fingerprint", coalesce("root", "doc_id").alias("root"))
        )
        with_roots = lookup_join(
            sketches.drop("registers"), fingerprint_roots, ["fingerprint"]
        )
        component_id = coalesce(when(is_matchable, col("root")), "doc_id")
        groups = materialize_result(
            with_roots.select(
                "doc_id", "n_shingles", component_id.alias("component_id")
            )
        )
    return groups.withColumn("kept", col("component_id").eqNullSafe(col("doc_id")))


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns.

    Rows that share an ID are deduplicated to the one whose text sorts last. All rows with a null ID are kept.
    """
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, min_percent=min_percent
    )
    id_stats = (
        groups.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), count("*").alias("rows"))
    )
    # IDs with rows to drop are the minority. As long as they fit in a broadcast, no text is shuffled.
    duplicate_ids, metrics = materialize_and_measure(
        id_stats.filter("NOT kept OR rows > 1"), repeated=count_if("kept")
    )
    unaffected_docs = lookup_join(
        docs, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    if not metrics["repeated"]:
        return unaffected_docs
    repeated_id_docs = lookup_join(
        docs, duplicate_ids.filter("kept").select("doc_id"), ["doc_id"], "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    deduplicated = (
        repeated_id_docs.select(struct("*").alias("row"), row_number.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )
    return unaffected_docs.union(deduplicated)


def _cluster_distinct_docs(
    docs: DataFrame, distinct_sketches: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return the component ``root`` of each distinct document that is connected to a smaller ``doc_id``."""
    bucket_members = materialize(_assign_lsh_buckets(distinct_sketches))
    candidate_ids = materialize(bucket_members.select("doc_id").distinct())
    sets = materialize(
        _compute_shingle_sets(
            docs.join(candidate_ids, "doc_id", "left_semi").distinct(), shingle_words
        )
    )

    adjacent_pairs = _filter_pairs_by_sketch(
        _build_distinct_pairs(bucket_members, "previous"),
        distinct_sketches,
        min_percent,
    )
    edges = _verified(_best_pairs(adjacent_pairs, min_percent), sets, min_percent)
    roots = connected_components(edges.select("high", "low")).withColumnRenamed(
        "node", "doc_id"
    )

    prefixes = _build_prefix_index(
        sets.join(
            materialize(_find_docs_in_mixed_buckets(bucket_members, roots)), "doc_id"
        ),
        min_percent,
    )
    # Compare representatives first, so that large matching groups merge before all their members are paired.
    for generate_candidates in (
        _pair_group_representatives,
        _find_cross_group_candidates,
    ):
        prefixes = materialize(prefixes)
        edges = _verified(generate_candidates(prefixes, min_percent), sets, min_percent)
        merged = connected_components(edges.select(*_GROUP_COLUMNS))
        roots = _remap_groups(roots, "root", merged).union(merged)
        prefixes = _remap_groups(prefixes, "group", merged)
    return roots


def _remap_groups(rows: DataFrame, group_col: str, merged: DataFrame) -> DataFrame:
    joined = lookup_join(rows, merged.toDF(group_col, "merged_into"), [group_col])
    return joined.withColumn(group_col, coalesce("merged_into", group_col)).select(
        *rows.columns
    )


def _shingle_batch(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return setsketch.shingle_sets(
        split_words(utf8(batch["text"]), WHITE_SPACE, lower=True), shingle_words
    )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), "<u2"
    ).reshape(-1, setsketch.REGISTERS)


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, offsets = _shingle_batch(batch, shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingle_set)
                        for shingle_set in np.split(shingles, offsets[1:-1])
                    ],
                    "registers": [
                        row.tobytes() for row in setsketch.sketch(shingles, offsets)
                    ],
                }
            )

    return docs.mapInArrow(
        build_sketches,
        "doc_id long, n_shingles long, fingerprint binary, registers binary",
    )


def _compute_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def build_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, offsets = _shingle_batch(batch, shingle_words)
            shingle_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), shingles.view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": np.diff(offsets),
                    "shingles": shingle_lists,
                }
            )

    return docs.mapInArrow(
        build_shingle_sets, "doc_id long, size long, shingles array<long>"
    )


def _assign_lsh_buckets(distinct_sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the ``previous`` bucket member, dropping known singleton buckets.

    A range-partitioned sort distributes even a huge bucket evenly. Rows at a batch boundary are always kept,
    since their bucket may continue in another batch. At worst, the pair missed at the boundary leaves the
    bucket split across groups for the exact join to resolve.
    """

    def explode_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, sort_keys = setsketch.band_keys(
                _decode_registers(batch["registers"])
            )
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), setsketch.BANDS)
            yield pa.record_batch(
                {
                    "bucket": buckets.ravel(),
                    "ordering": sort_keys.ravel(),
                    "doc_id": doc_ids,
                }
            )

    def pair_adjacent_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            doc_ids = batch["doc_id"].to_numpy()
            same_bucket = buckets[1:] == buckets[:-1]
            previous_ids = pa.array(np.roll(doc_ids, 1), mask=np.r_[True, ~same_bucket])
            yield batch.append_column("previous", previous_ids).filter(
                np.r_[True, same_bucket] | np.r_[same_bucket, True]
            )

    bands = distinct_sketches.select("doc_id", "registers").mapInArrow(
        explode_bands, "bucket long, ordering long, doc_id long"
    )
    sorted_bands = bands.orderBy("bucket", "ordering", "doc_id").drop("ordering")
    return sorted_bands.mapInArrow(
        pair_adjacent_docs, "bucket long, doc_id long, previous long"
    )


def _build_distinct_pairs(
    rows: DataFrame, other_id_col: str, *extra_cols: str
) -> DataFrame:
    """Return the distinct pairs of ``doc_id`` and ``other_id_col``, ordered as ``high`` and ``low``."""
    ordered_ids = greatest("doc_id", other_id_col).alias("high"), least(
        "doc_id", other_id_col
    ).alias("low")
    return rows.select(*ordered_ids, *extra_cols).filter("high > low").distinct()


def _join_pair_columns(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Look up ``columns`` for both documents of each pair, using plain joins so Spark can split skewed partitions."""
    for side in ("low", "high"):
        aliased_cols = [col(name).alias(f"{side}_{name}") for name in columns]
        pairs = pairs.join(table.select(col("doc_id").alias(side), *aliased_cols), side)
    return pairs


def _filter_pairs_by_sketch(
    pairs: DataFrame, distinct_sketches: DataFrame, min_percent: int
) -> DataFrame:
    """Return the pairs whose sketches do not rule out a match, with their similarity ``estimate``."""

    def estimate_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = [
                _decode_registers(batch[f"{side}_registers"])
                for side in ("high", "low")
            ]
            sizes = [batch[f"{side}_n_shingles"].to_numpy() for side in ("high", "low")]
            similarity, log_likelihood_ratio = setsketch.estimate_jaccard(
                *registers, *sizes, min_percent / 100
            )
            scored_pairs = batch.select(["high", "low"]).append_column(
                "estimate", pa.array(similarity)
            )
            yield scored_pairs.filter(log_likelihood_ratio <= _MAX_LOG_LIKELIHOOD_RATIO)

    high_size = col("high_n_shingles")
    low_size = col("low_n_shingles")
    with_sketches = _join_pair_columns(
        pairs, distinct_sketches, "n_shingles", "registers"
    )
    length_filtered = with_sketches.filter(
        _meets_jaccard_threshold(
            least(high_size, low_size), high_size, low_size, min_percent
        )
    )
    return length_filtered.mapInArrow(
        estimate_similarity, "high long, low long, estimate double"
    )


def _best_pairs(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Select pairs to verify first: each document's most similar lower ID, plus up to two more to connect groups."""
    likely_match = when(col("estimate") >= min_percent / 100, col("low"))
    sampled_match = min_by(
        likely_match, when(likely_match.isNotNull(), xxhash64("high", "low"))
    )
    selected = pairs.groupBy("high").agg(
        array(max_by("low", "estimate"), F.min(likely_match), sampled_match).alias(
            "lows"
        )
    )
    return selected.select(
        "high", explode(array_distinct(array_compact("lows"))).alias("low")
    )


def _verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    overlap = F.size(array_intersect("high_shingles", "low_shingles"))
    is_match = _meets_jaccard_threshold(
        overlap, col("high_size"), col("low_size"), min_percent
    )
    return (
        _join_pair_columns(pairs, sets, "size", "shingles")
        .filter(is_match)
        .select(*pairs.columns)
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """Check whether sets of the given sizes that share ``overlap`` shingles meet the Jaccard threshold."""
    return (
        overlap.cast("long") * (100 + min_percent) >= (size + other_size) * min_percent
    )


def _find_docs_in_mixed_buckets(
    bucket_members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for documents that share a bucket with a document from another group."""
    with_groups = materialize(
        bucket_members.join(roots, "doc_id", "left").select(
            "bucket", "doc_id", coalesce("root", "doc_id").alias("group")
        )
    )
    mixed_buckets = (
        with_groups.groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    return (
        with_groups.join(materialize(mixed_buckets), "bucket", "left_semi")
        .select("doc_id", "group")
        .distinct()
    )


def _build_prefix_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each document's prefix: the shingles that could be the first it shares with a match in another group.

    Shingles are ordered from rarest to most frequent. From their first shared shingle onward, matching sets
    must each have enough shingles remaining (``left``) to cover the required overlap. A widely quoted passage
    sorts last in every document, so it only pairs documents that contain little else.
    """
    shingles = sets.select(
        "doc_id", "group", "size", explode("shingles").alias("shingle")
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), (F.min("group") < F.max("group")).alias("mixed")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("shingle")
    )
    return (
        shingles.join(materialize(doc_frequencies.filter("holders > 1")), "shingle")
        .withColumn("left", F.row_number().over(frequency_window))
        .filter(
            col("mixed")
            & _meets_jaccard_threshold(
                col("left"), col("size"), col("left"), min_percent
            )
        )
        .select("shingle", *_PREFIX_COLUMNS)
    )


def _pair_group_representatives(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """For each shingle, pair every group's representative with the overall representative.

    The representative is the document with the largest fraction of its shingles remaining (``left``).
    In chains of edited copies, these are the ancestors of the others and so the most likely to match.
    """
    representative = F.max(struct(col("left") / col("size"), *_PREFIX_COLUMNS)).alias(
        "leader"
    )
    fields = ["shingle", *(f"leader.{name}" for name in _PREFIX_COLUMNS)]
    group_reps = (
        prefixes.groupBy("shingle", "group").agg(representative).select(*fields)
    )
    overall_reps = materialize(
        _rename_as_other(
            prefixes.groupBy("shingle").agg(representative).select(*fields)
        )
    )
    return _build_distinct_pairs(
        group_reps.join(overall_reps, "shingle").filter(
            _is_candidate_pair(min_percent)
        ),
        "other_doc_id",
        *_GROUP_COLUMNS,
    )


def _find_cross_group_candidates(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate pairs that include every match between documents from different groups."""
    # The smaller set of a pair must share a larger fraction of its shingles, so its prefix is shorter.
    short_prefixes = _rename_as_other(
        prefixes.filter(
            _meets_jaccard_threshold(col("left"), col("size"), col("size"), min_percent)
        )
    )
    is_candidate = (col("other_size") <= col("size")) & _is_candidate_pair(min_percent)
    # Join to per-group aggregates first, so that members of the same large group are never paired with each other.
    group_bounds = short_prefixes.groupBy("shingle", "other_group").agg(
        F.min("other_size").alias("other_size"), F.max("other_left").alias("other_left")
    )
    doc_group_pairs = (
        prefixes.join(group_bounds, "shingle")
        .filter(is_candidate)
        .drop("other_size", "other_left")
    )
    return _build_distinct_pairs(
        doc_group_pairs.join(short_prefixes, ["shingle", "other_group"]).filter(
            is_candidate
        ),
        "other_doc_id",
        *_GROUP_COLUMNS,
    )


def _rename_as_other(prefixes: DataFrame) -> DataFrame:
    return prefixes.withColumnsRenamed(
        {name: f"other_{name}" for name in _PREFIX_COLUMNS}
    )


def _is_candidate_pair(min_percent: int) -> Column:
    positional_filter = _meets_jaccard_threshold(
        least("left", "other_left"), col("size"), col("other_size"), min_percent
    )
    return (col("group") != col("other_group")) & positional_filter
