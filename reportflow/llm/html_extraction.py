"""Extract the main text of web pages, detecting template boilerplate by comparing all pages of the same host.

Each page is reduced to an outline: its DOM shape and a hash of each text block. Outlines are deduplicated,
each host's distinct shapes are aligned into one wrapper, and Spark counts the blocks per wrapper slot. A second
pass over the pages removes the non-content blocks. No single task collects all pages or blocks of a host.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    ifnull,
    inline_outer,
    lit,
    pmod,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reportflow.llm.batches import text_slices, utf8
from reportflow.llm.html_tree import parse_html
from reportflow.llm.url_filter import url_host
from reportflow.llm.wrappers import (
    CONSTANT_SHARE,
    HEADINGS,
    LINK_SHARE,
    MIN_PAGES_FOR_BLOCK,
    MIN_PAGES_FOR_SLOT,
    Slot,
    classify_content_slots,
    extract_site_texts,
    merge_shapes,
    prune_boilerplate,
)
from reportflow.operators.joins import lookup_join, unique_join
from reportflow.runtime.scratch import (
    materialize,
    materialize_and_measure,
    eager_shuffle_cleanup,
)
from reportflow.runtime.sizing import get_shuffle_partitions

_BLOCK_SCHEMA = "leaf int, opens_leaf boolean, block long, chars long, link_chars long, places array<int>"
_OUTLINE_SCHEMA = f"page binary, site string, outline binary, wording binary, shape string, blocks array<struct<{_BLOCK_SCHEMA}>>"
_ALIGNMENT_SCHEMA = pa.schema(
    {
        "site": pa.string(),
        "tree": pa.string(),
        "merged": pa.string(),
        "moves": pa.list_(pa.int32()),
        "shape": pa.string(),
    }
)
_REGION_SCHEMA = pa.schema(
    {
        "site": pa.string(),
        "slot": pa.int32(),
        "is_content": pa.bool_(),
        "main": pa.int32(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages: DataFrame, *, cohort_pages: int = 32) -> DataFrame:
    """Return ``page_id``, ``url`` and article ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The text has one line per block, in page order, with character references decoded and whitespace collapsed.
    Pages are never truncated. Null or empty HTML yields empty text. A page with no host, or the only page on its
    host, is classified by its markup alone, and duplicate pages count once. Each input row yields one output
    row, even if its ID is null or duplicated. Other columns are ignored, and empty input yields empty output.

    Template detection uses all pages of a host. ``cohort_pages`` is roughly how many shapes are aligned at a time.
    """
    host = url_host(col("url"))
    page_hash = unhex(sha2(concat_ws("/", host, "html"), 256))
    keyed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        col("html").alias("text"),
        host.alias("site"),
        page_hash.alias("page"),
    )
    outline_schema = to_arrow_schema(StructType.fromDDL(_OUTLINE_SCHEMA))

    def build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_pylist(
                [_build_outline(*page) for page in _iter_pages(batch)], outline_schema
            )

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            results = [
                page | {"text": _extract_article_text(page, html)}
                for page, html in _iter_pages(batch)
            ]
            yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)

    with eager_shuffle_cleanup(pages.sparkSession):
        outlines = materialize(
            keyed_pages.where("site != ''")
            .select("page", "site", "text")
            .mapInArrow(build_outlines, _OUTLINE_SCHEMA)
        )
        removals = _find_blocks_to_remove(
            materialize(outlines.drop("page").distinct()), max(cohort_pages, 2)
        )
        page_removals = lookup_join(
            outlines.select("page", "outline").distinct(),
            removals,
            ["outline"],
            "inner",
        )
        annotated_pages = lookup_join(
            keyed_pages,
            materialize(page_removals.drop("outline")),
            ["page"],
            sample_from=outlines,
        )
    return annotated_pages.drop("page").mapInArrow(
        extract_texts, "page_id long, url string, text string"
    )


def _iter_pages(batch: pa.RecordBatch) -> Iterator[tuple[dict, str]]:
    for page, html in zip(
        batch.drop_columns("text").to_pylist(), utf8(batch["text"]), strict=True
    ):
        yield page, html.decode(errors="replace")


def _build_outline(page: dict, html: str) -> dict:
    """Return a page's shape and the distinct blocks of each leaf.

    Duplicate pages share the same ``wording`` hash, even if their markup differs.
    """
    root_slot = Slot.of([prune_boilerplate(parse_html(html))], 0)
    blocks = {}
    for leaf_index, (leaf, parent_tag) in enumerate(root_slot.text_slots()):
        for block_index, (_, node) in enumerate(leaf.blocks):
            block_hash = int.from_bytes(
                xxhash.xxh3_64_digest(node.text.encode()), signed=True
            )
            fields = {
                "leaf": leaf_index,
                "opens_leaf": block_index == 0,
                "block": block_hash,
                "chars": len(node.text),
            }
            block = blocks.setdefault(
                (leaf_index, block_hash), fields | {"link_chars": 0, "places": []}
            )
            block["link_chars"] += 0 if parent_tag in HEADINGS else node.link_chars
            block["places"].append(node.place)
    ordered_hashes = sorted(
        (position, block["block"])
        for block in blocks.values()
        for position in block["places"]
    )
    outline = {
        "site": page["site"],
        "shape": root_slot.shape(),
        "blocks": list(blocks.values()),
    }
    return (
        page
        | outline
        | {
            "outline": _digest(outline),
            "wording": _digest((page["site"], ordered_hashes)),
        }
    )


def _digest(value: object) -> bytes:
    return xxhash.xxh3_128_digest(repr(value).encode())


def _extract_article_text(page: dict, html: str) -> str:
    if not page["site"]:
        return extract_site_texts([parse_html(html)])[0]
    removed_positions = set(page["cut"] or ())
    blocks = sorted(
        (node.place, node.text)
        for node in prune_boilerplate(parse_html(html)).walk()
        if node.text
    )
    return "\n".join(
        text for position, text in blocks if position not in removed_positions
    )


def _find_blocks_to_remove(outlines: DataFrame, cohort_size: int) -> DataFrame:
    """Return the positions of the blocks to remove (``cut``) for each ``outline`` that has any."""
    is_content = col("stays") & ifnull("is_content", lit(False))
    removals = []
    while True:
        wrappers, slot_mapping = _align_layouts(outlines, cohort_size)
        blocks = materialize(
            _classify_blocks(_assign_block_slots(outlines, slot_mapping))
        )
        classified = (
            lookup_join(
                blocks,
                materialize(_find_content_regions(wrappers, blocks)),
                ["site", "slot"],
            )
            .groupBy("outline")
            .agg(
                flatten(collect_list(when(~is_content, col("places")))).alias("cut"),
                (bool_or("stays") & ~bool_or(is_content)).alias("is_other"),
                F.min(when(col("stays"), col("main"))).alias("main"),
            )
        )
        classified, metrics = materialize_and_measure(
            classified, others=count_if("is_other")
        )
        removals.append(
            classified.where("NOT is_other AND size(cut) > 0").select("outline", "cut")
        )
        if not metrics["others"]:
            return reduce(DataFrame.union, removals)
        # Pages whose variable text is all outside the content region have a different layout and need their own wrapper.
        # Content never spans two main elements, so layouts with different ones can be processed in the same iteration.
        unresolved = unique_join(
            outlines,
            classified.where("is_other").select("outline", "main"),
            ["outline"],
            "inner",
        )
        outlines = materialize(
            unresolved.withColumn("site", format_string("%s/%s", "site", "main")).drop(
                "main"
            )
        )


def _align_layouts(
    outlines: DataFrame, cohort_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each site's wrapper ``shape``, and the leaf-to-slot mapping (``slots``) per site and ``layout``.

    Shapes are merged hierarchically in cohorts until each site has one wrapper, so slot IDs are consistent site-wide.
    """

    def merge_cohort(cohort: pa.Table) -> pa.Table:
        members = cohort.sort_by("tree").to_pylist()
        shape, mappings = merge_shapes([member["shape"] for member in members])
        merged_fields = {"merged": members[0]["tree"], "shape": None}
        rows = [
            member | merged_fields | {"moves": mapping}
            for member, mapping in zip(members, mappings, strict=True)
        ]
        rows[0]["shape"] = shape
        return pa.Table.from_pylist(rows, _ALIGNMENT_SCHEMA)

    trees = (
        outlines.select("site", "shape")
        .distinct()
        .withColumn("tree", sha2("shape", 256))
    )
    slot_mapping = None
    while True:
        cohort_counts = (
            trees.groupBy("site")
            .agg(ceil(count("*") / cohort_size).alias("cohorts"))
            .where("cohorts > 1")
        )
        multi_cohort_sites = materialize(cohort_counts)
        aligned = materialize(
            lookup_join(trees, multi_cohort_sites, ["site"])
            .withColumn("cohort", pmod(xxhash64("tree"), ifnull("cohorts", lit(1))))
            .repartition(
                get_shuffle_partitions(outlines.sparkSession), "site", "cohort"
            )
            .groupBy("site", "cohort")
            .applyInArrow(
                merge_cohort,
                "site string, tree string, merged string, moves array<int>, shape string",
            )
        )
        if slot_mapping is None:
            slot_mapping = aligned.selectExpr(
                "site", "tree AS layout", "merged AS tree", "moves AS slots"
            )
        else:
            joined = lookup_join(slot_mapping, aligned.drop("shape"), ["site", "tree"])
            slot_mapping = joined.selectExpr(
                "site",
                "layout",
                "merged AS tree",
                "transform(slots, s -> moves[s]) AS slots",
            )
            slot_mapping = materialize(slot_mapping)
        trees = aligned.where("shape IS NOT NULL").select("site", "shape", "tree")
        if multi_cohort_sites.isEmpty():
            return trees.drop("tree"), slot_mapping.drop("tree")


def _assign_block_slots(outlines: DataFrame, slot_mapping: DataFrame) -> DataFrame:
    """Return one row per block with its ``slot``. A page with no text yields one row with a null slot."""
    # Duplicate pages would make their article look constant, so only one representative (the witness) is counted.
    duplicate_counts = outlines.groupBy("wording").agg(
        F.min("outline").alias("first"), count("*").alias("copies")
    )
    with_counts = lookup_join(
        outlines, materialize(duplicate_counts.where("copies > 1")), ["wording"]
    )
    with_slots = lookup_join(
        with_counts.withColumn("layout", sha2("shape", 256)).drop("shape"),
        slot_mapping,
        ["site", "layout"],
    )
    is_representative = (ifnull("first", "outline") == col("outline")).alias("witness")
    blocks = with_slots.select(
        "site", "outline", "slots", is_representative, inline_outer("blocks")
    )
    return blocks.withColumn("slot", get("slots", "leaf")).drop("slots", "leaf")


def _classify_blocks(blocks: DataFrame) -> DataFrame:
    """Compute each block's keep flag (``stays``) and ``weight`` using the ``Slot.judge`` rules on site-wide counts."""
    block_stats = materialize(
        blocks.groupBy("site", "slot", "block").agg(
            count_if("witness").alias("pages_with"),
            count_if(col("witness") & col("opens_leaf")).alias("pages_opened"),
            F.sum(col("chars") * size("places")).alias("chars"),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    pages = col("pages")
    pages_with_block = ifnull("pages_with", lit(0))
    slot_stats = materialize(
        block_stats.groupBy("site", "slot").agg(
            F.sum("pages_opened").alias("pages"),
            F.min(when(pages_with_block > 0, pages_with_block)).alias("rarest"),
            (F.sum("link_chars") >= LINK_SHARE * F.sum("chars")).alias("is_links"),
        )
    )
    majority_threshold = greatest(lit(1), floor(pages / 2))
    frequent_blocks = lookup_join(
        block_stats.where(pages_with_block > 1), slot_stats, ["site", "slot"]
    ).where(pages_with_block > majority_threshold)
    frequent_blocks = materialize(
        frequent_blocks.select("site", "slot", "block", "pages_with")
    )
    with_stats = lookup_join(blocks, slot_stats, ["site", "slot"])
    with_stats = lookup_join(
        with_stats, frequent_blocks, ["site", "slot", "block"], sample_from=blocks
    )

    is_constant_slot = (pages >= MIN_PAGES_FOR_SLOT) & (
        col("rarest") > majority_threshold
    )
    is_constant_block = pages_with_block >= greatest(
        lit(MIN_PAGES_FOR_BLOCK), CONSTANT_SHARE * pages
    )
    should_keep = col("slot").isNotNull() & ~(
        is_constant_slot | col("is_links") | is_constant_block
    )
    weight = when(
        should_keep & col("witness") & (pages_with_block <= majority_threshold),
        col("chars"),
    ).otherwise(0)
    return with_stats.select(
        "site",
        "outline",
        "slot",
        "places",
        should_keep.alias("stays"),
        weight.alias("weight"),
    )


def _find_content_regions(wrappers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return ``is_content`` and the index of the enclosing ``main`` element for each slot with retained blocks."""

    def classify_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [
                {
                    "site": site["site"],
                    "slot": slot,
                    "is_content": is_content,
                    "main": main_index,
                }
                for site in batch.to_pylist()
                for slot, is_content, main_index in classify_content_slots(
                    site["text"], dict(site["weights"]), site["has_blanks"]
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, _REGION_SCHEMA)

    weights = (
        blocks.where("stays")
        .groupBy("site", "slot")
        .agg(F.sum("weight").alias("weight"))
    )
    weights = weights.groupBy("site").agg(
        expr("map_from_entries(collect_list(struct(slot, weight))) AS weights")
    )
    blank_flags = blocks.groupBy("site", "outline").agg(
        (~bool_or("stays")).alias("is_blank")
    )
    blank_flags = blank_flags.groupBy("site").agg(
        bool_or("is_blank").alias("has_blanks")
    )
    sites = (
        wrappers.withColumnRenamed("shape", "text")
        .join(weights, "site")
        .join(blank_flags, "site")
    )
    repartitioned = sites.repartition(
        get_shuffle_partitions(blocks.sparkSession), "site"
    )
    return repartitioned.mapInArrow(
        classify_slots, "site string, slot int, is_content boolean, main int"
    )
