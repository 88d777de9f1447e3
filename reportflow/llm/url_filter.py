"""Allow and block rules for URLs, applied by a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, so each rule covers one key interval,
and any two intervals are either nested or disjoint. URLs are range-partitioned evenly by key, and each rule
is replicated to the partitions it overlaps. A single sorted scan per partition then maintains a stack of
hosts whose interval contains the current key. Rules are never broadcast, so the rule table can be as large
as the crawl.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    ifnull,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    translate,
    url_decode,
    when,
    xxhash64,
)

from reportflow.llm.expressions import create_literal_df, count_at_most
from reportflow.runtime.sizing import get_shuffle_partitions

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_OR_PORT = r"(?s)\A.*@|\.?(?::[0-9]*+)?\z"
# A percent sign that does not encode a letter, a digit or one of -._~
_PRESERVED_ESCAPE = r"(?i)%(?!2[de]|3[0-9]|[46][1-9a-f]|5[0-9af]|7[0-9ae])"
_SAMPLES_PER_RANGE = 50


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for ``classify_urls`` from a small list of (verdict, host, path) tuples."""
    rows = (
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    )
    return create_literal_df(spark, rows, "verdict string, host string, path string")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    *,
    default: str = "allow",
    canonical: bool = False,
) -> DataFrame:
    """Classify each row of ``pages_df`` (``page_id``, ``url``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A rule in ``rules_df`` (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is
    a prefix of the URL's path. The longest rule takes precedence; ties go to the longer host, then to ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    With ``canonical``, URLs are normalised so that equivalent forms cannot bypass a rule. User info, the port
    and a trailing dot are stripped from the host. In the path, unreserved characters are percent-decoded,
    dot segments are resolved and repeated slashes are collapsed.

    A null URL, or one without ``://``, has an empty host and path. A null rule path is treated as empty; rules
    without a host or a valid verdict are ignored. Every input row produces one output row, even if its id is null
    or duplicated. URLs are not truncated, other columns are ignored, and empty input produces no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    url = col("url")
    num_partitions = get_shuffle_partitions(pages_df.sparkSession)
    urls_df = pages_df.select(
        col("page_id").cast("long"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    if canonical:
        urls_df = urls_df.withColumns(
            {
                "host": regexp_replace("host", _USER_OR_PORT, ""),
                "path": _canonical_path(),
            }
        )
    urls_df = urls_df.withColumn("key", _reversed_host_key("."))
    # Salt the key with a hash so that a skewed host can be split across partitions.
    salted_key = concat("key", lit(" "), F.hex(xxhash64("page_id", "path")))
    bounds = _sample_range_bounds(urls_df.select(salted_key), num_partitions)

    valid_rules_df = rules_df.filter(
        (col("host") != "") & col("verdict").isin(*VERDICTS)
    ).select(
        "verdict",
        _lower_ascii(col("host")).alias("host"),
        ifnull("path", lit("")).alias("path"),
    )
    # "/" sorts immediately after ".", so it gives the interval's upper bound.
    partition_ids = sequence(
        *[
            count_at_most(bounds, _reversed_host_key(suffix), "string")
            for suffix in "./"
        ]
    )
    intervals_df = valid_rules_df.select(
        "*", _reversed_host_key(".").alias("key"), explode(partition_ids).alias("range")
    )

    merged_df = (
        urls_df.withColumn("range", count_at_most(bounds, salted_key, "string"))
        .unionByName(intervals_df, allowMissingColumns=True)
        .repartitionById(num_partitions, "range")
        .sortWithinPartitions("key", asc_nulls_last("verdict"))
    )
    schema = "page_id long, host string, path string, rule string, verdict string"
    return merged_df.mapInArrow(_classify_partition, schema).fillna(
        {"verdict": default}
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _canonical_path() -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(
            array_append(acc, concat(lit("/"), segment))
        )

    decoded = url_decode(
        regexp_replace(regexp_replace("path", _PRESERVED_ESCAPE, "%25"), r"\+", "%2B")
    )
    segments = F.filter(split(decoded, "/"), lambda segment: ~segment.isin("", "."))
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), resolve_segment), ""
    )
    is_directory = (col("host") != "") & decoded.rlike(r"(?:\A|/\.{0,2})\z")
    return concat(resolved, when(is_directory, "/").otherwise(""))


def _reversed_host_key(suffix: str) -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit(suffix))


def _sample_range_bounds(keys_df: DataFrame, num_partitions: int) -> list[str]:
    """Estimate bounds for balanced range partitions. Sampling affects only the partitioning, not the results."""
    fraction = min(1.0, num_partitions * _SAMPLES_PER_RANGE / max(keys_df.count(), 1))
    sample = sorted(row[0] for row in keys_df.sample(fraction, seed=0).collect())
    return [
        sample[len(sample) * i // num_partitions]
        for i in range(1, num_partitions)
        if sample
    ]


@dataclass
class _ActiveHostRules:
    """The rules of a host whose interval contains the current scan key."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)


def _classify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Classify the URLs in a sorted partition. Within a key, rules must precede URLs, with ``allow`` before ``block``."""
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        matches = []
        columns = [
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        ]
        for key, host, path, verdict in zip(*columns, strict=True):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches.append(_find_longest_matching_rule(stack, path))
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(key, host))
            stack[-1].verdicts[path] = verdict
            stack[-1].path_lengths.add(len(path))
        url_batch = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        for i, name in enumerate(("rule", "verdict")):
            url_batch = url_batch.append_column(
                name, pa.array([match[i] for match in matches], pa.string())
            )
        yield url_batch


def _find_longest_matching_rule(
    stack: list[_ActiveHostRules], path: str
) -> tuple[str | None, str | None]:
    matching_rules = (
        (entry.host + path[:length], entry.verdicts[path[:length]])
        for entry in reversed(stack)
        for length in entry.path_lengths
        if path[:length] in entry.verdicts
    )
    return max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None))
