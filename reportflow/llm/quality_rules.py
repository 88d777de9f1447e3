"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lose too much text.

Everything runs as one column expression per row, so no shuffle or Python UDF is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reportflow.llm.expressions import let, total, expand_struct

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# A line consisting only of one of these phrases is site navigation.
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "skip to main content",
    "read more",
    "contact us",
    "about us",
    "share",
    "print",
)
# A short line containing one of these phrases is site boilerplate rather than content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "accept cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "follow us on",
    "click here",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
# Matches a symbol, or an exclamation or question mark adjacent to another.
_NOISE_CHAR = r"[#*$%&|<>!?](?:(?<![!?])|(?=[!?])|(?<=[!?]{2}))"
_SENTENCE_END = r"""[.!?…:]["'”’»)\]]?(?:\s|\z)|[。！？।؟]"""
_MENU_SEPARATOR = r" [|>»›·•](?= |\z)"
# A single angle bracket is more likely a comparison or a closing quote than a breadcrumb trail.
_SINGLE_ANGLE_SEPARATOR = r"\A[^|>»›·•]*+[>»][^|>»›·•]*+\z"
_MAX_MENU_ITEM_CHARS = 30
_MAX_NOTICE_CHARS = 200
_MAX_NOISE_PERCENT = 10
_WINDOW_WORDS = 5


def apply_quality_rules(
    docs: DataFrame,
    *,
    max_loss_percent: int = 40,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add ``clean_text`` (``text`` with failing lines removed), quality metrics and a ``kept`` flag to each row.

    A line fails *navigation* if it is a menu or navigation link, *boilerplate* if it is a short standard notice,
    and *punctuation* if it has no sentence terminator or too many symbols. ``n_<rule>_lines`` counts each line
    under the first rule it fails, and ``lost_chars`` is the total length of the failing lines.

    ``base_failed`` is true if a document has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of them are covered by repeated 5-grams (``n_repeat_words``). A document is kept if it passes both checks and
    loses at most ``max_loss_percent`` of its characters, excluding newlines. ``n_words``, ``word_chars``,
    ``n_symbols`` and ``n_dup_lines`` are computed on the original text.

    Rows are evaluated in full and independently, so duplicates get the same result. Null text is treated as
    empty and rejected. Blank lines are preserved. Other columns pass through, including nulls, unless an output
    column of the same name replaces them. Empty input returns an empty DataFrame.
    """
    text = coalesce("text", lit(""))

    def compute_metrics(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        non_blank = F.filter(lines["line"], lambda line: line.rlike(_WORD))
        failed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                non_blank, lambda values: size(values) - size(array_distinct(values))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": size(lines),
            **{
                f"n_{rule}_lines": _count_occurrences(lines["fault"], rule)
                for rule in LINE_RULES
            },
            "lost_chars": length(concat_ws("", failed_lines["line"])),
        }
        passed_lines = F.filter(lines, lambda line: line["fault"].isNull())
        metric_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return struct(
            *metric_cols, array_join(passed_lines["line"], "\n").alias("clean_text")
        )

    def check_line(line: Column) -> Column:
        return struct(line.alias("line"), first_failed_line_rule(line).alias("fault"))

    checked_lines = transform(split(text, "\n"), check_line)
    parsed_text = struct(
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        checked_lines.alias("lines"),
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    line_chars = length(text) - col("n_lines") + 1
    is_kept = ~base_failed & (100 * col("lost_chars") <= max_loss_percent * line_chars)
    return expand_struct(docs, let(parsed_text, compute_metrics)).withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    )


def first_failed_line_rule(line: Column) -> Column:
    """Return the first rule in ``LINE_RULES`` that the line fails, or null if it passes or is blank."""
    n_chars = length(line).cast("long")
    is_short = n_chars <= _MAX_NOTICE_CHARS
    is_menu = let(
        regexp_count(line, lit(_MENU_SEPARATOR)).cast("long"),
        lambda n_separators: (n_separators > 0)
        & (n_chars <= (n_separators + 1) * _MAX_MENU_ITEM_CHARS),
    ) & ~line.rlike(_SINGLE_ANGLE_SEPARATOR)
    is_nav_link = is_short & line.rlike(
        rf"(?iU)\A\W*(?:{'|'.join(NAVIGATION_PHRASES)})[^\w.!?]*\z"
    )
    is_boilerplate = is_short & lower(line).rlike("|".join(BOILERPLATE_PHRASES))
    is_noisy = let(
        regexp_count(line, lit(_NOISE_CHAR)).cast("long"),
        lambda n_noise_chars: (n_noise_chars >= 3)
        & (100 * n_noise_chars > _MAX_NOISE_PERCENT * n_chars),
    )
    return (
        when(~line.rlike(_WORD), lit(None).cast("string"))
        .when(is_menu | is_nav_link, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""
    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        deltas = transform(
            positions,
            lambda start, i: least(start - get(positions, i - 1), lit(_WINDOW_WORDS)),
        )
        return total(deltas)

    # Fast path: most texts have no repeated n-grams, so skip the sort when all hashes are distinct.
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        ),
    )
    return (
        when(size(words) <= _WINDOW_WORDS, 0)
        .when(size(array_distinct(hashes)) > size(words) - _WINDOW_WORDS, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
