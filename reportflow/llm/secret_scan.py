"""Secret detection and redaction: high-recall regexes find candidates, and a random forest drops false positives.

Features include a candidate's length, character class transitions, dictionary coverage, file path and
surrounding words. The forest is compiled to SQL, so a scan runs as one column expression per row and needs
no shuffle or Python UDF.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    ifnull,
    inline,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from reportflow.llm.expressions import let, running_totals, expand_struct
from reportflow.llm.forest import Forest, fit_forest

MASK = "[SECRET]"

# Words that are common in identifiers and placeholders but appear in random keys only by chance.
DICTIONARY = (
    "access",
    "account",
    "admin",
    "api",
    "auth",
    "change",
    "client",
    "config",
    "data",
    "default",
    "demo",
    "dummy",
    "environ",
    "example",
    "fake",
    "false",
    "file",
    "get",
    "here",
    "image",
    "index",
    "input",
    "insert",
    "key",
    "local",
    "name",
    "none",
    "null",
    "param",
    "password",
    "path",
    "placeholder",
    "private",
    "public",
    "redacted",
    "replace",
    "request",
    "required",
    "sample",
    "secret",
    "self",
    "server",
    "service",
    "setting",
    "string",
    "test",
    "token",
    "true",
    "user",
    "value",
    "xxx",
    "your",
)
# Credential prefixes used by well-known providers.
PROVIDER_PREFIXES = (
    "-----BEGIN ",
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gh[opsu]_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "[rs]k_live_",
    "xox[abp]-",
)

_SECRET_NAME = "password|passwd|pwd|secret|token|key"
_NON_SECRET_NAME = r"commit|sha-?\d*|md5|checksum|digest|etag|hash|integrity|revision|uuid|guid|id|public.?key"
_ASSIGNMENT_OPERATOR = r"""["']?[ \t]*+[=:][ \t]*+["']?"""
_SECRET_ASSIGNMENT = rf"(?i:{_SECRET_NAME}){_ASSIGNMENT_OPERATOR}"
_URL_USER = r"://[^\s:/@]{1,40}:"
_SECRET_PATTERNS = (
    r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,24}PRIVATE KEY-----",
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    r"A[KS]IA[A-Z0-9]{16}\b",
    rf"(?<=:)(?<={_URL_USER})[^\s/@]{{4,}}+(?=@)",
)
_ASSIGNED_VALUE = r"""[^\s"'`,;]{6,}+"""
# An "=" after a secret's name is an assignment operator, not Base64 padding.
_LONG_TOKEN = (
    r"(?<![_+/-])(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]++"
    rf"(?:(?<!(?i:{_SECRET_NAME}))={{1,2}})?"
)
# An assignment match starts right after the name, so any amount of whitespace is matched without a lookbehind.
_CANDIDATE = (
    rf"(?<![A-Za-z0-9])(?:{'|'.join([*_SECRET_PATTERNS, _LONG_TOKEN])})"
    rf"|(?<=[A-Za-z])(?={_ASSIGNMENT_OPERATOR})(?<=(?i:{_SECRET_NAME})){_ASSIGNMENT_OPERATOR}(?:{'|'.join([*_SECRET_PATTERNS, _ASSIGNED_VALUE])})"
)
_CONTEXT_CHARS = 56


def fit_secret_forest(
    findings: DataFrame, *, trees: int = 21, depth: int = 9, max_examples: int = 50_000
) -> Forest:
    """Train a random forest on at most ``max_examples`` ``secret_candidates`` rows labelled with ``is_secret``.

    Unlabelled findings are skipped, and other nulls are treated as empty strings.
    """
    cols = [ifnull(name, lit("")) for name in ("value", "before", "after", "path")]
    train_df = findings.select(
        "value",
        _extract_features(*cols).alias("features"),
        col("is_secret").alias("label"),
    )
    return fit_forest(train_df, trees=trees, depth=depth, max_examples=max_examples)


def secret_candidates(docs: DataFrame, *, path: str | None = None) -> DataFrame:
    """Return one row per candidate for manual labelling: ``doc_id``, ``path``, ``value`` and its context."""
    candidates_df = docs.select(
        "doc_id", _path(path).alias("path"), inline(_extract_candidates(col("text")))
    )
    return candidates_df.drop("lead")


def scan_secrets(
    docs: DataFrame, forest: Forest, *, path: str | None = None, min_score: float = 0.5
) -> DataFrame:
    """Add ``n_candidates``, the detected ``secrets`` and ``redacted_text`` (with secrets masked) to each row.

    A candidate in ``text`` is a secret if the fraction of trees voting for it is at least ``min_score``. Each
    secret is reported with its ``start`` and ``length`` in characters and its ``score``, never its value.
    ``path`` names the column holding the text's source path.

    Rows are scanned in full and independently, so duplicates get the same result. Null text has no candidates
    and stays null, and a null path is treated as empty. Other columns pass through, including nulls, unless an
    output column of the same name replaces them. Empty input returns an empty DataFrame.
    """
    text = col("text")

    def add_features(match: Column) -> Column:
        return match.withField(
            "features",
            _extract_features(
                match["value"], match["before"], match["after"], _path(path)
            ),
        )

    def build_result(scored_matches: Column) -> Column:
        def redact(match: Column) -> Column:
            return concat(
                match["lead"],
                when(match["score"] >= min_score, MASK).otherwise(match["value"]),
            )

        def build_struct(end_offsets: Column) -> Column:
            def to_span(match: Column, end: Column) -> Column:
                length = F.length(match["value"])
                return struct(
                    (end - length).alias("start"),
                    length.alias("length"),
                    match["score"].alias("score"),
                )

            secrets = F.filter(
                zip_with(scored_matches, end_offsets, to_span),
                lambda span: span["score"] >= min_score,
            )
            trailing_text = substr(text, coalesce(array_max(end_offsets), lit(0)) + 1)
            return struct(
                size(scored_matches).cast("long").alias("n_candidates"),
                secrets.alias("secrets"),
                concat(
                    array_join(transform(scored_matches, redact), ""), trailing_text
                ).alias("redacted_text"),
            )

        lengths = transform(
            scored_matches,
            lambda match: F.length(match["lead"]) + F.length(match["value"]),
        )
        return let(running_totals(lengths), build_struct)

    score_sql = f"transform(secrets, c -> struct(c.lead, c.value, {forest.vote_sql('c.features')} AS score))"
    features_df = docs.withColumn(
        "secrets", transform(_extract_candidates(ifnull(text, lit(""))), add_features)
    )
    return expand_struct(
        features_df.withColumn("secrets", expr(score_sql)),
        let(col("secrets"), build_result),
    )


def _path(column: str | None) -> Column:
    return ifnull(col(column).cast("string"), lit("")) if column else lit("")


def _extract_candidates(text: Column) -> Column:
    """Extract each candidate with its context. ``lead`` holds all the text since the previous candidate."""

    def build_candidate(match: Column, preceding: Column, following: Column) -> Column:
        def build_struct(operator: Column) -> Column:
            # Collapse whitespace so that it cannot push the name out of the context window.
            before = concat(
                right(preceding, lit(_CONTEXT_CHARS)),
                regexp_replace(operator, r"[ \t]+", " "),
            )
            return struct(
                concat(preceding, operator).alias("lead"),
                right(before, lit(_CONTEXT_CHARS)).alias("before"),
                substr(match, F.length(operator) + 1).alias("value"),
                left(following, lit(_CONTEXT_CHARS)).alias("after"),
            )

        # After a colon the whole match is the value, even a URL password that starts like an assignment operator.
        return let(
            when(preceding.endswith(":"), "").otherwise(
                regexp_extract(match, rf"\A{_ASSIGNMENT_OPERATOR}", 0)
            ),
            build_struct,
        )

    def add_context(matches: Column) -> Column:
        return let(
            when(size(matches) > 0, split(text, _CANDIDATE)),
            lambda parts: transform(
                matches, lambda match, i: build_candidate(match, parts[i], parts[i + 1])
            ),
        )

    return let(regexp_extract_all(text, lit(_CANDIDATE), 0), add_context)


def _extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    length = greatest(F.length(value), lit(1))

    def compute_coverage(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    features = {
        "length": length,
        "transitions": regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
        / length,
        "variety": size(array_distinct(split(value, ""))) / least(length, lit(16)),
        "digits": compute_coverage("[0-9]"),
        "capitals": compute_coverage("[A-Z]"),
        "hex_digits": compute_coverage("[0-9a-fA-F]"),
        "joiners": compute_coverage("[_./-]"),
        "dictionary_coverage": compute_coverage(f"(?i){'|'.join(DICTIONARY)}"),
        "has_brackets": value.rlike(r"[(\[{<]"),
        "provider_prefix": value.rlike(rf"\A(?:{'|'.join(PROVIDER_PREFIXES)})"),
        "sample_path": path.rlike(
            r"(?i)(?<![a-z])(?:test|spec|example|sample|fixture|mock|doc)s?(?![a-z])"
        ),
        "settings_path": path.rlike(
            r"(?i)\.env|config|settings|credential|secret|deploy"
        ),
        "assigned": before.rlike(rf"(?:{_SECRET_ASSIGNMENT}|{_URL_USER})\z"),
        "secret_word": before.rlike(
            rf"(?i)(?:(?:{_SECRET_NAME}|bearer)\W*+(?:\w{{1,3}}\W++)?|{_URL_USER})\z"
        ),
        "harmless_word": before.rlike(rf"(?i)(?<![a-z])(?:{_NON_SECRET_NAME})\W*+\z"),
        "quoted": after.rlike(r"""\A["'`]"""),
    }
    return struct(
        *[feature.cast("double").alias(name) for name, feature in features.items()]
    )
