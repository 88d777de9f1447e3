"""Small test corpora and helpers. All texts are synthetic."""

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reportflow.llm.tables import SCHEMAS
from reportflow.sources.tables import table_path
from tests.support import make_arrow_table, assert_rows, make_df

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words, with distinct text for each seed."""
    rng = Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return (
        " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)).rstrip(".")
        + "."
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "ÉCOLE İstanbul ΣΊΣΥΦΟΣ e\u0301 J\u030c \u212a 😀 a\u00a0b c\u2028d e\u0085f \x00 \x01 \x1c g",
    "line one\r\nline one\r\n\n\nline one\n",
    "x" * 300_000,
    "again " * 30_000,
    generate_text(1, 60_000),
]
# Include null, negative, very large and duplicate IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(2, 30)),
    (-5, generate_text(3, 30)),
    (2**62, generate_text(4, 30)),
]
EDGE_CASE_ROWS += [(40, generate_text(5, 30))] * 2

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "kept",
    "N_WORDS",
    "clean_text",
    "secrets",
    "redacted_text",
    "score",
    "row",
    "root",
    "rank",
    "lane",
    "count",
    "col",
    "key",
    "host",
    "label",
    "place",
    "earlier",
    "spans",
    "identity",
    "original",
    "verdict",
    "offset",
    "a.b",
)


def documents(spark, rows) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def pages(spark, rows) -> DataFrame:
    return make_df(spark, rows, SCHEMAS["pages"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def write_corpus(output_dir: Path, **tables) -> str:
    """Write all corpus tables from lists of tuples and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def read_texts(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Return an (id, text) tuple for each row of a table."""
    table = pq.read_table(table_path(data_dir, table_name))
    return list(
        zip(table.column(0).to_pylist(), table["text"].to_pylist(), strict=True)
    )


def assert_matches_pages_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW pages AS SELECT * FROM '{table_path(data_dir, 'pages')}'"
    )
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
