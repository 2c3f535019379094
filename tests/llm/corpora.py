"""Small test corpora with edge-case rows. All texts are synthetic."""

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.awkward_data import make_df
from tests.compare import assert_same_rows, collect_rows

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "block",
    "text_hash",
    "score",
    "count",
    "length",
    "node",
    "spans",
    "host",
    "digest",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00 \x00\x00",
    "É é É 🚧",
    "w" * 5000,
    "<|endoftext|>",
]

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWER))


def prose(rng: Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    return " ".join(
        _number_to_word(int(vocab_size ** rng.random())) for _ in range(n_words)
    )


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = _number_to_word(rng.randrange(10**6, 10**7))
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, **extra_tables: pa.Table
) -> None:
    """Assert that the result has the same rows as the DuckDB query, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        expected = connection.sql(sql)
        assert_same_rows(result.select(expected.columns), collect_rows(expected))


def _number_to_word(number: int) -> str:
    return "".join(
        "ba ke li mo nu ra se ti vo zu".split()[int(digit)] for digit in str(number)
    )
