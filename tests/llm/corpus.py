"""Small synthetic corpora and shared assertions for corpus operators."""

import os
import random
from collections.abc import Callable, Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import frame

# Names that the operators use for temporary columns.
CLASHING_COLUMNS = (
    "_key _KEY_ _key_hash _copy _range _more _overlap _language _secrets blob found size tokens "
    "pattern path count vector leaf cell rank start place file rule_versions a.b"
).split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return frame(spark, "doc_id long, text string", list(enumerate(texts)))


def generate_text(seed: int, words: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``words`` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(words))


def generate_random_strings(
    fragments: list[str], count: int, max_fragments: int, seed: int = 0
) -> list[str]:
    """Generate ``count`` random strings, each made of up to ``max_fragments`` fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments + 1)))
        for _ in range(count)
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CLASHING_COLUMNS``, with its own name as a literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]


def assert_only_adds_columns(
    operator: Callable[[DataFrame], DataFrame], df: DataFrame, *added_columns: str
):
    """Assert the operator keeps rows and other columns, overwrites its own, accepts empty input."""
    input_df = with_clashing_columns(df.union(df))
    result = operator(
        input_df.withColumns(dict.fromkeys(added_columns, F.lit("stale")))
    )
    assert sorted(result.columns) == sorted([*input_df.columns, *added_columns])
    result_rows = result.collect()
    assert all(row[name] != "stale" for row in result_rows for name in added_columns)
    preserved_rows = [
        tuple(row[name] for name in input_df.columns) for row in result_rows
    ]
    assert sorted(preserved_rows, key=repr) == sorted(
        map(tuple, input_df.collect()), key=repr
    )
    assert operator(input_df.limit(0)).collect() == []


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Create documents with null and duplicate ids, and null, empty and duplicate texts."""
    rows = [(1, text), (1, "other"), (None, text), (None, None), (2, None), (3, "")]
    return frame(spark, "doc_id long, text string", rows)


def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def open_corpus(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the corpus tables registered as views."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def stored_texts(data_dir: str) -> list[str]:
    """Read the texts in the ``documents`` table, ordered by ``doc_id``."""
    rows = (
        open_corpus(data_dir)
        .sql("SELECT text FROM documents ORDER BY doc_id")
        .fetchall()
    )
    return [text for (text,) in rows]
