"""Small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, assert_rows, frame, sample_dir

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "start",
    "group",
    "row",
    "size",
    "label",
    "tree",
    "block",
    "digest",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  words\n",
    "no break \x1c 日本語 🙂 \0",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int, n_distinct: int = 5000) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrs")
    word_ids = (rng.randrange(n_distinct) for _ in range(n_words))
    return " ".join(f"t{word_id}".translate(digits_to_letters) for word_id in word_ids)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns and `output_cols`."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *output_cols))
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], *output_cols: str
) -> DataFrame:
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", enumerate(texts)), *output_cols
    )


def collect_column_by_id(
    result_df: DataFrame, column: str, key: str = "doc_id"
) -> list:
    """Collect one column ordered by `key`, asserting that the conflicting columns are preserved."""
    table = result_df.toArrow().sort_by(key)
    assert all(
        set(table[name].to_pylist()) <= {"extra"} for name in CONFLICTING_COLUMNS
    )
    return table[column].to_pylist()


def read_sample_rows(table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{sample_dir('sf0.01')}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def write_corpus(corpus_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every corpus table as Parquet. Tables with no rows given are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, rows_by_table.get(name, ())),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def make_document_rows(texts: Iterable[tuple[int | None, str | None]]) -> list[tuple]:
    return [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]


def assert_matches_sql(result_df: DataFrame, sql: str, corpus_dir: str) -> None:
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    expected = pa.table(connection.sql(sql))
    assert result_df.columns == expected.column_names
    assert_rows(result_df, zip(*expected.to_pydict().values()))
