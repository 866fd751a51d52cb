"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate, mask and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory containing
`documents`, `labels` and `benchmark`. All stages but the last preserve the input columns, whatever
their names. No stage truncates long texts, and every stage returns empty output for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import bpe
from shelfscope.llm.decontamination import find_leaks
from shelfscope.llm.frames import Steps
from shelfscope.llm.jaccard import drop_near_duplicates
from shelfscope.llm.pii import find_personal_data, mask_personal_data
from shelfscope.llm.quality import classify
from shelfscope.llm.queries import train_quality_model
from shelfscope.llm.tables import BYTE_BPE_FILE, read_table, get_tokenizer_path


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and pack the full row into a struct so operators can't overwrite its columns."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus's labelled documents.

    Null or empty texts are scored by the model's bias term alone. Duplicate rows are all kept or
    all dropped.
    """
    scored = classify(_pack_rows(docs), train_quality_model(spark, sf_dir))
    return scored.filter("predicted = 1").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id in each group.

    Null and blank texts are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    with_leaks = find_leaks(_pack_rows(docs), read_table(spark, sf_dir, "benchmark"))
    return with_leaks.filter(F.size("leaks") == 0).select("row.*")


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update `n_chars` where the text changes.

    All rows are kept, including duplicates. Null and empty texts are left unchanged.
    """
    masked = mask_personal_data(find_personal_data(_pack_rows(docs)))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("text") != F.col("row.text"), F.length("text"))
        row = row.withField("n_chars", F.coalesce(new_length, "row.n_chars"))
    return masked.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as (doc_id, token_ids, n_tokens, lossless), dropping other columns.

    `lossless` is true if the ids decode back to the text. Returns one row per input row, including
    duplicates. Null or empty texts have no tokens.
    """
    codec = bpe.build_codec(docs, get_tokenizer_path(BYTE_BPE_FILE))
    return bpe.encode_checked(docs, codec).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "lossless",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_people),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to Parquet for the next stage to read.

    A stage's input and intermediate tables are deleted once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    steps = Steps()
    for _, stage in STAGES:
        docs = steps.run(spark, partial(stage, spark, docs, sf_dir))
    return docs
