"""Predefined jobs, each applying one operator to a full table in a corpus folder.

Large outputs, such as texts or token ids, are returned as digests.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import bpe
from shelfscope.llm.arrays import unpack_list_array
from shelfscope.llm.decontamination import find_leaks
from shelfscope.llm.html_text import extract_main_text
from shelfscope.llm.jaccard import jaccard_join
from shelfscope.llm.minhash import MinHashLsh
from shelfscope.llm.near_copies import find_near_duplicates
from shelfscope.llm.pii import find_personal_data
from shelfscope.llm.quality import SubwordClassifier, classify, train_classifier
from shelfscope.llm.search import build_index, search
from shelfscope.llm.spelling import count_words, group_variants, extract_words
from shelfscope.llm.substrings import remove_repeats
from shelfscope.llm.tables import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    read_table,
    get_tokenizer_path,
)
from shelfscope.llm.token_counts import UnigramModel, count_tokens
from shelfscope.llm.vector_codes import compress_vectors
from shelfscope.llm.warc import (
    archive_pages,
    assemble_captures,
    get_metadata_field,
    resolve_revisits,
)
from shelfscope.llm.warc_files import read_records
from shelfscope.llm.workers import with_computed_columns
from shelfscope.operators.joins import join_summary
from shelfscope.sources.scratch import new_scratch_folder

BASE_KINDS = ("email", "ip", "card", "phone")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _is_holdout() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_quality_model(spark: SparkSession, folder: str) -> SubwordClassifier:
    """Train on `labels.quality`, holding out a fixed 20% of the documents for evaluation."""
    labels = read_table(spark, folder, "labels").filter(~_is_holdout())
    return train_classifier(
        _texts(spark, folder), labels.select("doc_id", F.col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    scored = classify(_texts(spark, folder), train_quality_model(spark, folder))
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 35-word passages and return word counts and a digest per document."""
    return remove_repeats(_texts(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded text."""
    docs = _texts(spark, folder)
    codec = bpe.build_codec(docs, get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))

    def digest_and_decode(token_ids: pa.ListArray):
        offsets, ids = unpack_list_array(token_ids)
        packed = ids.astype("<u4")
        digests = [
            sha256(packed[start:end]).hexdigest() for start, end in pairwise(offsets)
        ]
        return [digests, codec.decode(token_ids)]

    return with_computed_columns(
        bpe.encode(docs, codec).withColumn(
            "n_tokens", F.size("token_ids").cast("long")
        ),
        ["token_ids"],
        digest_and_decode,
        "ids_sha256 string, decoded string",
    ).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    model = UnigramModel.from_sentencepiece(
        get_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    )
    return count_tokens(_texts(spark, folder), model).select("doc_id", "n_tokens")


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.8 on 5-word shingles."""
    members = jaccard_join(_texts(spark, folder)).members
    return members.select("doc_id", "n_shingles", "component_id", "representative_id")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 other vectors for every 20th vector, quantising components to 1/64."""

    def quantise(component: Column) -> Column:
        scaled = 64 * component.cast("double")
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return search(build_index(vectors), queries, k=20, skip_own_id=True)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        labels = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(labels, ",")

    return find_personal_data(_texts(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("personal_data").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the matching item ids."""
    leaks = find_leaks(_texts(spark, folder), read_table(spark, folder, "benchmark"))
    return leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.col("leaks.item_id").alias("item_ids"),
        F.zeroifnull(F.array_max("leaks.lcs_share")).alias("lcs_share"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def warc_round_trip(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and summarise each capture."""
    archive_dir = archive_dir or new_scratch_folder(spark, "warc").path
    archive_pages(read_table(spark, folder, "pages"), archive_dir)
    records = read_records(spark, archive_dir).drop("archive", "url", "date", "payload")

    def resolve_payload_field(name: str) -> Column:
        return F.coalesce(f"original.response.{name}", f"response.{name}").alias(name)

    return resolve_revisits(assemble_captures(records)).select(
        get_metadata_field("metadata", "page-id").cast("long").alias("page_id"),
        resolve_payload_field("payload_bytes"),
        resolve_payload_field("payload_digest"),
        "response.record_type",
        get_metadata_field("original.metadata", "page-id")
        .cast("long")
        .alias("refers_to"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid vector's 16-byte code and squared error, with its label's total error."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    compressed = compress_vectors(vectors)
    encoded = compressed.rows.filter(F.isnotnull("code"))
    label_errors = encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    serialised_codebooks = ",".join(map(str, compressed.codebooks.ravel().tolist()))
    return join_summary(encoded, label_errors, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(serialised_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def minhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents on 2-word shingles and flag the one to keep per cluster."""
    return find_near_duplicates(
        _texts(spark, folder), MinHashLsh(shingle_words=2)
    ).members


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each word in the documents to the more frequent word it may be a misspelling of."""
    return group_variants(count_words(extract_words(_texts(spark, folder))))
