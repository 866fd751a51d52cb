"""Byte-level BPE encoding and decoding, producing the same token IDs as the tokenizers library.

Spark computes the corpus's word counts. Frequent words are encoded once and compiled into a minimal
finite-state transducer (the lexicon), which every worker memory-maps. Other words fall back to the
merge rules, so the lexicon's contents affect only speed, never the token IDs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.arrays import unpack_list_array, to_list_array
from shelfscope.llm.frames import materialize
from shelfscope.llm.lexicon import Lexicon, compile_lexicon
from shelfscope.llm.merges import MergeRules
from shelfscope.llm.pretokens import split_pretokens
from shelfscope.llm.workers import map_batches, distribute_file, with_computed_columns

MAX_LEXICON_WORD_LENGTH = 64


@dataclass(frozen=True)
class BpeCodec:
    """Broadcast merge rules and the name of a lexicon file distributed to all executors."""

    rules: Broadcast[MergeRules]
    lexicon_file: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        rules = self.rules.value
        words = split_pretokens(texts, rules.specials)
        is_known, known_ids = Lexicon(SparkFiles.get(self.lexicon_file)).look_up(
            words.vocabulary
        )
        word_token_ids = pa.concat_arrays(
            [known_ids, rules.encode(words.vocabulary.filter(~is_known))]
        )
        word_indices = (
            np.where(
                is_known, np.cumsum(is_known), len(known_ids) + np.cumsum(~is_known)
            )
            - 1
        )
        offsets, ids = unpack_list_array(word_token_ids.take(word_indices[words.codes]))
        return to_list_array(offsets[words.offsets], ids)

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        tokens = self.rules.value.tokens
        ids = token_ids.values.fill_null(-1).to_numpy()
        token_bytes = tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
        ).fill_null(b"")
        text_bytes = pc.binary_join(to_list_array(token_ids.offsets, token_bytes), b"")
        return [text.decode(errors="replace") for text in text_bytes.to_pylist()]


def frequent_words(docs: DataFrame, n_words: int) -> pa.Array:
    """Return the `n_words` most frequent words in `text` that occur at least twice."""

    def count_words(texts: pa.Array):
        words = split_pretokens(texts)
        return [words.vocabulary, np.bincount(words.codes)]

    word_counts = materialize(
        map_batches(docs.select("text"), count_words, "word binary, n long")
        .filter(F.length("word") <= MAX_LEXICON_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter("n > 1")
    )
    # Derive the frequency cutoff from a histogram, so only top-N candidates reach a single task.
    histogram = word_counts.groupBy("n").count().orderBy(F.desc("n")).limit(n_words)
    n_more_frequent = F.sum("count").over(Window.orderBy(F.desc("n"))) - F.col("count")
    top_bins = histogram.withColumn("n_better", n_more_frequent).filter(
        F.col("n_better") < n_words
    )
    candidates = word_counts.filter(F.col("n") >= top_bins.agg(F.min("n")).scalar())
    top_words = candidates.orderBy(F.desc("n"), "word").limit(n_words).toArrow()
    return top_words["word"].combine_chunks()


def build_codec(
    docs: DataFrame, tokenizer_path: str, lexicon_words: int = 50_000
) -> BpeCodec:
    """Compile a lexicon of up to `lexicon_words` words from `docs` and distribute it to executors.

    The codec is exact for any text, and fastest on text similar to `docs`. `tokenizer_path` points
    to a byte-level `tokenizer.json`, which is read only on the driver.
    """
    spark = docs.sparkSession
    rules = MergeRules(tokenizer_path)
    words = frequent_words(docs, lexicon_words)
    entries = dict(zip(words.to_pylist(), map(tuple, rules.encode(words).to_pylist())))
    entries |= {token: (id_,) for token, id_ in rules.specials.items()}
    lexicon_file = distribute_file(spark, compile_lexicon(entries), ".arrow")
    return BpeCodec(spark.sparkContext.broadcast(rules), lexicon_file)


def encode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add or replace `token_ids` by encoding `text`, without a shuffle.

    Null or empty text yields no tokens. Special tokens in the text map to their IDs, and none are
    added. Text is never truncated. All rows are preserved, and empty input gives empty output.
    """
    return with_computed_columns(
        docs, ["text"], lambda texts: [codec.encode(texts)], "token_ids array<int>"
    )


def decode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add or replace `decoded_text` by decoding `token_ids`, without a shuffle.

    A null list decodes to an empty string. Null and unknown IDs are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    return with_computed_columns(
        docs, ["token_ids"], lambda ids: [codec.decode(ids)], "decoded_text string"
    )


def encode_checked(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Like `encode`, but also add `lossless`: whether the IDs decode back to the original text.

    Null text is treated as empty. This uses one Python worker per task, whereas chaining `encode`
    and `decode` uses two.
    """

    def encode_and_verify(texts: pa.Array):
        ids = codec.encode(texts)
        return [
            ids,
            pc.equal(pa.array(codec.decode(ids), texts.type), texts.fill_null("")),
        ]

    return with_computed_columns(
        docs, ["text"], encode_and_verify, "token_ids array<int>, lossless boolean"
    )
