import struct
from functools import cache
from hashlib import sha256
from random import Random
from string import ascii_letters, digits

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfscope.llm import bpe, queries
from shelfscope.llm.lexicon import Lexicon, compile_lexicon
from shelfscope.llm.merges import LONG_WORD_THRESHOLD, MergeRules
from shelfscope.llm.tables import BYTE_BPE_FILE, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    prose,
    read_sample_rows,
)
from tests.support import assert_rows, frame, collect_rows, sample_dir

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "'ll",
    "re",
    "t",
    " ",
    "  ",
    "\n",
    " ",
    "\x85",
    "a",
    "7",
    "½",
    "!",
    "é",
]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>", "<|", "endoftext|>"])
    | st.text()
)


@cache
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))


def reference_token_ids(text):
    return library().encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def codec(spark):
    texts = ["it's a test, isn't it  \n" * 2, prose(0, 500, 100)]
    return bpe.build_codec(
        documents(spark, texts), get_tokenizer_path(BYTE_BPE_FILE), lexicon_words=50
    )


def test_sample_token_ids_match_reference_tokenizer(spark):
    def build_expected_row(doc_id, text):
        ids = reference_token_ids(text)
        decoded = library().decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return doc_id, len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest()

    rows = read_sample_rows("documents", "doc_id", "text")
    assert_rows(
        queries.bpe_round_trip(spark, sample_dir("sf0.01")),
        (build_expected_row(*r) for r in rows),
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS.map("".join), max_size=4))
def test_arbitrary_texts_match_reference_tokenizer_and_round_trip(codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_token_ids(text) for text in texts]
    assert codec.decode(ids) == texts


def test_edge_case_and_long_texts_round_trip(spark, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        " " * 5_000,
        "՘࢏",
        prose(1, 100_000),
    ]
    encoded_df = bpe.encode(documents(spark, texts, "token_ids", "decoded_text"), codec)
    assert collect_column_by_id(encoded_df, "token_ids") == [
        reference_token_ids(text) for text in texts
    ]
    assert collect_column_by_id(bpe.decode(encoded_df, codec), "decoded_text") == [
        text or "" for text in texts
    ]
    assert all(
        collect_column_by_id(
            bpe.encode_checked(documents(spark, texts), codec), "lossless"
        )
    )


@pytest.mark.parametrize("letters", [ascii_letters, digits, "acgt", "a", "-=", "éß語"])
def test_mixed_long_and_short_words_match_reference_tokenizer(letters):
    rng = Random(0)
    lengths = [
        3,
        60_000,
        0,
        LONG_WORD_THRESHOLD,
        LONG_WORD_THRESHOLD + 1,
        LONG_WORD_THRESHOLD + 2,
        9,
    ]
    words = ["".join(rng.choices(letters, k=length)) for length in lengths]
    rules = MergeRules(get_tokenizer_path(BYTE_BPE_FILE))
    ids = rules.encode(pa.array([word.encode() for word in ["unused", *words]])[1:])
    assert ids.to_pylist() == [reference_token_ids(word) for word in words]


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, codec):
    partial_char_ids = reference_token_ids("🙂")[:1]
    rows = [(0, None), (1, [64, None, -5, 10**6, 65]), (2, partial_char_ids)]
    decoded_df = bpe.decode(
        frame(spark, "doc_id long, token_ids array<int>", rows), codec
    )
    expected = [(0, ""), (1, "ab"), (2, library().decode(partial_char_ids))]
    assert collect_rows(decoded_df, "doc_id", "decoded_text") == expected


def test_frequent_words_are_ranked_by_count_then_lexicographically(spark):
    docs_df = documents(spark, ["x c c c b b a a once", None])
    assert bpe.frequent_words(docs_df, 2).to_pylist() == [b" c", b" a"]


def test_lexicon_shares_suffixes_and_rejects_unknown_words(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"": (), b"ed": (7,), b"ing": (8, 9)}
    entries = {
        stem + suffix: (stems[stem], *suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    accepted, ids = lexicon.look_up(pa.array([b"wal", *entries, b"walks", b"\xff"]))
    assert list(accepted) == [False, *[True] * 6, False, False]
    assert ids.to_pylist() == [list(value) for value in entries.values()]
    assert lexicon.n_states == 10


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeRules(get_tokenizer_path("word_bpe_49k.json"))
