import struct
from functools import cache
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from shelfscope.llm import queries
from shelfscope.llm.tables import SENTENCEPIECE_FILE, get_tokenizer_path
from shelfscope.llm.token_counts import UnigramModel, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    prose,
    read_sample_rows,
)
from tests.support import assert_rows, sample_dir

# Appending this protobuf field to a model file sets the model type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@cache
def pieces():
    return UnigramModel.from_sentencepiece(get_tokenizer_path(SENTENCEPIECE_FILE))


def reference_token_counts(model, texts):
    min_score = min(model.scores.values())
    reserved_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    vocabulary = [
        *((piece, min_score) for piece in reserved_pieces),
        *model.scores.items(),
    ]
    reference_model = Unigram(vocabulary, 0, model.byte_fallback)
    return [
        len(reference_model.tokenize(model.normalize(text))) if text else 0
        for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
    ),
    st.booleans(),
    st.text("ab▁é?", max_size=14),
)
def test_counts_match_tokenizers_library_on_ties_and_unknown_characters(
    scores, byte_fallback, text
):
    model = UnigramModel(
        {piece: float(score) for piece, score in scores.items()}, byte_fallback
    )
    assert [model.count(text)] == reference_token_counts(model, [text])


def test_score_ties_prefer_longest_final_piece():
    assert UnigramModel({"a": -1, "b": -1, "c": -1, "bc": -2}).count("abc") == 2
    assert UnigramModel({"a": -1, "b": -1, "c": -1, "bc": -2.5}).count("abc") == 3


def test_counts_match_sentencepiece_unigram_encoder(tmp_path):
    """SentencePiece sums scores in float32, so the model's -1e9 scores are reduced in magnitude."""
    content = Path(get_tokenizer_path(SENTENCEPIECE_FILE)).read_bytes()
    content = content.replace(struct.pack("<f", -1e9), struct.pack("<f", -32_000))
    (tmp_path / "unigram.model").write_bytes(content + UNIGRAM_MODEL_OVERRIDE)
    encoder = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    model = UnigramModel.from_sentencepiece(tmp_path / "unigram.model")
    texts = [text for (text,) in read_sample_rows("documents", "text")]
    lines = [line for text in texts for line in text.splitlines() if len(line) < 1000]
    lines += ["<s> 🙂 \x00 <0x41>", "𠀀"]
    assert list(map(model.count, lines)) == list(map(len, encoder.encode(lines)))


def test_counts_match_tokenizers_library_on_sample_documents(spark):
    doc_ids, texts = zip(*read_sample_rows("documents", "doc_id", "text"))
    result = queries.token_counts(spark, sample_dir("sf0.01"))
    assert_rows(result, zip(doc_ids, reference_token_counts(pieces(), texts)))


def test_count_tokens_handles_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ab" * 20_000, prose(0, 100_000)]
    result = count_tokens(documents(spark, texts, "n_tokens"), pieces())
    assert collect_column_by_id(result, "n_tokens") == reference_token_counts(
        pieces(), texts
    )
