"""The email address in these tests is synthetic."""

from tokenizers import Tokenizer

import corpus_pipeline
from shelfscope.llm.frames import materialize
from shelfscope.llm.tables import BYTE_BPE_FILE, read_table, get_tokenizer_path
from shelfscope.sources.scratch import scratch_scope
from tests.llm.corpus import (
    collect_column_by_id,
    make_document_rows,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_input_files, collect_rows


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    benchmark_text = prose(500, 25)
    texts = {i: prose(i, 150) if i < 40 else "BUY!! NOW!! " * i for i in range(50)}
    labels = [(i, int(i < 40), 0) for i in texts]
    texts |= {
        50: texts[1],
        51: replace_random_words(texts[2], 0, 1),
        52: f"{prose(52, 90)} {benchmark_text}",
    }
    texts |= {53: f"{prose(53, 90)} kim@mail.example.com", 54: None}
    rows = make_document_rows([*texts.items(), (3, texts[3])])
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_text)]
    )

    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score", "leaks", "personal_data"
    )
    expected_dtypes = docs.dtypes
    expected_ids = sorted([*texts, 3])
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(40, 50), [3, 50, 51], [52], []]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (
            docs.dtypes == expected_dtypes
            and collect_column_by_id(docs, "doc_id") == expected_ids
        )

    texts[53] = f"{prose(53, 90)} [EMAIL]"
    assert collect_column_by_id(docs, "text") == [
        texts[doc_id] for doc_id in expected_ids
    ]
    assert collect_column_by_id(docs, "n_chars") == [
        len(texts[doc_id] or "") for doc_id in expected_ids
    ]

    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    with scratch_scope(spark):
        result = corpus_pipeline.run(spark, data_dir)
        table_dir = get_input_files(result)[0].parent
        encoded_rows = collect_rows(result)
        assert list(table_dir.parent.iterdir()) == [table_dir]
    assert sorted(doc_id for doc_id, *_ in encoded_rows) == expected_ids
    for doc_id, token_ids, n_tokens, lossless in encoded_rows:
        assert token_ids == tokenizer.encode(texts[doc_id] or "").ids
        assert n_tokens == len(token_ids) and lossless


def test_stages_handle_empty_and_long_texts_and_conflicting_columns(spark, tmp_path):
    texts = [None, "", " \n", prose(1, 150), prose(2, 200_000)]
    data_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(enumerate(texts[:4])),
        labels=[(doc_id, 1, 0) for doc_id in range(4)],
        benchmark=[(0, prose(500, 25))],
    )
    docs = documents(spark, texts, "token_ids", "n_tokens", "lossless", "predicted")
    *cleaned_dfs, encoded_df = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(collect_column_by_id(df, "text") == texts for df in cleaned_dfs)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    expected = [
        (doc_id, tokenizer.encode(text or "").ids) for doc_id, text in enumerate(texts)
    ]
    assert collect_rows(encoded_df, "doc_id", "token_ids") == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
