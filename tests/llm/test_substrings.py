from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscope.llm.substrings import find_repeated_suffixes, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    replace_random_words,
    prose,
    split_words,
)


def brute_force_dedup(texts, width):
    texts = [split_words(text) for text in texts]
    windows = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)] for w in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    deduplicated = []
    for words, doc_windows in zip(texts, windows):
        removed = {
            i + j
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for j in range(width)
        }
        deduplicated.append(
            " ".join(word for i, word in enumerate(words) if i not in removed)
        )
    return deduplicated


@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 9))
def test_finds_exactly_the_suffixes_with_a_repeated_prefix(symbols, depth):
    windows = [tuple(symbols[i : i + depth]) for i in range(len(symbols) - depth + 1)]
    suffix_starts = find_repeated_suffixes(
        np.array(symbols, np.int32), np.arange(len(windows)), depth
    )
    assert list(suffix_starts) == [
        i for i, window in enumerate(windows) if windows.count(window) > 1
    ]


@pytest.mark.parametrize(
    "width, group_suffixes", [(35, 200_000), (35, 300), (3, 2_000)]
)
def test_remove_repeats_matches_brute_force_for_any_group_size(
    spark, width, group_suffixes
):
    passage = prose(1, 35)
    short_passage = prose(2, 34)
    page = prose(3, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(10 + i, i)} {passage}\n{prose(90 + i, 20)} {short_passage}"
            for i in range(40)
        ),
        *[page] * 20,
        page.upper(),
        page.replace(" ", "\t "),
        replace_random_words(page, 1, 4),
        f"{prose(4, 50)} between {prose(4, 50)}",
        "again " * 35,
        "more " * 400,
        prose(5, 3000, n_distinct=2),
        f"{prose(6, 30_000)} {passage}",
    ]
    docs = documents(spark, texts, "repeats", "n_words")
    result = remove_repeats(docs, width, group_suffixes=group_suffixes)
    assert collect_column_by_id(result, "kept_text") == brute_force_dedup(texts, width)


def test_overlapping_repeats_merge_into_one_maximal_span(spark):
    texts = ["x a b c d e y z a b c", "a b c d", "c d e"]
    repeats = collect_column_by_id(
        remove_repeats(documents(spark, texts), 3), "repeats"
    )
    spans = [
        [(span["start"], span["end"]) for span in doc_repeats]
        for doc_repeats in repeats
    ]
    assert spans == [[(1, 6), (8, 11)], [(0, 4)], [(0, 3)]]
