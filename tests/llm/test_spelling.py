import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfscope.llm import queries, spelling
from shelfscope.llm.spelling import (
    count_words,
    group_variants,
    extract_words,
    find_similar_word_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, collect_rows, sample_dir


def reference_letter_runs(text: str | None) -> list[str]:
    runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), run) for run in runs]


def reference_vocabulary(runs) -> dict[str, int]:
    return {word: n for word, n in Counter(runs).items() if len(word) >= 5 and n >= 3}


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    """Group spelling variants by looking up every single-character deletion and substitution."""
    neighbours = defaultdict(set)
    words_by_pattern = defaultdict(set)
    for word in counts:
        for position in range(len(word)):
            prefix = word[:position]
            suffix = word[position + 1 :]
            for other in words_by_pattern[prefix, suffix] | (
                {prefix + suffix} & counts.keys()
            ):
                neighbours[word].add(other)
                neighbours[other].add(word)
            words_by_pattern[prefix, suffix].add(word)
    top_neighbour = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in neighbours
    }
    parents = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]


def edit_distance(source: str, target: str) -> int:
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def make_word_df(spark, rows):
    return with_conflicting_columns(
        frame(spark, "word string, n long", rows), "length", "end", "root", "form"
    )


def test_gram_matrix_candidate_pairs_match_brute_force_within_blocks():
    counts = np.random.default_rng(0).integers(0, 3, (400, 4))
    block_ends = np.repeat([1, 300, 310, 400], [1, 299, 10, 90])
    for offset in (0, 1_000_000):
        actual = np.hstack(
            list(spelling.find_candidate_pairs(counts + offset, block_ends))
        ).T.tolist()
        assert actual == [
            [i, j]
            for i, j in combinations(range(400), 2)
            if block_ends[i] == block_ends[j]
            and ((counts[i] - counts[j]) ** 2).sum() <= 2
        ]


@pytest.mark.parametrize("block_words", [3, 10_000])
def test_finds_exactly_the_word_pairs_at_edit_distance_one(
    spark, configure, block_words
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(2)
    words = {"".join(rng.choices("aabé🙂\0", k=rng.randint(1, 6))) for _ in range(400)}
    pairs = find_similar_word_pairs(
        make_word_df(spark, ((word, 1) for word in words)), block_words
    )
    actual = sorted(
        tuple(sorted(pair)) for pair in collect_rows(pairs, "word", "other")
    )
    assert actual == [
        pair for pair in combinations(sorted(words), 2) if edit_distance(*pair) == 1
    ]


def test_long_common_prefix_does_not_skew_block_sizes(spark):
    words = make_word_df(spark, ((f"international{n:03}", 1) for n in range(1000)))
    block_sizes = (
        spelling._assign_blocks(words.select("word", "n"), 50).groupBy("block").count()
    )
    assert max(collect_rows(block_sizes, "count")) <= (50,)


def test_group_variants_handles_ties_chains_and_edge_case_words(spark):
    long_word = "ab" * 3000
    counts = {"a" * length: 2**length for length in range(1, 20)}
    counts |= {
        "night": 3,
        "light": 6,
        "might": 6,
        "sight": 4,
        "thing": 90,
        long_word: 9,
        long_word[1:]: 4,
    }
    counts |= {f"x{chr(0x4E00 + n)}y": n + 1 for n in range(300)}
    rows = [
        *counts.items(),
        ("night", 0),
        (None, 5),
        ("", 5),
        ("eight", None),
        ("right", 0),
    ]
    expected = reference_variants(counts)
    assert ("night", "light", "light", 3, 3, 6) in expected
    assert ("sight", None, "sight", 4, 3, None) in expected
    assert ("a", "aa", "a" * 19, 2, 1, 4) in expected
    assert_rows(group_variants(make_word_df(spark, rows)), expected)


def test_extracts_maximal_letter_runs_as_words(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["ÉCOLE École école SCHOOL's well-known four 1×2×××× Łódźka"] * 3,
    ]
    texts.append("rare! " + "Endless " * 200_000)
    expected = reference_vocabulary(
        run for text in texts for run in reference_letter_runs(text)
    )
    assert expected == {
        "École": 6,
        "école": 3,
        "school": 3,
        "known": 3,
        "endless": 200_000,
    }
    assert_rows(
        count_words(extract_words(documents(spark, texts, "word", "run"))),
        expected.items(),
    )


def test_empty_corpus_returns_no_variants(spark):
    assert group_variants(count_words(extract_words(documents(spark, [])))).count() == 0


def test_spelling_variants_matches_reference_implementation(spark):
    runs = (
        run
        for (text,) in read_sample_rows("documents", "text")
        for run in reference_letter_runs(text)
    )
    expected = reference_variants(reference_vocabulary(runs))
    assert_rows(queries.spelling_variants(spark, sample_dir("sf0.01")), expected)
