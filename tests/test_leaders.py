"""Test that the top-k is exact after every batch.

The ledger of running totals should be read only when the tracked candidates cannot determine it.
"""

from collections import Counter
from random import Random

import pytest

from shelfscope.sources.warehouse import Warehouse
from shelfscope.streaming import current_rows
from shelfscope.streaming.leaders import Leaderboard
from tests.support import assert_rows, get_input_files, frame

POINTS_LEADERBOARD = Leaderboard("points", "league", "player", "n")


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_missing(POINTS_LEADERBOARD.tables)
    return warehouse


@pytest.fixture
def play(warehouse):
    """Return a function that adds a batch and checks the top-k against in-memory running totals."""
    totals = {}

    def add_batch_and_verify(k, spare, **leagues):
        rows = [
            (league, *entry) for league in leagues for entry in leagues[league].items()
        ]
        for league, increments in leagues.items():
            totals.setdefault(league, Counter()).update(increments)
        expected = [
            (league, rank, *leader)
            for league, scores in totals.items()
            for rank, leader in enumerate(
                sorted(scores.items(), key=lambda s: (-s[1], s))[:k], 1
            )
        ]
        batch_df = frame(warehouse.spark, "league string, player string, n long", rows)
        assert_rows(POINTS_LEADERBOARD.add(warehouse, batch_df, k, spare), expected)

    return add_batch_and_verify


@pytest.mark.parametrize("spare", [0, 3])
def test_random_batches_with_many_ties(play, monkeypatch, spare):
    monkeypatch.setattr(current_rows, "FOLD_AFTER", 3)
    rng, players = Random(spare), "abcdefghijkl"
    weights = {f"L{n}": [rank ** (n % 4) for rank in range(1, 13)] for n in range(40)}
    for _ in range(5):
        play(
            2,
            spare,
            **{
                league: Counter(rng.choices(players, weights[league], k=9))
                for league in weights
            },
        )


def test_skips_ledger_lookup_for_keys_that_cannot_reach_top_k(play, warehouse):
    play(2, 1, north={"a": 100, "b": 90, "c": 3, "d": 2, "e": 1})
    # Corrupt the ledger so that any attempt to read it fails.
    for file in get_input_files(warehouse.read(POINTS_LEADERBOARD.ledger.table)):
        file.write_bytes(b"unreadable")
    play(2, 1, north={"b": 20, "d": 30, "e": 1, "f": 1}, south={"a": 1})
    play(2, 1)


def test_evicted_key_enters_top_k_using_ledger_total(play):
    play(1, 1, north={"b": 10, "c": 6, "a": 6, "d": 1})
    play(1, 1, north={"d": 5})
    play(1, 1, north={"c": 5})


def test_top_k_size_can_change_between_batches(play):
    play(1, 1, north={"a": 9, "b": 7, "c": 5, "d": 3}, south={"a": 1})
    play(4, 2, south={"b": 2})
    play(1, 0, north={"d": 7})
