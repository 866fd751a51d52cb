import pytest

from shelfscope.operators import shortlists


@pytest.fixture
def tables(made_up):
    """Build inputs where 300 users share one 100-item list and user 0 has seen the top 70."""
    return (
        made_up(300, user="id", list="0", weight="1D"),
        made_up(100, list="0", item="id", score="1 / (id + 1)"),
        made_up(70, user="0L", item="id"),
    )


EXPECTED = {
    (user, n + 1, n if user else n + 70) for user in range(300) for n in range(20)
}


def test_items_are_not_shuffled_individually(cost_of, tables):
    cost = cost_of(lambda: shortlists.top_k_unseen(*tables, 20))
    assert sorted(cost.rows) == sorted(EXPECTED)
    assert cost.n_shuffled < len(EXPECTED) / 3


def test_heavy_users_long_lists_and_replicated_pages_preserve_results(
    cost_of, tables, monkeypatch
):
    for threshold_name in ("BUSY_FROM", "TRIMMED_DEPTH", "READERS_PER_COPY"):
        monkeypatch.setattr(shortlists, threshold_name, 40)
    assert sorted(cost_of(lambda: shortlists.top_k_unseen(*tables, 20)).rows) == sorted(
        EXPECTED
    )
