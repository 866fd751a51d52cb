import pytest

from shelfscope.sources.warehouse import Revision, Warehouse
from shelfscope.tables import REVIEW
from tests.support import collect_rows, write_tables


@pytest.mark.parametrize(("max_words", "max_shuffled"), [(1000, 6000), (1, 60_000)])
def test_delete_shuffles_only_candidate_rows(
    spark, cost_of, made_up, reviews, monkeypatch, tmp_path, max_words, max_shuffled
):
    """A one-word Bloom filter matches almost every row; false positives must not change the result."""
    monkeypatch.setattr("shelfscope.operators.sieves.MANY_KEYS", 20)
    monkeypatch.setattr("shelfscope.operators.sieves.MAX_WORDS", max_words)
    existing_rows = collect_rows(reviews(6000, 3000, 1))
    warehouse = Warehouse(
        spark, write_tables(tmp_path / "tables", review=existing_rows)
    )
    delete_keys = [
        made_up(100, customer_id="concat('C', id)"),
        made_up(1, asin="'P500'"),
    ]

    def delete_reviews():
        assert warehouse.revise({REVIEW: Revision(delete_keys)}) == {REVIEW: 102}
        return warehouse.read(REVIEW)

    metrics = cost_of(delete_reviews, broadcasts=False)
    assert metrics.rows == [
        row for row in existing_rows if row[0] != "P500" and int(row[1][1:]) >= 100
    ]
    assert metrics.n_shuffled < max_shuffled
