from pyspark.sql import functions as F

from shelfscope.loading.merge import upsert_reviews
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import REVIEW
from tests.support import collect_rows, write_tables


def test_upsert_avoids_shuffling_most_existing_reviews(
    spark, cost_of, reviews, monkeypatch, tmp_path
):
    monkeypatch.setattr("shelfscope.operators.sieves.MANY_KEYS", 20)
    existing_rows = collect_rows(reviews(8000, 1, 1))
    data_dir = write_tables(
        tmp_path / "tables", review=existing_rows, product=[("P0", None, 1, 1)]
    )
    warehouse = Warehouse(spark, data_dir)
    updates = reviews(100, 1, 1).withColumns(
        {"entry_id": F.hash("customer_id"), "votes": F.lit(9)}
    )
    metrics = cost_of(lambda: upsert_reviews(warehouse, updates), broadcasts=False)
    assert [row[-1] for row in metrics.rows] == ["updated"] * 100
    assert collect_rows(warehouse.read(REVIEW).groupBy("votes").count()) == [
        (2, 7900),
        (9, 100),
    ]
    assert metrics.n_shuffled < 8000
