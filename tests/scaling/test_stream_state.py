from shelfscope.sources.warehouse import Warehouse
from shelfscope.streaming.boards import stream_category_usefulness
from shelfscope.streaming.runner import Pace
from tests.support import collect_rows, write_tables


def test_state_partitions_scale_with_stored_reviews(
    spark, cost_of, reviews, rows_per_task, tmp_path
):
    rows_per_task(1000)
    stored_reviews = collect_rows(reviews(4000, 1, 1))
    folder = write_tables(
        tmp_path / "tables",
        review=stored_reviews,
        category=[(1, "Maps")],
        product_category=[("P0", 1)],
    )
    (feed_dir := tmp_path / "feed").mkdir()
    warehouse = Warehouse(spark, folder)
    trigger = Pace(state_partitions=1)
    cost = cost_of(
        lambda: stream_category_usefulness(warehouse, str(feed_dir), trigger)
    )
    assert cost.rows == [("Maps", 4000, 0, 0.5)]
    assert cost.largest_task < 1500
