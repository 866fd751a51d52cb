from pyspark.sql import functions as F

from shelfscope.analytics.timelines import review_rollup
from shelfscope.sources.scratch import materialize


def test_rollup_task_size_is_bounded(cost_of, reviews, rows_per_task):
    rows_per_task(1000)
    review_df = materialize(
        reviews(8000, 4000, 1).withColumn("group_name", F.lit("Book"))
    )
    cost = cost_of(lambda: review_rollup(review_df))
    assert [row[4:7] for row in cost.rows] == [(8000, 8000, 4000)] * 4
    assert cost.largest_task < 1500
