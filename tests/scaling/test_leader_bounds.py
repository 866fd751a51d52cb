from shelfscope.sources.warehouse import empty
from shelfscope.streaming.leaders import Leaderboard


def test_ranking_a_large_single_group_batch_avoids_task_skew(
    spark, cost_of, made_up, rows_per_task
):
    rows_per_task(1000)
    leaderboard = Leaderboard("points", "team", "player", "n")
    amounts = made_up(6000, team="'Red'", player="string(id)", n="id")
    bounds = leaderboard._bounds(empty(spark, leaderboard.reserve), amounts, 1)
    metrics = cost_of(lambda: leaderboard._foremost(bounds, 1))
    assert metrics.rows == [("Red", "5999", 5999, 1, True, 1)]
    assert metrics.largest_task < 1500
