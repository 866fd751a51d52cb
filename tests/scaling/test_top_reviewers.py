from shelfscope.plans import reports
from shelfscope.reports.catalogue import top_reviewers_per_group
from shelfscope.sources.scratch import materialize
from tests.support import frame, collect_rows, write_tables


def test_group_lookup_uses_hash_join_without_sort(spark, tmp_path, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    reports.top_reviewers_per_group(spark, write_tables(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [asin" in plan and "Sort [asin" not in plan


def test_aggregation_task_size_is_bounded(spark, cost_of, rows_per_task, monkeypatch):
    """Each of 20 groups has one hot customer ID, many null IDs, and 400 regular customers."""
    monkeypatch.setattr("shelfscope.operators.partitions.MIN_ROWS_PER_TASK", 50)
    rows_per_task(1000)
    groups = [f"G{n:02}" for n in range(20)]
    customers = (
        ["BOT"] * 150 + [None] * 100 + ["C7"] * 2 + [f"C{n}" for n in range(400)]
    )
    rows = [(group, customer) for customer in customers for group in groups]
    review_df = materialize(frame(spark, "group_name string, customer_id string", rows))
    cost = cost_of(lambda: top_reviewers_per_group(review_df, k=3))
    top_reviewers = [(1, "BOT", 150), (2, None, 100), (3, "C7", 3)]
    assert cost.rows == [
        (group, *reviewer) for group in groups for reviewer in top_reviewers
    ]
    assert cost.largest_task < 1000


def test_results_are_independent_of_task_size(
    spark, folders, rows_per_task, monkeypatch
):
    baseline = collect_rows(reports.top_reviewers_per_group(spark, folders["awkward"]))
    monkeypatch.setattr("shelfscope.operators.partitions.MIN_ROWS_PER_TASK", 5)
    rows_per_task(20)
    result = reports.top_reviewers_per_group(spark, folders["awkward"])
    assert baseline and collect_rows(result) == baseline
