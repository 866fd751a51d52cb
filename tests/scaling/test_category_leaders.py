from shelfscope.analytics.categories import category_leaders


def test_reviews_are_not_shuffled_once_per_category(cost_of, made_up, reviews):
    memberships = made_up(
        2000, asin="concat('P', id % 100)", category_name="string(id div 100)"
    )
    product = made_up(100, asin="concat('P', id)", salesrank="0")
    review = reviews(3000, 100, 1)
    metrics = cost_of(lambda: category_leaders(memberships, product, review, k=1))
    assert [row[1:] for row in metrics.rows] == [("reviewers", 1, "C0", 1)] * 20
    assert metrics.n_shuffled < 5 * 3000


def test_customer_can_rank_first_overall_without_leading_any_partition(
    cost_of, made_up, reviews, monkeypatch, rows_per_task
):
    monkeypatch.setattr("shelfscope.operators.partitions.MIN_ROWS_PER_TASK", 50)
    rows_per_task(100)
    memberships = made_up(
        100, asin="concat('P', id)", category_name="'Maps'", salesrank="0"
    )
    review = reviews(800, 100, 40).union(reviews(60, 100, 60))
    tables = memberships.drop("salesrank"), memberships.drop("category_name"), review
    metrics = cost_of(lambda: category_leaders(*tables, k=1))
    assert metrics.rows == [("Maps", "reviewers", 1, "C0", 100)]
