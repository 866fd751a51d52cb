import pytest

from shelfscope.analytics.links import link_evidence


@pytest.mark.parametrize(("n_customers", "max_shuffled"), [(300, 3000), (600, 30_000)])
def test_sets_are_shuffled_as_arrays(
    cost_of, made_up, reviews, n_customers, max_shuffled
):
    """Every customer reviewed all 20 products in a link cycle. Sets of 600 are chunked."""
    links = made_up(
        20, asin="concat('P', id)", similar_asin="concat('P', (id + 1) % 20)"
    )
    categories = made_up(
        40, asin="concat('P', id % 20)", category_id="if(id < 20, 1, NULL)"
    )
    review_df = reviews(20 * n_customers, 20, 20)
    cost = cost_of(lambda: link_evidence(links, categories, review_df))
    assert [row[2:] for row in cost.rows] == [(False, 0, n_customers, 1 / 3)] * 20
    assert cost.n_shuffled < max_shuffled
