import pytest

from shelfscope.graph.pagerank import similar_pagerank


def test_iterations_do_not_reshuffle_links(cost_of, made_up):
    products = made_up(100, asin="string(id)", title="''", salesrank="1")
    links = made_up(10_000, asin="string(id div 100)", similar_asin="string(id % 100)")
    cost = cost_of(
        lambda: similar_pagerank(products, links, damping=0.5), broadcasts=False
    )
    assert [score for _, score in cost.rows] == pytest.approx([1] * 100)
    assert cost.n_shuffled < 6 * 10_000
