from shelfscope.sketches.twins import find_similar_audiences


def test_products_without_a_candidate_match_are_pruned(cost_of, made_up):
    """1,000 products have ten customers each. Only products 0 and 1 overlap, sharing eight."""
    customer_expr = "string(if(id BETWEEN 10 AND 17, id - 10, id))"
    review_df = made_up(10_000, asin="string(id div 10)", customer_id=customer_expr)
    cost = cost_of(lambda: find_similar_audiences(review_df), broadcasts=False)
    assert cost.rows == [("0", "1", 8 / 12)]
    assert cost.n_shuffled < 90_000
