from shelfscope.graph.communities import similar_communities


def test_edges_are_not_repeatedly_shuffled_across_levels(cost_of, made_up):
    """The input graph has four cliques of 50 products each."""
    asin_expr = "format_string('P%03d', {})".format
    product = made_up(200, asin=asin_expr("id"), title="''", salesrank="1")
    edges = made_up(
        10_000,
        asin=asin_expr("id div 50"),
        similar_asin=asin_expr("id div 2500 * 50 + id % 50"),
    )
    metrics = cost_of(
        lambda: similar_communities(product, edges, min_gain=1), broadcasts=False
    )
    assert len(metrics.rows) == 200
    assert all(
        int(asin[1:]) // 50 == int(community[1:]) // 50
        for asin, community, _ in metrics.rows
    )
    assert metrics.n_shuffled < 15 * 10_000
