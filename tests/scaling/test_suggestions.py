from shelfscope.models.recommendations import suggest_similar_links


def test_votes_are_aggregated_in_small_tasks(
    cost_of, made_up, rows_per_task, monkeypatch
):
    rows_per_task(2000)
    products = made_up(200, asin="string(id)", title="''", salesrank="1")
    links = made_up(
        800, asin="string(id div 4)", similar_asin="string((id div 4 + id % 4) % 200)"
    )
    categories = made_up(4000, asin="string(id % 200)", category_id="id div 200")
    repartition_calls = []
    original_repartition = type(products).repartition

    def spy_repartition(df, *args):
        repartition_calls.append(args)
        return original_repartition(df, *args)

    monkeypatch.setattr(type(products), "repartition", spy_repartition)
    cost = cost_of(lambda: suggest_similar_links(products, links, categories))
    assert len(cost.rows) == 2000
    # Each of the 4,200 membership rows produces four votes and looks up 14 candidate items.
    assert (9, "asin") in repartition_calls
    assert cost.n_shuffled < 4200 * 14
