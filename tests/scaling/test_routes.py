from shelfscope.graph import spreading


def test_completed_paths_do_not_skew_into_one_task(cost_of, made_up, configure):
    """The graph has 8,000 disjoint edges, the first of which continues into a short chain."""
    seeds = made_up(1, asin="'seed0'")
    leaves = made_up(8000, asin="concat('seed', id)", target="string(id)")
    chain = made_up(2, asin="string(-id)", target="string(-id - 1)")
    configure({"spark.sql.shuffle.partitions": "8"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    cost = cost_of(
        lambda: spreading._contract_paths(seeds, leaves.union(chain)), broadcasts=False
    )
    assert len(cost.rows) == 8002 and ("seed0", "-2", 3) in cost.rows
    assert cost.largest_task < 4000
