"""Compare the graph jobs with single-machine reference implementations."""

from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from shelfscope.graph import doubling, spreading
from shelfscope.plans import graphs
from shelfscope.plans.sql import load_statements, with_shared_ctes
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    frame,
    collect_rows,
    write_tables,
)

CHAIN_LENGTH = 45


@dataclass
class Graph:
    folder: str
    products: dict[str, tuple]
    links: set[tuple[str, str]]

    @property
    def edges(self):
        return {edge for a, b in self.links if a != b for edge in ((a, b), (b, a))}


@pytest.fixture(scope="module")
def folders(folders, tmp_path_factory):
    """Add a dataset with a long directed chain, a long bidirectional chain and a long cycle."""
    asins = [f"P{n}" for n in Random(4).sample(range(1000), 3 * CHAIN_LENGTH)]
    directed, bidirectional, cycle = (asins[start::3] for start in range(3))
    chains_dir = write_tables(
        tmp_path_factory.mktemp("chains"),
        product_group=[(1, "Book"), (2, "Unknown")],
        product=[
            *((asin, None, 1 - n, 2) for n, asin in enumerate(asins[:-3], 1)),
            *((asin, None, 1, 1) for asin in asins[-3:-1]),
            (asins[-1], None, None, 2),
        ],
        product_similar=[
            *pairwise(directed),
            *pairwise(bidirectional + bidirectional[::-1]),
            *pairwise(cycle + cycle[:1]),
        ],
    )
    return folders | {"chains": chains_dir}


@pytest.fixture(params=["sample", "awkward", "empty", "chains"])
def graph(request, folders):
    folder = folders[request.param]
    conn = connect_duckdb(folder)
    query = """SELECT asin, salesrank, group_id, group_name
               FROM product NATURAL LEFT JOIN product_group"""
    products = {asin: rest for asin, *rest in conn.sql(query).fetchall()}
    links = conn.sql("FROM product_similar").fetchall()
    return Graph(
        folder, products, {(a, b) for a, b in links if a in products and b in products}
    )


def spread(frontier, edges, select_label=min):
    """Propagate labels by breadth-first search and return {node: (label, distance)}."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    visited, distance = {}, 0
    while frontier:
        visited |= {node: (label, distance) for node, label in frontier.items()}
        candidates = defaultdict(list)
        for node, label in frontier.items():
            for target in adjacency[node]:
                candidates[target].append(label)
        frontier = {
            node: select_label(candidates[node])
            for node in candidates
            if node not in visited
        }
        distance += 1
    return visited


def majority(votes):
    return max(sorted(votes), key=votes.count)


def reference_components(graph):
    component_ids, edges = {}, graph.edges
    for asin in sorted(graph.products):
        if asin not in component_ids:
            component_ids |= dict.fromkeys(spread({asin: asin}, edges), asin)
    return component_ids


def test_connected_components(run, graph):
    component_ids = reference_components(graph)
    sizes = Counter(component_ids.values())
    expected = [
        (asin, component_id, sizes[component_id])
        for asin, component_id in component_ids.items()
    ]
    assert_rows(run(graphs.similar_components, graph.folder), expected)


def test_pagerank_is_within_half_percent_of_exact_solution(run, graph):
    index = {asin: position for position, asin in enumerate(graph.products)}
    adjacency = np.zeros((len(index), len(index)))
    for source, target in graph.links:
        adjacency[index[target], index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected = dict(
        zip(index, np.linalg.solve(coefficients, np.full(len(index), 0.15)))
    )
    scores = dict(collect_rows(run(graphs.similar_pagerank, graph.folder)))
    assert scores == pytest.approx(expected, rel=0.005)
    assert all(score >= 0.15 for score in scores.values())


def test_hops_to_best_seller(run, graph):
    ranks_by_group = defaultdict(list)
    for asin, (salesrank, group_id, _) in graph.products.items():
        if (salesrank or 0) > 0:
            ranks_by_group[group_id].append((salesrank, asin))
    best_sellers = {
        asin: asin
        for group in ranks_by_group.values()
        for _, asin in sorted(group)[:10]
    }
    visited = spread(best_sellers, [(target, source) for source, target in graph.links])
    expected = [
        (asin, *reversed(visited.get(asin, (None, None)))) for asin in graph.products
    ]
    assert_rows(run(graphs.hops_to_best_seller, graph.folder), expected)


def test_infer_group_from_links(run, graph):
    groups = {asin: group for asin, (*_, group) in graph.products.items()}
    seeds = {
        asin: group for asin, group in groups.items() if group not in (None, "Unknown")
    }
    visited = spread(seeds, graph.edges, majority)
    expected = [
        (asin, *visited.get(asin, (None, None)))
        for asin in graph.products.keys() - seeds
    ]
    assert_rows(run(graphs.infer_group_from_links, graph.folder), expected)


@pytest.mark.parametrize("by_majority", [False, True])
def test_label_propagation_fully_traverses_long_paths(spark, by_majority):
    bidirectional = ["a0", *(f"m{n}" for n in range(3001)), "z0"]
    seeds = {"a0": "Toy", "b0": "Book", "c0": "Toy", "z0": "Map"}
    edges = [
        *(
            edge
            for prefix in "abc"
            for edge in pairwise([*(f"{prefix}{n}" for n in range(900)), "j"])
        ),
        *pairwise(["j", "k", "l", "j"]),
        *pairwise(f"z{n}" for n in range(15)),
        *(("z9", f"leaf{n}") for n in range(10_000)),
        ("island", "islet"),
        *pairwise(bidirectional),
        *pairwise(reversed(bidirectional)),
        *pairwise(["ring1", "ring2", "ring3", "ring1", "m7"]),
    ]
    result_df = spreading.propagate_labels(
        frame(spark, "asin string, label string", seeds.items()),
        frame(spark, "asin string, target string", edges),
        by_majority,
    )
    expected = spread(seeds, edges, majority if by_majority else min)
    assert expected["l"] == ("Toy" if by_majority else "Book", 902)
    assert_rows(result_df, [(node, *values) for node, values in expected.items()])


@pytest.mark.parametrize("graph", ["chains"], indirect=True)
def test_better_seller_chain_handles_long_chain(spark, graph):
    result_df = graphs.better_seller_chain(spark, graph.folder)
    assert_matches_sql(
        result_df, load_statements()["better_seller_chain"], graph.folder
    )
    assert max(collect_rows(result_df, "n_steps")) == (CHAIN_LENGTH - 2,)


def test_communities_have_high_modularity_and_stay_within_components(run, graph):
    rows = collect_rows(run(graphs.similar_communities, graph.folder))
    community_ids = {asin: community_id for asin, community_id, _ in rows}
    sizes = Counter(community_ids.values())
    component_ids = reference_components(graph)
    assert sorted(asin for asin, _, _ in rows) == sorted(graph.products)
    for asin, community_id, size in rows:
        assert (
            community_ids[community_id] == community_id <= asin
            and size == sizes[community_id]
        )
        assert component_ids[community_id] == component_ids[asin]

    edges = graph.edges
    if len(edges) >= 2000:
        internal_edge_ratio = sum(
            community_ids[a] == community_ids[b] for a, b in edges
        ) / len(edges)
        volumes = Counter(community_ids[a] for a, _ in edges).values()
        assert (
            internal_edge_ratio - sum((volume / len(edges)) ** 2 for volume in volumes)
            > 0.75
        )


def test_communities_do_not_depend_on_partitioning(spark, run, folders, configure):
    baseline = collect_rows(run(graphs.similar_communities, folders["awkward"]))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        collect_rows(graphs.similar_communities(spark, folders["awkward"])) == baseline
    )


def transitive_closure(edges):
    return [
        (ancestor, node, distance)
        for ancestor in {parent for parent, _ in edges}
        for node, (_, distance) in spread({ancestor: ancestor}, edges).items()
        if distance
    ]


def test_category_closure(run, any_dir):
    query = "-- uses: strict_dump\nSELECT DISTINCT node_id, child_id FROM strict_step"
    edges = (
        connect_duckdb(any_dir)
        .sql(with_shared_ctes(query))
        .filter("child_id NOT NULL")
        .fetchall()
    )
    assert_rows(run(graphs.category_closure, any_dir), transitive_closure(edges))


def test_category_closure_handles_long_cycle_with_shortcut(spark):
    edges = [*pairwise([*range(70), 0]), (3, 20), (5, 5), (69, 70)]
    result_df = doubling.category_closure(
        frame(spark, "node_id bigint, child_id bigint", edges)
    )
    assert_rows(result_df, transitive_closure(edges))
