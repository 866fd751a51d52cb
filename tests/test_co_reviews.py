"""Co-reviewed products must not depend on which accounts are treated as heavy reviewers."""

from datetime import date
from random import Random

import pytest

from shelfscope.analytics import co_reviews
from shelfscope.analytics.co_reviews import co_reviewed_products
from shelfscope.plans.sql import load_statements
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import PRODUCT_SIMILAR, REVIEW
from tests.support import assert_matches_sql, frame, collect_rows, write_tables

DAY = date(2020, 1, 1)


@pytest.mark.parametrize(
    ("tables", "busy_from"), [("awkward", 1), ("awkward", 19), ("sample", 9)]
)
def test_heavy_reviewer_path_matches_pairwise_counts(spark, folders, tables, busy_from):
    inputs = Warehouse(spark, folders[tables]).read_all(REVIEW, PRODUCT_SIMILAR)
    result = co_reviewed_products(*inputs, busy_from=busy_from)
    assert_matches_sql(
        result, load_statements()["co_reviewed_products"], folders[tables]
    )


@pytest.mark.parametrize("busy_from", [1, 1000])
def test_products_with_identical_reviewer_sets_are_ranked_correctly(
    spark, tmp_path, busy_from
):
    rng = Random(6)
    reviewer_sets = [rng.sample("abcdefgh", rng.randint(1, 5)) for _ in range(9)]
    n_products = [1, 2, 10, 11, 12, 13, 30, 30, 40]
    product_reviewers = rng.sample(reviewer_sets, counts=n_products, k=sum(n_products))
    reviews = [
        (f"P{n}", customer, DAY, 5, 0, 0)
        for n, reviewers in enumerate(product_reviewers)
        for customer in reviewers
    ]
    folder = write_tables(
        tmp_path, review=reviews, product_similar=[("P99", "P0"), ("P98", "P1")]
    )
    inputs = Warehouse(spark, folder).read_all(REVIEW, PRODUCT_SIMILAR)
    result = co_reviewed_products(*inputs, busy_from=busy_from)
    assert_matches_sql(result, load_statements()["co_reviewed_products"], folder)


def test_heavy_reviewers_are_not_expanded_into_pairs(spark, tmp_path):
    """Expanding the three bot accounts' products into pairs would produce over a billion rows."""
    asins = [f"{n:05}" for n in range(30_000)]
    baskets = {"BOT1": asins, "BOT2": asins, "BOT3": asins[1::2], "READER": asins[-2:]}
    baskets |= {f"FAN OF {asin}": [asin] for asin in asins}
    reviews = [
        (asin, customer, DAY, 5, 0, 0)
        for customer in baskets
        for asin in baskets[customer]
    ]
    warehouse = Warehouse(spark, write_tables(tmp_path, review=reviews))
    result = co_reviewed_products(*warehouse.read_all(REVIEW, PRODUCT_SIMILAR), k=2)
    rankings = collect_rows(result, "asin", "place", "other_asin", "n_shared")
    assert len(rankings) == 2 * len(asins)
    assert rankings[2:4] == [("00001", 1, "00003", 3), ("00001", 2, "00005", 3)]
    assert rankings[-4:-2] == [("29998", 1, "29999", 3), ("29998", 2, "00000", 2)]


def test_handles_many_heavy_reviewers_with_different_products(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(co_reviews, "CROWDS_PER_TILE", 100)
    rng = Random(7)
    basket_sizes = {f"BUSY{n}": 90 for n in range(130)} | {
        f"C{n}": 4 for n in range(200)
    }
    reviews = [
        (f"P{n}", customer, DAY, 5, 0, 0)
        for customer in basket_sizes
        for n in rng.sample(range(300), basket_sizes[customer])
    ]
    folder = write_tables(tmp_path, review=reviews)
    inputs = Warehouse(spark, folder).read_all(REVIEW, PRODUCT_SIMILAR)
    result = co_reviewed_products(*inputs, busy_from=50)
    assert_matches_sql(result, load_statements()["co_reviewed_products"], folder)


def test_tile_join_fan_out_does_not_grow_with_unrelated_products(spark, monkeypatch):
    """Account 0 reviewed every product, and each 40-product cluster has six exclusive accounts."""
    monkeypatch.setattr(co_reviews, "CROWDS_PER_TILE", 50)
    rng = Random(8)
    for n_products in (400, 4000):
        account_pools = (
            range(1 + n // 40 * 6, 7 + n // 40 * 6) for n in range(n_products)
        )
        rows = [
            (f"P{n}", [0, *sorted(rng.sample(pool, 3))])
            for n, pool in enumerate(account_pools)
        ]
        products = co_reviews._assign_tiles(
            frame(spark, "asin string, crowd array<int>", rows)
        )
        probe_df, _ = co_reviews._build_tile_join_inputs(products, products)
        assert n_products <= probe_df.count() <= 2 * n_products
