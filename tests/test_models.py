"""Evaluate the models on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice
from random import Random

import numpy as np
import pytest

from shelfscope.plans import predictions
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows, connect_duckdb, collect_rows, write_tables

BEFORE_CUTOFF_FILTER = f"review_date < '{predictions.SPLIT_DATE}'"
HOLDOUT_FILTER = "right(asin, 1) IN ('3', '7')"


def make_result_query_runner(run, job, folder):
    """Return a function that runs SQL over a folder's tables and the job's output (`result`)."""
    conn = connect_duckdb(folder)
    conn.register("result", run(job, folder).toArrow())
    return lambda query: conn.sql(query).fetchall()


def to_ranked_lists(rows):
    """Convert (key, rank, item) rows to {key: items}, asserting consecutive ranks from 1."""
    ranked_lists = defaultdict(list)
    for key, rank, item in sorted(rows):
        ranked_lists[key].append(item)
        assert rank == len(ranked_lists[key])
    return ranked_lists


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def assert_fair_ratings(result, folder):
    reviews = connect_duckdb(folder).sql("FROM review WHERE rating NOT NULL").df()
    (product, asins), (customer, _) = (
        reviews.asin.factorize(),
        reviews.customer_id.factorize(),
    )
    centred = reviews.rating.to_numpy(float) - reviews.rating.mean()
    product_bias = np.zeros(len(asins))
    for _ in range(2000):
        customer_bias = np.bincount(customer, centred - product_bias[product]) / (
            np.bincount(customer) + 5
        )
        product_bias = np.bincount(product, centred - customer_bias[customer]) / (
            np.bincount(product) + 5
        )
    expected = dict(
        zip(zip(asins, np.bincount(product)), product_bias + reviews.rating.mean())
    )
    assert {row[:2]: row[2] for row in collect_rows(result)} == pytest.approx(
        expected, abs=0.0005
    )


def test_debiased_ratings_converge(run, any_dir):
    assert_fair_ratings(run(predictions.debiased_product_ratings, any_dir), any_dir)


def test_debiased_ratings_converge_on_dense_disconnected_components(spark, tmp_path):
    """Check an ill-conditioned case where product and customer biases are barely identifiable."""
    reviews = [
        (
            f"P{rating}-{n % 3}",
            f"C{rating}-{n % 2}",
            date(2020, 1, 1) + timedelta(n),
            rating,
            0,
            0,
        )
        for rating, n_reviews in ((1, 200), (4, 90), (5, 400))
        for n in range(n_reviews)
    ]
    folder = write_tables(tmp_path, review=reviews)
    assert_fair_ratings(predictions.debiased_product_ratings(spark, folder), folder)


@pytest.mark.parametrize(
    ("job", "truth", "bounds", "max_error_ratio"),
    [
        (predictions.predict_ratings, "rating", (1, 5), 0.9),
        (
            predictions.predict_review_usefulness,
            "if(votes >= 3 AND helpful BETWEEN 0 AND votes, helpful / votes, NULL)",
            (0, 1),
            0.85,
        ),
    ],
)
def test_review_predictions(run, folders, any_dir, job, truth, bounds, max_error_ratio):
    sql = make_result_query_runner(run, job, any_dir)
    holdout_keys = sql(
        f"SELECT asin, customer_id, review_date FROM review WHERE NOT {BEFORE_CUTOFF_FILTER}"
    )
    result = sql("FROM result")
    assert sorted(row[:3] for row in result) == sorted(holdout_keys)
    assert all(bounds[0] <= row[3] <= bounds[1] for row in result)
    if any_dir == folders["sample"]:
        [(rmse_ratio,)] = sql(
            f"""
            SELECT sqrt(avg(({truth} - predicted) ^ 2)
                        / avg(({truth} - (SELECT avg({truth}) FROM review WHERE {BEFORE_CUTOFF_FILTER})) ^ 2))
            FROM review NATURAL JOIN result AS r(asin, customer_id, review_date, predicted)"""
        )
        assert rmse_ratio < max_error_ratio


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    run, folders, any_dir
):
    sql = make_result_query_runner(run, predictions.recommend_products, any_dir)
    base_query = (
        "SELECT customer_id, asin FROM review WHERE customer_id <> 'CGUEST' AND"
    )
    train = group_by_key(sql(f"{base_query} {BEFORE_CUTOFF_FILTER}"))
    holdout = group_by_key(sql(f"{base_query} NOT {BEFORE_CUTOFF_FILTER}"))
    popularity = Counter(asin for asins in train.values() for asin in asins)
    recommendations = to_ranked_lists(sql("FROM result"))
    assert recommendations.keys() <= train.keys()
    for customer, seen in train.items():
        valid_asins = {
            asin for asin in recommendations[customer] if asin in popularity
        } - seen
        assert (
            len(valid_asins)
            == len(recommendations[customer])
            == min(10, len(popularity) - len(seen))
        )

    if any_dir == folders["sample"]:
        popular_asins = sorted(popularity, key=lambda asin: (-popularity[asin], asin))
        hits = baseline_hits = 0
        for customer, seen in train.items():
            baseline = islice((asin for asin in popular_asins if asin not in seen), 10)
            hits += not holdout[customer].isdisjoint(recommendations[customer])
            baseline_hits += not holdout[customer].isdisjoint(baseline)
        assert hits > 1.1 * baseline_hits


def test_suggested_links_are_new_and_recover_held_out_links(run, folders, any_dir):
    sql = make_result_query_runner(run, predictions.suggest_similar_links, any_dir)
    products = {asin for (asin,) in sql("SELECT asin FROM product")}
    train_links = group_by_key(sql(f"FROM product_similar WHERE NOT {HOLDOUT_FILTER}"))
    suggestions = to_ranked_lists(sql("FROM result"))
    assert suggestions.keys() <= products
    for asin in products:
        candidates = products - train_links[asin] - {asin}
        assert (
            len(candidates & set(suggestions[asin]))
            == len(suggestions[asin])
            == min(10, len(candidates))
        )
    if any_dir == folders["sample"]:
        holdout_links = sql(
            f"FROM product_similar WHERE {HOLDOUT_FILTER} AND asin <> similar_asin"
        )
        assert (
            np.mean([target in suggestions[asin] for asin, target in holdout_links])
            > 0.25
        )


def test_groups_are_predicted_from_titles(run, folders, any_dir):
    sql = make_result_query_runner(run, predictions.classify_product_group, any_dir)
    titled_products = sql(
        f"""SELECT asin, title, nullif(group_name, 'Unknown'), {HOLDOUT_FILTER}
                     FROM product NATURAL LEFT JOIN product_group WHERE title NOT NULL"""
    )
    train_label_counts = Counter(
        group
        for _, _, group, held_out in titled_products
        if group is not None and not held_out
    )
    expected = {
        asin: (title, group)
        for asin, title, group, held_out in titled_products
        if held_out or group is None
    }
    result = sql("FROM result")
    assert sorted(row[:2] for row in result) == sorted(
        (asin, group is not None) for asin, (_, group) in expected.items()
    )
    by_title = group_by_key(
        (expected[asin][0], predicted) for asin, _, predicted in result
    )
    assert all(
        len(groups) == 1 and groups <= train_label_counts.keys()
        for groups in by_title.values()
    )
    if any_dir == folders["sample"]:
        pairs = [
            (expected[asin][1], predicted)
            for asin, held_out, predicted in result
            if held_out
        ]
        [(majority_class, _)] = train_label_counts.most_common(1)
        n_errors = sum(group != predicted for group, predicted in pairs)
        assert n_errors < 0.6 * sum(group != majority_class for group, _ in pairs)


def test_salesranks_are_estimated(run, folders, any_dir):
    sql = make_result_query_runner(run, predictions.estimate_salesrank, any_dir)
    expected = sql(
        f"""SELECT asin, coalesce(salesrank > 0, false) AS ranked FROM product
                     WHERE NOT ranked OR {HOLDOUT_FILTER}"""
    )
    result = sql("FROM result")
    assert sorted(row[:2] for row in result) == sorted(expected)
    assert all(0 <= row[2] < 22 for row in result)
    if any_dir == folders["sample"]:
        mean_query = f"SELECT avg(ln(salesrank)) FROM product WHERE salesrank > 0 AND NOT {HOLDOUT_FILTER}"
        [(rmse_ratio,)] = sql(f"""
            SELECT sqrt(avg((ln(salesrank) - log_salesrank) ^ 2)
                        / avg((ln(salesrank) - ({mean_query})) ^ 2))
            FROM product NATURAL JOIN result WHERE is_held_out""")
        assert rmse_ratio < 0.65


def test_segments_have_low_within_cluster_variance(run, any_dir):
    result = run(predictions.segment_reviewers, any_dir)
    query = """SELECT customer_id, count(*), avg(rating) AS kind,
                      avg(if(votes > 0, helpful / votes, 0)) AS useful
               FROM review GROUP BY ALL HAVING kind + useful NOT NULL"""
    assert_rows(result.drop("segment"), connect_duckdb(any_dir).sql(query).fetchall())
    customers = result.toArrow().to_pandas().set_index("customer_id")
    if len(customers):
        segment = customers.pop("segment")
        features = customers.assign(n_reviews=np.log(customers.n_reviews))
        features = (features - features.mean()) / features.std()
        residuals = features - features.groupby(segment).transform("mean")
        assert set(segment) == set(range(6))
        assert (residuals**2).to_numpy().sum() < 0.45 * (features**2).to_numpy().sum()


def is_later(review):
    return review[2] >= predictions.SPLIT_DATE


def is_held_out(row):
    return row[0].endswith(predictions.HOLDOUT_ASIN_SUFFIXES)


# Job name -> (table, predicate for held-out rows, function that perturbs their held-out values).
LEAKAGE_CASES = {
    "predict_ratings": ("review", is_later, lambda row: (*row[:3], 1, 7, 7)),
    "predict_review_usefulness": ("review", is_later, lambda row: (*row[:4], 7, 7)),
    "recommend_products": ("review", is_later, lambda row: (row[0] + "x", *row[1:])),
    "suggest_similar_links": (
        "product_similar",
        is_held_out,
        lambda row: (row[0], "A0"),
    ),
    "classify_product_group": (
        "product",
        lambda row: is_held_out(row) and row[3] == 1,
        lambda row: (*row[:3], 7),
    ),
    "estimate_salesrank": (
        "product",
        lambda row: is_held_out(row) and (row[2] or 0) > 0,
        lambda row: (*row[:2], 777, row[3]),
    ),
}


@pytest.mark.parametrize("name", LEAKAGE_CASES)
def test_held_out_data_does_not_leak_into_model(spark, run, folders, tmp_path, name):
    job, (table, in_holdout, perturb) = getattr(predictions, name), LEAKAGE_CASES[name]
    tables = generate_edge_case_tables()
    assert any(map(in_holdout, tables[table]))
    tables[table] = [perturb(row) if in_holdout(row) else row for row in tables[table]]
    perturbed_dir = write_tables(tmp_path, **tables)
    assert_rows(job(spark, perturbed_dir), collect_rows(run(job, folders["awkward"])))


def test_injected_review_ring_gets_highest_suspicion_scores(spark, tmp_path):
    # Synthetic data: six accounts give three products 5 stars on fixed days and a competitor 1 star.
    random, start = Random(5), date(2020, 1, 1)
    ring = [f"RING{n}" for n in range(6)]
    organic_reviews = [
        (
            f"P{n}",
            customer,
            start + timedelta(random.randrange(900)),
            random.choice([3, 4, 5]),
            0,
            0,
        )
        for customer in ["CGUEST", *(f"C{n}" for n in range(200))]
        for n in random.sample(range(20), random.randint(1, 8))
    ]
    fake_positive_reviews = [
        (f"P{n}", customer, start + timedelta(99 * n), 5, 0, 0)
        for customer in ring
        for n in range(3)
    ]
    fake_negative_reviews = [
        ("P10", customer, start + timedelta(50 * n), 1, 0, 0)
        for n, customer in enumerate(ring)
    ]
    folder = write_tables(
        tmp_path,
        review=[
            *organic_reviews,
            *fake_positive_reviews,
            *fake_negative_reviews,
            ("P1", "SILENT", start, None, None, None),
        ],
        product=[(f"P{n}", None, None, 1) for n in range(20)],
        product_similar=[("P0", "P10"), ("P10", "P1")],
    )
    accounts = (
        predictions.suspicious_reviewers(spark, folder).orderBy("score").collect()
    )
    assert len(accounts) == 207 and accounts[0].score == 0
    assert {row[:-1] for row in accounts[-6:]} == {
        (customer, 4, 3, 1, 0, 1, 6) for customer in ring
    }
    assert accounts[-6].score > 3 * accounts[-7].score


def test_review_ring_is_detected_when_members_appear_in_unrelated_bursts(
    spark, tmp_path
):
    # Synthetic ring of six accounts, each of which also appears in a burst of unrelated reviewers.
    start = date(2020, 1, 1)
    ring = [f"RING{n}" for n in range(6)]
    ring_reviews = [
        (f"P{n}", customer, start + timedelta(99 * n), 5, 0, 0)
        for customer in ring
        for n in range(3)
    ]
    noise_reviews = [
        (f"OTHER{n}", customer, start + timedelta(30 * n + 1), 4, 0, 0)
        for n, member in enumerate(ring)
        for customer in [member, *(f"STRANGER{n}-{i}" for i in range(7))]
    ]
    folder = write_tables(tmp_path, review=ring_reviews + noise_reviews)
    accounts = predictions.suspicious_reviewers(spark, folder)
    detected_members = collect_rows(
        accounts.where("crew_size > 1"), "customer_id", "n_in_bursts", "crew_size"
    )
    assert detected_members == [(customer, 4, 6) for customer in ring]
