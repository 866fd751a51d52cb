from shelfscope.plans import loads
from tests.support import collect_rows, write_tables


def test_export_skips_row_numbering_for_small_products(
    spark, cost_of, reviews, tmp_path
):
    product_rows = [(f"P{n}", None, n, 1) for n in range(10)]
    review_rows = collect_rows(reviews(5000, 10, 1))
    data_dir = write_tables(
        tmp_path / "tables", product=product_rows, review=review_rows
    )
    metrics = cost_of(lambda: loads.export_catalogue_parts(spark, data_dir))
    assert [(*row[1:3], len(row[-1])) for row in metrics.rows] == [(1, 1, 500)] * 10
    assert metrics.n_shuffled < 5000
