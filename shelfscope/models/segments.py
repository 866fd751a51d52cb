"""Customer segmentation by review behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import usefulness
from shelfscope.sources.scratch import materialize_with_metrics


def segment_reviewers(
    review: DataFrame,
    n_segments: int = 6,
    seed: int = 1,
    tolerance: float = 0.01,
    max_iter: int = 20,
) -> DataFrame:
    """Cluster customers by k-means on their log review count, mean rating and mean usefulness.

    Features are standardised first. Customers with no rating or no usefulness are excluded.
    Fitting stops when no centroid moves by more than `tolerance`, or after `max_iter` iterations.
    """
    feature_exprs = {
        "volume": F.log("n_reviews"),
        "kindness": F.col("avg_rating"),
        "usefulness": F.col("avg_usefulness"),
    }
    customers = review.groupBy("customer_id").agg(
        F.count("*").alias("n_reviews"),
        F.avg("rating").alias("avg_rating"),
        F.avg(usefulness()).alias("avg_usefulness"),
    )
    customers, metrics = materialize_with_metrics(
        customers.dropna(),
        n_customers=F.count("*"),
        **{f"mean_{name}": F.avg(expr) for name, expr in feature_exprs.items()},
        **{
            f"spread_{name}": F.stddev_pop(expr) for name, expr in feature_exprs.items()
        },
    )
    if metrics["n_customers"] == 0:
        return customers.withColumn("segment", F.lit(0))

    def standardise(name: str) -> Column:
        stddev = metrics[f"spread_{name}"]
        return (
            (feature_exprs[name] - metrics[f"mean_{name}"]) / stddev
            if stddev
            else F.lit(0.0)
        )

    features = customers.withColumn(
        "features", array_to_vector(F.array(*map(standardise, feature_exprs)))
    )
    kmeans = KMeans(k=n_segments, seed=seed, tol=tolerance, maxIter=max_iter)
    model = kmeans.setPredictionCol("segment").fit(features)
    return model.transform(features).drop("features")
