"""Impute missing catalogue values: group from the title, and salesrank from reviews and links."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    IndexToString,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import union_all
from shelfscope.sources.scratch import materialize_with_metrics

TITLE_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
GROUP_SLOTS = 64


def classify_product_group(
    train_df: DataFrame,
    target_df: DataFrame,
    n_features: int = 2**17,
    smoothing: float = 0.01,
) -> DataFrame:
    """Add `predicted_group` to `target_df`, using naive Bayes trained on (title, group_name).

    Each distinct word in a title counts once. Words are hashed, so the model size does not depend
    on the vocabulary. The prediction is null only if the training data is empty.
    """
    if train_df.isEmpty():
        return target_df.withColumn("predicted_group", F.lit(None).cast("string"))
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("title"), F.lit(TITLE_WORD_PATTERN), 0)
    )
    stages = [
        StringIndexer(inputCol="group_name", outputCol="label"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=n_features),
        NaiveBayes(smoothing=smoothing, probabilityCol="", rawPredictionCol=""),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.select("group_name", words.alias("words"))
    )
    indexer, hasher, classifier = model.stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_group", labels=indexer.labels
    )
    predictions = classifier.transform(
        hasher.transform(target_df.withColumn("words", words))
    )
    return label_decoder.transform(predictions).select(
        *target_df.columns, "predicted_group"
    )


def _build_salesrank_features(
    product: DataFrame, review: DataFrame, product_similar: DataFrame
) -> DataFrame:
    """Build review and link features per product, with its log salesrank, if any, as `label`."""
    log_rank = F.when(F.col("salesrank") > 0, F.log("salesrank"))
    products = product.select("asin", "group_id", log_rank.alias("label"))
    review_stats = review.groupBy("asin").agg(
        F.count("*").alias("n_reviews"), F.avg("rating").alias("rating")
    )
    links = product_similar.filter(F.col("asin") != F.col("similar_asin"))
    edges = union_all(
        [
            links.toDF("asin", "neighbour").withColumn("outgoing", F.lit(1)),
            links.toDF("neighbour", "asin").withColumn("incoming", F.lit(1)),
        ]
    )
    link_stats = (
        edges.join(
            products.select(F.col("asin").alias("neighbour"), "label"),
            "neighbour",
            "left",
        )
        .groupBy("asin")
        .agg(
            F.count("outgoing").alias("n_outgoing"),
            F.count("incoming").alias("n_incoming"),
            F.avg("label").alias("neighbour_rank"),
        )
    )
    return products.join(review_stats, "asin", "left").join(link_stats, "asin", "left")


def estimate_salesrank(
    product: DataFrame, review: DataFrame, product_similar: DataFrame
) -> DataFrame:
    """Estimate (asin, log_salesrank) by ridge regression for products without a positive rank."""
    feature_exprs = {
        "log_reviews": F.log1p("n_reviews"),
        "log_reviews_squared": F.log1p("n_reviews") ** 2,
        "unreviewed": F.isnull("n_reviews"),
        "rating": F.col("rating"),
        "unrated": F.isnull("rating"),
        "log_outgoing": F.log1p("n_outgoing"),
        "log_incoming": F.log1p("n_incoming"),
        "neighbour_rank": F.col("neighbour_rank"),
        "no_ranked_neighbour": F.isnull("neighbour_rank"),
    }
    numeric_exprs = {
        name: F.coalesce(expr.cast("double"), F.lit(0.0))
        for name, expr in feature_exprs.items()
    }
    features, metrics = materialize_with_metrics(
        _build_salesrank_features(product, review, product_similar).withColumns(
            numeric_exprs
        ),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if metrics["lowest"] == metrics["highest"]:
        constant = F.lit(metrics["lowest"] or 0.0).alias("log_salesrank")
        return features.filter(F.isnull("label")).select("asin", constant)

    group_hasher = FeatureHasher(
        numFeatures=GROUP_SLOTS,
        inputCols=["group_id"],
        categoricalCols=["group_id"],
        outputCol="group",
    )
    assembler = VectorAssembler(
        inputCols=[*feature_exprs, "group"], outputCol="features"
    )
    assembled = assembler.transform(group_hasher.transform(features))
    model = LinearRegression(regParam=0.001, solver="normal").fit(
        assembled.filter(F.isnotnull("label"))
    )
    estimate = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(metrics["highest"]))
    predictions = model.transform(assembled.filter(F.isnull("label")))
    return predictions.select("asin", estimate.alias("log_salesrank"))
