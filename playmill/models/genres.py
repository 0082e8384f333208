"""Models that represent games as tag vectors. Only the vocabulary and fitted weights are collected to the driver."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmill.operators.sizing import task_count, materialize_unless_small
from playmill.operators.skew import lookup_join
from playmill.plans.per_game import playtime_per_game, explode_tags, tag_sets
from playmill.session import create_local_dataframe
from playmill.sources.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

MAX_VOCABULARY = 1_000_000

# Restart k-means if it explains less than this fraction of the variance, up to MAX_KMEANS_RUNS runs in total.
MIN_EXPLAINED_VARIANCE = 0.08
MAX_KMEANS_RUNS = 8


def _with_tag_vectors(games: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add ``has_tag``, a sparse multi-hot vector, and also return the vocabulary in vector index order."""
    vectorizer = CountVectorizer(
        inputCol="tags", outputCol="has_tag", vocabSize=MAX_VOCABULARY + 1
    ).fit(games)
    vocabulary = vectorizer.vocabulary
    if len(vocabulary) > MAX_VOCABULARY:
        raise ValueError(
            f"There are more than {MAX_VOCABULARY} different tags; these don't look like a vocabulary"
        )
    return vectorizer.transform(games), vocabulary


def tag_effects(
    metadata: DataFrame, reviews: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Estimate each tag's ``playtime_factor`` with a ridge regression of per-game log playtime on all tags."""
    playtime = playtime_per_game(reviews.filter(F.col("hours") >= 0))
    games, label_stats = materialize_with_metrics(
        tag_sets(metadata)
        .join(playtime, "app_id")
        .select("tags", F.log1p("avg_hours").alias("label")),
        count=F.count("*"),
        spread=F.stddev_pop("label"),
    )
    game_counts = (
        explode_tags(games).groupBy("tag").agg(F.count("*").alias("game_count"))
    )
    if (label_stats["spread"] or 0.0) < 1e-6:
        return game_counts.withColumn("playtime_factor", F.lit(1.0))

    vectors, vocabulary = _with_tag_vectors(games)
    # Spark minimises the mean squared error and divides the penalty by the standard deviation of the labels.
    scaled_penalty = penalty * label_stats["spread"] / label_stats["count"]
    ridge = LinearRegression(
        featuresCol="has_tag",
        regParam=scaled_penalty,
        standardization=False,
        tol=1e-12,
        maxIter=1000,
    )
    weights = create_local_dataframe(
        metadata.sparkSession,
        tag=vocabulary,
        weight=ridge.fit(vectors).coefficients.toArray(),
    )
    return game_counts.join(weights, "tag").select(
        "tag", "game_count", F.exp("weight").alias("playtime_factor")
    )


def _fit_clusters(vectors: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, restarting with a new seed after a poor local optimum, and return the lowest-cost model."""
    repartitioned = vectors.repartition(
        task_count(vectors), "app_id"
    ).sortWithinPartitions("app_id")
    points = repartitioned.select("features").persist()
    try:
        point_count, centroid = points.agg(
            F.count("*"), Summarizer.mean(F.col("features"))
        ).first()
        single_cluster_cost = point_count * (1 - centroid.dot(centroid))
        models = []
        for seed in range(MAX_KMEANS_RUNS):
            # The block solver fails when there are fewer distinct points than clusters.
            models.append(
                KMeans(
                    k=num_clusters, seed=seed, maxIter=50, tol=5e-3, solver="row"
                ).fit(points)
            )
            cost = models[-1].summary.trainingCost
            logger.info(
                "Clustering %d cut the cost from %.1f to %.1f",
                seed,
                single_cluster_cost,
                cost,
            )
            if cost <= (1 - MIN_EXPLAINED_VARIANCE) * single_cluster_cost:
                break
        else:
            logger.warning(
                "None of %d clusterings explains %.0f%% of the spread",
                MAX_KMEANS_RUNS,
                100 * MIN_EXPLAINED_VARIANCE,
            )
    finally:
        points.unpersist()
    return min(models, key=lambda model: model.summary.trainingCost)


def _with_centroid_distance(games: DataFrame) -> DataFrame:
    """Compute each game's squared distance to its centroid as ``1 - 2 * dot(game, mean) + dot(mean, mean)``."""
    entries = explode_tags(games.withColumn("entry", 1 / F.sqrt(F.size("tags"))))
    entry = F.col("entry")
    mean = F.col("mean")
    cluster_window = Window.partitionBy("cluster_id")
    # Each game vector has unit norm, so a cluster's squared entries sum to its game count.
    centroids = (
        entries.groupBy("cluster_id", "tag")
        .agg(F.sum(entry).alias("total"), F.sum(entry * entry).alias("squares"))
        .select(
            "cluster_id",
            "tag",
            (F.col("total") / F.sum("squares").over(cluster_window)).alias("mean"),
        )
        .withColumn("mean_squared", F.sum(mean * mean).over(cluster_window))
    )
    distance = F.greatest(
        1 - 2 * F.sum(entry * mean) + F.max("mean_squared"), F.lit(0.0)
    )
    with_centroids = lookup_join(
        entries, materialize_unless_small(centroids), ["cluster_id", "tag"]
    )
    return with_centroids.groupBy("app_id", "cluster_id").agg(
        distance.alias("distance")
    )


def cluster_games(metadata: DataFrame, num_clusters: int = 12) -> DataFrame:
    """Run k-means on L2-normalized tag vectors; return each tagged game's ``cluster_id`` and centroid ``distance``."""
    games, metrics = materialize_with_metrics(tag_sets(metadata), count=F.count("*"))
    if not metrics["count"]:
        return _with_centroid_distance(games.withColumn("cluster_id", F.lit(0)))
    vectors = Normalizer(inputCol="has_tag", outputCol="features").transform(
        _with_tag_vectors(games)[0]
    )
    predictions = _fit_clusters(vectors, num_clusters).transform(vectors)
    return _with_centroid_distance(
        materialize(
            predictions.select(
                "app_id", "tags", F.col("prediction").alias("cluster_id")
            )
        )
    )
