"""Logistic regression model that predicts whether a review recommends its game."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.nulls import not_null
from playmill.functions.numbers import clip
from playmill.operators.sizing import materialize_unless_small
from playmill.operators.skew import lookup_join
from playmill.sources.scratch import materialize

# Smoothing prior: a pseudo-count of reviews at the base rate, added to each game's and user's history.
PRIOR_REVIEWS = 5

_RESULT_COLUMNS = ("review_id", "app_id", "user_id", "is_recommended")
_MAX_PROBABILITY = 1 - 1e-4


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _build_profiles(
    key: str, dimension: DataFrame, history: DataFrame, prefix: str
) -> DataFrame:
    """Return one row per key with the maximum of each ``dimension`` column and the total and positive label counts."""
    attributes = [F.max(name).alias(name) for name in dimension.columns if name != key]
    label_counts = [
        F.count("label").alias(f"{prefix}_verdicts"),
        F.sum("label").alias(f"{prefix}_positive"),
    ]
    combined = dimension.unionByName(
        history.select(key, "label"), allowMissingColumns=True
    )
    return materialize_unless_small(
        combined.filter(not_null(key)).groupBy(key).agg(*attributes, *label_counts)
    )


def _build_features(base_rate: float) -> dict[str, Column]:
    """Return the feature expressions by name. All are bounded and non-null."""

    def target_encode(prefix: str) -> Column:
        # Leave-one-out: exclude a training row's own label, so the feature means the same at prediction time.
        review_count = F.col(f"{prefix}_verdicts") - F.col("label").isNotNull().cast(
            "int"
        )
        positive_count = F.col(f"{prefix}_positive") - F.coalesce("label", F.lit(0.0))
        return _log_odds(
            (positive_count + PRIOR_REVIEWS * base_rate)
            / (review_count + PRIOR_REVIEWS)
        )

    approval_features = {
        "game_record": target_encode("game"),
        "user_record": target_encode("user"),
        "stated_approval": _log_odds(clip(F.col("positive_ratio") / 100, 0.02, 0.98)),
    }
    numeric_columns = ("hours", "helpful", "funny", "price_final", "products")
    return {
        **{
            name: F.coalesce(value, _log_odds(F.lit(base_rate)))
            for name, value in approval_features.items()
        },
        **{
            f"log_{name}": F.coalesce(F.log1p(clip(name, 0, 10_000)), F.lit(0.0))
            for name in numeric_columns
        },
        "lacks_hours": F.isnull("hours").cast("double"),
    }


def _fit(examples: DataFrame, feature_names: list[str]) -> Column:
    """Train on the labelled rows and return the probability as a plain column expression."""
    vectors = examples.select(
        "label", array_to_vector(F.array(*feature_names)).alias("features")
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(vectors)
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(feature_names, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict_verdicts(
    reviews: DataFrame, games: DataFrame, users: DataFrame, learn_before: str
) -> DataFrame:
    """Train on reviews dated before ``learn_before`` and predict the recommendation ``probability`` of the rest.

    Labels of the scored reviews never leak into the features or the training set.
    """
    is_training = F.col("date") < F.lit(learn_before).cast("timestamp_ntz")
    valid_reviews = reviews.filter(not_null("date", "is_recommended"))
    valid_reviews = valid_reviews.withColumn(
        "label", F.when(is_training, F.col("is_recommended").cast("double"))
    )
    history = valid_reviews.filter(is_training)
    training_count, positive_count = history.agg(
        F.count("*"), F.count_if("is_recommended")
    ).first()
    base_rate = (positive_count + 1) / (training_count + 2)

    game_profiles = _build_profiles(
        "app_id",
        games.select("app_id", "positive_ratio", "price_final"),
        history,
        "game",
    )
    user_profiles = _build_profiles(
        "user_id", users.select("user_id", "products"), history, "user"
    )
    joined = lookup_join(valid_reviews, game_profiles, "app_id", "left")
    joined = lookup_join(
        joined, user_profiles, "user_id", "left", keys_from=valid_reviews
    )
    features = _build_features(base_rate)
    examples = materialize(
        joined.withColumns(features).select(*_RESULT_COLUMNS, "label", *features)
    )

    probability = (
        _fit(examples.filter(not_null("label")), list(features))
        if 0 < positive_count < training_count
        else F.lit(base_rate)
    )
    clipped = clip(probability, 1 - _MAX_PROBABILITY, _MAX_PROBABILITY)
    return examples.filter(F.isnull("label")).select(
        *_RESULT_COLUMNS, clipped.alias("probability")
    )
