"""Detect and redact credentials: a high-recall regex finds candidates and a random forest classifies them.

The forest is trained with MLlib and its trees are broadcast, so documents are scanned, scored and redacted within
their partitions, without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.llm.arrays import to_list_array
from playmill.llm.secret_features import Candidate, Featurizer, find_candidates
from playmill.llm.spans import replace_spans
from playmill.llm.tasks import apply_text_udf, text_or_empty, utf8, unnest_with_results
from playmill.session import create_local_dataframe
from playmill.sources import files, scratch

REDACTED = "[SECRET]"

_CANDIDATES_TYPE = "array<struct<start: bigint, end: bigint, probability: double>>"


@dataclass(frozen=True)
class Forest:
    """A random forest as flat node arrays. Leaves point to themselves; ``shares`` is each node's secret probability."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, model: RandomForestClassificationModel) -> Forest:
        """Build a forest from an MLlib model by saving it and reading back its node table."""
        with scratch.scope():
            model_path = f"{scratch.create_scratch_folder(spark, 'forest')}/model"
            model.save(model_path)
            nodes_df = spark.read.parquet(f"{model_path}/data").select(
                "treeID", "nodeData.*"
            )
            nodes = nodes_df.select(
                "treeID",
                "id",
                "leftChild",
                "rightChild",
                "split.featureIndex",
                F.coalesce(
                    F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)
                ).alias("threshold"),
                (
                    F.get("impurityStats", 1)
                    / (F.get("impurityStats", 0) + F.get("impurityStats", 1))
                ).alias("share"),
            ).toArrow()
        sorted_nodes = nodes.sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        ).drop_columns("treeID")
        ids, lefts, rights, features, thresholds, probabilities = (
            column.to_numpy() for column in sorted_nodes.columns
        )
        indices = np.arange(len(ids))
        lefts, rights = (
            np.where(child < 0, indices, indices - ids + child)
            for child in (lefts, rights)
        )
        return cls(
            indices[ids == 0], features, thresholds, lefts, rights, probabilities
        )

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return the secret probability for each feature vector, averaged over all trees."""
        nodes = np.tile(self.roots, (len(vectors), 1))
        rows = np.arange(len(vectors))[:, None]
        while (self.lefts[nodes] != nodes).any():
            goes_left = vectors[rows, self.features[nodes]] <= self.thresholds[nodes]
            nodes = np.where(goes_left, self.lefts[nodes], self.rights[nodes])
        return self.shares[nodes].mean(axis=1)


def _score_candidates(
    model: Broadcast[tuple[Featurizer, Forest]], texts: pa.Array, paths: pa.Array
) -> pa.Array:
    featurizer, forest = model.value
    matches_by_doc = [
        list(find_candidates(*document))
        for document in zip(texts.to_pylist(), paths.to_pylist(), strict=True)
    ]
    all_matches = [match for matches in matches_by_doc for match in matches]
    scored = {
        "start": np.array([start for start, _, _ in all_matches], np.int64),
        "end": np.array([end for _, end, _ in all_matches], np.int64),
        "probability": forest.probabilities(
            np.array(
                [featurizer.describe(candidate) for _, _, candidate in all_matches]
            )
        ),
    }
    return to_list_array(
        pa.record_batch(scored).to_struct_array(),
        np.array([len(matches) for matches in matches_by_doc]),
    )


@dataclass(frozen=True)
class SecretScanner:
    """Scans the ``text`` column, classifying candidates with a probability of at least ``threshold`` as secrets.

    Null or empty text has no candidates and is left unchanged. A null path is treated as empty. Each row is scanned
    independently and in full, so duplicate rows get the same result. Other columns pass through unless a result
    column has the same name. Empty input returns no rows.
    """

    model: Broadcast[tuple[Featurizer, Forest]]
    threshold: float = 0.5

    def _judged(self, documents: DataFrame, path: str | None) -> DataFrame:
        paths = text_or_empty(path) if path else F.lit("")
        candidates = apply_text_udf(
            partial(_score_candidates, self.model), _CANDIDATES_TYPE, utf8(), paths
        )
        scored = documents.select(
            F.struct("*").alias("row"), candidates.alias("candidates")
        )
        return scored.withColumn(
            "secrets",
            F.filter(
                "candidates", lambda candidate: candidate.probability >= self.threshold
            ),
        )

    @staticmethod
    def _redacted() -> Column:
        return replace_spans(
            F.col("row.text").cast("binary"), F.col("secrets"), REDACTED
        ).cast("string")

    def scan(self, documents: DataFrame, path: str | None = None) -> DataFrame:
        """Return each document with its ``candidates``, the ``secrets`` among them and its ``redacted`` text.

        Both arrays contain the ``start`` and ``end`` byte offsets and the ``probability``, never the value itself.
        ``path`` is the name of the column holding each document's source path.
        """
        results = {
            "candidates": F.col("candidates"),
            "secrets": F.col("secrets"),
            "redacted": self._redacted(),
        }
        return unnest_with_results(self._judged(documents, path), **results)

    def redact(self, documents: DataFrame, path: str | None = None) -> DataFrame:
        """Return all documents with each secret in ``text`` replaced by ``[SECRET]``."""
        row = F.col("row").withField("text", self._redacted())
        return self._judged(documents, path).select(row.alias("row")).select("row.*")


def load_tokenizer_words(spark: SparkSession, tokenizer: str) -> list[str]:
    """Load whole ASCII words from a tokenizer with end-of-word markers, to approximate a common-word dictionary."""
    vocabulary = json.loads(files.read_text(spark, tokenizer))["model"]["vocab"]
    words = (
        token.removesuffix("</w>") for token in vocabulary if token.endswith("</w>")
    )
    return sorted(
        word for word in words if len(word) > 3 and word.isascii() and word.isalpha()
    )


def train_scanner(
    findings: DataFrame,
    dictionary: Iterable[str],
    *,
    num_trees: int = 40,
    max_depth: int = 12,
    max_findings: int = 100_000,
) -> SecretScanner:
    """Train a scanner on findings with ``value``, ``before`` and ``after`` context, ``path`` and ``is_secret``.

    Uses at most ``max_findings`` distinct findings, sampled by hash. Findings without a value or label are dropped,
    and other nulls are treated as empty strings. Both secrets and non-secrets must be present.
    """
    spark = findings.sparkSession
    text_columns = [text_or_empty(name).alias(name) for name in Candidate._fields]
    valid_findings = findings.select(
        *text_columns, F.col("is_secret").cast("boolean")
    ).filter("value != '' AND is_secret IS NOT NULL")
    sample = (
        valid_findings.distinct()
        .orderBy(F.xxhash64(*valid_findings.columns))
        .limit(max_findings)
    )
    labelled = [(Candidate(*row[:-1]), row.is_secret) for row in sample.collect()]
    if len({is_secret for _, is_secret in labelled}) < 2:
        raise ValueError(
            "Training needs both findings that are secrets and findings that aren't"
        )
    featurizer = Featurizer(dictionary, labelled)
    training_df = create_local_dataframe(
        spark,
        features=[featurizer.describe(candidate) for candidate, _ in labelled],
        label=[float(is_secret) for _, is_secret in labelled],
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="onethird", seed=0
    )
    model = classifier.fit(
        training_df.withColumn("features", array_to_vector(F.col("features")))
    )
    return SecretScanner(
        spark.sparkContext.broadcast((featurizer, Forest.of(spark, model)))
    )
