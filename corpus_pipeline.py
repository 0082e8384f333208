"""Pipeline that turns raw documents into training batches.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory with ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the previous stage's
full output from Parquet, so losing an executor recomputes part of one stage at most. Every stage except the last
preserves its input columns, whatever their names, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.llm.decontamination import Decontaminator
from playmill.llm.length_buckets import pack_documents
from playmill.llm.quality_rules import plan_cascade
from playmill.llm.queries import END_ID, read_table, starter_scanner
from playmill.llm.secret_scan import REDACTED
from playmill.llm.simhash import drop_near_duplicates
from playmill.llm.tasks import ensure_parallelism
from playmill.llm.tokenizing import tokenizer_path
from playmill.session import build_session
from playmill.sources import scratch

logger = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return plan_cascade(docs).filter(ensure_parallelism(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents with no words are kept."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the affected rows. Keeps all rows, even with null text."""
    redacted_df = starter_scanner(spark).redact(docs, path="source")
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, treating null text as empty, and pack the sequences into length-bucketed batches."""
    return pack_documents(docs, tokenizer_path(), end_id=END_ID)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the resulting token sequences, each with its bucket, batch and slot."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch.create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch.scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s gave %d rows", name, docs.count())
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed sequences")
    arguments = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    run(build_session(), arguments.tables).write.parquet(arguments.output)
