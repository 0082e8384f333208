"""Queries that run each operator on a folder's ``documents``, ``benchmark``, ``pages`` and ``conversations`` tables.

When an operator's output is as large as the corpus, the query returns counts and digests instead, which can be used
to compare runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.llm import chat, quality_rules, text_measures, token_store, warc
from playmill.llm.decontamination import Decontaminator
from playmill.llm.language_model import score_documents
from playmill.llm.length_buckets import pack_documents
from playmill.llm.secret_examples import generate_starter_findings
from playmill.llm.secret_scan import SecretScanner, load_tokenizer_words, train_scanner
from playmill.llm.simhash import near_duplicate_groups
from playmill.llm.spans import total_span_length
from playmill.llm.substring_dedup import deduplicate_substrings
from playmill.llm.tasks import (
    ensure_parallelism,
    materialize_compressed,
    text_or_empty,
    utf8,
)
from playmill.llm.tokenizing import tokenizer_path
from playmill.sources import scratch

# The end-of-sequence token id appended to every tokenised document.
END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, folder, "documents"))


def _cast_to_bigint(**columns: Column) -> list[Column]:
    return [column.cast("bigint").alias(name) for name, column in columns.items()]


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the documents, selected by id hash."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    corpus = score_documents(_read_documents(spark, sf_dir), is_training)
    train_tokens = _cast_to_bigint(train_tokens=F.lit(corpus.train_tokens))
    return corpus.scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        *train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def starter_scanner(spark: SparkSession) -> SecretScanner:
    """Train a secret scanner on the starter findings, using the word tokenizer's vocabulary as its dictionary."""
    dictionary = load_tokenizer_words(spark, tokenizer_path())
    return train_scanner(generate_starter_findings(spark, dictionary), dictionary)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, secret spans and redacted text."""
    scanned = starter_scanner(spark).scan(_read_documents(spark, sf_dir), path="source")
    counts = _cast_to_bigint(
        n_candidates=F.size("candidates"), n_secrets=F.size("secrets")
    )
    return scanned.select("doc_id", *counts, "secrets", "redacted")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and training target text, reconstructed from its examples."""
    examples = chat.expand_replies(turns, keep_unanswered=True)
    conversations = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("whole"),
        F.sort_array(
            F.collect_list(F.struct("n_turns", chat.trained_text().alias("text")))
        ).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    parsed = conversations.withColumns(
        {
            "turns": chat.parse_turns(F.col("whole")),
            "loss": F.concat_ws("", "replies.text"),
        }
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        *_cast_to_bigint(n_turns=F.size("turns")),
        F.sha2(F.concat_ws("", serialized_turns), 256).alias("turns_sha256"),
        *_cast_to_bigint(loss_chars=F.length("loss")),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matching items."""
    report = Decontaminator(read_table(spark, sf_dir, "benchmark")).report(
        _read_documents(spark, sf_dir)
    )
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        *_cast_to_bigint(n_items=F.size("items")),
        digest,
        "contaminated",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip pages through a WARC archive and return each page's record type, payload size and digest."""
    folder = scratch.create_scratch_folder(spark, "archive")
    warc.write_warc(read_table(spark, sf_dir, "pages"), folder)
    metrics = [
        *_cast_to_bigint(payload_bytes=F.length("payload")),
        F.sha1("payload").alias("payload_digest"),
    ]
    records = materialize_compressed(
        warc.read_warc(spark, folder).select(
            "page_id", "record_id", "record_type", "refers_to", *metrics
        )
    )
    resolved = warc.resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    )
    payload_columns = [
        F.coalesce(f"original.{name}", name).alias(name)
        for name in ("payload_bytes", "payload_digest")
    ]
    return resolved.select(
        "page_id",
        *payload_columns,
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it is too short or repetitive, and whether it passes all rules."""
    documents = _read_documents(spark, sf_dir).select(
        "doc_id", text_or_empty().alias("text")
    )
    text, words = F.col("text"), F.col("words")
    metrics = _cast_to_bigint(
        n_words=F.size(words),
        word_chars=text_measures.count_characters(words),
        n_symbols=text_measures.count_matches(text, text_measures.SYMBOLS),
        n_dup_lines=text_measures.count_duplicates(text_measures.lines(text)),
        n_repeat_words=text_measures.count_repeated_words(words),
    )
    metrics_df = documents.withColumn("words", text_measures.words(text)).select(
        "doc_id", "text", *metrics
    )
    # The base rules' metrics are already reported for every document, so avoid recomputing them in the cascade.
    n_words = F.col("n_words")
    base_failed = (n_words < quality_rules.MIN_WORDS) | quality_rules.is_repetitive(
        F.col("n_repeat_words"), n_words
    )
    style_passed = (
        quality_rules.plan_cascade(documents, quality_rules.STYLE_RULES)
        .rejected_by()
        .isNull()
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & style_passed}
    ).drop("text")


def stored_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip documents through a grammar-compressed token store and return their offsets, lengths and checksums."""
    folder = scratch.create_scratch_folder(spark, "tokens")
    token_store.write_tokens(
        read_table(spark, sf_dir, "documents"), folder, tokenizer_path(), end_id=END_ID
    )
    return token_store.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def removed_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate substrings of 100 or more bytes, returning per-document counts and a digest of the remaining text."""
    deduplicated = deduplicate_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), length=100
    )
    counts = _cast_to_bigint(
        n_bytes=F.length(utf8()),
        n_removed=total_span_length(F.col("removed")),
        n_spans=F.size("removed"),
    )
    return deduplicated.select(
        "doc_id", *counts, F.sha2("kept", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        _read_documents(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def length_bucketed_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token sequences with their bucket, batch and slot assignments."""
    return pack_documents(
        _read_documents(spark, sf_dir), tokenizer_path(), end_id=END_ID
    )
