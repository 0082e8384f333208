"""Pipeline tests on a synthetic corpus with one case per stage. The credential is fake."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import documents, generate_text
from tests.llm.test_token_store import reference_token_ids

BENCHMARK_ITEM = generate_text("item", 30)
LEAKED_SECRET = 'token = "9f3c07d1b2e84a65c0d7f19e3b5a82c4d6e0f7a1"'


def write_tables(spark, data_dir, rows):
    docs_df = documents(spark, rows).withColumns(
        {
            "source": F.lit(None).cast("string"),
            "n_chars": F.length("text").cast("bigint"),
        }
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (1, generate_text(1, 100)),
        (2, generate_text(2, 40_000)),
        (None, generate_text(3, 100)),
    ]
    secret_doc = (3, generate_text(4, 100) + LEAKED_SECRET)
    contaminated = [(4, generate_text(5, 100) + BENCHMARK_ITEM)]
    duplicates, low_quality = [clean[0], (5, f" {clean[0][1]}")], [
        (6, None),
        (7, ""),
        (8, generate_text(6, 100).replace(" ", "### ")),
    ]
    data_dir = write_tables(
        spark, tmp_path, [*clean, secret_doc, *contaminated, *duplicates, *low_quality]
    )
    expected_final = [*clean, (3, generate_text(4, 100) + 'token = "[SECRET]"')]
    expected_by_stage = [
        [*clean, secret_doc, *contaminated, *duplicates],
        [*clean, secret_doc, *contaminated],
        [*clean, secret_doc],
        expected_final,
    ]

    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        assert_rows(
            docs_df.select("doc_id", "text", "n_chars"),
            [(*row, len(row[1])) for row in expected],
        )

    token_counts = dict(
        collect_rows(
            corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("n_tokens")
        )
    )
    assert token_counts == {
        doc_id: len(reference_token_ids([text])[0]) for doc_id, text in expected_final
    }


def test_handles_empty_corpus(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])), [])
