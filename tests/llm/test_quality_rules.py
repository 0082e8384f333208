"""Test text quality metrics against a Python reference, and the rule cascade's filtering and ordering."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from playmill.llm import queries
from playmill.llm.quality_rules import (
    PROSE_RULES,
    RuleCascade,
    Rule,
    CascadeStep,
    order_rules,
    plan_cascade,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    generate_text,
    read_snapshot_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def build_cascade(*rules):
    return RuleCascade([CascadeStep(rule, 1.0, 0.0) for rule in rules])


def test_metrics_match_reference_for_edge_case_documents(spark, tmp_path):
    ngram = "1 2 3 4 5 6 7 8"
    edge_cases = [
        ngram,
        "a " * 8,
        "a " * 9,
        f"{ngram} x {ngram}",
        "x\n\nx\n \n \nx\r\n<#>",
        generate_text(1, 19),
        generate_text(1, 20),
    ]
    rows = [*make_edge_case_documents(), *enumerate(edge_cases, start=100)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.quality_verdicts(spark, str(tmp_path))
    assert_rows(
        result_df.drop("kept"),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_rejects_its_target_defect_and_accepts_prose(spark):
    prose = generate_text(1, 120)
    # One deliberately low-quality text per rule.
    invalid_texts = {
        "few_words": generate_text(1, 19),
        "repeated_passages": prose.replace("\n", " ") * 2,
        "repeated_lines": "".join(f"{i}\nthe same line again\n" for i in range(30)),
        "stutter": " ".join(word for word in prose.split() for _ in range(3)),
        "symbols": prose.replace(" ", " | "),
        "upper_case": prose.upper(),
        "few_letters": " ".join(str(i * 7919) for i in range(100)),
        "odd_words": " ".join(prose.replace(" ", "")),
    }
    df = documents(
        spark,
        [
            (0, prose),
            *enumerate((invalid_texts[rule.name] for rule in PROSE_RULES), start=1),
        ],
    )
    violations = dict(
        collect_rows(
            df.select(
                "doc_id",
                F.array(*(rule.rejects(F.col("text")) for rule in PROSE_RULES)),
            )
        )
    )
    assert not any(violations[0])
    assert all(violations[i + 1][i] for i in range(len(PROSE_RULES)))
    for cascade in (plan_cascade(df), build_cascade(*reversed(PROSE_RULES))):
        assert_rows(cascade.filter(df), collect_rows(df.filter("doc_id = 0")))


def test_orders_rules_by_marginal_rejections_per_second():
    rules = [Rule(name, F.isnull) for name in ("slow", "cheap", "redundant", "other")]
    outcomes = [
        ([True, True, True, False], 40),
        ([True, False, False, True], 10),
        ([False] * 4, 50),
    ]
    steps = order_rules(rules, [100.0, 1.0, 2.0, 4.0], outcomes).steps
    assert [step.rule.name for step in steps] == ["cheap", "other", "redundant", "slow"]
    assert [step.selectivity for step in steps] == [0.4, 10 / 60, 0, 0]


def test_plan_cascade_puts_cheaper_rule_first_at_equal_selectivity(spark):
    costly = Rule(
        "costly",
        lambda text: (F.sha2(F.repeat(text, 3000), 256) != "")
        & (F.length(text) % 2 == 0),
    )
    cheap = Rule("cheap", lambda text: F.length(text) % 2 == 0)
    cascade = plan_cascade(
        documents(spark, [(i, generate_text(i, 100)) for i in range(200)]),
        [costly, cheap],
    )
    assert [step.rule for step in cascade.steps] == [cheap, costly]


def test_cascade_short_circuits_on_first_rejection(spark):
    raising_rule = Rule("trap", lambda text: F.assert_true(text != "").isNotNull())
    rejected_by = build_cascade(
        Rule("empty", lambda text: text == ""), raising_rule
    ).rejected_by()
    assert_rows(
        documents(spark, [(1, None), (2, "text")]).select("doc_id", rejected_by),
        [(1, "empty"), (2, None)],
    )


def test_empty_input(spark):
    assert_rows(plan_cascade(documents(spark, [])).filter(documents(spark, [])), [])


def test_quality_verdicts_query_matches_reference_and_labels(spark, medium_data):
    result_df = queries.quality_verdicts(spark, medium_data)
    assert_no_python_udfs(result_df)
    rows = read_snapshot_rows(medium_data, "documents", "doc_id", "text")
    assert_rows(
        result_df.drop("kept"),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        queries.read_table(spark, medium_data, "labels"), "doc_id"
    )
    pass_rates = dict(
        collect_rows(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
