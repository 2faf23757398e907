"""Test the quality ledger against a Python reference and handwritten cases. All texts are synthetic."""

import re

import pytest

from crowdtone.llm import jobs, quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_prose,
    make_words,
)
from tests.support import get_executed_plan, rows

CLEAN_TEXT = make_prose(1, 120)
UPPERCASE_TEXT = CLEAN_TEXT.upper()
EXPECTED_REJECTION_REASONS = {
    CLEAN_TEXT: "",
    make_prose(2, 50): "",
    f"{CLEAN_TEXT} Take out the trash.": "",
    make_prose(2, 49): "too_short",
    " ".join(make_words(3, 30) * 2): "repeated_phrases",
    " ".join(f"{word}#" for word in make_words(4, 60)): "many_symbols",
    "\n".join(
        f"{word} {word}s\nmenu\nhome" for word in make_words(5, 30)
    ): "repeated_lines",
    " ".join(word * 3 for word in make_words(6, 60)): "odd_word_length",
    " ".join(str(10_000 + 7 * n) for n in range(60)): "few_letters",
    UPPERCASE_TEXT: "shouting",
    f"You stupid, stupid reader. {CLEAN_TEXT}": "insulting",
    f"IDIOT! MORON! {UPPERCASE_TEXT}": "shouting,insulting",
}


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.build_ledger(
        documents(spark, list(enumerate(EXPECTED_REJECTION_REASONS)))
    )


def compute_reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(" ".join(words[start : start + 3]), []).append(start)
    repeated_positions = {
        start + offset
        for starts in trigram_starts.values()
        if starts[1:]
        for start in starts
        for offset in (0, 1, 2)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_edge_case_metrics_match_python_reference(spark, odd_data):
    quality_df = jobs.judge_quality(spark, odd_data)
    assert rows(quality_df, *quality_df.columns[:7]) == sort_rows(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (True, True) not in rows(quality_df, "base_failed", "kept")


def test_overlapping_trigrams_and_duplicate_lines_are_counted_once(spark):
    texts = ["a a a a", "a b c d a b c", "a b\n\n\na b\n a b\na b", "A b c a b c"]
    ledger = quality.build_ledger(documents(spark, list(enumerate(texts))))
    assert rows(ledger, "doc_id", "n_repeat_words", "n_dup_lines") == [
        (0, 4, 0),
        (1, 6, 0),
        (2, 8, 2),
        (3, 0, 0),
    ]


def test_apply_policy_reports_expected_rejection_reasons(ledger):
    expected = [
        (doc_id, reasons, not reasons)
        for doc_id, reasons in enumerate(EXPECTED_REJECTION_REASONS.values())
    ]
    assert (
        rows(quality.apply_policy(ledger), "doc_id", "rejected_by", "kept") == expected
    )


def test_ablation_counts_marginal_effect_of_each_rule(ledger):
    effects = {rule: stats for rule, *stats in rows(quality.ablate_rules(ledger))}
    assert effects["shouting"] == [True, 2, 1, 120]
    assert effects["too_short"] == [True, 1, 1, 49]
    effects = {
        rule: stats
        for rule, *stats in rows(quality.ablate_rules(ledger, quality.PROSE))
    }
    assert effects["shouting"] == [True, 2, 2, 242]
    assert effects["insulting"] == [False, 2, 1, 124]


def test_policy_comparison_requires_only_the_ledger(ledger):
    comparison_df = quality.compare_policies(ledger, baseline=quality.PROSE)
    assert rows(comparison_df.drop("words_kept")) == [
        (1, 10, 6, 0),
        (2, 4, 0, 0),
        (3, 3, 0, 1),
    ]
    assert set(
        rows(quality.ablate_rules(ledger.limit(0)), "n_failed", "n_decided")
    ) == {(0, 0)}


def test_filter_returns_rows_unchanged_and_computes_metrics_once(odd_docs):
    filtered_df = quality.filter_by_policy(odd_docs)
    assert rows(filtered_df) == [
        row for row in rows(odd_docs) if not compute_reference_metrics(row[1])[-1]
    ]
    assert filtered_df.columns == odd_docs.columns
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("array_distinct") == 1
    )


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_long"):
        quality.QualityPolicy(9, ("too_long",))
