"""Document quality rules, with results stored in a ledger of failure bitmasks.

Each text is scanned once to compute its metrics and set one bit per failed rule.
Policies are versioned masks over those bits, so changing a policy, comparing policies, or running a
rule ablation needs only the ledger, which takes a few dozen bytes per document.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from crowdtone.llm.batches import ship_package
from crowdtone.llm.documents import WORD_PATTERN, select_texts_with_rows, select_texts
from crowdtone.session import resolve_output_folder

# Common English insults. Pass a custom list for other languages or stricter filtering.
INSULTS = tuple(
    "asshole bastard bitch clown cretin dimwit disgusting dumbass halfwit idiot imbecile jerk loser "
    "moron pathetic scum scumbag stupid trash vermin worthless".split()
)


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate on the text metrics. Stored ledgers depend on its bit, so a changed rule needs a new bit."""

    bit: int
    name: str
    fails_if: str


RULES = (
    QualityRule(0, "too_short", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "many_symbols", "10 * n_symbols > n_words"),
    QualityRule(3, "repeated_lines", "2 * n_dup_lines > n_lines"),
    QualityRule(
        4, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    QualityRule(5, "few_letters", "10 * n_non_letters > 3 * word_chars"),
    QualityRule(6, "shouting", "2 * n_capitals > word_chars - n_non_letters"),
    QualityRule(7, "insulting", "n_insults >= 2"),
)
_RULE_MASKS = {rule.name: 1 << rule.bit for rule in RULES}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass to be kept."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - _RULE_MASKS.keys():
            raise ValueError(f"Unknown rules: {', '.join(sorted(unknown))}")

    def objections(self) -> Column:
        """Return a ledger row's failure bits, masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(
            sum(_RULE_MASKS[name] for name in set(self.rules))
        )

    def keeps(self) -> Column:
        return self.objections() == 0


MINIMAL = QualityPolicy(1, ("too_short", "repeated_phrases"))
PROSE = QualityPolicy(
    2,
    (
        *MINIMAL.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
    ),
)
CIVIL_PROSE = QualityPolicy(3, (*PROSE.rules, "insulting"))
POLICIES = (MINIMAL, PROSE, CIVIL_PROSE)


def build_ledger(
    docs: DataFrame, output: str | None = None, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Write and return ``doc_id``, the text metrics and ``failure_bits`` for every row of ``docs``.

    ``output`` must be a new folder. Rows are evaluated independently, so null and duplicate ids do not
    affect the result. A null or empty text has all-zero metrics and fails ``too_short``.
    """
    path = resolve_output_folder(docs.sparkSession, output)
    _evaluate_rules(select_texts(docs), insults).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(ledger: DataFrame, policy: QualityPolicy = CIVIL_PROSE) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``rejected_by`` (the names of the policy's rules that the row fails)."""
    failed_rule_names = [
        F.when(_fails_rule(policy.objections(), rule), rule.name) for rule in RULES
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": F.lit(policy.version),
            "rejected_by": F.concat_ws(",", *failed_rule_names),
        }
    )


def filter_by_policy(
    docs: DataFrame,
    policy: QualityPolicy = CIVIL_PROSE,
    insults: Sequence[str] = INSULTS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, unchanged. Rules are evaluated per row, without a shuffle."""
    return (
        _evaluate_rules(select_texts_with_rows(docs), insults)
        .filter(policy.keeps())
        .select("row.*")
    )


def ablate_rules(ledger: DataFrame, policy: QualityPolicy = CIVIL_PROSE) -> DataFrame:
    """For each rule, count the documents that fail it and its marginal impact in documents and words.

    The marginal impact is what removing the rule would recover if it is in the policy, or what adding it would drop.
    """

    def rule_stats(rule: QualityRule) -> Column:
        failed = _fails_rule(F.col("failure_bits"), rule)
        is_only_failure = failed & (
            policy.objections().bitwiseAND(~_RULE_MASKS[rule.name]) == 0
        )
        return F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.name in policy.rules).alias("in_policy"),
            _sum_if("n_docs", failed).alias("n_failed"),
            _sum_if("n_docs", is_only_failure).alias("n_decided"),
            _sum_if("n_words", is_only_failure).alias("words_decided"),
        )

    return (
        _aggregate_by_failure_bits(ledger)
        .agg(F.array(*map(rule_stats, RULES)).alias("rows"))
        .select(F.inline("rows"))
    )


def compare_policies(
    ledger: DataFrame,
    baseline: QualityPolicy,
    policies: Sequence[QualityPolicy] = POLICIES,
) -> DataFrame:
    """For each policy, count the documents and words kept, and the documents gained and lost versus ``baseline``."""

    def policy_stats(policy: QualityPolicy) -> Column:
        return F.struct(
            F.lit(policy.version).alias("policy_version"),
            _sum_if("n_docs", policy.keeps()).alias("n_kept"),
            _sum_if("n_words", policy.keeps()).alias("words_kept"),
            _sum_if("n_docs", policy.keeps() & ~baseline.keeps()).alias("n_gained"),
            _sum_if("n_docs", ~policy.keeps() & baseline.keeps()).alias("n_lost"),
        )

    return (
        _aggregate_by_failure_bits(ledger)
        .agg(F.array(*map(policy_stats, policies)).alias("rows"))
        .select(F.inline("rows"))
    )


def _evaluate_rules(texts: DataFrame, insults: Sequence[str]) -> DataFrame:
    """Replace ``text`` with its metrics and failure bits."""
    ship_package(texts.sparkSession)
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            "n_repeat_words": _count_repeat_words(F.col("text").cast("binary")),
        }
    )
    lowercase_words = F.split(F.lower("text"), r"\P{L}+")
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("lines"),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_insults": F.size(
            F.filter(lowercase_words, lambda word: word.isin(*map(str.lower, insults)))
        ),
    }
    # A generator expression stops the optimizer from inlining a metric into every rule of a downstream filter.
    metric_columns = F.inline(
        F.array(
            F.struct(
                *[value.cast("long").alias(name) for name, value in metrics.items()]
            )
        )
    )
    bits = [F.shiftleft(F.expr(rule.fails_if).cast("long"), rule.bit) for rule in RULES]
    return tokenized.select(*texts.drop("text").columns, metric_columns).withColumn(
        "failure_bits", reduce(operator.add, bits)
    )


@F.arrow_udf(LongType())
def _count_repeat_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text that are covered by a word trigram occurring more than once in that text."""

    def count_repeats(words: list[bytes]) -> int:
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        return len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )

    return pa.array([count_repeats(text.as_py().split()) for text in texts], pa.int64())


def _aggregate_by_failure_bits(ledger: DataFrame) -> DataFrame:
    """Aggregate document and word counts for each combination of failed rules."""
    return ledger.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _fails_rule(bits: Column, rule: QualityRule) -> Column:
    return bits.bitwiseAND(_RULE_MASKS[rule.name]) != 0


def _sum_if(column: str, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))
