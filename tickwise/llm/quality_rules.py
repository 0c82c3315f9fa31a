"""Quality rules kept as a bitmask ledger.

``rule_ledger`` scans every text once and stores its measurements with one bit
per failed rule. Policies are versioned sets of rules applied to the stored
bits, so changing a policy, or asking what a single rule costs, never reads
the texts again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.measures import measured_rows, text_measures


@dataclass(frozen=True)
class Rule:
    """Fails a text for which the SQL condition over its measurements holds."""

    name: str
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a text."""

    name: str
    version: int
    rules: tuple[str, ...]


# A rule's place in this list is its bit; append new rules, never reorder.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_runs", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("capitals", "10 * n_upper > 4 * (n_upper + n_lower)"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("shouting", "10 * n_marks > 2 * n_words"),
    Rule("long_words", "5 * n_long_words > n_words"),
)
BASE_POLICY = Policy("base", 1, ("too_few_words", "repeated_runs"))
WEB_POLICY = Policy("web", 1, tuple(rule.name for rule in RULES))


def policy_mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    names = [rule.name for rule in rules]
    return sum(1 << names.index(name) for name in policy.rules)


def rule_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measurements and ``failed_rules`` (one bit per rule) of every text.

    Null and empty texts have no words, so they fail ``too_few_words`` and no
    rule on shares. Rows are independent: repeated rows give repeated results.
    """
    return text_measures(docs).withColumn("failed_rules", failed_rules(rules))


def failed_rules(rules: Sequence[Rule] = RULES) -> Column:
    """One bit for every rule that a row of measurements fails."""
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    bits = [F.when(F.expr(rule.fails_if), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(rules)]
    failed = bits[0].cast("long")
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit.cast("long"))
    return failed


def passes(policy: Policy, rules: Sequence[Rule] = RULES):
    """Column: no rule of the policy failed."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def rule_ablation(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of the policy: texts that fail it, and texts that only it rejects.

    One aggregation over the stored bits gives all rules; the result has one
    row per rule, also for an empty ledger.
    """
    enforced = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy, rules)))
    places = [(i, rule.name) for i, rule in enumerate(rules) if rule.name in policy.rules]
    totals = ledger.agg(
        *[F.count_if(enforced.bitwiseAND(F.lit(1 << i)) != 0).alias(f"any_{i}") for i, _ in places],
        *[F.count_if(enforced == (1 << i)).alias(f"only_{i}") for i, _ in places],
    )
    rows = [
        F.struct(
            F.lit(policy.name).alias("policy"),
            F.lit(policy.version).alias("version"),
            F.lit(name).alias("rule"),
            F.col(f"any_{i}").alias("n_failed"),
            F.col(f"only_{i}").alias("n_rejected_alone"),
        )
        for i, name in places
    ]
    return totals.select(F.inline(F.array(*rows)))


def keep_good(docs: DataFrame, policy: Policy = WEB_POLICY) -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, with all their columns.

    Each row is judged where it lies, whatever its id.
    """
    return measured_rows(docs).withColumn("failed_rules", failed_rules()).where(passes(policy)).select("row.*")
