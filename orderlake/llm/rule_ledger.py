"""A ledger of quality rules: every rule is evaluated once, policies come later.

The ledger keeps each document's measurements and one bit for each rule that it
fails. A policy is a versioned set of rules, that is, a bit mask; applying one,
comparing two or asking what a single rule costs needs no text, only the bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.measures import MEASURES, measure_texts


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when ``fails`` (SQL over the measures) is true.
    A rule keeps its bit for ever; a new threshold is a new rule with a new bit."""

    bit: int
    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    name: str
    version: int
    rules: tuple[str, ...]


RULES = (
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "n_dup_lines > 2 and n_dup_lines * 40 > n_words"),
    Rule(4, "capitals", "2 * n_capitals > word_chars"),
    Rule(5, "exclamations", "4 * n_exclamations > n_words"),
    Rule(6, "stutter", "5 * n_stuttered > n_words"),
    Rule(7, "word_length", "word_chars < 2 * n_words or word_chars > 25 * n_words"),
)

BASE = Policy("base", 1, ("few_words", "repeated_passages"))
PROSE = Policy(
    "prose", 1, ("few_words", "repeated_passages", "symbols", "repeated_lines", "capitals", "exclamations", "stutter", "word_length")
)


def rule_ledger(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, the measures and ``failed_bits`` (long) of every document.

    A null text is measured as an empty one and so fails ``few_words``. Repeated
    rows each get their line; an empty table gives an empty ledger.
    """
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(0).cast("long") for r in rules]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure_texts(documents).select("doc_id", *MEASURES, failed.alias("failed_bits"))


def policy_mask(policy: Policy, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the policy's rules; an unknown rule is an error."""
    bit = {r.name: r.bit for r in rules}
    return sum(1 << bit[name] for name in set(policy.rules))


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a line of the ledger fails none of the policy's rules."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def rule_ablation(ledger: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each rule of the policy: documents that fail it, and documents that only
    it rejects, which is how many more the policy would keep without the rule.

    The ledger is first summed to one row for each combination of bits.
    """
    mask = policy_mask(policy, rules)
    sums = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    named = F.array(
        *[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in rules if r.name in policy.rules]
    )
    each = sums.select("bits", "count", F.explode(named).alias("r"))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("only_this"),
    )
