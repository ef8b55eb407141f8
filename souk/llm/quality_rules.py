"""Quality rules as a ledger: every rule is judged once and its failures are kept as bits.

A policy is a set of rules. Applying one, changing it later, or asking what
each of its rules contributes are bit operations on the stored ledger; the
texts are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import read_table
from .text_measures import measured

# The condition under which a text fails each rule. A rule keeps its bit for good: new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "2 * n_upper > word_chars and n_words >= 10",
    "exclamations": "4 * n_shouts > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines and n_dup_lines >= 3",
    "stutter": "10 * n_stutters > n_words",
    "word_length": "word_chars > 25 * n_words",
}
POLICIES = {
    "base": ["few_words", "repeated_windows"],
    "v1": ["few_words", "repeated_windows", "symbols", "shouting", "exclamations", "repeated_lines", "stutter", "word_length"],
}


def rule_mask(rules: list[str]) -> int:
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in rules)


def rule_ledger(documents: DataFrame) -> DataFrame:
    """doc_id, the measurements, and ``failures``: one bit for each rule that the text fails.

    Null, empty and blank texts have no words and so fail ``few_words``.
    """
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(RULES.values())]
    return measured(documents).withColumn("failures", sum(bits[1:], bits[0]).cast("bigint"))


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only this rule rejects (kept without it)."""
    mask = rule_mask(POLICIES[policy])
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    counts = ledger.groupBy(failed.alias("failures")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).alias("bit")) for r in POLICIES[policy]]))
    return (
        counts.select("failures", "n", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's rule measurements, whether it fails the base policy, and whether the full policy keeps it."""
    return rule_ledger(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("base").alias("base_failed"), (~fails("v1")).alias("kept"), "failures",
    )
