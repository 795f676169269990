"""Apply quality rules as a short-circuit cascade, ordered by rejection rate per unit of cost.

Each rule's run time and rejection rate are profiled on a sample. The rules are then combined into
one CASE expression, so a document rejected by an early, cheap rule skips the later ones. Rule order
affects the run time and the reported rejection reason, but never whether a document is kept.

All steps use native DataFrame functions, and documents are never shuffled. Null text is treated as
empty and rejected as too short. Duplicate rows get the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    reflect,
    struct,
    when,
)

from listenlake.functions.common import bind
from listenlake.llm.columns import null_to_empty, split_words, unique_column_name
from listenlake.llm.text_signals import text_signals

Signals = Mapping[str, Column]


class QualityRule(NamedTuple):
    """A named rejection predicate over a document's `text_signals`."""

    name: str
    rejects: Callable[[Signals], Column]


class RuleEstimate(NamedTuple):
    """A rule's mean time per document and rejection rate, measured on a sample."""

    rule: QualityRule
    nanoseconds: float
    rejected: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected / max(self.nanoseconds, 1.0)


def min_value_rule(name: str, signal: str, minimum: int) -> QualityRule:
    return QualityRule(name, lambda signals: signals[signal] < minimum)


def max_percent_rule(name: str, signal: str, percent: int, of: str) -> QualityRule:
    return QualityRule(
        name, lambda signals: 100 * signals[signal] > percent * signals[of]
    )


TOO_SHORT = min_value_rule("too_short", "n_words", 50)
REPETITIVE = max_percent_rule("repetitive", "n_repeat_words", 50, of="n_words")
RULES = (
    TOO_SHORT,
    REPETITIVE,
    max_percent_rule("symbol_heavy", "n_symbols", 20, of="n_words"),
    max_percent_rule("repeated_lines", "n_dup_lines", 10, of="n_words"),
    max_percent_rule("run_on_words", "word_chars", 1500, of="n_words"),
    max_percent_rule("scattered_letters", "n_words", 50, of="word_chars"),
    max_percent_rule("shouting", "n_capitals", 40, of="word_chars"),
    max_percent_rule("mostly_digits", "n_digits", 40, of="word_chars"),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add `rejected_by`, the first rule in the cascade to reject `text`, and a `kept` flag.

    The signals named in `report` are also added as columns. They are computed for every document,
    so the rules reuse them at no extra cost.
    """
    estimates = profile_rules(documents, rules, report, sample_rows)
    ordered_rules = [estimate.rule for estimate in estimates]

    def evaluate_rules(signals: Signals) -> Column:
        reported = (signals[name].alias(name) for name in report)
        return struct(
            *reported, first_failing_rule(ordered_rules, signals).alias("rejected_by")
        )

    result_col = unique_column_name(documents, "verdict")
    # explode() blocks predicate pushdown, so filtering on a new column cannot re-evaluate the rules.
    evaluated = documents.withColumn(
        result_col, explode(array(_apply_to_signals(report, evaluate_rules)))
    )
    new_columns = {name: col(result_col)[name] for name in (*report, "rejected_by")}
    return evaluated.withColumns(
        {**new_columns, "kept": new_columns["rejected_by"].isNull()}
    ).drop(result_col)


def profile_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Profile each rule on about `sample_rows` documents; sort by descending rejection per cost.

    Rules are timed per row on the executors, so timings exclude scheduling and I/O. Rejection rates
    are smoothed, so rules that rejected nothing are ordered by cost.
    """
    nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rules(signals: Signals) -> Column:
        timings = (
            struct(nano_time, rule.rejects(signals), nano_time) for rule in rules
        )
        return array(*timings).cast(
            "array<struct<began:long, rejected:boolean, ended:long>>"
        )

    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample = documents.select("text").sample(fraction, seed=0)
    trials = sample.select(
        posexplode(_apply_to_signals(report, time_rules)).alias("rule", "trial")
    )
    rule_stats = trials.groupBy("rule").agg(
        avg(col("trial.ended") - col("trial.began")),
        (count_if("trial.rejected") + 0.5) / (count("*") + 1),
    )
    metrics = {rule_index: values for rule_index, *values in rule_stats.collect()}
    estimates = (
        RuleEstimate(rule, *metrics.get(i, (0.0, 0.0))) for i, rule in enumerate(rules)
    )
    return sorted(estimates, key=lambda estimate: -estimate.rejection_per_cost)


def first_failing_rule(rules: Sequence[QualityRule], signals: Signals) -> Column:
    """Return the name of the first failing rule, or null. Later rules are not evaluated."""
    reason = lit(None).cast("string")
    for rule in reversed(rules):
        reason = when(rule.rejects(signals), rule.name).otherwise(reason)
    return reason


def _apply_to_signals(
    report: Sequence[str], func: Callable[[Signals], Column]
) -> Column:
    """Apply `func` to a text's signals, precomputing those in `report` and the rest on demand."""
    text = null_to_empty("text")

    def apply_to_words(words: Column) -> Column:
        signals = text_signals(text, words)
        precomputed = struct(*(signals[name].alias(name) for name in report))
        return bind(
            precomputed,
            lambda bound: func(signals | {name: bound[name] for name in report}),
        )

    return bind(split_words(text), apply_to_words)
