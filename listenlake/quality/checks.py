"""Five types of data quality check, and a report that evaluates multiple checks together."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, when, xxhash64

from listenlake.functions.times import timestamp_ntz_literal
from listenlake.operators.joins import lookup, union_by_name
from listenlake.sources.inputs import create_dataframe

Models = Mapping[str, DataFrame]

CHECK_KEY_COLUMNS = ("model", "column_name", "check_name")
CHECK_REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint, status string"


# Failure count expressions, evaluated over the number of candidate `rows` per value.
_COUNT_EXPRESSIONS = {
    "rows": "sum(rows)",
    "values": "count(*)",
    "repeated_values": "count_if(rows > 1)",
    "rows_without_parent": "sum(if(in_parent, 0, rows))",
}
# Above this many duplicate hashes, a `screened` check falls back to counting every value.
_LISTED_HASHES = 1_000


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on a single model column."""

    name: ClassVar[str]
    counts: ClassVar[str] = "rows"
    model: str
    column: str

    @property
    def value(self) -> Column:
        return F.expr(f"`{self.column}`")

    @abstractmethod
    def suspect(self) -> Column:
        """Return a predicate matching rows that may fail the check."""

    def failing_rows(self, models: Models) -> DataFrame:
        """Return one row per failure, for debugging."""
        return models[self.model].filter(self.suspect())

    def _suspect_values(self, models: Models) -> DataFrame:
        candidates = models[self.model].filter(self.suspect())
        return candidates.groupBy(self.value.alias("value")).agg(
            count("*").alias("n_records")
        )


@dataclass(frozen=True)
class NotNull(Check):
    """Reports one failure per row with a null value."""

    name = "not_null"

    def suspect(self) -> Column:
        return self.value.isNull()


@dataclass(frozen=True)
class Unique(Check):
    """Reports one failure per duplicated non-null value.

    Set `screened` for long keys in a large stored model. The report then prefilters the keys by
    hash with `may_repeat`, at the cost of one extra scan.
    """

    name = "unique"
    counts = "repeated_values"
    screened: bool = False

    def suspect(self) -> Column:
        return self.value.isNotNull()

    def may_repeat(self, models: Models) -> Column:
        """Return a predicate matching all duplicate values, with possible false positives.

        Only the hashes of the values are shuffled.
        """
        key_hash = xxhash64(self.value)
        hash_counts = (
            models[self.model].filter(self.suspect()).groupBy(key_hash).count()
        )
        duplicates = [
            row[0] for row in hash_counts.filter("count > 1").take(_LISTED_HASHES + 1)
        ]
        return (
            key_hash.isin(duplicates)
            if len(duplicates) <= _LISTED_HASHES
            else lit(True)
        )

    def failing_rows(self, models: Models) -> DataFrame:
        return self._suspect_values(models).filter(col("n_records") > 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Reports one failure per distinct non-null value that is not in `values`."""

    name = "accepted_values"
    counts = "values"
    values: tuple[str, ...]

    def suspect(self) -> Column:
        return ~self.value.isin(*self.values)

    def failing_rows(self, models: Models) -> DataFrame:
        return self._suspect_values(models)


@dataclass(frozen=True)
class AcceptedRange(Check):
    """Reports one failure per out-of-range row. Nulls pass, and both bounds are optional."""

    name = "accepted_range"
    minimum: object = None
    maximum: object = None
    inclusive: bool = True

    def suspect(self) -> Column:
        lower_bound, upper_bound = (
            timestamp_ntz_literal(bound) if isinstance(bound, datetime) else lit(bound)
            for bound in (self.minimum, self.maximum)
        )
        if self.inclusive:
            return (self.value < lower_bound) | (self.value > upper_bound)
        return (self.value <= lower_bound) | (self.value >= upper_bound)


@dataclass(frozen=True)
class Relationships(Check):
    """Reports one failure per row whose non-null foreign key is missing from the parent model."""

    name = "relationships"
    counts = "rows_without_parent"
    parent: str
    parent_column: str

    def suspect(self) -> Column:
        return self.value.isNotNull()

    def failing_rows(self, models: Models) -> DataFrame:
        parent_keys = (
            models[self.parent].select(f"`{self.parent_column}`").toDF(self.column)
        )
        return lookup(
            super().failing_rows(models),
            parent_keys.distinct(),
            self.column,
            "left_anti",
        )


def check_report(
    models: Models, checks: Sequence[Check], grouped: Collection[Unique] = ()
) -> DataFrame:
    """Return one row per check with its `failures` count and `status` ('pass' or 'fail').

    Each model is scanned once regardless of the number of checks, and there are no large joins:
    candidate values and parent keys are counted in one aggregation, which also handles key skew.

    `grouped` lists the uniqueness checks whose model has just been grouped by the checked column.
    Their duplicates are counted within the existing partitions to avoid a second shuffle.
    """
    models, exprs_by_model = dict(models), defaultdict(list)
    for index, check in enumerate(checks):
        is_candidate = check.suspect()
        if check in grouped:
            key_count = count("*").over(Window.partitionBy(check.value))
            models[check.model] = models[check.model].withColumn(
                f"_copies_{index}", key_count
            )
            is_candidate &= col(f"_copies_{index}") > 1
        elif isinstance(check, Unique) and check.screened:
            is_candidate &= check.may_repeat(models)
        exprs_by_model[check.model].append(
            when(is_candidate, _check_value_struct(index, check.column))
        )
        if isinstance(check, Relationships):
            exprs_by_model[check.parent].append(
                _check_value_struct(index, check.parent_column, is_parent=True)
            )
    check_values = union_by_name(
        models[name].select(inline(array(*exprs)))
        for name, exprs in exprs_by_model.items()
    )
    count_entries = ", ".join(
        f"'{metric}', {expr}" for metric, expr in _COUNT_EXPRESSIONS.items()
    )
    totals = (
        check_values.filter("number IS NOT NULL")
        .groupBy("number", "value")
        .agg(
            F.expr("count_if(NOT is_parent) AS rows"),
            F.expr("bool_or(is_parent) AS in_parent"),
        )
        .groupBy("number")
        .agg(F.expr(f"map({count_entries}) AS totals"))
    )
    check_metadata = create_dataframe(
        check_values.sparkSession,
        [
            (index, check.model, check.column, check.name, check.counts)
            for index, check in enumerate(checks)
        ],
        "number int, model string, column_name string, check_name string, counts string",
    )
    failures = F.expr("coalesce(totals[counts], 0)")
    report = check_metadata.join(totals, "number", "left")
    return report.select(
        *CHECK_KEY_COLUMNS, failures.alias("failures"), verdict(failures > 0)
    )


def verdict(failed: Column) -> Column:
    """Build a report's `status` column: 'fail' where `failed` is true, otherwise 'pass'."""
    return when(failed, "fail").otherwise("pass").alias("status")


def _check_value_struct(number: int, column: str, is_parent: bool = False) -> Column:
    """Build a struct that tags a column value with its check number for aggregation."""
    value = f"string(`{column}`)"
    return F.expr(
        f"struct({number} AS number, {value} AS value, {is_parent} AS is_parent)"
    )
