"""Data-quality rules, evaluated as one distributed aggregation.

Each table is scanned once. Each row emits one entry with the bit-packed outcomes of its row-level
rules, plus one entry per key to check. Entries from all tables are counted in a single groupBy,
where partial aggregation reduces the outcomes and any hot key to a few rows before the shuffle.
Only ``NotNull`` and ``UniqueCombination`` evaluate nulls; the other value rules ignore them.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import batched
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.rows import RowSpec, create_literal_df, stack_tables

Bound = int | float | Decimal | None
Tables = Mapping[str, DataFrame]

RESULT_SCHEMA = (
    "table_name string, check_name string, column_name string, "
    "evaluated bigint, unexpected bigint, observed double, success boolean"
)

# Entry kinds: bit-packed row rule outcomes, a unique key, a foreign key reference, or a value to
# be averaged.
OUTCOMES, KEY, REFERENCE, VALUE = range(4)

# Each per-row rule outcome (ignored, passed or failed) is encoded in two bits.
IGNORED, KEPT, BROKEN = range(3)
OUTCOMES_PER_ENTRY = 31


class RuleCounts(NamedTuple):
    """A rule's evaluated row count, violation count and sum of evaluated values."""

    evaluated: int = 0
    unexpected: int = 0
    total: float | None = None


class Rule(ABC):
    """Base class for a data-quality rule on a table."""

    check_name: ClassVar[str]
    column: str

    def judge(self, counts: RuleCounts) -> tuple[int | None, float | None, bool]:
        """Return the ``unexpected`` row count, the ``observed`` value and the ``success`` flag."""
        return counts.unexpected, counts.unexpected, counts.unexpected == 0


class RowRule(Rule):
    """A rule evaluated independently on each row."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for violations and null for rows the rule ignores."""


class GroupRule(Rule):
    """A rule that requires row counts grouped by value."""

    @abstractmethod
    def entries(self, table: str) -> Iterator[tuple[str, RowSpec]]:
        """Yield the name of each table to aggregate and the spec of the entry its rows emit."""


@dataclass(frozen=True)
class RowCount(RowRule):
    """Check that the row count is within inclusive bounds."""

    lowest: int | None = None
    highest: int | None = None
    check_name = "row_count"
    column = "*"

    def is_broken(self) -> Column:
        return F.lit(False)

    def judge(self, counts: RuleCounts) -> tuple[None, int, bool]:
        return (
            None,
            counts.evaluated,
            _is_within_bounds(counts.evaluated, self.lowest, self.highest),
        )


@dataclass(frozen=True)
class NotNull(RowRule):
    """Check that the column contains no nulls."""

    column: str
    check_name = "not_null"

    def is_broken(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class InSet(RowRule):
    """Check that every value is in ``allowed``."""

    column: str
    allowed: Sequence[str | int | bool]
    check_name = "in_set"

    def is_broken(self) -> Column:
        return ~F.col(self.column).isin(*self.allowed)


@dataclass(frozen=True)
class Between(RowRule):
    """Check that at least the fraction ``mostly`` of values is within inclusive bounds."""

    column: str
    lowest: Bound = None
    highest: Bound = None
    mostly: float = 1.0
    check_name = "between"

    def is_broken(self) -> Column:
        value = F.col(self.column)
        bounds = [
            value if bound is None else bound for bound in (self.lowest, self.highest)
        ]
        return ~value.between(*bounds)

    def judge(self, counts: RuleCounts) -> tuple[int, int, bool]:
        max_unexpected = counts.evaluated * (1 - Fraction(str(self.mostly)))
        return counts.unexpected, counts.unexpected, counts.unexpected <= max_unexpected


@dataclass(frozen=True)
class MeanBetween(GroupRule):
    """Check that the column mean is defined and within inclusive bounds."""

    column: str
    lowest: Bound = None
    highest: Bound = None
    check_name = "mean_between"

    def entries(self, table: str) -> Iterator[tuple[str, RowSpec]]:
        yield table, _build_row_spec(VALUE, [self.column], F.isnotnull(self.column))

    def judge(self, counts: RuleCounts) -> tuple[None, float | None, bool]:
        if not counts.evaluated:
            return None, None, False
        mean = counts.total / counts.evaluated
        return None, mean, _is_within_bounds(mean, self.lowest, self.highest)


@dataclass(frozen=True)
class Unique(GroupRule):
    """Check that values are unique. Every row with a duplicated value counts as a violation."""

    column: str
    check_name = "unique"

    def entries(self, table: str) -> Iterator[tuple[str, RowSpec]]:
        yield table, _build_row_spec(KEY, [self.column], F.isnotnull(self.column))


@dataclass(frozen=True)
class UniqueCombination(GroupRule):
    """Check that a composite key is unique, treating nulls as equal."""

    columns: Sequence[str]
    check_name = "unique_combination"

    @property
    def column(self) -> str:
        return ",".join(self.columns)

    def entries(self, table: str) -> Iterator[tuple[str, RowSpec]]:
        yield table, _build_row_spec(KEY, self.columns, F.lit(True))


@dataclass(frozen=True)
class Relationship(GroupRule):
    """Check referential integrity against ``parent``, by default on the same column name."""

    column: str
    parent: str
    parent_column: str | None = None
    check_name = "relationship"

    def entries(self, table: str) -> Iterator[tuple[str, RowSpec]]:
        yield table, _build_row_spec(REFERENCE, [self.column], F.isnotnull(self.column))
        parent_spec = _build_row_spec(
            REFERENCE, [self.parent_column or self.column], F.lit(False)
        )
        yield self.parent, {**parent_spec, "is_parent": True}


Suites = Mapping[str, Sequence[Rule]]


def not_null_rules(*columns: str) -> list[Rule]:
    """Return a ``NotNull`` rule for each column."""
    return [NotNull(column) for column in columns]


def evaluate_suites(tables: Tables, suites: Suites) -> DataFrame:
    """Evaluate all rules without stopping on failure and return one result row per rule.

    The columns are ``table_name``, ``check_name``, ``column_name``, the ``evaluated`` and
    ``unexpected`` counts, the ``observed`` value and the ``success`` flag.
    """
    counts_df = compute_rule_counts(tables, suites)
    counts_by_rule = {
        (row.suite, row.rule): RuleCounts(*row[2:]) for row in counts_df.collect()
    }
    results = []
    for suite_index, (table, rules) in enumerate(suites.items()):
        for rule_index, rule in enumerate(rules):
            counts = counts_by_rule.get((suite_index, rule_index), RuleCounts())
            results.append(
                (
                    table,
                    rule.check_name,
                    rule.column,
                    counts.evaluated,
                    *rule.judge(counts),
                )
            )
    return create_literal_df(counts_df.sparkSession, results, RESULT_SCHEMA)


def compute_rule_counts(tables: Tables, suites: Suites) -> DataFrame:
    """Compute the ``RuleCounts`` fields for each rule, keyed by ``suite`` and ``rule`` index."""
    specs_by_table = defaultdict(list)
    for suite_index, (name, rules) in enumerate(suites.items()):
        for table, spec in _iter_suite_row_specs(name, rules):
            specs_by_table[table].append(
                {"suite": suite_index, "is_parent": False, **spec}
            )
    fields = {
        field for specs in specs_by_table.values() for spec in specs for field in spec
    }
    key_columns = sorted(
        {"key_0", *(field for field in fields if field.startswith("key_"))}
    )
    grouping_schema = dict(suite="int", rule="int", kind="int", outcomes="bigint")
    grouping_schema |= dict.fromkeys(key_columns, "string")
    schema = {**grouping_schema, "rows": "bigint", "is_parent": "boolean"}
    entry_counts = (
        stack_tables(
            [(tables[name], specs) for name, specs in specs_by_table.items()], schema
        )
        .groupBy(*grouping_schema)
        .agg(F.sum("rows").alias("rows"), F.max("is_parent").alias("has_parent"))
    )

    kind = F.col("kind")
    row_count = F.col("rows")
    offset = F.col("place")
    offsets = F.when(
        kind == OUTCOMES, F.lit(list(range(OUTCOMES_PER_ENTRY)))
    ).otherwise(F.lit([0]))
    is_violation = ((kind == KEY) & (row_count > 1)) | (
        (kind == REFERENCE) & ~F.col("has_parent")
    )
    unpacked_outcome = F.expr("shiftright(outcomes, 2 * place) % 4")
    outcome = (
        F.when(kind == OUTCOMES, unpacked_outcome)
        .when(is_violation, BROKEN)
        .otherwise(KEPT)
    )
    return (
        entry_counts.withColumn("place", F.explode(offsets))
        .groupBy("suite", (F.col("rule") + offset).alias("rule"))
        .agg(
            F.sum(F.when(outcome != IGNORED, row_count).otherwise(0)),
            F.sum(F.when(outcome == BROKEN, row_count).otherwise(0)),
            F.sum(F.when(kind == VALUE, F.col("key_0").try_cast("double") * row_count)),
        )
    )


def summarise_results(results: DataFrame) -> DataFrame:
    """Return each table's row count, passed and failed rule counts, and list of failed rules."""
    success = F.col("success")
    failed_rule = F.when(~success, F.concat_ws(" ", "check_name", "column_name"))
    return results.groupBy("table_name").agg(
        F.max("evaluated").alias("row_count"),
        F.count_if(success).alias("passed"),
        F.count_if(~success).alias("failed"),
        F.sort_array(F.collect_list(failed_rule)).alias("failed_rules"),
        F.every(success).alias("success"),
    )


def _iter_suite_row_specs(
    table: str, rules: Sequence[Rule]
) -> Iterator[tuple[str, RowSpec]]:
    for batch in batched(enumerate(rules), OUTCOMES_PER_ENTRY):
        outcome_bits = [
            F.coalesce(rule.is_broken().cast("bigint") + KEPT, F.lit(IGNORED))
            * 4**offset
            for offset, (_, rule) in enumerate(batch)
            if isinstance(rule, RowRule)
        ]
        yield table, {
            "rule": batch[0][0],
            "kind": OUTCOMES,
            "outcomes": sum(outcome_bits),
            "rows": 1,
        }
    for rule_index, rule in enumerate(rules):
        if isinstance(rule, GroupRule):
            for source_table, spec in rule.entries(table):
                yield source_table, {"rule": rule_index, **spec}


def _build_row_spec(kind: int, columns: Sequence[str], is_counted: Column) -> RowSpec:
    key_columns = {f"key_{index}": F.col(name) for index, name in enumerate(columns)}
    return {"kind": kind, "rows": is_counted, **key_columns}


def _is_within_bounds(value: float, lower: Bound, upper: Bound) -> bool:
    return (lower is None or value >= lower) and (upper is None or value <= upper)
