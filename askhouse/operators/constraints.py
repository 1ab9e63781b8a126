"""Constraint and check definitions for data-quality validation.

A constraint computes one metric on a table and passes if it meets the threshold. The model
follows Schelter et al., "Automating Large-Scale Data Quality Verification", PVLDB 11(12), 2018.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import Column

from askhouse.functions.sql import literal, quoted
from askhouse.functions.text import matches_type_pattern

SIZE = "size"
UNIQUE = "unique"


@dataclass(frozen=True)
class Constraint:
    """A single expectation about a table. Create it with this module's factory functions.

    ``condition`` is a row-level SQL predicate, and the metric is the fraction of rows that satisfy
    it. Size and uniqueness constraints have no condition because they can't be evaluated per row.
    """

    kind: str
    columns: tuple[str, ...] = ()
    required: float | None = 1.0
    condition: str | None = None
    hint: str = ""
    assertion: Callable[[Column], Column] | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}({','.join(self.columns)})" if self.columns else self.kind

    @property
    def binds_every_row(self) -> bool:
        """Whether this is a row-level constraint that every row must satisfy."""
        return self.condition is not None and self.required == 1

    def asserting(
        self, assertion: Callable[[Column], Column], hint: str = ""
    ) -> Constraint:
        """Return a copy with a custom metric assertion, e.g. ``lambda n: n.between(10, 20)``."""
        return replace(self, required=None, assertion=assertion, hint=hint)


class CheckLevel(StrEnum):
    """The status that a check reports when one of its constraints fails."""

    WARNING = "Warning"
    ERROR = "Error"


@dataclass(frozen=True)
class Check:
    """A named list of constraints on one table."""

    name: str
    level: CheckLevel
    constraints: Sequence[Constraint]

    def __post_init__(self) -> None:
        if not self.constraints:
            raise ValueError(f"Check {self.name!r} has no constraints.")

    def only(self, predicate: Callable[[Constraint], bool]) -> Check:
        """Return a copy with only the constraints that match ``predicate``."""
        return replace(self, constraints=tuple(filter(predicate, self.constraints)))


def size(at_least: int = 1) -> Constraint:
    """Require a minimum row count."""
    return Constraint(SIZE, required=at_least)


def unique(column: str, *more_columns: str, at_least: float = 1.0) -> Constraint:
    """Check the fraction of rows with a unique key, ignoring rows with a null in any key column."""
    return Constraint(UNIQUE, (column, *more_columns), at_least)


def complete(column: str) -> Constraint:
    """Require the column to have no nulls. Empty strings count as non-null."""
    return Constraint("complete", (column,), 1.0, f"{quoted(column)} IS NOT NULL")


def completeness(column: str, at_least: float, hint: str = "") -> Constraint:
    """Check the fraction of rows where the column is not null."""
    hint = hint or f"A share of at least {at_least} of the rows should have a value."
    return Constraint(
        "completeness", (column,), at_least, f"{quoted(column)} IS NOT NULL", hint
    )


def non_negative(column: str, at_least: float = 1.0) -> Constraint:
    """Check the fraction of values that are null or >= 0. NaN and non-numeric strings fail."""
    condition = f"nanvl(try_cast({quoted(column)} AS DOUBLE), -1) >= 0"
    return _nullable_constraint("non_negative", column, condition, at_least)


def allowed(
    column: str, values: Iterable[str | int], at_least: float = 1.0
) -> Constraint:
    """Check the fraction of values that are null or in ``values``, by exact string match."""
    values_sql = ", ".join(literal(str(value)) for value in values) or "NULL"
    condition = f"CAST({quoted(column)} AS STRING) IN ({values_sql})"
    return _nullable_constraint("allowed", column, condition, at_least)


def typed(column: str, data_type: str, at_least: float = 1.0) -> Constraint:
    """Check the fraction of values that are null or match the string pattern for ``data_type``.

    Supported types are bigint, double and boolean.
    """
    return _nullable_constraint(
        "typed", column, matches_type_pattern(quoted(column), data_type), at_least
    )


def satisfies(name: str, condition: str, at_least: float = 1.0) -> Constraint:
    """Check the fraction of rows that satisfy a custom SQL condition."""
    return Constraint(name, (), at_least, f"({condition}) IS TRUE")


def _nullable_constraint(
    kind: str, column: str, condition: str, at_least: float
) -> Constraint:
    return Constraint(
        kind, (column,), at_least, f"{quoted(column)} IS NULL OR ({condition}) IS TRUE"
    )
