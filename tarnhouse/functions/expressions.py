"""Helpers for building column expressions and quoting SQL identifiers and literals."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a SQL expression string to a Column, or return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def is_true(condition: Expression) -> Column:
    """Evaluate ``condition`` with null as false, so its negation keeps rows where it is null."""
    return as_column(condition).eqNullSafe(True)


def quote_name(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def evaluate_once(expression: Column) -> Column:
    """Evaluate ``expression`` once per row, even if downstream filters and projections reuse it.

    Predicate pushdown inlines ordinary expressions into each filter, repeating expensive work
    such as JSON parsing or regex matching. Spark never inlines the output of a generator.
    """
    return F.explode(F.array(expression))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, planning and evaluating ``value`` once even if it is reused."""
    return F.transform(F.array(value), body)[0]
