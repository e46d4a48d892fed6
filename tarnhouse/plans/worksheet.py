"""Run a worksheet: a SQL script whose statements are passed to Spark as written."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tarnhouse.tables import Lakehouse
from tarnhouse.workspace import materialize, generate_unique_name

# Matches quoted text, a line comment, a block comment start, a word, or any non-space character.
_TOKEN_PATTERN = re.compile(
    r"""[rR]'[^']*' | [rR]"[^"]*" | '(?:[^'\\]|\\.)*+' | "(?:[^"\\]|\\.)*+" | `[^`]*`
    | --[^\n]* | /\* | \w+ | \S""",
    re.DOTALL | re.VERBOSE,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")


class StatementResult(NamedTuple):
    """A statement's ``rows`` or ``error``. Both are None if it succeeded without a result set."""

    number: int
    rows: DataFrame | None = None
    error: Exception | None = None


def split_statements(sql: str) -> list[str]:
    """Split on semicolons outside quotes and comments, skipping empty or comment-only statements."""
    statements = []
    start = 0
    position = 0
    is_empty = True
    while token := _TOKEN_PATTERN.search(sql, position):
        position = token.end()
        if token[0] == ";":
            statements += [] if is_empty else [sql[start : token.start()].strip()]
            start, is_empty = position, True
        elif token[0] == "/*" and (end := _find_comment_end(sql, token.start())):
            position = end
        elif not token[0].startswith("--"):
            is_empty = False
    return statements if is_empty else [*statements, sql[start:].strip()]


def run_worksheet(
    lake: Lakehouse,
    sql: str,
    inputs: Mapping[str, DataFrame] | None = None,
    keep_going: bool = False,
) -> list[StatementResult]:
    """Run the statements in order, stopping at the first failure unless ``keep_going`` is set.

    Statements refer to one of ``inputs`` as ``${name}``. Each result is materialized before the
    next statement runs, so it stays readable after its source table is modified or dropped.
    """
    results = []
    with input_views(lake.spark, inputs or {}) as resolve_inputs:
        for number, statement in enumerate(split_statements(sql), start=1):
            try:
                results.append(
                    StatementResult(
                        number, _stored(lake.sql(resolve_inputs(statement)))
                    )
                )
            except (PySparkException, Py4JJavaError) as error:
                results.append(StatementResult(number, error=error))
                if not keep_going:
                    break
    return results


@contextmanager
def input_views(
    spark: SparkSession, inputs: Mapping[str, DataFrame]
) -> Iterator[Callable[[str], str]]:
    """Create a unique temp view per input and yield a function that resolves ``${name}`` to it."""
    views = {name: f"input_{generate_unique_name()}" for name in inputs}
    try:
        for name, view in views.items():
            inputs[name].createTempView(view)
        yield lambda sql: re.sub(
            r"\$\{([^}]+)\}", lambda match: views.get(match[1], match[0]), sql
        )
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def _find_comment_end(sql: str, start: int) -> int | None:
    """Return the end offset of the possibly nested comment at ``start``, or None if unclosed."""
    depth = 0
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(sql, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if depth == 0:
            return delimiter.end()
    return None


def _stored(df: DataFrame) -> DataFrame | None:
    """Materialize a statement's result, or return None if it has no columns.

    Parquet rejects duplicate column names and void or interval types, so columns are temporarily
    renamed by position and unsupported types are cast to string.
    """
    if not df.columns:
        return None
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    unsupported = (
        name
        for name, dtype in renamed_df.dtypes
        if "void" in dtype or dtype == "interval"
    )
    cast_df = renamed_df.withColumns(
        {name: renamed_df[name].cast("string") for name in unsupported}
    )
    return materialize(cast_df).toDF(*df.columns)
