"""Run SQL queries and commands in order, saving each query result as a table for later steps."""

import logging
import tomllib
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tarnhouse.errors import (
    AmbiguousMergeError,
    OperationRejectedError,
    StepFailedError,
)
from tarnhouse.operators.changes import count_source_rows_by_key
from tarnhouse.plans.worksheet import input_views, split_statements
from tarnhouse.tables import Lakehouse, Merge
from tarnhouse.workspace import materialize, temporary_folder

log = logging.getLogger(__name__)


class Step(NamedTuple):
    """A target table, such as ``com.staff``, and the query whose result overwrites it.

    A ``versioned`` table retains the versions written by earlier runs. Setting ``merge_on`` implies
    a versioned table and upserts the result on those keys instead of overwriting, which allows
    incremental loads.
    """

    target: str
    sql: str
    versioned: bool = False
    merge_on: Sequence[str] = ()


class Command(NamedTuple):
    """Any Spark SQL statement, such as ``CREATE``, ``INSERT``, ``SHOW`` or ``DROP``."""

    command: str


def load_steps(toml_text: str) -> list[Step | Command]:
    """Parse steps from TOML. Each ``[[step]]`` has the fields of a ``Step`` or a ``Command``."""
    try:
        sections = tomllib.loads(toml_text)["step"]
        return [
            (Command if "command" in section else Step)(**section)
            for section in sections
        ]
    except (tomllib.TOMLDecodeError, KeyError, TypeError) as error:
        raise OperationRejectedError(
            f"this is not a list of steps: {error!r}"
        ) from error


def run_steps(
    lake: Lakehouse,
    steps: Iterable[Step | Command | tuple[str, str]],
    parameters: Mapping[str, object] | None = None,
    inputs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run ``steps`` and return the last step's target table or command result.

    SQL refers to a parameter as ``:name``, to one of ``inputs`` as ``${name}``, and to a table
    as ``${com}.staff``, or simply ``com.staff`` in a lakehouse without a prefix.

    The first failure raises ``StepFailedError`` with the step's name and leaves its target table
    unchanged. Every ``Step`` is idempotent, so a failed run can be retried as long as its commands
    are idempotent too.
    """
    steps = [step if isinstance(step, Command) else Step(*step) for step in steps]
    if not steps:
        raise ValueError("there are no steps to run")
    lake.create_layers()
    with input_views(lake.spark, inputs or {}) as resolve_inputs:
        for step_no, step in enumerate(steps, start=1):
            step_name = str(step_no) if isinstance(step, Command) else step.target
            log.info("running step %s", step_name)
            try:
                result = _run_step(lake, step, resolve_inputs, parameters)
            except Exception as error:
                raise StepFailedError(step_name, error) from error
    return result


def _run_step(
    lake: Lakehouse,
    step: Step | Command,
    resolve_inputs: Callable[[str], str],
    parameters: Mapping[str, object] | None,
) -> DataFrame:
    if isinstance(step, Command):
        return lake.sql(
            resolve_inputs(_parse_single_statement(step.command)), parameters
        )
    # Wrap the SQL in a subquery to reject commands, which Spark would execute eagerly.
    query = f"SELECT * FROM (\n{_parse_single_statement(step.sql)}\n)"
    lake.recover(step.target)
    return _write_step_result(lake, step, lake.sql(resolve_inputs(query), parameters))


def _parse_single_statement(sql: str) -> str:
    statements = split_statements(sql)
    if len(statements) != 1:
        raise OperationRejectedError(f"a step is one statement, not {len(statements)}")
    return statements[0]


def _write_step_result(lake: Lakehouse, step: Step, df: DataFrame) -> DataFrame:
    if not (step.versioned or step.merge_on):
        return lake.save(step.target, df)
    table = lake.create_versioned_table(step.target, df.schema, if_missing=True)
    if step.merge_on:
        with temporary_folder(lake.spark, "step") as temp_dir:
            df, merge_spec = materialize(df, temp_dir), Merge(
                step.merge_on, match_nulls=True
            )
            if (
                not count_source_rows_by_key(df, merge_spec)
                .filter("source_rows > 1")
                .isEmpty()
            ):
                raise AmbiguousMergeError(
                    f"the result repeats a key of {', '.join(merge_spec.on)}"
                )
            table.merge(df, merge_spec)
    else:
        table.overwrite(df)
    return lake.read(step.target)
