"""Delete, update and merge as pure DataFrame transformations with no I/O."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.errors import SchemaMismatchError
from tarnhouse.functions.expressions import Expression, as_column, is_true, quote_name
from tarnhouse.operators import conform
from tarnhouse.operators.joins import as_lookup

Assignments = Mapping[str, Expression]


@dataclass(frozen=True)
class Merge:
    """A merge specification. Expressions reference columns as ``target.x`` and ``source.x``.

    A matched target row is deleted if ``delete_when`` is true, otherwise updated if ``update_when``
    is true. An unmatched source row is inserted if ``insert_when`` is true. ``None`` disables an
    action. If ``update`` is omitted, updates copy every column from the source, like inserts. Null
    keys never match unless ``match_nulls`` enables null-safe equality.
    """

    on: Sequence[str]
    update: Assignments | None = None
    update_when: Expression | None = "true"
    delete_when: Expression | None = None
    insert_when: Expression | None = "true"
    match_nulls: bool = False

    @classmethod
    def adding(cls, on: Sequence[str], counters: Sequence[str]) -> "Merge":
        """Build an upsert that adds the source's ``counters`` to the target's."""
        return cls(
            on, update={name: f"target.{name} + source.{name}" for name in counters}
        )

    @property
    def changes_matches(self) -> bool:
        """Whether the merge can update or delete existing rows."""
        return self.update_when is not None or self.delete_when is not None

    def matches(self) -> Column:
        """Build the join condition between DataFrames aliased ``target`` and ``source``."""
        equal = (lambda a, b: a.eqNullSafe(b)) if self.match_nulls else eq
        return reduce(
            and_,
            (
                equal(_qualified_col("target", key), _qualified_col("source", key))
                for key in self.on
            ),
        )


def delete_where(df: DataFrame, condition: Expression) -> DataFrame:
    """Remove rows where ``condition`` is true. Rows where it is null are kept."""
    return df.filter(~is_true(condition))


def delete_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Remove rows that match ``keys_df`` on all of its columns. Null keys never match."""
    return df.join(keys_df, keys_df.columns, "left_anti").select(
        *map(quote_name, df.columns)
    )


def update_where(
    df: DataFrame, condition: Expression, assignments: Assignments
) -> DataFrame:
    """Update rows where ``condition`` is true. All expressions use the pre-update values."""
    return _apply_assignments(
        df.alias("target"), df.schema, is_true(condition), assignments
    )


def merge(target: DataFrame, source: DataFrame, spec: Merge) -> DataFrame:
    """Merge ``source`` into ``target``, assuming ``find_merge_conflicts`` returns no rows.

    Uses a left join and an anti join instead of a full outer join. This lets Spark split skewed
    keys, and avoid shuffling the target when runtime statistics show that the source is small.
    """
    return apply_merge_to_target(target, source, spec).unionByName(
        get_merge_inserts(target, source, spec)
    )


def apply_merge_to_target(
    target: DataFrame, source: DataFrame, spec: Merge
) -> DataFrame:
    """Apply the merge's deletes and updates to ``target``."""
    if not spec.changes_matches:
        return target
    flagged_source = source.withColumn("_matched", F.lit(True)).alias("source")
    joined_df = target.alias("target").join(flagged_source, spec.matches(), "left")
    retained_df = joined_df.filter(~_when_matched(spec.delete_when))
    if spec.update_when is None:
        return retained_df.select("target.*")
    assignments = spec.update or {
        name: _qualified_col("source", name) for name in target.columns
    }
    return _apply_assignments(
        retained_df, target.schema, _when_matched(spec.update_when), assignments
    )


def get_merge_inserts(target: DataFrame, source: DataFrame, spec: Merge) -> DataFrame:
    """Return the rows that the merge inserts into ``target``."""
    if spec.insert_when is None:
        return target.limit(0)
    target_keys = as_lookup(target.select(*spec.on).distinct()).alias("target")
    candidates = source.alias("source").filter(as_column(spec.insert_when))
    inserts = candidates.join(target_keys, spec.matches(), "left_anti")
    return conform.conform_by_position(
        inserts.select(*map(quote_name, target.columns)), target.schema
    )


def find_merge_conflicts(
    target: DataFrame, source: DataFrame, spec: Merge, *extra_aggs: Column
) -> DataFrame:
    """Find ``target`` keys that match multiple source rows, making the merge ambiguous.

    ``source_rows`` counts those rows; ``extra_aggs`` are additional aggregates over them.
    """
    duplicate_keys = (
        count_source_rows_by_key(source, spec, *extra_aggs)
        .filter("source_rows > 1")
        .alias("source")
    )
    target_keys = target.select(*spec.on).distinct().alias("target")
    return duplicate_keys.join(target_keys, spec.matches(), "left_semi")


def count_source_rows_by_key(
    source: DataFrame, spec: Merge, *extra_aggs: Column
) -> DataFrame:
    """Count the rows of ``source`` per merge key, as ``source_rows``."""
    return source.groupBy(*spec.on).agg(F.count("*").alias("source_rows"), *extra_aggs)


def _apply_assignments(
    df: DataFrame, schema: StructType, condition: Column, assignments: Assignments
) -> DataFrame:
    """Select the ``target`` columns in ``schema``, updating them where ``condition`` is true."""
    fields = {field.name.lower(): field for field in schema}
    columns = {name: _qualified_col("target", name) for name in schema.names}
    values = [as_column(value) for value in assignments.values()]
    for name, value, value_field in zip(
        assignments, values, df.select(*values).schema, strict=True
    ):
        field = fields.get(name.lower())
        if field is None:
            raise SchemaMismatchError(f"the table has no column {name}")
        cast_value = conform.cast_to_field(value, value_field.dataType, field)
        columns[field.name] = F.when(condition, cast_value).otherwise(
            columns[field.name]
        )
    return df.select(*(column.alias(name) for name, column in columns.items()))


def _when_matched(condition: Expression | None) -> Column:
    return (
        F.lit(False)
        if condition is None
        else is_true(F.col("_matched") & as_column(condition))
    )


def _qualified_col(alias: str, name: str) -> Column:
    return F.col(f"{alias}.{quote_name(name)}")
