"""Extract column-level lineage between tables by joining query blocks with the catalog.

Every relation is described by its *outputs*: its columns in order, each with its source table
columns. Table outputs come from the catalog or from ``CREATE`` statements. Each iteration joins
the pending blocks with the relations resolved so far, which resolves the next level of subqueries.
Anything the catalog cannot resolve gets the source ``UNRESOLVED`` instead of a guess.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import let
from tarnhouse.jobs.lineage.query_blocks import (
    extract_declared_columns,
    flatten_statements,
    parse_query_blocks,
)
from tarnhouse.operators.joins import as_lookup
from tarnhouse.workspace import materialize

UNRESOLVED = "?"

# Placeholder for all columns of a relation whose schema is unknown.
UNKNOWN_COLUMNS = "*"

_SUBQUERY_PATTERN = r"^query_\d+$"
_BLOCK_METADATA_COLUMNS = ("statement", "target", "columns", "by_name", "creates")


def extract_column_lineage(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return distinct ``source`` and ``target`` column pairs, each as ``database.table.column``.

    ``catalog`` must have the columns ``table_name``, ``position`` and ``column_name``.
    """
    flattened = materialize(flatten_statements(statements))
    schemas = materialize(_known_table_schemas(flattened, catalog))
    block_id = F.md5(F.to_json(F.struct("*")))
    pending = materialize(parse_query_blocks(flattened).withColumn("block", block_id))
    outputs, resolved_batches = _block_outputs(), []
    while not resolved_batches or not pending.isEmpty():
        # Materialize the joins first to avoid replanning the large expression at each join stage.
        blocks = materialize(_with_inputs(pending, schemas))
        is_ready = F.col("is_ready")
        if blocks.filter(is_ready).isEmpty():
            # The remaining blocks have cyclic dependencies, so their columns cannot be resolved.
            is_ready = F.lit(True)
        resolved = materialize(
            blocks.filter(is_ready).select(
                *_BLOCK_METADATA_COLUMNS, outputs.alias("outputs")
            )
        )
        schemas = schemas.union(
            materialize(_created_relations(resolved).join(schemas, "relation", "anti"))
        )
        pending = blocks.filter(~is_ready).drop("inputs", "is_ready")
        resolved_batches.append(resolved)
    table_writes = reduce(DataFrame.unionByName, resolved_batches).filter(
        F.col("target").contains(".")
    )
    target_schemas = schemas.selectExpr(
        "relation AS target", "outputs.name AS existing"
    )
    return _bind_target_columns(table_writes.join(target_schemas, "target", "left"))


def _known_table_schemas(flattened: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return table schemas from the catalog, falling back to unambiguous declarations."""
    ordered_columns = F.sort_array(F.collect_set(F.struct("position", "column_name")))
    catalog_schemas = catalog.groupBy(F.col("table_name").alias("relation")).agg(
        ordered_columns["column_name"].alias("names")
    )
    declared_schemas = _filter_unambiguous(
        extract_declared_columns(flattened), "names"
    ).join(catalog_schemas, "relation", "anti")
    return catalog_schemas.union(declared_schemas).select(
        "relation", _own(F.col("names")).alias("outputs")
    )


def _created_relations(blocks: DataFrame) -> DataFrame:
    """Return the relations defined by resolved ``blocks``. Subqueries propagate their sources."""
    is_table = F.col("target").contains(".")
    outputs = F.when(is_table, _own(F.col("outputs.name"))).otherwise(F.col("outputs"))
    created = blocks.filter("creates").withColumn(
        "relation", _qualify_relation_name("target")
    )
    return _filter_unambiguous(
        created.select("relation", outputs.alias("outputs")), "outputs"
    )


def _filter_unambiguous(df: DataFrame, column: str) -> DataFrame:
    bounds = df.groupBy("relation").agg(
        F.min(column).alias(column), F.max(column).alias("other")
    )
    return bounds.filter(F.col(column) == F.col("other")).drop("other")


def _referenced_relations(blocks: DataFrame) -> DataFrame:
    """Return each ``relation`` that a ``block`` reads and the ``name`` used to reference it."""

    def get_input_names(branch: Column) -> Column:
        operands = F.flatten(branch["items"]["operands"])
        subqueries = F.filter(
            operands, lambda operand: operand.rlike(_SUBQUERY_PATTERN)
        )
        return F.concat(branch["relations"]["name"], subqueries)

    names = F.explode(
        F.array_distinct(F.flatten(F.transform("branches", get_input_names)))
    )
    references = blocks.select("block", "statement", names.alias("name"))
    return references.select(
        "block", "name", _qualify_relation_name("name").alias("relation")
    )


def _with_inputs(blocks: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add ``inputs`` and ``is_ready`` columns. A block is ready if no dependency is pending."""
    pending_relations = blocks.filter("creates").select(
        _qualify_relation_name("target").alias("relation")
    )
    relations = (
        schemas.unionByName(pending_relations, allowMissingColumns=True)
        .groupBy("relation")
        .agg(F.first("outputs", ignorenulls=True).alias("outputs"))
        .withColumn("is_coming", F.isnull("outputs"))
    )
    wildcard_outputs = F.when(
        F.col("relation").contains("."), _own(F.lit([UNKNOWN_COLUMNS]))
    )
    entry = F.struct(
        "name", F.coalesce("outputs", wildcard_outputs, _unknown_outputs())
    )
    inputs = (
        _referenced_relations(blocks)
        .join(as_lookup(relations), "relation", "left")
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_set(entry)).alias("inputs"),
            (F.count_if("is_coming") == 0).alias("is_ready"),
        )
    )
    return blocks.join(inputs, "block", "left").fillna({"is_ready": True})


def _block_outputs() -> Column:
    """Derive a block's outputs from its ``branches`` and the outputs of its ``inputs``."""

    def union_branches(branches: Column) -> Column:
        return F.aggregate(
            F.slice(branches, 2, F.size(branches)), F.get(branches, 0), _union_outputs
        )

    return let(F.transform("branches", _branch_outputs), union_branches)


def _branch_outputs(branch: Column) -> Column:
    def get_input_columns(qualifier: Column) -> Column:
        matches = F.filter(
            branch["relations"], lambda r: qualifier.isin("", r["name"], r["alias"])
        )
        return F.flatten(
            F.transform(matches, lambda relation: F.col("inputs")[relation["name"]])
        )

    def get_columns_in_scope(qualifier: Column) -> Column:
        generated = F.transform(
            F.filter(
                branch["generators"], lambda gen: qualifier.isin("", gen["alias"])
            ),
            lambda gen: _expression_output(gen, get_input_columns),
        )
        return F.concat(get_input_columns(qualifier), generated)

    def resolve_select_item(item: Column) -> Column:
        expanded = F.filter(
            get_columns_in_scope(item["star"]),
            lambda column: ~F.array_contains(item["omitted"], column["name"]),
        )
        single_output = F.array(_expression_output(item, get_columns_in_scope))
        return F.when(item["star"].isNull(), single_output).otherwise(expanded)

    return F.flatten(F.transform(branch["items"], resolve_select_item))


def _expression_output(item: Column, get_columns: Callable[[Column], Column]) -> Column:
    """Resolve an expression's output. ``get_columns`` maps a qualifier to the outputs in scope."""

    def resolve_operand(operand: Column) -> Column:
        qualifier = F.regexp_extract(operand, r"^(.*)\.", 1)
        return let(
            let(qualifier, get_columns), lambda columns: find_sources(columns, operand)
        )

    def find_sources(columns: Column, operand: Column) -> Column:
        name = F.substring_index(operand, ".", -1)
        matches = F.filter(columns, lambda column: column["name"] == name)
        wildcards = F.filter(columns, lambda column: column["name"] == UNKNOWN_COLUMNS)
        # If exactly one table has an unknown schema, an unmatched column must belong to it.
        inferred = F.transform(
            wildcards[0]["sources"],
            lambda source: F.replace(source, F.lit(UNKNOWN_COLUMNS), name),
        )
        return (
            F.when(
                operand.rlike(_SUBQUERY_PATTERN),
                F.flatten(F.col("inputs")[operand]["sources"]),
            )
            .when(F.size(matches) == 1, matches[0]["sources"])
            .when((F.size(matches) > 1) | (F.size(wildcards) != 1), F.lit([UNRESOLVED]))
            .otherwise(F.concat(inferred, wildcards[0]["sources"]))
        )

    return _output_struct(
        item["name"], F.flatten(F.transform(item["operands"], resolve_operand))
    )


def _union_outputs(first: Column, second: Column) -> Column:
    """Merge the outputs of two union branches, matching columns by position."""
    merged = F.zip_with(
        first,
        second,
        lambda a, b: _output_struct(a["name"], F.concat(a["sources"], b["sources"])),
    )
    return F.when(
        _can_match_by_position(first["name"], second["name"]), merged
    ).otherwise(_unknown_outputs())


def _bind_target_columns(table_writes: DataFrame) -> DataFrame:
    """Bind outputs to the target table's ``existing`` columns, marking mismatches as unresolved."""
    existing = F.coalesce("existing", F.lit([UNKNOWN_COLUMNS]))
    target_cols = F.when(F.size("columns") > 0, F.col("columns")).otherwise(existing)
    unmatched_cols = F.when(
        F.array_contains("outputs.name", UNKNOWN_COLUMNS),
        F.array_except(existing, "outputs.name"),
    )
    by_position = F.zip_with(target_cols, "outputs.sources", _output_struct)
    bound_outputs = (
        F.when(
            F.col("by_name"),
            F.concat(
                "outputs", _unresolved_outputs(F.coalesce(unmatched_cols, F.array()))
            ),
        )
        .when(_can_match_by_position(target_cols, F.col("outputs.name")), by_position)
        .otherwise(_unresolved_outputs(target_cols))
    )
    is_unknown = F.col("name") == UNKNOWN_COLUMNS
    sources = F.when(is_unknown, F.lit([UNRESOLVED])).otherwise(F.col("sources"))
    return (
        table_writes.select(
            "target", existing.alias("existing"), F.inline(bound_outputs)
        )
        .filter(F.arrays_overlap("existing", F.array("name", F.lit(UNKNOWN_COLUMNS))))
        .select(F.explode(sources), F.concat_ws(".", "target", "name"))
        .toDF("source", "target")
        .distinct()
    )


def _can_match_by_position(first: Column, second: Column) -> Column:
    """Check whether two arrays of column names can be matched by position."""
    has_unknown_columns = F.array_contains(F.concat(first, second), UNKNOWN_COLUMNS)
    return (F.size(first) == F.size(second)) & ~has_unknown_columns


def _output_struct(name: Column, sources: Column) -> Column:
    output_type = "struct<name string, sources array<string>>"
    return F.when(
        name.isNotNull(), F.struct(name, F.array_distinct(sources)).cast(output_type)
    )


def _own(names: Column) -> Column:
    """Build the outputs of the table ``relation``, with each column as its own source."""
    return F.transform(
        names, lambda n: _output_struct(n, F.array(F.concat_ws(".", "relation", n)))
    )


def _unresolved_outputs(names: Column) -> Column:
    return F.transform(names, lambda name: _output_struct(name, F.lit([UNRESOLVED])))


def _unknown_outputs() -> Column:
    return _unresolved_outputs(F.lit([UNKNOWN_COLUMNS]))


def _qualify_relation_name(name: str) -> Column:
    """Qualify a subquery name with the statement it is scoped to. Table names are unchanged."""
    scoped_name = F.concat_ws(":", "statement", name)
    return F.when(F.col(name).contains("."), F.col(name)).otherwise(scoped_name)
