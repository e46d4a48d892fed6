"""Parse SQL statements into flat ``select ... from ...`` blocks using Spark regex functions.

Parentheses are flattened innermost first. Each subquery becomes a relation scoped to its
statement; any other group is encoded in braces, with ``~`` for spaces and ``;`` for its top-level
commas. The resulting text can be split on keywords. This module only extracts identifiers; they
are resolved against the catalog in ``extract_column_lineage``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import evaluate_once, let
from tarnhouse.jobs.lineage.tables import TABLE_NAME

_FRAME_END = r"(?:\w+ (?:preceding|following)|current row)"
_TIME_UNIT = "(?:year|month|week|day|hour|minute|second)s?"

# Applied in order, these normalize whitespace and leave identifiers and keywords as the only words.
_SIMPLIFICATIONS = (
    (
        r"""(?s)(')(?:[^'\\]++|\\.)*+'|(")(?:[^"\\]++|\\.)*+"|--[^\n]*|/\*.*?\*/""",
        " $1$2 ",
    ),
    (r"""(?:\b(?:date|timestamp)\s++)?['"]""", "0"),
    ("`", ""),
    # Collapse literal-only groups up front so a long VALUES list is not flattened row by row.
    (r"\([^a-z_()]*+\)", " {~} "),
    ("[(),]", " $0 "),
    (r"[\s;]+", " "),
    (rf"\binterval(?: -?\d+ {_TIME_UNIT}\b)+", "0"),
    (r"(?<=extract \( )\w+ from ", ""),
    (rf" (?:rows|range) (?:between {_FRAME_END} and )?{_FRAME_END}", ""),
    (r" (?:nulls (?:first|last)|(?:ignore|respect) nulls)\b", ""),
)

# The patterns below apply to flattened SQL, such as:
#   insert into cur.t {~id~;~net~} select o.id , round {~price~;~2~} as net from raw.orders o

# The target table and its optional column list.
_TARGET = rf"(?:^| )(?:insert|merge|create|update) (?:[a-z]+ )*+({TABLE_NAME}) "
_INSERT_COLUMNS = rf"insert (?:[a-z]+ )*+{TABLE_NAME} (?:partition \S+ )?\{{(\S+)\}} "
_DECLARED_COLUMNS = rf"^create (?:[a-z]+ )*+{TABLE_NAME} \{{(\S+)\}}"
_TYPE_ARGUMENTS = "<(?:[^<>]++|<[^<>]*+>)*+>"

# Query clauses. A relation match includes its alias, if any.
_POST_FROM_KEYWORDS = (
    "where|group|having|order|sort|cluster|distribute|limit|window|lateral"
)
_JOIN_KEYWORDS = "on|using|join|inner|left|right|full|cross|natural|semi|anti"
_SET_OPERATOR_BOUNDARY = (
    " (?=(?:union|intersect|except) (?:all |distinct )?(?:select |query_))"
)
_CTE_DEFINITION = r"(?:with|,) (\w+ as query_\d+)"
_BARE_SUBQUERY = r"^(?!.*\bselect ).*\b(query_\d+)$"
_SELECT_LIST = r"\bselect (?:distinct |all )?(.*?)(?: from |$)"
_FROM_CLAUSE = f"( from .*?)(?: (?:{_POST_FROM_KEYWORDS}) |$)"
_RELATION = rf" (?:from|join|,) ([\w.]+(?: (?:as )?(?!(?:{_JOIN_KEYWORDS})\b)\w+)?)"
_GENERATOR = r" lateral view (?:outer )?\w+ (\S+) (\w+) as (\w+)"

# Select list items. An alias follows "as" or a complete expression. A column reference is any other
# identifier that is not a keyword, a cast type, or a function name before its arguments.
_OPERATORS = "and|between|case|distinct|div|else|in|is|like|not|or|over|rlike|then|when"
_KEYWORDS = (
    f"{_OPERATORS}|all|as|asc|by|current_date|current_timestamp|desc|end|false|null|order|"
    "partition|true"
)
_STAR = r"^(?:([\w.]+)\.)?\*(?: except (\S+))?$"
_ALIAS = rf"(?<=[\w}}])(?<! (?:{_OPERATORS}))(?<!^not) (?!(?:{_KEYWORDS})$)([a-z_]\w*)$"
_COLUMN = rf"(?<![\w.])(?<!~as~)(?!(?:{_KEYWORDS})\b)([a-z_][\w.]*+)(?![ ~]\{{)"

# MERGE and UPDATE clauses.
_MERGE_ACTION = " then ((?:update|insert) .*?)(?= when (?:not )?matched |$)"
_ASSIGNMENT = r"(?:\w+\.)?(\w+) ?= ?([^,]*[^, ])"

_ROOT_QUERY = "query_whole"
_FLATTENED_SCHEMA = """struct<text string, blocks array<
    struct<target string, columns string, by_name boolean, body string>
>>"""


def flatten_statements(statements: DataFrame) -> DataFrame:
    """Flatten each distinct finished statement with a ``target`` into ``text`` and ``blocks``."""
    normalized = F.lower("sql_text")
    for pattern, replacement in _SIMPLIFICATIONS:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    # AQE sizes partitions by bytes, which gives too little parallelism for these CPU-heavy rows.
    num_partitions = int(
        statements.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        statements.filter(
            "status = 'FINISHED' AND sql_text RLIKE '(?i)insert|merge|create|update'"
        )
        .select("sql_text")
        .distinct()
        .repartition(num_partitions, F.xxhash64("sql_text"))
        .select(
            F.md5("sql_text").alias("statement"),
            evaluate_once(F.trim(normalized)).alias("text"),
        )
        .filter(F.col("text").rlike("^(?:insert|merge|create|update|with) "))
        .select("statement", F.inline(F.array(_flatten_sql("text"))))
        .withColumn("target", F.regexp_extract("text", _TARGET, 1))
        .filter("target != ''")
    )


def extract_declared_columns(flattened: DataFrame) -> DataFrame:
    """Extract the column ``names`` that each ``CREATE`` declares for its ``relation``."""
    column_defs = F.regexp_replace(
        F.regexp_extract("text", _DECLARED_COLUMNS, 1), _TYPE_ARGUMENTS, ""
    )
    names = _find_all(column_defs, r"(?:^|;)~(\w+)").alias("names")
    return flattened.select(F.col("target").alias("relation"), names).filter(
        "size(names) > 0"
    )


def parse_query_blocks(flattened: DataFrame) -> DataFrame:
    """Return one row per query: ``statement``, ``target``, explicit ``columns`` and ``branches``.

    ``by_name`` indicates whether columns are matched by name or by position, and ``creates``
    whether the query names its target's columns. Each branch has ``relations`` and ``items``.
    """
    text, target = F.col("text"), F.col("target")
    create_blocks = F.array(
        _block(F.lit(_ROOT_QUERY), text),
        _block(target, F.lit(f"select * from {_ROOT_QUERY}"), by_name=True),
    )
    update_query = _assignments_to_select(
        F.regexp_extract(text, " set (.*?)(?: where |$)", 1),
        F.regexp_extract(text, "^update (.*?) set ", 1),
    )
    root_blocks = (
        F.when(text.startswith("merge "), _merge_actions_to_blocks(target))
        .when(
            text.startswith("update "),
            F.array(_block(target, update_query, by_name=True)),
        )
        .when(~text.rlike(" (?:select |query_)"), F.array())
        .when(text.startswith("create "), create_blocks)
        .otherwise(
            F.array(_block(target, text, F.regexp_extract(text, _INSERT_COLUMNS, 1)))
        )
    )
    ctes = F.transform(
        _find_all(F.concat_ws(" ", text, "blocks.body"), _CTE_DEFINITION),
        lambda cte: _block(
            F.substring_index(cte, " ", 1), F.substring_index(cte, " ", -1)
        ),
    )
    # Skip EXCEPT branches, which only remove rows.
    branches = F.filter(
        F.split("body", _SET_OPERATOR_BOUNDARY),
        lambda query: ~query.startswith("except "),
    )
    selects = F.transform(
        branches,
        lambda query: F.regexp_replace(query, _BARE_SUBQUERY, "select * from $1"),
    )
    is_create = text.startswith("create ").alias("is_create")
    blocks = flattened.select(
        "statement", is_create, F.inline(F.concat(root_blocks, ctes, "blocks"))
    )
    return blocks.select(
        "statement",
        "target",
        _find_all("columns", r"(\w+)").alias("columns"),
        "by_name",
        (F.col("is_create") | ~target.contains(".")).alias("creates"),
        F.transform(selects, _parse_branch).alias("branches"),
    )


def _flatten_sql(text: str) -> Column:
    """Return a struct of ``text`` without parentheses and the extracted subquery ``blocks``."""

    def flatten_innermost(acc: Column, index: Column) -> Column:
        innermost = F.regexp_extract(acc["text"], r"\([^()]*+\)", 0)
        return let(innermost, lambda group: replace_group(group, acc, index))

    def replace_group(group: Column, acc: Column, index: Column) -> Column:
        is_subquery = group.rlike(r"^\( (?:select|with) ")
        name = F.concat(F.lit("query_"), index)
        replacement = F.when(is_subquery, name).otherwise(
            F.translate(group, "(),; ", "{};~~")
        )
        block = _block(name, F.btrim(group, F.lit("( )")))
        blocks = F.when(is_subquery, F.array_append(acc["blocks"], block)).otherwise(
            acc["blocks"]
        )
        return F.struct(F.replace(acc["text"], group, replacement), blocks).cast(
            _FLATTENED_SCHEMA
        )

    initial = F.struct(text, F.array()).cast(_FLATTENED_SCHEMA)
    group_indices = F.sequence(F.lit(0), F.regexp_count(text, F.lit(r"\(")))
    return F.aggregate(group_indices, initial, flatten_innermost)


def _merge_actions_to_blocks(target: Column) -> Column:
    """Rewrite each ``MERGE`` action as a query block that selects the values it writes."""
    source = F.regexp_extract("text", " using (.*?) on ", 1)
    relations = F.concat_ws(
        " , ", source, F.regexp_extract("text", " into (.*?) using ", 1)
    )

    def action_to_block(action: Column) -> Column:
        values = F.translate(F.regexp_extract(action, r" values \{(.*)\}", 1), ";", ",")
        select_list = F.regexp_replace(values, "^~|~?(,)~?|~$", " $1 ")
        insert_query = F.format_string("select %s from %s", select_list, source)
        update_query = _assignments_to_select(
            F.regexp_extract(action, "^update set (.*)", 1), relations
        )
        star_query = F.concat(F.lit("select * from "), source)
        return (
            F.when(action.endswith(" *"), _block(target, star_query, by_name=True))
            .when(
                action.startswith("update"), _block(target, update_query, by_name=True)
            )
            .otherwise(
                _block(
                    target,
                    insert_query,
                    F.regexp_extract(action, r"^insert \{(\S+)\}", 1),
                )
            )
        )

    actions = F.filter(
        _find_all("text", _MERGE_ACTION), lambda x: ~x.endswith("values {~}")
    )
    return F.transform(actions, action_to_block)


def _assignments_to_select(assignments: Column, relations: Column) -> Column:
    select_list = F.regexp_replace(assignments, _ASSIGNMENT, "$2 as $1")
    return F.format_string("select %s from %s", select_list, relations)


def _parse_branch(query: Column) -> Column:
    def parse_relation(text: Column) -> Column:
        name = F.substring_index(text, " ", 1)
        alias = F.regexp_extract(text, r"\w+$", 0)
        return F.struct(name.alias("name"), alias.alias("alias"))

    def parse_generator(text: Column) -> Column:
        arguments, alias, name = (
            F.regexp_extract(text, _GENERATOR, group) for group in (1, 2, 3)
        )
        operands = _find_all(arguments, _COLUMN)
        return F.struct(
            name.alias("name"), alias.alias("alias"), operands.alias("operands")
        )

    relations = _find_all(F.regexp_extract(query, _FROM_CLAUSE, 1), _RELATION)
    select_items = F.split(F.trim(F.regexp_extract(query, _SELECT_LIST, 1)), " *, *")
    return F.struct(
        F.transform(relations, parse_relation).alias("relations"),
        F.transform(_find_all(query, f"({_GENERATOR})"), parse_generator).alias(
            "generators"
        ),
        F.transform(select_items, _parse_select_item).alias("items"),
    )


def _parse_select_item(text: Column, position: Column) -> Column:
    """Parse a ``star`` qualifier and ``omitted`` columns, or a ``name`` and ``operands``."""
    column_name = F.regexp_extract(text, r"^(?:\w+\.)*(\w+)$", 1)
    explicit_name = F.nullif(
        F.concat(F.regexp_extract(text, _ALIAS, 1), column_name), F.lit("")
    )
    return F.struct(
        F.when(text.rlike(_STAR), F.regexp_extract(text, _STAR, 1)).alias("star"),
        _find_all(F.regexp_extract(text, _STAR, 2), r"(\w+)").alias("omitted"),
        F.coalesce(explicit_name, F.concat(F.lit("_c"), position)).alias("name"),
        _find_all(F.regexp_replace(text, _ALIAS, ""), _COLUMN).alias("operands"),
    )


def _block(
    target: Column, body: Column, columns: Column | str = "", by_name: bool = False
) -> Column:
    return F.struct(
        target.alias("target"),
        F.lit(columns).alias("columns"),
        F.lit(by_name).alias("by_name"),
        body.alias("body"),
    )


def _find_all(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 1)
