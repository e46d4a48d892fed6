"""Hive-style delimited text: one row per line, with no header, quoting or escaping.

Spark's CSV source is unsuitable because it reads empty strings as null and interprets quotes, so
the format is implemented with ``split`` and ``concat_ws`` over plain text lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tarnhouse.functions.expressions import quote_name, quote_sql_string

NULL_MARKER = r"\N"

# An optional sign and ASCII digits, with spaces or tabs allowed around them.
INTEGER_PATTERN = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"


@dataclass(frozen=True)
class DelimitedFormat:
    """Serializes typed rows to delimited lines and parses them back.

    Parsing expressions are SQL strings, because a table embeds them in the view that users query.
    """

    schema: StructType
    delimiter: str = ","

    def __post_init__(self):
        if len(self.delimiter) != 1 or self.delimiter in "\r\n" + NULL_MARKER:
            raise ValueError(f"{self.delimiter!r} cannot be a delimiter")

    def split_sql(self, line_col: str) -> str:
        """Return SQL that splits ``line_col`` into an array of fields."""
        escaped = self.delimiter if self.delimiter.isalnum() else "\\" + self.delimiter
        return f"split({line_col}, {quote_sql_string(escaped)})"

    def text_sql(self, fields: str, position: int) -> str:
        """Return SQL for a field's raw text, which is null if missing or the null marker."""
        return f"nullif(get({fields}, {position}), {quote_sql_string(NULL_MARKER)})"

    def value_sql(self, fields: str, position: int) -> str:
        """Return SQL that casts a field to its schema type, yielding null for invalid values."""
        text = self.text_sql(fields, position)
        data_type = self.schema[position].dataType
        if isinstance(data_type, StringType):
            return text
        cast_sql = f"try_cast({text} AS {data_type.simpleString()})"
        if isinstance(data_type, IntegralType):
            return f"CASE WHEN {text} RLIKE {quote_sql_string(INTEGER_PATTERN)} THEN {cast_sql} END"
        return cast_sql

    def columns_sql(self, fields: str) -> list[str]:
        """Return a typed, aliased SQL expression for each column in the schema."""
        return [
            f"{self.value_sql(fields, position)} AS {quote_name(name)}"
            for position, name in enumerate(self.schema.names)
        ]

    def line(self) -> Column:
        """Serialize a row to a delimited line. Only valid where ``rejection`` is null."""
        string_cols = [
            F.coalesce(_cast_to_string(field), F.lit(NULL_MARKER))
            for field in self.schema
        ]
        return F.concat_ws(self.delimiter, *string_cols)

    def rejection(self) -> Column:
        """Return the reason a row cannot round-trip through this format, or null if it can."""
        string_cols = [_cast_to_string(field) for field in self.schema]
        concatenated = F.concat_ws("", *string_cols)
        return (
            F.when(
                concatenated.contains("\n") | concatenated.contains("\r"), "line_break"
            )
            .when(concatenated.contains(self.delimiter), "delimiter")
            .when(F.lit(NULL_MARKER).isin(*string_cols), "null_marker")
        )


def _cast_to_string(field: StructField) -> Column:
    return F.col(quote_name(field.name)).cast("string")
