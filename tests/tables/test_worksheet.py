import pytest

from tarnhouse.plans.worksheet import run_worksheet, split_statements
from tests.comparison import assert_rows


@pytest.mark.parametrize(
    ("text", "statements"),
    [
        (";; a ;\n-- it's over;\n/* b; */", ["a"]),
        (
            "a 'x;\\';' \"y;\" `z;`; b r'\\'; c",
            ["a 'x;\\';' \"y;\" `z;`", "b r'\\'", "c"],
        ),
        (
            "/* a /* b; */ c; */ d -- e;\n f; g /* h",
            ["/* a /* b; */ c; */ d -- e;\n f", "g /* h"],
        ),
    ],
)
def test_split_statements_ignores_semicolons_in_quotes_and_comments(text, statements):
    assert split_statements(text) == statements


@pytest.mark.parametrize("keep_going", [False, True])
def test_failure_is_reported_with_statement_number(lake, keep_going):
    sql = "SELECT 1 AS n, NULL AS n; SELECT 1 DIV id FROM range(1); SELECT 3"
    first, second, *rest = run_worksheet(lake, sql, keep_going=keep_going)
    assert_rows(first.rows, (1, None))
    assert second.number == 2 and "DIVIDE_BY_ZERO" in str(second.error)
    assert [result.number for result in rest] == [3] * keep_going
