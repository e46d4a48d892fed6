"""Tests for log parsing and template mining. The log messages here are synthetic."""

import re

from tarnhouse.jobs.logs.chargeback import application_summaries
from tarnhouse.jobs.logs.definitions import LOG_ENTRY_CTES
from tarnhouse.jobs.logs.templates import (
    PLACEHOLDER,
    assign_templates,
    learn_templates,
    mine_templates,
)
from tarnhouse.sources.service_logs import load_service_lines
from tests.comparison import assert_rows, fetch_sql_rows

MESSAGES_SCHEMA = "logger string, message string"


def test_learns_placeholders_for_words_and_numbers(frame):
    users = ["ann", "bo", "cy", "di"]
    states = ["NEW", "READY", "LOST", "DONE"]
    messages_df = frame(
        MESSAGES_SCHEMA,
        *(
            ("a", f"user {user} set job 7 to {state}")
            for user in users
            for state in states
        ),
        *(("a", f"disk {state}") for state in states[:2]),
        *(("a", state) for state in states),
        ("b", "user ann set job 7 to NEW"),
        ("b", ""),
    )
    templates = learn_templates(messages_df)
    assert_rows(
        assign_templates(messages_df, templates).groupBy("logger", "template").count(),
        ("a", "user <*> set job <*> to <*>", 16),
        ("a", "disk NEW", 1),
        ("a", "disk READY", 1),
        *(("a", state, 1) for state in states),
        ("b", "user ann set job <*> to NEW", 1),
        ("b", "", 1),
    )
    unseen_df = assign_templates(
        frame(MESSAGES_SCHEMA, ("c", " took  5ms 6ms <*>")), templates
    )
    assert_rows(
        unseen_df.select("template", "parameters"),
        ("took <*> <*>", ["5ms 6ms", PLACEHOLDER]),
    )


def test_templates_preserve_keys_and_treat_number_lists_as_one_parameter(frame):
    messages_df = frame(
        MESSAGES_SCHEMA,
        ("a", r"id=7,name=daily\, full load,user=ann"),
        ("a", "id=N/A,name=,user=bo"),
        ("b", "lost 1, 2, 3, state=NEW again"),
    )
    assert_rows(
        assign_templates(messages_df, learn_templates(messages_df)).select(
            "template", "parameters"
        ),
        ("id=<*>,name=<*>,user=<*>", ["7", r"daily\, full load", "ann"]),
        ("id=<*>,name=<*>,user=<*>", ["N/A", "", "bo"]),
        ("lost <*>, state=<*> again", ["1, 2, 3", "NEW"]),
    )


def test_all_messages_can_be_reconstructed_from_few_templates(spark, data_dir):
    rows = mine_templates(load_service_lines(spark, data_dir)).collect()

    def render_message(row):
        parameters = iter(row.parameters)
        tokens = re.split("([ ,=])", row.template)
        return "".join(
            next(parameters) if token == PLACEHOLDER else token for token in tokens
        )

    normalized_expr = "trim(regexp_replace(message, ' +', ' ', 'g'))"
    sql = f"WITH {LOG_ENTRY_CTES} SELECT file_path, line_no, {normalized_expr} FROM log_entries"
    assert sorted((*row[:2], render_message(row)) for row in rows) == sorted(
        fetch_sql_rows(data_dir, sql)
    )
    assert len({row.template_id for row in rows}) < len(rows) / 100


def test_application_summaries_handle_backslash_escapes_in_keys_and_values(frame):
    message = r"app\Id=a=1,user\=x=no,name=\\,user=u\,v,queue,vcoreSeconds=7" + "\\"
    line = f"2024-03-05 10:11:12,345 INFO rm$ApplicationSummary: {message}"
    schema = "file_path string, line_no int, layout string, line string"
    lines_df = frame(schema, ("f", 1, "hadoop", line))
    assert_rows(application_summaries(lines_df), ("a=1", "u,v", None, None, None, "7"))
