"""Mine templates from log messages and assign one to every entry.

Messages are tokenized on spaces, commas and equals signs. Sequences of tokens containing digits and
values following ``key=`` are masked first, which reduces most messages to a few masked forms (the
``shape`` column). Other parameters, such as a user or a state, are learned from these: when several
masked messages from one logger differ in a single token, that token becomes a placeholder. This
repeats until no new placeholders are found.

Masked messages are matched by grouping on a hash of their other tokens, not by pairwise comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.joins import as_lookup
from tarnhouse.sources.service_logs import (
    parse_entries_by_level,
    entries,
    load_service_lines,
)
from tarnhouse.workspace import materialize

PLACEHOLDER = "<*>"

_WORD = "[^ ,=]++"
_SEPARATOR = "[ ,=]++"

_WORD_WITH_DIGIT = "[^ ,=0-9]*+[0-9][^ ,=]*+"
_NUMBERS = f"(?<![^ ,=]){_WORD_WITH_DIGIT}(?:[ ,]++{_WORD_WITH_DIGIT})*+"
# In a key=value list, a value may contain spaces and escapes, and extends to the next key.
_SETTING_VALUE = r"(?<=\w=)(?:(?:[^,=\\]++|\\.)*+(?=,\w+=)|[^ ,=]*+)"
_VALUE = f"{_SETTING_VALUE}|{_NUMBERS}"


def learn_templates(log_entries: DataFrame, min_variants: int = 4) -> DataFrame:
    """Learn a ``template`` for each distinct ``logger`` and ``shape`` in the entries.

    A position becomes a placeholder once ``min_variants`` distinct tokens occur there, in messages
    that are otherwise identical and retain at least one constant token.
    """
    masked_messages = log_entries.select(
        "logger", _masked_message().alias("shape")
    ).distinct()
    templates = materialize(masked_messages.withColumn("template", F.col("shape")))
    while not (
        updates := materialize(_generalize_templates(templates, min_variants))
    ).isEmpty():
        templates = materialize(
            templates.join(updates, ["logger", "template"], "left").select(
                "logger", "shape", F.coalesce("widened", "template").alias("template")
            )
        )
    return templates


def assign_templates(log_entries: DataFrame, templates: DataFrame) -> DataFrame:
    """Replace each entry's ``message`` with its ``template`` and extracted ``parameters``.

    Substituting the parameters reconstructs the message, except for whitespace. An unseen ``shape``
    is used as its own template. ``template_id`` is a hash, so it is stable across runs.
    """
    template = F.coalesce("template", "shape")
    parameters = F.zip_with(
        _find_all("message", f"{_VALUE}|{_WORD}"),
        _find_all(template, _WORD),
        lambda token, template_token: F.when(template_token == PLACEHOLDER, token),
    )
    passthrough_cols = [name for name in log_entries.columns if name != "message"]
    return (
        log_entries.withColumn("shape", _masked_message())
        .join(templates, ["logger", "shape"], "left")
        .select(
            *passthrough_cols,
            F.xxhash64("logger", template).alias("template_id"),
            template.alias("template"),
            F.array_compact(parameters).alias("parameters"),
        )
    )


def mine_templates(lines: DataFrame) -> DataFrame:
    """Learn templates from all entries in ``lines`` and return each entry with its template."""
    templates = learn_templates(parse_entries_by_level(lines))
    return assign_templates(
        entries(lines, ["ts", "level", "logger", "message"]), templates
    )


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collected service log entry with its template and JSON-encoded parameters."""
    templated_entries = mine_templates(load_service_lines(spark, data_dir))
    return templated_entries.withColumn("parameters", F.to_json("parameters"))


def _masked_message() -> Column:
    return F.trim(
        F.regexp_replace(F.regexp_replace("message", _VALUE, PLACEHOLDER), "  +", " ")
    )


def _generalize_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return templates that gain a placeholder in this pass, with the new form as ``widened``."""
    tokenized = (
        templates.select("logger", "template")
        .distinct()
        .withColumn("id", F.md5(F.concat_ws(" ", "logger", "template")))
        .withColumn("pieces", _find_all("template", f"{_WORD}|{_SEPARATOR}"))
    )
    tokens = _words_in_context(tokenized)
    variable_positions = (
        tokens.groupBy("context", "place")
        .count()
        .filter(F.col("count") >= min_variants)
    )
    best_positions = (
        tokens.filter(F.col("word") != PLACEHOLDER)
        .join(as_lookup(variable_positions), ["context", "place"])
        .groupBy("id")
        .agg(F.max(F.struct("count", "place"))["place"].alias("slot"))
    )
    generalized_tokens = F.transform(
        "pieces",
        lambda token, index: F.when(index == F.col("slot"), PLACEHOLDER).otherwise(
            token
        ),
    )
    return tokenized.join(best_positions, "id").select(
        "logger", "template", F.array_join(generalized_tokens, "").alias("widened")
    )


def _words_in_context(templates: DataFrame) -> DataFrame:
    """Return existing and candidate placeholders, with the other tokens hashed as ``context``."""
    # Combine token hashes with XOR so any one token can be excluded in constant time.
    template_hash = F.aggregate(
        F.transform("pieces", lambda token, index: F.xxhash64(index, token)),
        F.xxhash64("logger"),
        lambda acc, x: acc.bitwiseXOR(x),
    )
    num_constants = F.size(F.array_remove(_find_all("template", _WORD), PLACEHOLDER))
    word = F.col("word")
    return (
        templates.select(
            "id",
            "pieces",
            template_hash.alias("whole"),
            num_constants.alias("fixed_words"),
        )
        .select("*", F.posexplode("pieces").alias("place", "word"))
        .filter(word.rlike(_WORD))
        .filter(F.col("fixed_words") > F.when(word == PLACEHOLDER, 0).otherwise(1))
        .withColumn("context", F.col("whole").bitwiseXOR(F.xxhash64("place", word)))
        .select("id", "place", "word", "context")
    )


def _find_all(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)
