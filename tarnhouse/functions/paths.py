"""Column expressions for slash-separated paths. Paths are plain strings, never normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT = "/"

_GLOB_TO_LIKE = str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"})


def file_name(path: Column | str) -> Column:
    """Return the basename: the text after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_directory(path: Column | str) -> Column:
    """Return the text before the last slash, or the root if it is empty or there is no slash."""
    parent_length = F.length(path) - F.length(file_name(path)) - 1
    return F.when(parent_length > 0, F.left(path, parent_length)).otherwise(ROOT)


def with_ancestors(directory: Column | str) -> Column:
    """Return a deduplicated array of ``directory`` and its ancestors, including the root."""
    levels = F.sequence(F.lit(1), F.size(F.split(directory, "/")))
    prefixes = F.transform(
        levels,
        lambda level: F.call_function("substring_index", directory, F.lit("/"), level),
    )
    return F.array_union(F.array(F.lit(ROOT), directory), F.array_remove(prefixes, ""))


def is_hidden(path: Column | str) -> Column:
    """Check whether the file name starts with ``_`` or ``.``, as marker and checksum files do."""
    return F.left(file_name(path), F.lit(1)).isin("_", ".")


def name_matches(path: Column | str, pattern: str) -> Column:
    """Check whether the file name matches a glob ``pattern`` with ``*`` and ``?`` wildcards."""
    return file_name(path).like(pattern.translate(_GLOB_TO_LIKE))


def decoded_uri(uri: Column | str) -> Column:
    """Percent-decode a URI, treating ``+`` as a literal rather than an encoded space."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
