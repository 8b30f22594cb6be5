"""The host and path of a URL, as built-in expressions that accept any text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    split,
)

# Optional scheme and user, then the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/\\?#]*@)?(\[[^\]]*+\]|[^/\\?#:\s]*+)(?::\d*+)?([^?#\s]*)"


def extract_host(url: Column | str) -> Column:
    """The host in lower case, without user, port or outer dots; null if there is none. The scheme may be left out."""
    return nullif(btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(".")), lit(""))


def extract_path_segments(url: Column | str) -> Column:
    """The non-empty parts of the path, as written and without query or fragment."""
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), r"[/\\]"), "")
