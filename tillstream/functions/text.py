"""Text tokenization and URL host extraction."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    translate,
    trim,
    when,
)


def space_tokens(line: Column) -> Column:
    """Split on single spaces, keeping leading and inner empty tokens but dropping trailing ones.

    An empty line yields one empty token. A null or all-space line yields null, which explodes to no rows.
    """
    trimmed = rtrim(line)
    return when((line == "") | (trimmed != ""), split(trimmed, " "))


def tokenize_lowercase(line: Column) -> Column:
    """Split a line into lowercase tokens of Unicode letters, marks and numbers. Return null if there are none."""
    normalized = trim(regexp_replace(line, r"[^\p{L}\p{M}\p{N}]+", " "))
    return split(nullif(lower(normalized), lit("")), " ")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the trimmed, ASCII-lowercased host from a URL, without the port. The scheme is optional."""
    return ascii_lower(trim(regexp_extract(url, r"\A(?:[A-Za-z]+://)?([^/?#:]*)", 1)))
