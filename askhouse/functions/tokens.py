"""Expressions for lists of names serialized as a single ``<a><b>`` string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = "<([^<>]*+)>"


def tokens(text: Column | str) -> Column:
    """Extract the distinct tokens between ``<`` and ``>`` that contain no angle brackets."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 1))


def first_token(text: Column | str) -> Column:
    """Extract the first token from the string."""
    return F.regexp_extract(text, _TOKEN_PATTERN, 1)


def wrap_in_brackets(name: Column | str) -> Column:
    """Wrap a name in angle brackets, or return null if the name is null."""
    return F.concat(F.lit("<"), name, F.lit(">"))


def contains_name(text: Column | str, name: Column | str) -> Column:
    """Check whether the string contains the literal ``<name>``; null if either input is null."""
    return F.contains(text, wrap_in_brackets(name))
