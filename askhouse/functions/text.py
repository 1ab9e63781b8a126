"""SQL expressions for type inference, strict casting and fingerprinting of strings.

They are built as SQL strings because they are generated for every column of wide tables, and one
parsed expression is far cheaper to send to the JVM than a tree of Column calls.
"""

from askhouse.functions.sql import literal

# The only formats accepted for each type. Spark's casts also accept padding, a plus sign,
# dates without a time and time zone suffixes, all of which indicate corrupt data in a dump.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "boolean": r"true|false",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?",
}


def matches_type_pattern(expr: str, data_type: str) -> str:
    """Check that the entire string matches the type's format, without checking its range."""
    pattern = rf"^(?:{TYPE_PATTERNS[data_type]})\z"
    return f"({expr} RLIKE {literal(pattern)})"


def strict_cast(expr: str, data_type: str) -> str:
    """Cast a string to the given type, yielding null if it is malformed or out of range."""
    if data_type == "string":
        return expr
    return f"CASE WHEN {matches_type_pattern(expr, data_type)} THEN try_cast({expr} AS {data_type}) END"


def infer_narrowest_type(expr: str) -> str:
    """Build an aggregate that picks the first type valid for all non-empty strings in a group."""
    when_clauses = [
        f"WHEN bool_and({strict_cast(expr, data_type)} IS NOT NULL) FILTER (WHERE {expr} != '') "
        f"THEN '{data_type}'"
        for data_type in TYPE_PATTERNS
    ]
    return f"CASE {' '.join(when_clauses)} ELSE 'string' END"


def cast_failed(raw_expr: str, cast_expr: str, allow_empty: bool) -> str:
    """Check whether a raw value is present but ``cast_expr``, its ``strict_cast``, is null."""
    is_present = (
        f"({raw_expr} != '') IS TRUE" if allow_empty else f"{raw_expr} IS NOT NULL"
    )
    return f"({is_present} AND {cast_expr} IS NULL)"


def fingerprint(expr: str) -> str:
    """Build a key of at most 64 bytes to compare strings without shuffling their full contents.

    Long strings are replaced by their SHA-256 digest. Short strings are left unchanged, and are
    too short to collide with a digest.
    """
    return f"IF(octet_length({expr}) < 64, {expr}, sha2({expr}, 256))"
