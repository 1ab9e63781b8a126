"""Quoting and escaping for Spark SQL identifiers and string literals."""


def quoted(name: str) -> str:
    """Quote an identifier so it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string literal. Dollar signs are escaped because Spark expands ``${...}`` in SQL."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
