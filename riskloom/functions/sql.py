"""Quoting and escaping of Spark SQL identifiers and literals."""

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name, escaping any backticks it contains."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return a string literal, hex-encoded if it has special characters so that parser settings cannot alter it."""
    if all(character.isalnum() or character in " _-" for character in value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double(value: float | None) -> str:
    """Return a double literal that preserves the full precision of ``value``."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def array(exprs: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(exprs)})"
