"""SQL expressions for ratios, flags and buckets with consistent null handling."""

from collections.abc import Mapping, Sequence

from riskloom.functions import sql


def safe_divide(numerator: str, divisor: str) -> str:
    """Divide, returning null if either input is null or the divisor is zero."""
    return f"try_divide({numerator}, {divisor})"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def clip_negative(value: str) -> str:
    """Clip negative values to 0, preserving nulls."""
    return f"IF({value} < 0, 0D, {value})"


def positive_or_zero(value: str) -> str:
    """Replace negative values and nulls with 0."""
    return f"greatest({value}, 0D)"


def mean_of_known(values: Sequence[str]) -> str:
    """Return the mean of the non-null values, or null if all are null."""
    total = " + ".join(f"coalesce({value}, 0D)" for value in values)
    return safe_divide(
        total, " + ".join(f"int({value} IS NOT NULL)" for value in values)
    )


def bucketize(value: str, upper_bounds: Mapping[str, float]) -> str:
    """Map a positive value to its bucket label. Upper bounds are inclusive; out-of-range values map to null."""
    clauses = " ".join(
        f"WHEN {value} <= {sql.double(bound)} THEN '{label}'"
        for label, bound in upper_bounds.items()
    )
    return f"CASE WHEN {value} <= 0 THEN NULL {clauses} END"
