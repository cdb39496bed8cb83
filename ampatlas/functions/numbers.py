"""Numeric SQL expressions that handle empty groups and do not depend on row order."""

import json


def double(value: float) -> str:
    """Format a Python number as an SQL double literal of exactly the same value."""
    return f"({float(value)!r}D)"


def array_literal(values: list, data_type: str) -> str:
    """Format a list of numbers as an SQL constant that adds one query plan node regardless of length."""
    return f"from_json('{json.dumps(values)}', '{data_type}')"


def ratio(numerator: str, denominator: str, scale: int = 1) -> str:
    """Return ``scale * numerator / denominator`` as a double, or null if the denominator is 0."""
    return f"try_divide({scale} * double({numerator}), double({denominator}))"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return ratio(part, total, 100)


def mean(value: str) -> str:
    """Return the mean of a decimal column as a double, computed from its exact sum."""
    return ratio(f"sum({value})", f"count({value})")


def stable_sum(value: str) -> str:
    """Sum doubles as decimals with scale 18. Unlike a floating-point sum, this is independent of partitioning."""
    return f"sum(CAST({value} AS decimal(38,18)))"


def flag(condition: str) -> str:
    """Return 1 if the condition is true and 0 otherwise, so the mean is the fraction of matching rows."""
    return f"if({condition}, 1, 0)"
