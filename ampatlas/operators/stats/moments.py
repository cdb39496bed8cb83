"""Means and deviations that are bitwise reproducible regardless of partitioning."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ampatlas.functions.numbers import double, stable_sum


class Moments(NamedTuple):
    """A column's count, mean and sum of squared deviations.

    ``squares`` is exactly 0 when the column has fewer than two distinct values.
    """

    count: int
    mean: float
    squares: float


def compute_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column's non-null values in two scans."""
    first_pass = df.selectExpr(
        *(
            f"(count({name}), {stable_sum(name)}, double(max({name})) - min({name}))"
            for name in columns
        )
    ).first()
    means = [float(total / count) if count else 0.0 for count, total, _ in first_pass]
    spans = [span or 0.0 for _, _, span in first_pass]
    scaled = [
        f"try_divide({name} - {double(mean)}, {double(span)})"
        for name, mean, span in zip(columns, means, spans)
    ]
    second_pass = df.selectExpr(
        *(stable_sum(f"pow({value}, 2)") for value in scaled)
    ).first()
    return {
        name: Moments(count, mean, float(sum_squares or 0) * span**2)
        for name, (count, _, _), mean, span, sum_squares in zip(
            columns, first_pass, means, spans, second_pass
        )
    }


def standardise(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add z-scores for ``{new column: SQL expression}`` using the sample standard deviation; constants score 0."""
    moments = compute_moments(df, list(expressions.values()))

    def z_score_sql(expression: str) -> str:
        count, mean, sum_squares = moments[expression]
        return (
            f"({expression} - {double(mean)}) / {double(math.sqrt(sum_squares / (count - 1)))}"
            if sum_squares
            else "0D"
        )

    return df.withColumns(
        {
            name: expr(z_score_sql(expression))
            for name, expression in expressions.items()
        }
    )
