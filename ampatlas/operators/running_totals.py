"""Incremental aggregate maintenance using signed deltas (Gupta, Mumick and Subrahmanian, 1993).

Inserted rows have ``sign`` 1 and retracted rows -1. Each exact sum is stored with its count of non-null values, so
it reverts to null when its last value is retracted. A group is removed when its last row is retracted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from ampatlas.operators.summaries import aggregate


@dataclass(frozen=True)
class RunningTotals:
    """Maintains a row count (named by ``count``) and sums of the decimal ``amounts`` columns, grouped by ``keys``."""

    keys: Sequence[str]
    count: str
    amounts: Sequence[str]

    @property
    def columns(self) -> list[str]:
        """The state columns to persist for later incremental updates."""
        return [
            *self.keys,
            self.count,
            *(
                f"{name}_{suffix}"
                for name in self.amounts
                for suffix in ("sum", "values")
            ),
        ]

    def of_each(self, changes: DataFrame) -> DataFrame:
        """Return one delta per signed row, so ``add_up`` can sum them in the same shuffle as the stored totals."""
        measures = [f"bigint(sign) AS {self.count}"]
        for name in self.amounts:
            measures.append(
                f"CAST(if(sign < 0, -{name}, {name}) AS decimal(38, 15)) AS {name}_sum"
            )
            measures.append(f"bigint(if({name} IS NULL, 0, sign)) AS {name}_values")
        return changes.selectExpr(*self.keys, *measures)

    def of_changes(self, changes: DataFrame) -> DataFrame:
        """Aggregate signed rows into a net delta for each affected group."""
        return self._sums(self.of_each(changes))

    def add_up(self, *totals: DataFrame) -> DataFrame:
        """Merge stored totals and deltas, also exposing each amount as a double under its original name."""
        sums = self._sums(
            reduce(DataFrame.union, (df.select(*self.columns) for df in totals))
        )
        amount_exprs = (
            f"if({name}_values = 0, NULL, double({name}_sum)) AS {name}"
            for name in self.amounts
        )
        return sums.filter(f"{self.count} != 0").selectExpr("*", *amount_exprs)

    def _sums(self, partials: DataFrame) -> DataFrame:
        return aggregate(
            partials,
            self.keys,
            **{name: f"sum({name})" for name in self.columns[len(self.keys) :]},
        )
