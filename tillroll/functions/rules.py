"""Ordered business rules that marketing can supply as configuration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RuleSet:
    """Ordered (SQL condition, outcome) pairs. The first match applies, and null conditions are treated as false."""

    cases: Sequence[tuple[str, str]]
    otherwise: str

    def outcomes(self) -> list[str]:
        """Return the distinct outcomes, including the default, in order of appearance."""
        return list(
            dict.fromkeys([*(outcome for _, outcome in self.cases), self.otherwise])
        )

    def column(self) -> Column:
        branches = [
            F.when(F.expr(condition), outcome) for condition, outcome in self.cases
        ]
        return F.coalesce(*branches, F.lit(self.otherwise))
