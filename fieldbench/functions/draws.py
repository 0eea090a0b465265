"""Deterministic random columns derived from a seed and the row id.

``rand`` and ``randn`` depend on a row's position within its partition, so a retried task may produce different
values. These columns are stable across row order, partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generates deterministic random columns. Samples drawn with different names are independent."""

    ids: Sequence[str]
    seed: int

    def key(self, name: str) -> Column:
        """Return a uniformly distributed 64-bit hash. Sorting by it puts rows in random order."""
        return F.xxhash64(F.lit(f"{name}:{self.seed}"), *self.ids)

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly between ``low`` and ``high``. The default range excludes both 0 and 1."""
        unit_sample = (
            F.shiftrightunsigned(self.key(name), 64 - _FRACTION_BITS) + 0.5
        ) / 2.0**_FRACTION_BITS
        return low + unit_sample * (high - low)

    def normal(self, name: str, mean: float = 0.0, deviation: float = 1.0) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.uniform(f"{name}/radius")))
        return mean + deviation * radius * F.cos(
            self.uniform(f"{name}/angle", high=2 * math.pi)
        )

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``[low, high)``."""
        return (low + F.pmod(self.key(name), F.lit(high - low))).cast("int")

    def choice(self, name: str, options: Sequence[object]) -> Column:
        return F.get(F.lit(list(options)), self.integer(name, 0, len(options)))

    def pareto(self, name: str, shape: float) -> Column:
        """Sample from a Pareto distribution with minimum 1."""
        return F.pow(self.uniform(name), -1 / shape)
