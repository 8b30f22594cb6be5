"""Deterministic pseudorandom column expressions.

Each value is derived from a hash of the row key, a seed and a name that acts as a salt. Unlike
``rand``, the result is stable across repartitioning and task retries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    cos,
    get,
    lit,
    log,
    md5,
    pmod,
    regexp_replace,
    size,
    sqrt,
    xxhash64,
)


@dataclass(frozen=True, eq=False)
class KeyedRandom:
    """Generate deterministic random values per row ``key``. Different names produce independent values."""

    key: Column
    seed: int = 0

    def integer(self, name: str, low: int, high: int | Column) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return (
            pmod(xxhash64(lit(f"{self.seed}:{name}"), self.key), lit(high - low + 1))
            + low
        )

    def uniform(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return self.integer(name, 1, 2**52 - 1) / 2**52

    def normal(self, name: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{name} radius")))
        return radius * cos(2 * math.pi * self.uniform(f"{name} angle"))

    def choice(self, name: str, values: Sequence | Column) -> Column:
        """Sample one element uniformly from ``values``, a sequence or an array column."""
        values = values if isinstance(values, Column) else lit(list(values))
        return get(values, self.integer(name, 0, size(values) - 1).cast("int"))

    def weighted(self, name: str, weights: Mapping[str, int]) -> Column:
        """Sample one key from ``weights`` with probability proportional to its weight."""
        weight_gcd = math.gcd(*weights.values())
        return self.choice(
            name,
            [
                value
                for value, weight in weights.items()
                for _ in range(weight // weight_gcd)
            ],
        )

    def uuid(self, name: str) -> Column:
        """Generate a string formatted as a version 4 UUID."""
        digest = md5(concat(lit(f"{self.seed}:{name}:"), self.key.cast("string")))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
        )
