"""Deterministic pseudorandom values derived from a seed and a row key, independent of partitioning."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


class SeededRandom:
    """Reproducible per-row random value generator. Different labels produce independent values."""

    def __init__(self, key: Column, seed: int):
        self._key = key
        self._seed = seed

    def below(self, label: str, bound: int) -> Column:
        """Return a uniformly distributed integer from 0 to `bound` - 1."""
        return F.pmod(
            F.xxhash64(F.lit(f"{self._seed}/{label}"), self._key), F.lit(bound)
        )

    def choice(self, label: str, options: Sequence[str] | Sequence[float]) -> Column:
        """Return an element sampled uniformly from `options`."""
        # A JSON string takes a single Py4J call, whereas a list literal takes one call per element.
        element_type = "string" if isinstance(options[0], str) else "double"
        options_array = F.from_json(
            F.lit(json.dumps(list(options))), f"array<{element_type}>"
        )
        return F.get(options_array, self.below(label, len(options)).cast("int"))
