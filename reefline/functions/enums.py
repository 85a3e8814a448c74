"""Ordering by enum declaration order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def declared_position(c: Column, values: Sequence[str]) -> Column:
    """1-based position of the value in the declared list, null when undeclared."""
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), c).cast("int")
    return F.when(pos > 0, pos)
