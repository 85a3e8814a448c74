"""Stable, retry-safe ids for new rows.

New ids are derived from the input's own order keys (``seq`` or an existing id)
plus the table's current highest id, so a retried task computes the same ids and
ids rise with arrival order. No global ``row_number`` or
``monotonically_increasing_id`` is used: the first funnels every row through one
task, the second changes between attempts. Gaps between ids are expected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_SEQ = 1 << 56  # time-based sequence numbers of messages lie above it, counted ids below

# Jobs that raise alerts for a device, stop or subscription number them by its id. Each has its own place among four,
# so that no two give out the same alert id.
SWEEP_IDS, OUTAGE_IDS, DELAY_IDS, RENEWAL_IDS = ((4, place) for place in range(4))


def table_max(table: DataFrame, col: str = "id") -> Column:
    """Highest value of ``col`` (0 for an empty table) as a scalar subquery."""
    return table.agg(F.coalesce(F.max(col), F.lit(0)).cast("long")).scalar()


def counted_max(table: DataFrame, col: str = "id") -> Column:
    """Highest value of ``col`` that was not made from a message's ``seq`` (0 if there is none)."""
    return table_max(table.where(F.col(col) < FIRST_SEQ), col)


def base_for_messages(table: DataFrame, order_key: Column, col: str = "id") -> Column:
    """Highest id of ``table``; for a message's ``seq``, the highest not itself made from one.

    ``seq`` grows with time, so ids made from it rise from batch to batch by
    themselves. Adding it to an id that already holds one would soon leave the
    range of a bigint.
    """
    return F.when(order_key < FIRST_SEQ, table_max(table, col)).otherwise(counted_max(table, col))


def next_ids(base: Column, order_key: Column, slots: int = 1, slot: Column | int = 0) -> Column:
    """``base + slots * order_key + slot + 1``: above ``base``, rising with the key."""
    slot_col = slot if isinstance(slot, Column) else F.lit(slot)
    return base + F.lit(slots) * order_key + slot_col + F.lit(1)
