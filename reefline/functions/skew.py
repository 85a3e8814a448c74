"""Salted joins for keys that can hold a large share of all rows.

One device may send a third of all envelopes. Joining envelopes to a per-device
table on the IMEI would send all of that device's rows to one task. Here every
big-side row gets a salt derived from its own unique column, and the small side
is repeated once per salt, so the hot key's rows spread over ``salts`` tasks.
The result is the same as the plain join; the small side grows ``salts``-fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def salted_join(big: DataFrame, small: DataFrame, big_key: Column, small_key: str, how: str = "left",
                salt_from: str = "seq", salts: int = DEFAULT_SALTS) -> DataFrame:
    """``big.join(small, big_key == small[small_key], how)`` with the key spread over ``salts`` tasks.

    ``salt_from`` names a column of ``big`` whose values spread evenly (a unique
    id); the salt is a hash of it, so retries compute the same salt.
    """
    if salts <= 1:
        return big.join(small, big_key == small[small_key], how)
    left = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts)).cast("int"))
    right = small.withColumn("_rsalt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    joined = left.join(right, (big_key == right[small_key]) & (left["_salt"] == right["_rsalt"]), how)
    return joined.drop("_salt", "_rsalt")
