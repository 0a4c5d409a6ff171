"""Portable hashing.

Splits, folds, samples and hashed features are decided by a hash that any SQL engine
can compute the same way: the first 8 hex digits of the MD5 of a text, read as an
unsigned 32-bit integer.  Rows hash the text ``"<seed>:<id>"``.  Because the choice
depends only on the row's own key, it never depends on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix(text: Column) -> Column:
    """Integer value (0 .. 2^32-1) of the first 8 hex digits of md5(text)."""
    return F.conv(F.substring(F.md5(text.cast("string")), 1, 8), 16, 10).cast("long")


def seeded_hash(key: Column, seed: int | str = 0) -> Column:
    """``md5_prefix(seed + ':' + key)`` with the key written in decimal."""
    return md5_prefix(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def hash_bucket(key: Column, modulus: int, seed: int | str = 0) -> Column:
    """Bucket 0 .. modulus-1 of a key under a seed."""
    return F.pmod(seeded_hash(key, seed), F.lit(modulus)).cast("int")


def in_hashed_share(key: Column, percent: float, seed: int | str = 0,
                    resolution: int = 10000) -> Column:
    """True for the share ``percent`` of keys: ``h(seed:key) mod resolution < percent% ``."""
    threshold = percent * resolution / 100.0
    return F.pmod(seeded_hash(key, seed), F.lit(resolution)) < F.lit(threshold)


def signed_bucket(word: Column, n: int) -> tuple[Column, Column]:
    """Bucket and sign of a word for the signed hashing trick.

    The bucket is ``h mod n`` and the sign is -1 when bit 31 of ``h`` is set.
    """
    h = md5_prefix(word)
    bucket = F.pmod(h, F.lit(n)).cast("int")
    sign = F.when(F.shiftright(h, 31) % 2 == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    return bucket, sign
