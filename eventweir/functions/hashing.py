"""Deterministic pseudorandom values derived from a row's key.

Unlike `rand()` and `uuid()`, these are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts give independent values."""
    hash_value = F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def stable_uuid(namespace: str, key: Column) -> Column:
    """Return a name-based (version 3) UUID for the key. Use a unique namespace per source table."""
    digest = F.md5(F.concat(F.lit(f"{namespace}:"), key.cast("string")))
    return F.regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def sha256_digest(text: Column | str) -> Column:
    """Return a SHA-256 digest to shuffle in place of the full text, or null for null input."""
    return F.unhex(F.sha2(text, 256))
