"""Deterministic pseudo-random values derived only from a seed and the row's key.

Unlike ``rand()``, the results are stable across partitioning, row order and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import explode, lit, pmod, sequence, shiftright, xxhash64

_DOUBLE_BITS = 53


def seeded_hash(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Hash each key to a uniformly distributed 64-bit integer. Different namespaces give independent hashes."""
    return xxhash64(lit(f"{namespace}:{seed}"), *keys)


def to_unit_interval(hash_value: Column) -> Column:
    """Scale a 64-bit hash to [0, 1), preserving order."""
    return shiftright(hash_value, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS) + 0.5


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash keys uniformly into buckets 0 to ``n_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: Column | int) -> Column:
    """Replicate each row once per bucket that :func:`hash_bucket` can return."""
    return explode(sequence(lit(0), lit(n_buckets) - 1))
