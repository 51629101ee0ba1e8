"""Deterministic pseudorandom values derived by hashing a row's key.

``rand()`` depends on partitioning, so its output can change with the file layout or when a task is retried.
These expressions are stable in both cases. Each ``purpose`` gives an independent random stream.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64


def random_bits(key: Column | str, seed: int, purpose: str) -> Column:
    """Return 64 uniformly distributed bits as a signed long."""
    return xxhash64(lit(f"{purpose}:{seed}"), key)


def uniform(key: Column | str, seed: int, purpose: str) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return (shiftrightunsigned(random_bits(key, seed, purpose), 12) + 0.5) / 2.0**52


def standard_normal(key: Column | str, seed: int, purpose: str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(key, seed, f"{purpose}:radius")))
    return radius * cos(math.tau * uniform(key, seed, f"{purpose}:angle"))
