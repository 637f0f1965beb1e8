"""Deterministic pseudorandom numbers.

Each value is a hash of a seed and a row key. Unlike ``rand``, it does not depend on partitioning
or row order, so reruns and task retries produce the same values.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmill.functions.expressions import ColumnOrName

# Constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def random_key(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a 64-bit integer. Sorting by it puts the rows in pseudorandom order."""
    return F.xxhash64(F.lit(seed), *keys)


def uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_key(seed, *keys), 12) + 0.5) / 2.0**52


def normal(seed: int, *keys: ColumnOrName) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(seed, *keys, F.lit(0))))
    return radius * F.cos(2 * math.pi * uniform(seed, *keys, F.lit(1)))


def uniform_at_step(keys: np.ndarray, step: int | np.ndarray) -> np.ndarray:
    """Return the [0, 1) sample at index ``step`` of the stream seeded by each ``random_key``. For use on executors."""
    state = keys.astype(np.uint64) + np.atleast_1d(step + 1).astype(
        np.uint64
    ) * np.uint64(_INCREMENT)
    state = (state ^ (state >> 30)) * np.uint64(_FIRST_MIX)
    state = (state ^ (state >> 27)) * np.uint64(_SECOND_MIX)
    return ((state ^ (state >> 31)) >> 11) / 2.0**53
