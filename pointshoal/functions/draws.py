"""Deterministic hash-based sampling that depends only on a seed and a row key.

Unlike ``rand`` and ``DataFrame.sample``, the results are independent of partitioning and
stable across task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, shiftrightunsigned, xxhash64


def sampling_digest(key: Column, seed: int | Column) -> Column:
    """Return the hex MD5 of ``<seed>:<key>``, a pseudorandom sort key that other systems can reproduce."""
    return md5(concat(lit(seed).cast("string"), lit(":"), key.cast("string")))


def digest_threshold(fraction: float) -> str:
    """Return a string that a digest sorts below when its first eight hex digits are less than ``fraction * 2^32``."""
    threshold = math.ceil(fraction * (1 << 32))
    return f"{threshold:08x}" if threshold < 1 << 32 else "g"


def is_sampled(key: Column, fraction: float, seed: int | Column) -> Column:
    """Return whether a row is in the sample. For a given seed, a smaller fraction selects a subset of a larger one."""
    return sampling_digest(key, seed) < digest_threshold(fraction)


def fast_uniform_hash(seed: int, *columns: str | Column) -> Column:
    """Return a uniform value in (0, 1]. Much cheaper than MD5, for when other systems don't need to reproduce it."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 11) + 1) / float(1 << 53)
