"""Deterministic, hash-based random values for sampling and splitting.

Unlike ``rand``, these do not depend on row order or partitioning, so the same rows are selected
across task retries, jobs and engines. Values with different salts are independent, which prevents
a 30% sample from falling entirely within an 80% training split.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.rows import content_hash

DEFAULT_SEED = 42


def uniform_from_key(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) from the first 32 MD5 bits of ``<salt>:<seed>:<key>``."""
    salted_key = F.concat(
        F.lit(f"{salt}:{seed}:"), F.coalesce(key.cast("string"), F.lit("null"))
    )
    return F.conv(F.substring(F.md5(salted_key), 1, 8), 16, 10).cast("bigint") / float(
        2**32
    )


def uniform_from_content(
    df: DataFrame, columns: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniform value in [0, 1), identical for rows with equal values in ``columns``."""
    row_hash = content_hash(df, columns, zlib.crc32(f"{salt}:{seed}".encode()))
    return F.shiftrightunsigned(row_hash, 32) / float(2**32)
