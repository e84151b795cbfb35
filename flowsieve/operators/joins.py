"""Join helpers that decide whether to broadcast based on a known row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Assumes narrow rows of keys and parameters, totalling tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_SALTS = 64


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``n_rows`` is within the broadcast limit."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def join_group_values(
    df: DataFrame, group_values: DataFrame, join_keys: Sequence[str], n_groups: int
) -> DataFrame:
    """Join ``df`` to ``group_values``, which has one row per group, handling data skew.

    Uses a broadcast join when there are few groups. Otherwise salts the join key to spread a hot
    key's rows across tasks.
    """
    if n_groups <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(group_values), list(join_keys))
    salted = df.withColumn("salt", F.pmod(F.hash(*df.columns), F.lit(_SALTS)))
    replicated = group_values.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    )
    return salted.join(replicated, [*join_keys, "salt"]).drop("salt")
