"""Skew-resistant joins and pairwise comparisons that distribute hot keys across tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.frames import salt_hash
from flowsieve.operators import joins
from flowsieve.runtime import materialize, get_shuffle_partitions


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    sizes: DataFrame,
    how="inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the hot keys.

    ``sizes`` is a materialized DataFrame of ``key`` and ``n_rows``. Only keys that exceed one
    partition's share of the rows are salted, using the ``salt_by`` column and the source
    partition, and only their rows in ``lookup_df`` are replicated. There are fewer hot keys than
    shuffle partitions, which bounds the broadcast size.
    """
    total_rows = sizes.agg(F.sum("n_rows")).first()[0] or 1
    n_salts = F.ceil(
        F.col("n_rows") / total_rows * get_shuffle_partitions(df.sparkSession)
    )
    hot_keys = F.broadcast(
        sizes.select(key, n_salts.alias("n_salts")).filter(F.col("n_salts") > 1)
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    left = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(salt_hash(salt_by), n_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    right = lookup_df.join(hot_keys, key, "left").withColumn("salt", all_salts)
    return (
        left.drop("n_salts")
        .join(right.drop("n_salts"), [key, "salt"], how)
        .drop("salt")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a narrow lookup table with one row per key, handling any size or skew.

    ``lookup_df`` is counted and broadcast if it is small. Otherwise this falls back to
    :func:`salted_join`, which needs an extra scan of ``df`` unless ``sizes`` is provided.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= joins.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    if sizes is None:
        sizes = materialize(df.groupBy(key).agg(F.count("*").alias("n_rows")))
    return salted_join(df, lookup_df, key, salt_by, sizes, how)


def into_tiles(members: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """Partition the pairwise comparisons within each group into tiles of bounded size.

    ``members`` is a materialized DataFrame of ``group``, ``node`` and ``guest``. Every pair in a
    group must be compared, unless both members have ``guest`` set. A group whose total weight
    exceeds ``block_weight`` is hashed into blocks of about that weight, and a tile is a pair of
    blocks. The result has one row per member and ``tile``; :class:`Tile` identifies the rows to
    compare within a tile. Each required pair is compared exactly once.
    """
    is_guest = F.col("guest")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_weight)

    group_stats = members.groupBy("group").agg(
        count_blocks(~is_guest).alias("host_blocks"),
        count_blocks(is_guest).alias("guest_blocks"),
        (F.sum(weight) > block_weight).alias("heavy"),
    )
    joined = lookup_join(members, group_stats.filter("heavy"), "group", "node", "left")

    n_host = F.greatest("host_blocks", F.lit(1))
    n_guest = F.coalesce("guest_blocks", F.lit(0))
    node_hash = F.xxhash64("node")
    block = F.when(is_guest & (n_guest > 0), n_host + F.pmod(node_hash, n_guest))
    block = block.otherwise(F.pmod(node_hash, n_host))
    n_tiles = F.when(is_guest, n_host).otherwise(n_host + n_guest)
    paired = joined.withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    low = F.least(block, "other")
    high = F.greatest(block, "other")
    return paired.select(
        F.struct("group", low.alias("low"), high.alias("high")).alias("tile"),
        (~is_guest & (block == low)).alias("probe"),
        (block == high).alias("target"),
        *members.drop("group", "guest").columns,
    )


@dataclass(frozen=True)
class Tile:
    """A tile's rows. Row ``i < n_probes`` is compared with later rows from ``first_target`` on."""

    rows: pa.Table
    n_probes: int
    first_target: int

    @classmethod
    def of(cls, rows: pa.Table) -> Tile:
        """Build a tile from its rows in the :func:`into_tiles` output, sorting probes first."""
        probe = rows["probe"].to_numpy()
        target = rows["target"].to_numpy()
        return cls(
            rows.take(np.argsort(~probe)), int(probe.sum()), int((~target).sum())
        )

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy()
