"""Small DataFrame helpers. None of them runs Python on the executors."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.runtime import get_shuffle_partitions

_SAMPLES_PER_PARTITION = 40


def text_bytes(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the fields of ``row``, then ``result_cols``, which replace fields of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def salt_hash(column: Column | str) -> Column:
    """Return a salt that spreads a hot key's rows, even if they share one value in ``column``.

    The hash includes the input partition id, which is stable across task retries.
    """
    return F.xxhash64(column, F.spark_partition_id())


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a single array literal, avoiding the JVM call per element that ``lit`` would make."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def sample_range_bounds(df: DataFrame, range_key: Column) -> list:
    """Sample boundaries that give one range per shuffle partition. They affect only balance."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_PARTITION * n_partitions / max(df.count(), 1))
    sample = df.sample(fraction=fraction, seed=42).select(range_key.alias("key"))
    bucketed = sample.withColumn(
        "slice", F.ntile(n_partitions).over(Window.orderBy("key"))
    )
    lower_bounds = (
        bucketed.filter(F.col("slice") > 1).groupBy("slice").agg(F.min("key"))
    )
    return sorted({key for _, key in lower_bounds.collect()})


def bucket_index(bounds: Sequence, value: Column, element_type: str) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search."""
    bounds_array = array_literal(bounds, element_type)
    strides = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(acc: Column, stride: Column) -> Column:
        next_count = acc["count"] + stride
        can_advance = F.get(bounds_array, next_count - 1) <= acc["value"]
        return F.when(can_advance, acc.withField("count", next_count)).otherwise(acc)

    # Store the value in the accumulator so Spark does not recompute it at every step.
    initial = F.struct(F.lit(0).alias("count"), value.alias("value"))
    return F.aggregate(array_literal(strides, "int"), initial, advance)["count"]


def with_sum_before(
    df: DataFrame,
    name: str,
    amount: str,
    group: str,
    order: Sequence[str],
    band: Column,
) -> DataFrame:
    """Add column ``name`` with the exclusive prefix sum of ``amount`` within each group.

    ``band`` must be non-decreasing in ``order``. Each band is summed separately and then offset by
    a join with one row per band, so no task holds a whole group. ``df`` is read twice.
    """
    banded = df.withColumn("band", band)

    def sum_preceding(window) -> Column:
        return F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(amount)

    offsets = (
        banded.groupBy(group, "band")
        .agg(F.sum(amount).alias(amount))
        .select(
            group,
            "band",
            sum_preceding(Window.partitionBy(group).orderBy("band")).alias(name),
        )
    )
    local_sum = sum_preceding(Window.partitionBy(group, "band").orderBy(*order))
    return (
        banded.join(offsets, [group, "band"])
        .withColumn(name, F.col(name) + local_sum)
        .drop("band")
    )
