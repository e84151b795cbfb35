"""Order-dependent operators for groups too large for a single task.

A window partitioned by detector or feature would sort that whole group in a single task. These
operators range-partition the rows at sampled quantiles, process the partitions in parallel, and
then combine one summary row per partition. The ``slice`` column holds the range partition ID.

The sort key must be unique within a group, so aggregate ties first. That also reduces skew by
collapsing a very frequent value to a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowsieve.runtime import materialize, get_shuffle_partitions

_SAMPLES_PER_PARTITION = 100


def _range_partition_id(
    like: DataFrame, columns: Sequence[str], descending: bool
) -> Column:
    """Return a row's range partition ID by binary search over sampled partition bounds.

    The bounds are quantiles of ``columns`` in a sample of ``like``. They are embedded in the plan
    as literals, so partitioning is consistent across readers and retries.
    """
    n_partitions = get_shuffle_partitions(like.sparkSession)
    key = F.struct(*columns)
    fraction = min(1.0, _SAMPLES_PER_PARTITION * n_partitions / max(like.count(), 1))
    sample = (
        like.sample(fraction=fraction, seed=42).select(key.alias("key")).repartition(1)
    )
    bucketed = sample.distinct().withColumn(
        "slice", F.ntile(n_partitions).over(Window.orderBy("key"))
    )
    lower_bounds = (
        bucketed.filter("slice > 1").groupBy("slice").agg(F.min("key").alias("key"))
    )
    bounds_df = lower_bounds.agg(F.sort_array(F.collect_list("key")).alias("bounds"))
    bounds_json = bounds_df.select(F.to_json("bounds")).first()[0]
    bounds = F.from_json(F.lit(bounds_json), bounds_df.schema["bounds"].dataType)

    def search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    strides = F.lit([1 << bit for bit in reversed(range(n_partitions.bit_length()))])
    partition_id = F.aggregate(strides, F.lit(0), search_step)
    return n_partitions - 1 - partition_id if descending else partition_id


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    # Hash partitioning on the ID would assign several ranges to some tasks and none to others.
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "slice")


def _cumulative_sum(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    key: str | Sequence[str],
    sum_columns: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add running sums within each group, ordered by ``key``. For each ``x`` in ``sum_columns``:

    ``x_so_far``  its sum up to and including the current row
    ``x_total``   its sum over the whole group
    ``x_next``    its value in the next row, or null for the group's last row
    """
    keys = [key] if isinstance(key, str) else key
    materialized_df = materialize(df)
    with_range_id = materialized_df.withColumn(
        "slice", _range_partition_id(materialized_df, [*by, *keys], descending)
    )

    window = Window.partitionBy("slice", *by).orderBy(
        *map(F.desc if descending else F.asc, keys)
    )
    local_columns = {}
    for name in sum_columns:
        local_columns[f"{name}_so_far"] = _cumulative_sum(name, window)
        local_columns[f"{name}_total"] = F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        local_columns[f"{name}_next"] = F.lead(name).over(window)
    local_totals = _repartition_by_range_id(with_range_id).withColumns(local_columns)

    sort_key = F.struct(*keys) if len(keys) > 1 else F.col(*keys)
    boundary_offsets = _compute_boundary_offsets(
        with_range_id, by, sort_key, sum_columns, descending
    )
    global_columns = {}
    for name in sum_columns:
        offset = F.coalesce(f"border.{name}_before", F.lit(0))
        global_columns[f"{name}_so_far"] = F.col(f"{name}_so_far") + offset
        global_columns[f"{name}_total"] = F.coalesce(
            f"border.{name}_total", f"{name}_total"
        )
        global_columns[f"{name}_next"] = F.coalesce(
            f"{name}_next", f"border.{name}_after"
        )
    return (
        local_totals.withColumn("piece", F.struct("slice", *by))
        .join(F.broadcast(boundary_offsets), "piece", "left")
        .withColumns(global_columns)
        .drop("piece", "slice", "border")
    )


def _compute_boundary_offsets(
    df: DataFrame,
    by: Sequence[str],
    key: Column,
    sum_columns: Sequence[str],
    descending: bool,
) -> DataFrame:
    """Compute each partition's offset, group total and next value for multi-partition groups.

    Only the first and last group of a range partition can extend into another, so there are at
    most two rows per shuffle partition, regardless of the number of groups.
    """
    first_by = F.max_by if descending else F.min_by
    partition_totals = df.groupBy("slice", *by).agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        *(first_by(name, key).alias(f"{name}_head") for name in sum_columns),
    )
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy("slice")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    boundary_fields = []
    for name in sum_columns:
        boundary_fields.append(
            F.sum(name).over(preceding_window).alias(f"{name}_before")
        )
        boundary_fields.append(F.sum(name).over(group_window).alias(f"{name}_total"))
        boundary_fields.append(
            F.lead(f"{name}_head").over(ordered_window).alias(f"{name}_after")
        )
    boundary_offsets = partition_totals.select(
        F.struct("slice", *by).alias("piece"),
        F.struct(*boundary_fields).alias("border"),
        F.count("*").over(group_window).alias("n_pieces"),
    )
    return boundary_offsets.filter(F.col("n_pieces") > 1).drop("n_pieces")


def ranking_auc(
    counts: DataFrame,
    by: Sequence[str],
    value_columns: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact fraction of attack-normal pairs in which the attack has the larger value.

    ``counts`` has one row per group and distinct value of ``value_columns``, with its ``attacks``
    and ``normals`` counts. Ties count as half, which makes the fraction equal to the area
    under the ROC curve (Fawcett, "An introduction to ROC analysis", 2006). The result has one
    row per group: ``auc`` (null if either class is missing) and the sum of every other column.

    If the source rows of the counts are cheap to reread, pass them as ``like``. The partition
    bounds are then sampled from them, which saves one shuffle of the counts.
    """
    sum_columns = [name for name in counts.columns if name not in (*by, *value_columns)]
    sum_aggs = [F.sum(name).alias(name) for name in (*sum_columns, "wins")]
    sort_order = [F.desc(name) for name in value_columns]
    # Pair counts overflow a bigint at a few billion rows.
    attacks = F.col("attacks")
    normals = F.col("normals").cast("double")

    if like is None:
        with_range_id = counts.repartitionByRange(*by, *sort_order).withColumn(
            "slice", F.spark_partition_id()
        )
    else:
        with_range_id = counts.withColumn(
            "slice", _range_partition_id(like, [*by, *value_columns], descending=True)
        )
    partition_window = Window.partitionBy("slice", *by).orderBy(*sort_order)
    partition_totals = (
        _repartition_by_range_id(with_range_id)
        .withColumn(
            "wins",
            normals * (_cumulative_sum("attacks", partition_window) - attacks / 2),
        )
        .groupBy("slice", *by)
        .agg(*sum_aggs)
    )
    # Each group now has one row per range partition, so the window is small even without ``by``.
    group_window = Window.partitionBy(*by).orderBy("slice")
    cross_partition_wins = normals * (
        _cumulative_sum("attacks", group_window) - attacks
    )
    group_totals = (
        partition_totals.withColumn("wins", F.col("wins") + cross_partition_wins)
        .groupBy(*by)
        .agg(*sum_aggs)
    )
    return group_totals.select(
        *by,
        *(F.coalesce(name, F.lit(0)).alias(name) for name in sum_columns),
        F.try_divide("wins", attacks * normals).alias("auc"),
    )
