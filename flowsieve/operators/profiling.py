"""Exact per-feature statistics: data quality, moments, feature drift and schema drift."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import is_finite, total
from flowsieve.functions.rows import name_at_index
from flowsieve.operators.features import (
    unpivot_features_exact,
    feature_name,
    unpivot_features,
)
from flowsieve.schema import feature_columns

# Signed integer types from narrow to wide, with their size in bits.
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def feature_quality(flows: DataFrame) -> DataFrame:
    """Count each feature's null, NaN and infinite values and report its finite range."""
    features = feature_columns(flows)
    value, kind = F.col("value"), F.col("kind")
    # Group finite values by sign; null, NaN and each infinity form separate groups.
    stats_by_kind = (
        unpivot_features_exact(flows, features, keep=[F.lit(1).alias("n")], pad=True)
        .groupBy(
            "slot",
            F.when(is_finite(value), F.signum(value)).otherwise(value).alias("kind"),
        )
        .agg(
            F.count("n").alias("n"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            (F.min("tie_break") < F.max("tie_break")).alias("varies"),
        )
    )
    min_value = F.min(F.when(is_finite(kind), F.col("lowest")))
    max_value = F.max(F.when(is_finite(kind), F.col("highest")))
    profile = stats_by_kind.groupBy("slot").agg(
        total("n", where=kind.isNull()).alias("n_null"),
        total("n", where=F.isnan(kind)).alias("n_nan"),
        total("n", where=F.abs(kind) == math.inf).alias("n_infinite"),
        total("n", where=is_finite(kind)).alias("n_finite"),
        total("n", where=kind == -1).alias("n_negative"),
        total("n", where=kind == 0).alias("n_zero"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        F.coalesce((min_value == max_value) & ~F.bool_or("varies"), F.lit(False)).alias(
            "is_constant"
        ),
    )
    return profile.select(feature_name(features), "*")


def value_moments(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean and sample standard deviation per ``slot`` for a batch or stream."""
    # Merging partial means can introduce rounding error where the true standard deviation is 0.
    has_variance = F.min("value") < F.max("value")
    return values.groupBy(*by, "slot").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.when(has_variance, F.stddev_samp("value")).otherwise(0.0).alias("std"),
    )


def feature_moments(flows: DataFrame) -> DataFrame:
    """Return per-feature scaler statistics (slot, n, mean, std) for flows with finite values."""
    features = feature_columns(flows)
    moments = value_moments(unpivot_features(flows, features, pad=True))
    return moments.select(feature_name(features), "*")


def feature_drift(
    baseline: DataFrame, recent: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Measure each feature's mean shift from ``baseline`` for each group of ``recent``.

    ``shift`` is in baseline standard deviations, and null where the baseline has zero variance.
    """
    features = feature_columns(baseline)
    baseline_stats = value_moments(unpivot_features(baseline, features)).select(
        "slot", F.col("mean").alias("baseline_mean"), F.col("std").alias("baseline_std")
    )
    recent_stats = value_moments(unpivot_features(recent, features, keep=by), by)
    shift = F.try_divide(F.col("mean") - F.col("baseline_mean"), "baseline_std")
    # The broadcast side has one row per feature.
    return recent_stats.join(F.broadcast(baseline_stats), "slot", "left").select(
        *by, feature_name(features), "n", "mean", shift.alias("shift")
    )


def _count_by_integer_width(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each slot's values by ``width``, the 0-based index of their narrowest integer type."""
    dtypes = dict(table.dtypes)
    integer_slots = [
        slot for slot, name in enumerate(features) if dtypes[name] in _INTEGER_BITS
    ]
    value = F.col("value")
    no_fit_index = len(_INTEGER_BITS)
    width = F.when(value.isNull(), None).when(value != F.rint(value), no_fit_index)
    for index, bits in enumerate(_INTEGER_BITS.values()):
        limit = 2.0 ** (bits - 1)
        width = width.when((value >= -limit) & (value < limit), index)
    # The largest bigints round to 2^63 as doubles, but still fit their stored type.
    width = width.when(F.col("slot").isin(integer_slots), no_fit_index - 1).otherwise(
        no_fit_index
    )
    return (
        unpivot_features(table, features, pad=True)
        .groupBy("slot", width.alias("width"))
        .count()
    )


def schema_drift(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each feature's data type in each table and which integer casts would be lossy.

    There is a column ``type_<key>`` for each key of ``tables``. ``n_not_int`` counts the values
    that a 32-bit integer cannot hold; ``narrowest_integer`` is null if no integer type holds all.
    """
    features = feature_columns(next(iter(tables.values())))
    width_counts = reduce(
        DataFrame.union, (_count_by_integer_width(t, features) for t in tables.values())
    )
    integer_types = list(_INTEGER_BITS)
    report = width_counts.groupBy("slot").agg(
        total("count", where=F.col("width") > integer_types.index("int")).alias(
            "n_not_int"
        ),
        name_at_index(integer_types, F.max("width")).alias("narrowest_integer"),
    )
    type_columns = {}
    for key, table in tables.items():
        dtypes = dict(table.dtypes)
        type_columns[f"type_{key}"] = name_at_index(
            [dtypes[name] for name in features], F.col("slot")
        )
    has_drift = F.size(F.array_distinct(F.array(*type_columns))) > 1
    return report.withColumns(type_columns).select(
        feature_name(features),
        *type_columns,
        has_drift.alias("drifted"),
        "n_not_int",
        "narrowest_integer",
    )
