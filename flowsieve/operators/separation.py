"""Exact, model-free measures of how well each feature separates attacks from normal flows.

These reports scan a feature's distinct values in order; :mod:`flowsieve.operators.ordered`
distributes that work. ROC AUC needs all values. For a median or best split threshold, a small
histogram first finds the range containing the result, and only values in that range are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.labels import class_count_aggs
from flowsieve.functions.numbers import ratio_or_zero, total
from flowsieve.functions.rows import quote
from flowsieve.operators.features import unpivot_features_exact, feature_name
from flowsieve.operators.ordered import ranking_auc, running_totals
from flowsieve.runtime import materialize
from flowsieve.schema import feature_columns

# Buckets are 2% wide. The logarithm of a double is above -750, so there are 150,000 at most.
_BUCKET_EXPR = (
    "coalesce(int(signum(value) * ceil(50 * (ln(abs(value)) + 750))), 0) AS bucket"
)

_ROUNDING_TOLERANCE = 1e-12
_EXACT_VALUE_COLUMNS = ("value", "tie_break")


def _unpivot_exact_values(
    labelled: DataFrame, features: Sequence[str], pad: bool = False
) -> DataFrame:
    flows = materialize(labelled.selectExpr("label", *map(quote, features)))
    return unpivot_features_exact(flows, features, keep=["label"], pad=pad)


def _build_histogram(
    values: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    min_max_aggs = F.min("value").alias("lowest"), F.max("value").alias("highest")
    return values.groupBy(*by, F.expr(_BUCKET_EXPR)).agg(*min_max_aggs, *aggregates)


def _cumulative_counts_in_ranges(
    values: DataFrame, ranges: DataFrame, by: Sequence[str], *count_aggs: Column
) -> DataFrame:
    """Compute cumulative ``count_aggs`` over each group's values between ``low`` and ``high``.

    ``ranges`` has one or two rows per feature. Its columns are added to the result.
    """
    ranges = F.broadcast(materialize(ranges))
    values_in_range = values.join(ranges, list(by)).filter("value BETWEEN low AND high")
    value_counts = values_in_range.groupBy(*by, *_EXACT_VALUE_COLUMNS).agg(*count_aggs)
    count_columns = value_counts.columns[-len(count_aggs) :]
    return running_totals(value_counts, by, _EXACT_VALUE_COLUMNS, count_columns).join(
        ranges, list(by)
    )


def _compute_moments_and_median_range(
    values: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each group's moments, bounds on its median, and the count below them, ``n_below``."""
    n = F.col("n")
    group_window = Window.partitionBy(*by)
    moments = F.avg("value").alias("centre"), F.var_pop("value").alias("variance")
    buckets = _build_histogram(
        values, by, F.count("*").alias("n"), *moments
    ).withColumns(
        {
            "past_middle": 2 * F.sum(n).over(group_window.orderBy("bucket"))
            - F.sum(n).over(group_window),
            "mean": F.sum(n * F.col("centre")).over(group_window)
            / F.sum(n).over(group_window),
        }
    )
    sum_of_squares = F.sum(
        n * (F.col("variance") + (F.col("centre") - F.col("mean")) ** 2)
    )
    has_variance = F.min("lowest") < F.max("highest")
    median_rank_offset = F.col("past_middle")
    return buckets.groupBy(*by).agg(
        F.sum(n).alias("n"),
        F.min("lowest").alias("min_value"),
        F.max("highest").alias("max_value"),
        F.min("mean").alias("mean"),
        F.when(has_variance, F.sqrt(sum_of_squares / (F.sum(n) - 1)))
        .otherwise(0.0)
        .alias("std"),
        F.min(F.when(median_rank_offset >= 0, F.col("lowest"))).alias("low"),
        F.min(F.when(median_rank_offset > 0, F.col("highest"))).alias("high"),
        total(n, where=median_rank_offset < 0).alias("n_below"),
    )


def feature_class_summary(labelled: DataFrame) -> DataFrame:
    """Return count, range, mean, sample standard deviation and exact median by feature and label."""
    features = feature_columns(labelled)
    by = ("slot", "label")
    values = _unpivot_exact_values(labelled, features)
    cumulative_counts = _cumulative_counts_in_ranges(
        values,
        _compute_moments_and_median_range(values, by),
        by,
        F.count("*").alias("ties"),
    )
    median_rank_offset = 2 * (F.col("n_below") + F.col("ties_so_far")) - F.col("n")
    lower_median = F.min(F.when(median_rank_offset >= 0, F.col("value")))
    upper_median = F.min(F.when(median_rank_offset > 0, F.col("value")))
    summary = cumulative_counts.groupBy(
        *by, "n", "min_value", "max_value", "mean", "std"
    ).agg((lower_median / 2 + upper_median / 2).alias("median"))
    return summary.select(feature_name(features), "*").drop("slot")


def single_feature_auc(labelled: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each feature used as a score; ``strength`` ignores its direction."""
    features = feature_columns(labelled)
    values = _unpivot_exact_values(labelled, features, pad=True)
    counts = (
        values.groupBy("slot", *_EXACT_VALUE_COLUMNS)
        .agg(*class_count_aggs())
        .withColumn("n_values", F.col("value").isNotNull().cast("int"))
    )
    auc = F.col("auc")
    return ranking_auc(counts, ["slot"], _EXACT_VALUE_COLUMNS, like=values).select(
        feature_name(features),
        "n_values",
        auc,
        F.greatest(auc, 1 - auc).alias("strength"),
    )


def _gini_impurity(left_attacks: Column, left_normals: Column) -> Column:
    """Compute a split's Gini impurity from its left-side counts, ``n_attack`` and ``n_normal``."""
    n_attack = F.col("n_attack")
    n_normal = F.col("n_normal")
    split_counts = (left_attacks, left_normals), (
        n_attack - left_attacks,
        n_normal - left_normals,
    )
    left, right = (
        ratio_or_zero(2.0 * attacks * normals, attacks + normals)
        for attacks, normals in split_counts
    )
    return (left + right) / (n_attack + n_normal)


def _find_candidate_ranges(values: DataFrame) -> DataFrame:
    """Find a range containing each slot's best splits, and the class counts below that range.

    Impurity is concave in the counts. A split inside a bucket is therefore at best as good as one
    that takes all of the bucket's attacks and none of its normal rows, or the reverse.
    """
    feature_window = Window.partitionBy("slot")
    buckets = _build_histogram(values, ["slot"], *class_count_aggs()).withColumns(
        {
            "attacks_so_far": F.sum("attacks").over(feature_window.orderBy("bucket")),
            "normals_so_far": F.sum("normals").over(feature_window.orderBy("bucket")),
            "n_attack": F.sum("attacks").over(feature_window),
            "n_normal": F.sum("normals").over(feature_window),
        }
    )
    attacks = F.col("attacks_so_far")
    normals = F.col("normals_so_far")
    attacks_below = attacks - F.col("attacks")
    normals_below = normals - F.col("normals")
    edge_impurity = _gini_impurity(attacks, normals)
    lower_bound = F.least(
        edge_impurity,
        _gini_impurity(attacks, normals_below),
        _gini_impurity(attacks_below, normals),
    )
    return (
        buckets.withColumn("best_edge", F.min(edge_impurity).over(feature_window))
        .filter(lower_bound <= F.col("best_edge") + _ROUNDING_TOLERANCE)
        .groupBy("slot", "n_attack", "n_normal")
        .agg(
            F.min("lowest").alias("low"),
            F.max("highest").alias("high"),
            F.min(attacks_below).alias("attacks_below"),
            F.min(normals_below).alias("normals_below"),
        )
    )


def best_feature_thresholds(labelled: DataFrame) -> DataFrame:
    """Find each non-constant feature's split with the lowest Gini impurity (a decision stump).

    Rows at or below ``threshold`` form the low side. Ties are broken by the lowest threshold.
    """
    features = feature_columns(labelled)
    values = _unpivot_exact_values(labelled, features)
    cumulative_counts = _cumulative_counts_in_ranges(
        values, _find_candidate_ranges(values), ["slot"], *class_count_aggs()
    )
    attacks = F.col("attacks_below") + F.col("attacks_so_far")
    normals = F.col("normals_below") + F.col("normals_so_far")
    split = F.struct(
        _gini_impurity(attacks, normals).alias("impurity"),
        F.col("value").alias("threshold"),
        (attacks + normals).alias("n_low"),
        attacks.alias("n_low_attack"),
    )
    candidates = cumulative_counts.filter(
        attacks + normals < F.col("n_attack") + F.col("n_normal")
    )
    best_splits = candidates.groupBy("slot").agg(F.min(split).alias("cut"))
    return best_splits.select(feature_name(features), "cut.*")
