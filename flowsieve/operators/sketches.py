"""Single-pass estimates. Tasks build small mergeable sketches, so no input rows are shuffled."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.numbers import is_finite, total
from flowsieve.functions.rows import fingerprint
from flowsieve.operators.cleaning import drop_invalid_flows, dedup_key_columns
from flowsieve.operators.curves import filter_scored_rows
from flowsieve.operators.features import (
    unpivot_features_exact,
    feature_name,
    unpivot_features,
)
from flowsieve.runtime import materialize
from flowsieve.schema import feature_columns

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
_KLL_SIZE = 2000

# Each class's scores are approximated by this many evenly spaced quantiles. Including the sketch's
# rank error, the fraction of rows above any threshold is accurate to within 0.0007.
_SCORE_POINTS = 1000
_SCORE_ACCURACY = 10_000


def _quantile_levels(probabilities: Iterable[float]) -> Column:
    return F.expr(f"array({', '.join(f'{p!r}D' for p in probabilities)})")


def approx_feature_quantiles(flows: DataFrame, bins: int = 32) -> DataFrame:
    """Estimate the edges of equal-frequency bins over each feature's finite values.

    Edge ``k`` is an observed value of the feature with about ``k / bins`` of the values below it.
    """
    features = feature_columns(flows)
    sketch = F.kll_sketch_agg_double("value", _KLL_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(
        sketch, _quantile_levels(k / bins for k in range(1, bins))
    )
    return (
        unpivot_features(flows, features)
        .filter(is_finite(F.col("value")))
        .groupBy("slot")
        .agg(F.count("*").alias("n"), quantiles.alias("cuts"))
        .select("slot", "n", F.posexplode("cuts").alias("position", "cut"))
        .select(feature_name(features), (F.col("position") + 1).alias("k"), "n", "cut")
    )


def approx_feature_cardinality(flows: DataFrame) -> DataFrame:
    """Estimate the number of distinct finite values of each feature; small counts are exact."""
    features = feature_columns(flows)
    value_hash = F.when(is_finite(F.col("value")), F.xxhash64("value", "tie_break"))
    estimates = (
        unpivot_features_exact(flows, features, pad=True)
        .select("slot", value_hash.alias("hashed"))
        .groupBy("slot")
        .agg(
            F.count("hashed").alias("n"),
            F.hll_sketch_estimate(F.hll_sketch_agg("hashed", _HLL_BITS)).alias(
                "n_distinct"
            ),
        )
    )
    return estimates.select(feature_name(features), "n", "n_distinct")


def approx_distinct_flows(
    flows: DataFrame, by: Sequence[str] = ("capture_id",)
) -> DataFrame:
    """Estimate the number of valid flows after deduplication, per group and overall."""
    row_hash = fingerprint(flows, dedup_key_columns(flows))["low"]
    sketches = materialize(
        drop_invalid_flows(flows)
        .select(*by, row_hash.alias("hashed"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_usable"),
            F.hll_sketch_agg("hashed", _HLL_BITS).alias("sketch"),
        )
    )
    overall_estimate = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")))
    return sketches.select(
        *by,
        "n_usable",
        F.hll_sketch_estimate("sketch").alias("n_distinct"),
        overall_estimate.scalar().alias("n_distinct_all"),
    )


def _approx_roc_points(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC points from approximate score quantiles, with at most 2,000 rows per group.

    Quantiles are rank-based, so clustered or tied scores do not reduce accuracy.
    """
    levels = _quantile_levels(
        (point + 0.5) / _SCORE_POINTS for point in range(_SCORE_POINTS)
    )
    quantiles = F.percentile_approx("score", levels, _SCORE_ACCURACY)
    is_attack = F.col("label") == 1
    score_counts = (
        filter_scored_rows(predictions)
        .groupBy(*by, "label")
        .agg(F.count("*").alias("n"), quantiles.alias("scores"))
        .select(*by, "label", "n", F.posexplode("scores").alias("point", "score"))
        .groupBy(*by, "score")
        .agg(
            F.count_if(is_attack).alias("attacks"),
            F.count_if(~is_attack).alias("normals"),
            total("n", where=is_attack & (F.col("point") == 0)).alias("n_attack"),
            total("n", where=~is_attack & (F.col("point") == 0)).alias("n_normal"),
        )
    )
    group_window = Window.partitionBy(*by)
    score_desc_window = group_window.orderBy(F.desc("score"))
    return score_counts.withColumns(
        {
            "tp": F.sum("attacks").over(score_desc_window),
            "fp": F.sum("normals").over(score_desc_window),
            "n_attack": F.sum("n_attack").over(group_window),
            "n_normal": F.sum("n_normal").over(group_window),
        }
    )


def approx_roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate ROC AUC to within 0.002, returning ``(n_attack, n_normal, auc)``."""
    u_statistic = F.sum(F.col("normals") * (F.col("tp") - F.col("attacks") / 2))
    auc = F.try_divide(u_statistic, F.sum("attacks") * F.sum("normals"))
    curve = _approx_roc_points(predictions, by)
    return curve.groupBy(*by, "n_attack", "n_normal").agg(auc.alias("auc"))


def approx_roc_grid(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the best ``tpr`` at each 1% false positive rate step for groups with both classes."""
    points = (
        _approx_roc_points(predictions, by)
        .filter((F.col("n_attack") > 0) & (F.col("n_normal") > 0))
        .withColumn("fpr_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
    )
    within_fpr_limit = 100 * F.col("fp") <= F.col("fpr_pct") * _SCORE_POINTS
    max_tpr = F.max(F.when(within_fpr_limit, F.col("tp")).otherwise(0)) / _SCORE_POINTS
    return points.groupBy(*by, "fpr_pct").agg(max_tpr.alias("tpr"))
