"""Exact threshold curves and ROC AUC, computed over all scores.

Every operator takes a DataFrame with ``label`` and either ``score`` or ``probability``, and returns
results grouped by the ``by`` columns. A row is predicted positive if its score is at or above the
threshold. Only rows with a label of 0 or 1 and a score in [0, 1] are included.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.labels import class_count_aggs
from flowsieve.functions.numbers import ratio_or_zero, total
from flowsieve.functions.scores import as_array, attack_score
from flowsieve.operators.metrics import is_binary, outcome_count_aggs, with_metrics
from flowsieve.operators.ordered import ranking_auc, running_totals
from flowsieve.runtime import materialize


def valid_score(predictions: DataFrame) -> Column:
    """Return the attack probability as ``score``, or null where it is missing or out of range."""
    if "score" in predictions.columns:
        score = F.col("score")
    else:
        score = attack_score(as_array(predictions, "probability"))
    return F.when(score.between(0, 1), score).alias("score")


def filter_scored_rows(predictions: DataFrame) -> DataFrame:
    """Keep rows that have a binary label and a valid ``score``."""
    scored = predictions.withColumn("score", valid_score(predictions))
    return scored.filter(F.col("label").isin(0, 1) & F.col("score").isNotNull())


def score_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``attacks`` and ``normals`` for each distinct ``score``."""
    return (
        filter_scored_rows(predictions).groupBy(*by, "score").agg(*class_count_aggs())
    )


def _counts_by_threshold(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``tp``, ``fp`` and class totals, using each distinct score as a threshold."""
    counts = score_counts(predictions, by)
    cumulative = running_totals(
        counts, by, "score", ["attacks", "normals"], descending=True
    )
    return cumulative.withColumnsRenamed(
        {
            "score": "threshold",
            "attacks_so_far": "tp",
            "normals_so_far": "fp",
            "attacks_total": "n_attack",
            "normals_total": "n_normal",
        }
    )


def _roc_rate_columns() -> list[Column]:
    return [
        F.try_divide("tp", "n_attack").alias("tpr"),
        F.try_divide("fp", "n_normal").alias("fpr"),
    ]


def _roc_points(
    points: DataFrame, by: Sequence[str], drop_intermediate: bool
) -> DataFrame:
    is_max_threshold = F.col("tp") + F.col("fp") == F.col("attacks") + F.col("normals")
    if drop_intermediate:
        is_intermediate = F.expr(
            "attacks <=> attacks_next AND normals <=> normals_next"
        )
        points = points.filter(is_max_threshold | ~is_intermediate)
    zero = F.lit(0).cast("bigint")
    origin = F.struct(
        F.lit(math.inf).alias("threshold"), zero.alias("tp"), zero.alias("fp")
    )
    point = F.struct("threshold", "tp", "fp")
    point_array = F.when(is_max_threshold, F.array(origin, point)).otherwise(
        F.array(point)
    )
    curve = points.select(*by, "n_attack", "n_normal", F.inline(point_array))
    return curve.select(*by, "threshold", "tp", "fp", *_roc_rate_columns())


def roc_curve(
    predictions: DataFrame, by: Sequence[str] = (), drop_intermediate: bool = True
) -> DataFrame:
    """Compute the ROC curve, ``(threshold, tp, fp, tpr, fpr)``, starting at an infinite threshold.

    ``drop_intermediate`` drops collinear points whose incoming and outgoing steps are equal,
    which changes neither the shape nor the AUC. A rate is null if its class is absent.
    """
    return _roc_points(_counts_by_threshold(predictions, by), by, drop_intermediate)


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC as ``(n_attack, n_normal, auc)``; ``auc`` is null if a class is absent."""
    auc_df = ranking_auc(score_counts(predictions, by), by, ["score"])
    return auc_df.withColumnsRenamed({"attacks": "n_attack", "normals": "n_normal"})


def roc_curve_and_auc(
    predictions: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Compute both :func:`roc_curve` and :func:`roc_auc`, sorting the scores only once."""
    points = materialize(_counts_by_threshold(predictions, by))
    # Use doubles because pair counts overflow a bigint at a few billion rows.
    attacks = F.col("attacks")
    normals = F.col("normals").cast("double")
    u_statistic = F.sum(normals * (F.col("tp") - attacks / 2))
    auc_df = points.groupBy(*by).agg(
        total("attacks").alias("n_attack"),
        total("normals").alias("n_normal"),
        F.try_divide(u_statistic, F.sum(attacks) * F.sum(normals)).alias("auc"),
    )
    return _roc_points(points, by, drop_intermediate=True), auc_df


def precision_recall_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for the attack class at every threshold."""
    tp = F.col("tp")
    fp = F.col("fp")
    n_attack = F.col("n_attack")
    return _counts_by_threshold(predictions, by).select(
        *by,
        "threshold",
        tp,
        fp,
        (n_attack - tp).alias("fn"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, n_attack).alias("recall"),
        ratio_or_zero(2 * tp, tp + fp + n_attack).alias("f1"),
    )


def false_alarm_thresholds(
    predictions: DataFrame,
    by: Sequence[str] = (),
    budgets_per_mille: Sequence[int] = (1, 10, 50),
) -> DataFrame:
    """Find the lowest threshold that keeps the false positive rate within each budget.

    The threshold is null if even the highest score exceeds the budget. Groups missing either
    class are omitted.
    """
    points = (
        _counts_by_threshold(predictions, by)
        .filter((F.col("n_attack") > 0) & (F.col("n_normal") > 0))
        .withColumn("budget_per_mille", F.explode(F.lit(list(budgets_per_mille))))
    )
    in_budget = 1000 * F.col("fp") <= F.col("budget_per_mille") * F.col("n_normal")
    thresholds = points.groupBy(*by, "budget_per_mille", "n_attack", "n_normal").agg(
        F.min(F.when(in_budget, F.col("threshold"))).alias("threshold"),
        *(
            F.max(F.when(in_budget, F.col(name)).otherwise(0)).alias(name)
            for name in ("tp", "fp")
        ),
    )
    return thresholds.select(
        *by, "budget_per_mille", "threshold", "tp", "fp", *_roc_rate_columns()
    )


def evaluate(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts, summary metrics and ``auc`` in one scan.

    ``n_rows`` counts all rows in a group and ``n`` those with a binary label and prediction. Only
    the latter are evaluated, and ``auc`` additionally requires a valid score.
    """
    counts = predictions.groupBy(
        *by, F.when(is_binary(), valid_score(predictions)).alias("score")
    ).agg(F.count("*").alias("n_rows"), *outcome_count_aggs())
    has_score = F.col("score").isNotNull().cast("int")
    class_counts = counts.withColumns(
        {
            "attacks": has_score * (F.col("fn") + F.col("tp")),
            "normals": has_score * (F.col("tn") + F.col("fp")),
        }
    )
    return with_metrics(
        ranking_auc(class_counts, by, ["score"]).drop("attacks", "normals")
    )
