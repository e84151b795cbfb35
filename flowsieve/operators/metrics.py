"""Classification metrics for predicted class labels.

Every operator takes a DataFrame with ``label`` and ``prediction`` and groups by ``group_cols``.
Rows are partially aggregated to counts before the shuffle, so skewed groups are not a problem.
``weight`` names an optional frequency weight column: the number of rows each row represents.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import ratio_or_zero, total

# Binary confusion matrix cells as (label, prediction); 1 is the positive class.
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
HEADLINE_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def is_binary() -> Column:
    """Return a condition that is true when label and prediction are each 0 or 1."""
    return F.col("label").isin(0, 1) & F.col("prediction").isin(0, 1)


def confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each observed pair of actual and predicted class: ``(label, prediction, n)``.

    Supports any number of classes, including those that appear only as predictions.
    """
    non_null = predictions.dropna(subset=["label", "prediction"])
    return non_null.groupBy(*group_cols, "label", "prediction").agg(
        F.count("*").alias("n")
    )


def _class_scores(
    tp: Column, n_predicted: Column, support: Column
) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, n_predicted),
        "recall": ratio_or_zero(tp, support),
        "f1": ratio_or_zero(2 * tp, n_predicted + support),
    }


def class_metrics(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for each actual or predicted ``class``.

    Classes may be numbers or strings and are cast to the type of ``label``.
    """
    label = F.col("label")
    prediction = F.col("prediction")
    class_col = F.col("class")
    classes = F.array(label, prediction.try_cast(predictions.schema["label"].dataType))
    cells = confusion_matrix(predictions, group_cols).withColumn(
        "class", F.explode(F.array_distinct(F.array_compact(classes)))
    )
    support = total("n", where=label == class_col)
    scores = _class_scores(
        total("n", where=label == prediction),
        total("n", where=prediction == class_col),
        support,
    )
    return cells.groupBy(*group_cols, "class").agg(
        *(score.alias(name) for name, score in scores.items()), support.alias("support")
    )


def headline_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute row count ``n`` and ``HEADLINE_METRICS`` in one scan, for any number of classes."""

    def weighted_mean(metric: str) -> Column:
        return F.try_divide(F.sum(F.col(metric) * F.col("support")), F.sum("support"))

    metrics = ("precision", "recall", "f1")
    weighted_aggs = (
        weighted_mean(metric).alias(f"weighted_{metric}") for metric in metrics
    )
    return (
        class_metrics(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(
            total("support").alias("n"),
            weighted_mean("recall").alias("accuracy"),
            *weighted_aggs,
        )
    )


def accuracy(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of correct predictions."""
    return headline_metrics(predictions, group_cols).select(*group_cols, "accuracy")


def weighted_precision(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute support-weighted precision over all classes, not just attacks."""
    return headline_metrics(predictions, group_cols).select(
        *group_cols, "weighted_precision"
    )


def weighted_recall(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute support-weighted recall over all classes, which always equals accuracy."""
    return headline_metrics(predictions, group_cols).select(
        *group_cols, "weighted_recall"
    )


def weighted_f1(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute support-weighted per-class F1, not the F1 of weighted precision and recall."""
    return headline_metrics(predictions, group_cols).select(*group_cols, "weighted_f1")


def classification_report(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per class, plus 'accuracy' (in ``f1``), 'macro avg' and 'weighted avg'."""
    summary_names = (F.lit(name) for name in ("accuracy", "macro avg", "weighted avg"))
    contributions = class_metrics(predictions, group_cols).withColumn(
        "row_name", F.explode(F.array(F.col("class").cast("string"), *summary_names))
    )
    is_accuracy = F.col("row_name") == "accuracy"
    is_weighted = is_accuracy | (F.col("row_name") == "weighted avg")
    weight = F.when(is_weighted, F.col("support")).otherwise(1)

    def mean(metric: str) -> Column:
        return F.sum(F.col(metric) * weight) / F.sum(weight)

    return contributions.groupBy(*group_cols, "row_name").agg(
        F.when(~is_accuracy, mean("precision")).alias("precision"),
        F.when(~is_accuracy, mean("recall")).alias("recall"),
        F.when(is_accuracy, mean("recall")).otherwise(mean("f1")).alias("f1"),
        F.sum("support").alias("support"),
    )


def outcome_count_aggs(weight: str | None = None) -> list[Column]:
    """Return aggregate expressions that count ``tn``, ``fp``, ``fn`` and ``tp``."""
    label = F.col("label")
    prediction = F.col("prediction")
    row_weight = F.lit(1) if weight is None else F.col(weight)
    return [
        total(row_weight, where=(label == actual) & (prediction == predicted)).alias(
            name
        )
        for name, (actual, predicted) in OUTCOMES.items()
    ]


def outcome_counts(
    predictions: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return the binary confusion matrix as four columns, excluding rows with other classes."""
    return (
        predictions.filter(is_binary())
        .groupBy(*group_cols)
        .agg(*outcome_count_aggs(weight))
    )


def with_metrics(outcomes: DataFrame, if_empty: float | None = None) -> DataFrame:
    """Add class counts and headline metrics derived from ``tn``, ``fp``, ``fn`` and ``tp``.

    The metrics default to ``if_empty`` when all counts are zero.
    """
    tn, fp, fn, tp = map(F.col, OUTCOMES)
    n_normal, n_attack = tn + fp, fn + tp
    n = n_normal + n_attack
    normal_scores = _class_scores(tn, tn + fn, n_normal)
    attack_scores = _class_scores(tp, tp + fp, n_attack)
    sums = {"accuracy": tn + tp}
    for name in normal_scores:
        sums[f"weighted_{name}"] = (
            normal_scores[name] * n_normal + attack_scores[name] * n_attack
        )
    means = {
        name: F.when(n > 0, value / n).otherwise(if_empty)
        for name, value in sums.items()
    }
    return outcomes.withColumns(
        {"n": n, "n_normal": n_normal, "n_attack": n_attack, **means}
    )


def binary_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the confusion matrix, class counts and headline metrics in a single aggregation."""
    return with_metrics(outcome_counts(predictions, group_cols, weight))


def accuracy_interval(
    predictions: DataFrame, group_cols: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Compute accuracy and its percentile bootstrap interval: ``(n, accuracy, low, high)``.

    The number of correct predictions in a resample is binomial, so no resampling is needed. Its
    quantiles come from the Cornish-Fisher expansion, which is accurate to about one row.
    """
    n, p_correct = F.col("n"), F.col("accuracy")
    stddev = F.sqrt(n * p_correct * (1 - p_correct))

    def quantile(level: float) -> Column:
        z = NormalDist().inv_cdf(level)
        n_correct = F.rint(
            n * p_correct + stddev * z + (1 - 2 * p_correct) * (z * z - 1) / 6
        )
        bound = F.least(F.greatest(n_correct / n, F.lit(0.0)), F.lit(1.0))
        return F.when(stddev > 0, bound).otherwise(p_correct)

    tail_prob = (1 - confidence) / 2
    return binary_metrics(predictions, group_cols).select(
        *group_cols,
        n,
        p_correct,
        quantile(tail_prob).alias("low"),
        quantile(1 - tail_prob).alias("high"),
    )
