"""Error analysis: detection rates by family, detector disagreement and high-confidence errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.labels import normalize_label
from flowsieve.functions.numbers import ratio_or_zero, total
from flowsieve.operators.curves import filter_scored_rows
from flowsieve.operators.metrics import is_binary


def detection_rate_by_family(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the detection rate per family (the false positive rate for the normal family)."""
    prediction = F.col("prediction")
    return (
        predictions.filter(F.col("raw_label").isNotNull() & prediction.isin(0, 1))
        .groupBy(*by, normalize_label("raw_label").alias("family"))
        .agg(F.count("*").alias("n"), F.count_if(prediction == 1).alias("n_flagged"))
        .withColumn("flagged_rate", F.col("n_flagged") / F.col("n"))
    )


def detector_disagreement(predictions: DataFrame) -> DataFrame:
    """Compare each pair of detectors on the flows both classified, using McNemar's statistic.

    Flows are first aggregated by their pattern of correct and incorrect detectors. Only those
    few patterns are exploded into detector pairs, never the individual flows.
    """
    outcome = F.struct(
        "detector", (F.col("label") == F.col("prediction")).alias("right")
    )
    patterns = (
        predictions.filter(is_binary())
        .groupBy("flow_id")
        .agg(F.sort_array(F.collect_set(outcome)).alias("calls"))
        .groupBy("calls")
        .agg(F.count("*").alias("n"))
    )
    pairs = (
        patterns.withColumn("a", F.explode("calls"))
        .withColumn("b", F.explode("calls"))
        .filter(F.col("a.detector") < F.col("b.detector"))
    )
    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    contingency = pairs.groupBy(
        F.col("a.detector").alias("detector_a"), F.col("b.detector").alias("detector_b")
    ).agg(
        total("n").alias("n_shared"),
        total("n", where=a_correct & b_correct).alias("both_right"),
        total("n", where=a_correct & ~b_correct).alias("only_a_right"),
        total("n", where=~a_correct & b_correct).alias("only_b_right"),
        total("n", where=~a_correct & ~b_correct).alias("both_wrong"),
    )
    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    return contingency.withColumn(
        "mcnemar", ratio_or_zero((only_a - only_b) ** 2, only_a + only_b)
    )


def most_confident_errors(
    predictions: DataFrame, by: Sequence[str] = (), k: int = 100
) -> DataFrame:
    """Return the ``k`` highest-scoring false positives and ``k`` lowest-scoring false negatives.

    Errors are ranked per group, and a flow that is logged twice counts once. Spark pushes a rank
    limit of up to 1,000 below the shuffle, so a group's errors are not all sent to one task.
    """
    is_flagged = F.col("prediction") == 1
    errors = (
        filter_scored_rows(predictions)
        .filter(is_binary() & (F.col("label") != F.col("prediction")))
        .withColumn("kind", F.when(is_flagged, "false_alarm").otherwise("miss"))
        .select(*by, "kind", "flow_id", "score")
        .distinct()
    )
    sort_key = F.when(F.col("kind") == "miss", F.col("score")).otherwise(
        -F.col("score")
    )
    rank = F.row_number().over(
        Window.partitionBy(*by, "kind").orderBy(sort_key, "flow_id")
    )
    ranked = errors.select(*by, "kind", rank.alias("place"), "flow_id", "score")
    return ranked.filter(F.col("place") <= k)
