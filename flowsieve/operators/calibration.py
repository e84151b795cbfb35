"""Measure probability calibration and fit logistic calibration curves to scores."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import sigmoid, softplus
from flowsieve.operators.curves import score_counts, filter_scored_rows
from flowsieve.operators.joins import join_group_values
from flowsieve.runtime import materialize

_MAX_ITERATIONS = 200
# Newton's method converges quadratically, so a final step this small leaves an error near 1e-12.
_STEP_TOLERANCE = 1e-6


def calibration_bins(
    predictions: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compare the mean score with the observed attack rate in equal-width score bins."""
    score, label = F.col("score"), F.col("label")
    bin_index = F.least(F.floor(score * bins), F.lit(bins - 1)).cast("int")
    return (
        filter_scored_rows(predictions)
        .groupBy(*by, bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(label == 1).alias("n_attack"),
            F.avg(score).alias("mean_score"),
            F.avg(label).alias("attack_rate"),
            F.avg((score - label) * (score - label)).alias("brier"),
        )
    )


def fit_calibration(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit ``P(attack) = sigmoid(intercept + slope * score)`` per group, by maximum likelihood.

    Returns ``(n, intercept, slope, log_loss)``. The last three are null unless the classes' scores
    overlap, since the likelihood otherwise has no unique finite maximum. Each Newton iteration
    updates all groups in a single aggregation over the distinct scores.
    """
    group = F.struct(F.lit(0).alias("all"), *by).alias("group")
    counts = materialize(
        score_counts(predictions, by).select(group, "score", "attacks", "normals")
    )
    params = materialize(_initialize_parameters(counts))
    finished = []
    # Active groups only decrease, so one count bounds the broadcast size for all iterations.
    n_groups = params.filter(~F.col("done")).count()
    for _ in range(_MAX_ITERATIONS):
        finished.append(params.filter(F.col("done")))
        active = params.filter(~F.col("done"))
        if active.isEmpty():
            group_cols = [F.col("group")[name].alias(name) for name in by]
            intercept = (F.col("level") - F.col("slope") * F.col("centre")).alias(
                "intercept"
            )
            curves = reduce(DataFrame.unionByName, finished)
            return curves.select(*group_cols, "n", intercept, "slope", "log_loss")
        points = join_group_values(counts, active, ["group"], n_groups)
        params = materialize(_newton_step(points))
    raise RuntimeError(f"calibration did not converge in {_MAX_ITERATIONS} passes")


def _initialize_parameters(counts: DataFrame) -> DataFrame:
    """Initialize ``level + slope * (score - centre)`` to the best intercept-only fit.

    Centring on the range where the classes overlap keeps the Newton steps numerically stable
    when scores are tightly clustered.
    """
    attack_score = F.when(F.col("attacks") > 0, F.col("score"))
    normal_score = F.when(F.col("normals") > 0, F.col("score"))
    minima = F.min(attack_score), F.min(normal_score)
    maxima = F.max(attack_score), F.max(normal_score)
    has_overlap = F.coalesce(
        (minima[0] < maxima[1]) & (maxima[0] > minima[1]), F.lit(False)
    )
    return counts.groupBy("group").agg(
        (F.sum("attacks") + F.sum("normals")).alias("n"),
        ((F.greatest(*minima) + F.least(*maxima)) / 2).alias("centre"),
        F.when(has_overlap, F.log(F.sum("attacks") / F.sum("normals"))).alias("level"),
        F.when(has_overlap, 0.0).alias("slope"),
        F.lit(0.0).alias("level_step"),
        F.lit(0.0).alias("slope_step"),
        F.when(has_overlap, float("inf")).alias("log_loss"),
        (~has_overlap).alias("done"),
    )


def _newton_step(points: DataFrame) -> DataFrame:
    """Take one Newton step per group, or backtrack halfway if the last step increased the loss."""
    attacks = F.col("attacks")
    normals = F.col("normals")
    x = F.col("score") - F.col("centre")
    log_odds = F.col("level") + F.col("slope") * x
    p_attack = sigmoid(log_odds)
    p_normal = sigmoid(-log_odds)
    residual = attacks * p_normal - normals * p_attack
    curvature = (attacks + normals) * p_attack * p_normal
    state_cols = (
        "n",
        "centre",
        "level",
        "slope",
        "level_step",
        "slope_step",
        "log_loss",
    )
    sums = points.groupBy("group").agg(
        *(F.first(name).alias(name) for name in state_cols),
        F.sum(attacks * softplus(-log_odds) + normals * softplus(log_odds)).alias(
            "loss"
        ),
        F.sum(residual).alias("g0"),
        F.sum(residual * x).alias("g1"),
        F.sum(curvature).alias("h0"),
        F.sum(curvature * x).alias("h1"),
        F.sum(curvature * x * x).alias("h2"),
    )
    steps = sums.selectExpr(
        "*",
        "h0 * h2 - h1 * h1 AS det",
        "loss / n <= log_loss * (1 + 1e-10) AND det > 0 AS better",
    ).selectExpr(
        "*",
        "if(better, (h2 * g0 - h1 * g1) / det, level_step / 2) AS d_level",
        "if(better, (h0 * g1 - h1 * g0) / det, slope_step / 2) AS d_slope",
    )
    return steps.selectExpr(
        "`group`",
        "n",
        "centre",
        "level + if(better, d_level, -d_level) AS level",
        "slope + if(better, d_slope, -d_slope) AS slope",
        "d_level AS level_step",
        "d_slope AS slope_step",
        "if(better, loss / n, log_loss) AS log_loss",
        f"abs(d_level) <= {_STEP_TOLERANCE}D * (1 + abs(level))"
        f" AND abs(d_slope) <= {_STEP_TOLERANCE}D * (1 + abs(slope)) AS done",
    )
