"""Tests that compare exact curves, calibration and attack waves with brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from flowsieve.operators import calibration, curves, joins, ordered, waves
from flowsieve.plans import evaluation
from flowsieve.runtime import create_small_dataframe
from tests.brute_force import pairwise_auc, scores_by_detector
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import INF, timestamp_at

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_roc_matches_worked_example_with_tied_scores(spark):
    pairs = [
        (1, 0.9),
        (1, 0.8),
        (1, 0.7),
        (0, 0.6),
        (1, 0.6),
        (0, 0.4),
        (1, 0.3),
        (0, 0.1),
    ]
    df = create_small_dataframe(spark, pairs, "label int, score double")
    corner_points = [
        (INF, 0, 0),
        (0.9, 1, 0),
        (0.7, 3, 0),
        (0.6, 4, 1),
        (0.4, 4, 2),
        (0.3, 5, 2),
    ]
    corner_points.append((0.1, 5, 3))
    columns = ("threshold", "tp", "fp")
    assert_same_rows(curves.roc_curve(df).select(*columns), corner_points)
    full_curve_df = curves.roc_curve(df, drop_intermediate=False)
    assert_same_rows(full_curve_df.select(*columns), [*corner_points, (0.8, 2, 0)])
    assert_same_rows(curves.roc_auc(df), [(5, 3, 5 / 6)])

    curve_df, auc_df = curves.roc_curve_and_auc(df)
    assert_same_rows(curve_df.select(*columns), corner_points)
    assert_same_rows(auc_df, [(5, 3, 5 / 6)])


def test_roc_auc_matches_pairwise_auc_spark_ml_and_trapezoidal_rule(spark):
    rng = random.Random(5)
    pairs = [(n % 2, round(rng.betavariate(1 + n % 2, 1), 2)) for n in range(600)]
    df = create_small_dataframe(spark, pairs, "label int, score double")
    fpr, tpr = zip(*sorted(collect_rows(curves.roc_curve(df), "fpr", "tpr")))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = pytest.approx(curves.roc_auc(df).first().auc, abs=1e-12)
    assert pairwise_auc(*np.array(pairs).T) == auc
    assert evaluator.evaluate(df) == auc
    assert np.trapezoid(tpr, fpr) == auc


def test_roc_auc_handles_pair_count_exceeding_bigint_range(spark):
    large_count = 4 * 10**12
    rows = [(0.9, 3 * large_count, 0), (0.5, 0, large_count), (0.1, large_count, 0)]
    counts_df = create_small_dataframe(
        spark, rows, "score double, attacks bigint, normals bigint"
    )
    assert_same_rows(
        ordered.ranking_auc(counts_df, [], ["score"]),
        [(4 * large_count, large_count, 0.75)],
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_partitions(spark, descending):
    group_sizes = {"hot": 400, None: 90, **{f"small {n}": 1 + n % 3 for n in range(20)}}
    rows, expected = [], []
    for group, size in group_sizes.items():
        keys = sorted(range(size), reverse=descending)
        amounts = [key * key % 11 for key in keys]
        for position, (key, next_amount) in enumerate(zip(keys, [*amounts[1:], None])):
            rows.append((group, key, amounts[position]))
            expected.append(
                (*rows[-1], sum(amounts[: position + 1]), sum(amounts), next_amount)
            )
    df = create_small_dataframe(spark, rows, "g string, k int, x bigint")
    totals_df = ordered.running_totals(df, ["g"], "k", ["x"], descending)
    assert_same_rows(
        totals_df.select("g", "k", "x", "x_so_far", "x_total", "x_next"), expected
    )


def test_calibration_converges_to_maximum_likelihood(spark, any_dir):
    detectors = scores_by_detector(any_dir)
    fits = evaluation.calibrate_detector_scores(spark, any_dir).collect()
    assert sorted(fit.detector for fit in fits) == sorted(detectors)
    for fit in fits:
        labels, scores = detectors[fit.detector]
        assert fit.n == len(labels)
        score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
        if not ((score_diffs < 0).any() and (score_diffs > 0).any()):
            assert (fit.intercept, fit.slope, fit.log_loss) == (None, None, None)
            continue
        log_odds = fit.intercept + fit.slope * scores
        residuals = labels - 1 / (1 + np.exp(-log_odds))
        z_scores = (scores - scores.mean()) / scores.std()
        gradient = residuals.mean(), (residuals * z_scores).mean()
        assert gradient == pytest.approx((0, 0), abs=1e-6)
        losses = np.logaddexp(0, np.where(labels == 1, -log_odds, log_odds))
        assert fit.log_loss == pytest.approx(losses.mean(), abs=1e-6)


def test_calibration_converges_on_nearly_separable_classes(spark):
    pairs = [(int(n > 500), n / 1000) for n in range(1000)] + [(1, 0.4999)]
    fit = calibration.fit_calibration(
        create_small_dataframe(spark, pairs, "label int, score double")
    ).first()
    assert fit.slope > 1000
    assert -fit.intercept / fit.slope == pytest.approx(0.5, abs=1e-3)


def test_group_join_above_broadcast_limit_preserves_rows(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id % 50) AS g")
    groups_df = spark.range(50).selectExpr("id AS g", "id * 2 AS doubled")
    joined_df = joins.join_group_values(
        df, groups_df, ["g"], n_groups=joins.MAX_BROADCAST_ROWS + 1
    )
    assert_same_rows(joined_df, collect_rows(df.selectExpr("g", "id", "g * 2")))


def test_attack_waves_match_brute_force_sessionization(spark):
    rng = random.Random(2)
    flows = [
        (rng.choice("aab"), timestamp_at(rng.uniform(0, 600)), n % 4 / 3)
        for n in range(900)
    ]
    flows += [("edge", timestamp_at(minute), 1.0) for minute in (0.5, 5.5, 5.5, 10.51)]
    attack_times = defaultdict(list)
    for target, timestamp, prediction in flows:
        attack_times[target] += [timestamp] * (prediction == 1)

    expected = []
    for target, timestamps in attack_times.items():
        sessions = []
        for timestamp in sorted(timestamps):
            if not sessions or timestamp - sessions[-1][-1] > timedelta(minutes=5):
                sessions.append([])
            sessions[-1].append(timestamp)
        for wave_number, session in enumerate(sessions, start=1):
            per_minute = Counter(
                timestamp.replace(second=0, microsecond=0) for timestamp in session
            )
            expected.append(
                (
                    target,
                    wave_number,
                    session[0],
                    session[-1],
                    len(session),
                    max(per_minute.values()),
                )
            )

    incomplete_flows = [
        (None, timestamp_at(0), 1.0),
        ("a", None, 1.0),
        ("a", timestamp_at(0), None),
    ]
    ddl = "target_addr string, ended_at timestamp, prediction double"
    assert_same_rows(
        waves.detect_attack_waves(
            create_small_dataframe(spark, flows + incomplete_flows, ddl)
        ),
        expected,
    )
