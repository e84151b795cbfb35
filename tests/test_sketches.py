"""Test that sketch estimates match exact results within their stated error bounds."""

import numpy as np
import pyarrow as pa
import pytest

from flowsieve.operators import sketches
from flowsieve.plans import evaluation, features
from flowsieve.plans.shared_sql import FEATURE_LIST, IS_USABLE, unpivot_features_sql
from flowsieve.schema import FEATURES
from tests.brute_force import clean_flows, pairwise_auc, scores_by_detector
from tests.compare import query_duckdb, collect_rows


def finite_values(data_dir):
    sql = f"SELECT feature, list(value) FROM {unpivot_features_sql('flows')} WHERE isfinite(value) GROUP BY 1"
    return {feature: np.sort(values) for feature, values in query_duckdb(sql, data_dir)}


def assert_cuts_divide_evenly(quantiles, values):
    assert len(quantiles) == 31 * len(values)
    for feature, k, n, quantile in quantiles:
        n_lt, n_le = (
            np.searchsorted(values[feature], quantile, side)
            for side in ("left", "right")
        )
        assert n == len(values[feature]) and n_lt < n_le
        assert n_lt <= (k / 32 + 0.005) * n + 1 and n_le >= (k / 32 - 0.005) * n - 1
    assert sorted(quantiles) == sorted(
        quantiles, key=lambda row: (row[0], row[3], row[1])
    )


def assert_grid_follows_curve(grid, labels, scores):
    def compute_positive_rates(label):
        class_scores = np.sort(scores[labels == label])
        return 1 - np.searchsorted(class_scores, np.unique(scores)) / len(class_scores)

    fpr = compute_positive_rates(0)
    tpr = compute_positive_rates(1)
    percents, rates = zip(*sorted(grid))
    assert percents == tuple(range(101))
    assert rates == tuple(sorted(rates)) and rates[-1] == 1
    for percent, rate in grid:
        low, high = (
            tpr[fpr <= percent / 100 + offset].max(initial=0)
            for offset in (-0.002, 0.002)
        )
        assert low - 0.002 <= rate <= high + 0.002


def test_feature_quantiles(spark, any_dir):
    quantiles = collect_rows(features.approx_feature_quantiles(spark, any_dir))
    assert_cuts_divide_evenly(quantiles, finite_values(any_dir))


def test_feature_cardinality(spark, any_dir):
    values = finite_values(any_dir)
    estimates = collect_rows(features.approx_feature_cardinality(spark, any_dir))
    assert sorted(feature for feature, _, _ in estimates) == sorted(FEATURES)
    for feature, n, estimate in estimates:
        feature_values = values.get(feature, [])
        exact = len(set(feature_values))
        assert n == len(feature_values)
        assert estimate == (
            exact if exact < 2 else pytest.approx(exact, rel=0.05, abs=2)
        )


def test_distinct_flows(spark, any_dir):
    sql = f"""
        SELECT capture_id, count(*), count(DISTINCT ({FEATURE_LIST}, raw_label))
        FROM flows WHERE {IS_USABLE} GROUP BY 1 ORDER BY 1
    """
    total_distinct = pytest.approx(len(clean_flows(any_dir)), rel=0.05, abs=3)
    expected = [
        (capture_id, n, pytest.approx(n_distinct, rel=0.05, abs=3), total_distinct)
        for capture_id, n, n_distinct in query_duckdb(sql, any_dir)
    ]
    assert (
        sorted(collect_rows(features.approx_distinct_flows(spark, any_dir))) == expected
    )


def test_roc_auc(spark, any_dir):
    expected = [
        (
            name,
            sum(labels),
            sum(1 - labels),
            pytest.approx(pairwise_auc(labels, scores), abs=0.002),
        )
        for name, (labels, scores) in sorted(scores_by_detector(any_dir).items())
    ]
    assert sorted(collect_rows(evaluation.approx_roc_auc(spark, any_dir))) == expected


def test_roc_grid(spark, any_dir):
    grid = collect_rows(evaluation.approx_roc_grid(spark, any_dir))
    detectors = scores_by_detector(any_dir)
    with_both_classes = {
        name for name, (labels, _) in detectors.items() if len(set(labels)) == 2
    }
    assert {name for name, _, _ in grid} == with_both_classes
    for name in with_both_classes:
        assert_grid_follows_curve(
            [row[1:] for row in grid if row[0] == name], *detectors[name]
        )


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    rng = np.random.default_rng(3)
    labels = (rng.random(300_000) < 0.8).astype("int32")
    scores = 1 - 1e-6 * rng.random(len(labels)) ** (1 + 3 * labels)
    scores[::3] = scores[0]
    df = spark.createDataFrame(
        pa.table({"label": labels, "score": scores})
    ).repartition(16)

    assert_grid_follows_curve(
        collect_rows(sketches.approx_roc_grid(df)), labels, scores
    )
    normal = np.sort(scores[labels == 0])
    attack = scores[labels == 1]
    midranks = (
        np.searchsorted(normal, attack) + np.searchsorted(normal, attack, "right")
    ) / 2
    exact_auc = midranks.mean() / len(normal)
    assert sketches.approx_roc_auc(df).first().auc == pytest.approx(
        exact_auc, abs=0.002
    )

    quantiles = collect_rows(sketches.approx_feature_quantiles(df))
    assert_cuts_divide_evenly(quantiles, {"score": np.sort(scores)})
    estimate = sketches.approx_feature_cardinality(df).first().n_distinct
    assert estimate == pytest.approx(len(set(scores)), rel=0.05)
