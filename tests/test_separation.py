"""Check medians, optimal thresholds and ROC AUC against brute force on edge-case distributions."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flowsieve.operators import correlation, separation
from flowsieve.session import temporary_settings
from tests.brute_force import pairwise_auc
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def sample():
    rng, n = np.random.default_rng(11), 901
    labels = (np.arange(n) % 3 > 0).astype("int32")
    signal = rng.normal(labels, 1)
    features = {
        "both_signs": signal,
        "heavy_tailed": np.exp(20 * signal),
        "within_one_bucket": 1000 + 1e-2 * signal,
        "tiny_and_negative": -1e-100 * np.exp(signal),
        "useless": rng.random(n),
        "attacks_in_the_middle": rng.normal(100, 30 - 25 * labels),
        "gap_at_the_median": np.where(np.arange(n) % 2, 1e6, -1e6) + rng.random(n),
        "mostly_zero": np.where(signal > 1.5, signal.round(), 0.0),
        "constant": np.full(n, 0.25),
    }
    return labels, features


@pytest.fixture(scope="module")
def labelled(spark, sample):
    labels, features = sample
    return spark.createDataFrame(pa.table({"label": labels, **features}))


def test_class_summary(labelled, sample):
    labels, features = sample
    expected = []
    for name, values in features.items():
        for label in (0, 1):
            subset = values[labels == label]
            stats = (
                subset.min(),
                subset.max(),
                subset.mean(),
                subset.std(ddof=1),
                np.median(subset),
            )
            expected.append((name, label, len(subset), *stats))
    assert_same_rows(separation.feature_class_summary(labelled), expected)


def test_best_thresholds(labelled, sample):
    labels, features = sample

    def evaluate_split(values, threshold):
        left = labels[values <= threshold]
        right = labels[values > threshold]
        impurity = sum(
            2 * node.sum() * (1 - node.mean()) for node in (left, right)
        ) / len(labels)
        return impurity, threshold, len(left), left.sum()

    expected = [
        (
            name,
            *min(
                evaluate_split(values, threshold)
                for threshold in np.unique(values)[:-1]
            ),
        )
        for name, values in features.items()
        if name != "constant"
    ]
    assert_same_rows(separation.best_feature_thresholds(labelled), expected)


def test_single_feature_auc(labelled, sample):
    labels, features = sample
    aucs = {name: pairwise_auc(labels, values) for name, values in features.items()}
    expected = [
        (name, len(set(features[name])), a, max(a, 1 - a)) for name, a in aucs.items()
    ]
    assert_same_rows(separation.single_feature_auc(labelled), expected)


def test_correlations_merge_across_batches_and_partitions(spark, labelled, sample):
    labels, features = sample
    expected = [
        (
            a,
            b,
            len(labels),
            None if b == "constant" else np.corrcoef(values_a, values_b)[0, 1],
        )
        for (a, values_a), (b, values_b) in combinations(features.items(), 2)
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        assert_same_rows(correlation.feature_correlations(labelled), expected)
