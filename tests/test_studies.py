"""Tests for multi-model studies: row counts against brute-force results, and held-out accuracy."""

import pytest

from flowsieve.operators import selection, validation
from flowsieve.operators.examples import build_attack_examples
from flowsieve.plans import detectors
from flowsieve.plans.shared_sql import (
    ALL_CAPTURES,
    IS_FINITE,
    IS_USABLE,
    LABEL,
    SPLIT,
    clean_flows_sql,
    uniform_hash_sql,
)
from flowsieve.runtime import create_small_dataframe
from flowsieve.schema import FEATURES, VERDICT_SCHEMA
from tests.brute_force import clean_flows
from tests.compare import query_duckdb, assert_same_rows, collect_rows
from tests.made_up import timestamp_at, make_flow, make_dataframe, make_verdict


@pytest.fixture(scope="module")
def flows(data_dir):
    return clean_flows(data_dir)


def one_vs_rest_sizes(data_dir, table, positive_label):
    sql = f"""
        SELECT count(*) FILTER (side = 'train'), count(*) FILTER (side = 'test'),
               count(*) FILTER (side = 'test' AND raw_label = '{positive_label}')
        FROM (SELECT raw_label, {SPLIT} AS side FROM {table} WHERE {IS_USABLE})
    """
    return query_duckdb(sql, data_dir)[0]


def test_classifiers_share_train_test_split(spark, data_dir):
    rows = detectors.compare_classifiers(spark, data_dir).collect()
    sizes = one_vs_rest_sizes(data_dir, "syn_flows", "Syn")
    assert sizes[1] >= 200, "too few test rows to judge an accuracy by"
    assert [row.model for row in rows] == list(selection.standard_classifiers())
    for row in rows:
        assert (row.n_train, row.n_test, row.n_test_positive) == sizes
        assert (row.tn + row.fp, row.fn + row.tp) == (sizes[1] - sizes[2], sizes[2])
        assert row.accuracy == (row.tn + row.tp) / row.n_test > 0.93
        normal_f1, attack_f1 = (
            2 * n_correct / (2 * n_correct + row.fp + row.fn)
            for n_correct in (row.tn, row.tp)
        )
        weighted_sum = normal_f1 * (row.tn + row.fp) + attack_f1 * (row.tp + row.fn)
        assert row.weighted_f1 == pytest.approx(weighted_sum / row.n_test)


def test_size_sweep_fits_on_nested_samples(spark, data_dir):
    sweep = detectors.training_size_sweep(spark, data_dir)
    sql = f"""
        SELECT size_pct, count(*), count(*) FILTER (side = 'train')
        FROM (SELECT *, unnest([25, 50, 75, 100]) AS size_pct FROM {clean_flows_sql(ALL_CAPTURES)})
        WHERE {uniform_hash_sql("sweep")} < size_pct / 100 GROUP BY size_pct
    """
    assert_same_rows(
        sweep.select("size_pct", "n_sample", "n_train"), query_duckdb(sql, data_dir)
    )
    assert all(seconds > 0 for (seconds,) in collect_rows(sweep, "seconds"))


def test_scaling_metrics_for_known_timings(spark):
    timings = zip((25, 50, 75, 100), (30.08, 30.44, 28.11, 29.79))
    sweep = selection.add_scaling_metrics(
        create_small_dataframe(spark, timings, "size_pct int, seconds double")
    )
    rounded = sweep.selectExpr("round(speedup, 2)", "round(efficiency, 2)")
    assert collect_rows(rounded) == [
        (1.0, 0.25),
        (0.99, 0.25),
        (1.07, 0.27),
        (1.01, 0.25),
    ]


def test_forest_grid_search_flags_single_best_size(spark, data_dir):
    rows = detectors.forest_size_search(spark, data_dir).collect()
    rows.sort(key=lambda row: (-row.weighted_f1, row.n_trees, row.max_depth))
    assert sorted(row[:2] for row in rows) == [(5, 5), (5, 10), (20, 5), (20, 10)]
    assert [row.is_best for row in rows] == [True, False, False, False]
    assert min(row.accuracy for row in rows) > 0.93


def test_refits_use_top_features_from_initial_ranking(spark, data_dir):
    rows = detectors.top_features_refit(spark, data_dir).collect()
    ranking = rows[0].features.split(",")
    assert sorted(ranking) == sorted(FEATURES)
    assert [row.features.split(",") for row in rows[1:]] == [ranking[:15], ranking[:10]]
    assert min(row.accuracy for row in rows) > 0.9


def test_boosting_reduces_training_loss(spark, odd_dir):
    curve = sorted(detectors.boosting_round_curve(spark, odd_dir).collect())
    assert [row.n_trees for row in curve] == list(range(1, 21))
    assert curve[-1].train_loss < curve[0].train_loss and curve[-1].accuracy > 0.93


def test_cross_validation_holds_out_whole_captures(spark, data_dir):
    clean_df = clean_flows(data_dir)
    rows = detectors.cross_validate_by_capture(spark, data_dir).collect()
    assert [row[:4] for row in rows] == [
        (fold, len(clean_df) - len(test_df), len(test_df), test_df.label.sum())
        for fold, test_df in clean_df.groupby(clean_df.capture_id % 5)
    ]
    assert min(row.accuracy for row in rows) > 0.85


def test_single_fold_has_empty_training_set(spark):
    examples = build_attack_examples(
        make_dataframe(spark, [make_flow(1, capture_id=3), make_flow(2, capture_id=-2)])
    )
    assert collect_rows(validation.cross_validate_by_capture(examples)) == [
        (3, 0, 2, 2, *[None] * 5)
    ]


def test_family_classifier_groups_rare_families_as_other(spark, data_dir, flows):
    frequencies = flows[flows.side == "train"].family.value_counts(normalize=True)
    family = flows.family.where(
        flows.family.isin(frequencies.index[frequencies >= 0.01]), "other"
    )
    held_out = family[flows.side == "test"]
    predictions = (
        detectors.attack_family_classifier(spark, data_dir)
        .toPandas()
        .set_index("flow_id")
    )
    assert predictions.family.to_dict() == held_out.to_dict()
    assert set(predictions.predicted_family) <= set(family[flows.side == "train"])
    assert (predictions.family == predictions.predicted_family).mean() > 0.8

    report = (
        detectors.attack_family_report(spark, data_dir).toPandas().set_index("row_name")
    )
    assert (
        report.support[held_out.unique()].to_dict() == held_out.value_counts().to_dict()
    )
    assert report.f1.accuracy > 0.8


def test_one_vs_rest_trains_detector_per_common_attack_label(spark, data_dir):
    sql = f"""
        SELECT raw_label FROM flows WHERE {IS_USABLE} GROUP BY raw_label
        QUALIFY 20 * count(*) >= sum(count(*)) OVER () AND {LABEL} = 1
    """
    rows = detectors.one_vs_rest_detectors(spark, data_dir).collect()
    assert_same_rows([row[:1] for row in rows], query_duckdb(sql, data_dir))
    for row in rows:
        assert row[1:4] == one_vs_rest_sizes(data_dir, "flows", row.raw_label)
        assert row.f1 == 2 * row.tp / (2 * row.tp + row.fp + row.fn) > 0.7


def test_unseen_families_are_excluded_from_training(spark, data_dir, flows):
    is_train = flows.side == "train"
    n_test_normal = (~is_train & (flows.label == 0)).sum()
    rows = detectors.unseen_family_detection(spark, data_dir).collect()
    assert [row[:4] for row in rows] == [
        (
            family,
            (is_train & (flows.family != family)).sum(),
            len(family_flows),
            n_test_normal,
        )
        for family, family_flows in flows[flows.label == 1].groupby("family")
        if 20 * len(family_flows) >= len(flows)
    ]
    assert max(row.detection_rate for row in rows) > 0.8
    assert max(row.false_alarm_rate for row in rows) < 0.25


def test_backtest_trains_on_point_in_time_data(spark, data_dir):
    arrivals_sql = f"""
        SELECT flow_id, min(make_timestamp(epoch_us(received_at)))::DATE
        FROM flow_feed WHERE {IS_FINITE} GROUP BY flow_id
    """
    verdicts_sql = f"""
        SELECT flow_id, make_timestamp(epoch_us(decided_at))::DATE, {LABEL}
        FROM feed_labels WHERE raw_label IS NOT NULL ORDER BY decided_at, verdict_id
    """
    arrival_dates = dict(query_duckdb(arrivals_sql, data_dir))
    verdicts = [
        row for row in query_duckdb(verdicts_sql, data_dir) if row[0] in arrival_dates
    ]
    latest_labels = {flow_id: label for flow_id, _, label in verdicts}

    rows = detectors.daily_retrain_backtest(spark, data_dir).collect()
    assert [row.day for row in rows] == sorted(
        {arrival_dates[flow_id] for flow_id in latest_labels}
    )
    for row in rows:
        train_labels = {
            flow_id: label
            for flow_id, day, label in verdicts
            if max(day, arrival_dates[flow_id]) < row.day
        }
        test_labels = [
            label
            for flow_id, label in latest_labels.items()
            if arrival_dates[flow_id] == row.day
        ]
        assert row[1:4] == (len(train_labels), len(test_labels), sum(test_labels))
        assert (row.accuracy is None) == (len(set(train_labels.values())) < 2)
        assert row.n_train < 500 or row.n_test < 100 or row.accuracy > 0.85


def test_accuracy_by_day_uses_latest_verdict(spark):
    scores = [(1, 0, 0.9), (2, 0, 0.6), (3, 1439, 0.2), (4, 0, None), (5, 1440, 0.9)]
    rows = [
        (flow_id, timestamp_at(minute), score, score and float(score > 0.5))
        for flow_id, minute, score in scores
    ]
    ddl = "flow_id bigint, received_at timestamp, score double, prediction double"
    analyst_labels = [
        (1, "Syn"),
        (2, "Syn"),
        (2, "Benign"),
        (2, None),
        (3, "UDP"),
        (4, "Syn"),
    ]
    verdicts = [
        make_verdict(n, flow_id, label, n)
        for n, (flow_id, label) in enumerate(analyst_labels)
    ]
    daily_metrics = validation.accuracy_by_day(
        create_small_dataframe(spark, rows, ddl),
        make_dataframe(spark, verdicts, VERDICT_SCHEMA),
    )
    first_day = timestamp_at(0).date()
    second_day = timestamp_at(1440).date()
    expected = [
        (first_day, 4, 3, 0, 1, 1, 1, 1 / 3, 0.5),
        (second_day, 1, 0, 0, 0, 0, 0, None, None),
    ]
    assert_same_rows(daily_metrics, expected)


def test_saved_forest_feed_predictions_agree_with_analyst_labels(spark, sample_dir):
    daily_metrics = detectors.feed_accuracy_by_day(spark, sample_dir).toPandas()
    [(n_flows,)] = query_duckdb(
        "SELECT count(DISTINCT flow_id) FROM flow_feed", sample_dir
    )
    assert daily_metrics.n_flows.sum() == n_flows
    assert (
        daily_metrics.tn + daily_metrics.tp
    ).sum() / daily_metrics.n_checked.sum() > 0.9


def test_attack_waves_deduplicate_redelivered_flows(spark, odd_dir):
    waves = detectors.attack_waves(spark, odd_dir).toPandas()
    assert set(waves.n_flagged) == {1}
    assert len(waves) == 80


@pytest.mark.parametrize(
    "query, columns, expected",
    [
        (
            detectors.train_and_evaluate_detector,
            "n_clean tp accuracy auc",
            [(0, 0, 0.0, None)],
        ),
        (
            detectors.compare_classifiers,
            "n_train n_test weighted_f1",
            [(0, 0, 0.0)] * 4,
        ),
        (
            detectors.forest_roc_report,
            "threshold tp tpr auc",
            [(float("inf"), 0, None, None)],
        ),
        (
            detectors.forest_size_search,
            "is_best",
            [(True,), (False,), (False,), (False,)],
        ),
        (detectors.feature_importance, "importance", [(0.0,)] * 77),
        (
            detectors.decision_tree_rules,
            "node feature n prediction",
            [(1, None, 0, 0.0)],
        ),
        (
            detectors.logistic_coefficients,
            "coefficient n_train log_loss",
            [(0.0, 0, None)] * 78,
        ),
        (
            detectors.boosting_round_curve,
            "n_train n_test train_loss",
            [(0, 0, None)] * 20,
        ),
        (detectors.top_features_refit, "n_train accuracy", [(0, None)] * 3),
        (detectors.attack_family_classifier, "flow_id", []),
        (detectors.one_vs_rest_detectors, "raw_label", []),
        (detectors.unseen_family_detection, "family", []),
        (detectors.daily_retrain_backtest, "day", []),
    ],
)
def test_studies_handle_empty_tables(spark, empty_dir, query, columns, expected):
    assert collect_rows(query(spark, empty_dir), *columns.split()) == expected
