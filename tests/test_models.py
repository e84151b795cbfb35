"""Test detector holdout accuracy, model internals against brute force, and degenerate inputs."""

import numpy as np
import pytest

from flowsieve.operators import explain, models
from flowsieve.operators.examples import build_attack_examples
from flowsieve.operators.sampling import get_train_test
from flowsieve.plans import detectors
from flowsieve.schema import FEATURES
from flowsieve.session import temporary_settings
from tests.brute_force import clean_flows
from tests.compare import collect_rows
from tests.made_up import INF, NAN, make_flow, make_dataframe, make_valid_flows

TRAINERS = (
    models.train_logistic,
    models.train_decision_tree,
    models.train_random_forest,
    models.train_boosted_trees,
)


@pytest.fixture(scope="module")
def clean(data_dir):
    return clean_flows(data_dir)


@pytest.fixture(scope="module")
def train(clean):
    return clean[clean.side == "train"]


@pytest.fixture(scope="module")
def examples(spark, data_dir):
    return build_attack_examples(spark.read.parquet(f"{data_dir}/flows.parquet"))


def constant_features(flows):
    return [name for name in FEATURES if flows[name].nunique() == 1]


def log_loss(labels, log_odds):
    return np.logaddexp(0, np.where(labels == 1, -log_odds, log_odds)).mean()


@pytest.mark.parametrize(
    "query",
    [
        detectors.logistic_scores,
        detectors.decision_tree_scores,
        detectors.boosted_tree_scores,
        detectors.train_and_save_forest,
    ],
)
def test_detector_scores_exact_test_split_with_high_accuracy(
    spark, data_dir, clean, query
):
    scores = (
        query(spark, data_dir).toPandas().set_index("flow_id", verify_integrity=True)
    )
    assert scores.label.to_dict() == clean[clean.side == "test"].label.to_dict()
    assert scores.score.between(0, 1).all()
    assert (scores.prediction == (scores.score > 0.5)).all()
    assert (scores.prediction == scores.label).mean() > 0.93
    if query is detectors.train_and_save_forest:
        assert scores.reloaded_score.equals(scores.score)


def test_random_forest_is_independent_of_row_order(spark, sample_dir):
    flows = spark.read.parquet(f"{sample_dir}/flows.parquet")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        original_ranking, shuffled_ranking = (
            explain.rank_features(
                models.train_random_forest(build_attack_examples(df), numTrees=3)
            )
            for df in (flows, flows.repartition(5))
        )
    assert original_ranking == shuffled_ranking


def test_tree_rules_match_training_rows_at_each_node(spark, data_dir, train):
    rows_by_node = {1: train}
    for rule in sorted(detectors.decision_tree_rules(spark, data_dir).collect()):
        rows = rows_by_node.pop(rule.node)
        assert (rule.n, rule.n_attack) == (len(rows), rows.label.sum())
        assert rule.prediction == (rows.label.mean() > 0.5) and rule.node < 64
        if rule.feature is not None:
            is_left = rows[rule.feature] <= rule.threshold
            rows_by_node.update(
                {2 * rule.node: rows[is_left], 2 * rule.node + 1: rows[~is_left]}
            )
    assert not rows_by_node


def test_scaled_tree_rules_report_unscaled_thresholds(spark):
    examples = build_attack_examples(make_dataframe(spark, make_valid_flows(range(90))))
    model = models.train_decision_tree(examples, ["fwd_bytes", "syn_count"], scale=True)
    assert collect_rows(explain.tree_rules(model, examples)) == [
        (1, "syn_count", pytest.approx(3.0), 90, 60, 1.0),
        (2, None, None, 30, 0, 0.0),
        (3, None, None, 60, 60, 1.0),
    ]


def test_logistic_coefficients_reproduce_reported_log_loss(spark, data_dir, train):
    terms = (
        detectors.logistic_coefficients(spark, data_dir).toPandas().set_index("term")
    )
    weights = terms.coefficient
    fit_summary = terms.loc["intercept"]
    log_odds = train[list(FEATURES)] @ weights.drop("intercept") + weights.intercept
    base_rate = train.label.mean()
    assert fit_summary.n_train == len(train) and fit_summary.iterations <= 100
    assert fit_summary.log_loss == pytest.approx(log_loss(train.label, log_odds))
    assert (
        fit_summary.log_loss
        < log_loss(train.label, np.log(base_rate / (1 - base_rate))) / 2
    )
    assert (weights[constant_features(train)] == 0).all()


def test_importances_are_normalized_and_rank_predictive_features(
    spark, data_dir, train, examples
):
    ranking = detectors.feature_importance(spark, data_dir)
    table = ranking.toPandas().sort_values(
        ["importance", "feature"], ascending=[False, True]
    )
    assert list(table.place) == list(range(1, 78))
    assert table.importance.min() >= 0 and table.importance.sum() == pytest.approx(1)
    assert not table.set_index("feature").importance[constant_features(train)].any()

    top_features = [
        name for (name,) in collect_rows(explain.top_features(ranking), "feature")
    ]
    assert top_features == list(table.feature[:15])
    train_df, test_df = get_train_test(examples)
    scored = models.score_examples(
        models.train_random_forest(train_df, top_features), test_df
    )
    assert scored.selectExpr("avg(int(label = prediction))").first()[0] > 0.9


def test_boosting_curve_matches_model_trained_with_fewer_rounds(examples):
    train_df, _ = get_train_test(examples)
    full_model, short_model = (
        models.train_boosted_trees(train_df, maxIter=n) for n in (3, 2)
    )
    curve = sorted(explain.boosting_curve(full_model, examples).collect())
    scored = (
        models.score_examples(short_model, examples)
        .select("side", "label", "score")
        .toPandas()
    )
    (_, test), (_, train) = scored.groupby("side")
    losses = [
        log_loss(df.label, np.log(df.score / (1 - df.score))) for df in (train, test)
    ]
    accuracy = ((test.score > 0.5) == test.label).mean()
    assert curve[1] == pytest.approx((2, len(train), len(test), *losses, accuracy))
    assert curve[0].train_loss > curve[1].train_loss > curve[2].train_loss


@pytest.mark.parametrize("trainer", [models.train_logistic, models.train_random_forest])
def test_scoring_flags_invalid_rows_and_resolves_columns_by_name(spark, trainer):
    model = trainer(
        build_attack_examples(make_dataframe(spark, make_valid_flows(range(150)))),
        scale=True,
    )
    invalid = [
        make_flow(3, protocol=None),
        make_flow(4, idle_min=NAN),
        make_flow(5, idle_min=-INF),
    ]
    flows = make_dataframe(
        spark, [make_flow(1, "Benign"), make_flow(2, "Syn"), *invalid]
    )
    scored = models.score_flows(model, flows.select(flows.columns[::-1]))
    expected = [(True, 0.0), (True, 1.0), (False, None), (False, None), (False, None)]
    assert collect_rows(scored, "scorable", "prediction") == expected
    with pytest.raises(ValueError, match=r"lack features .*\['syn_count'\]"):
        models.score_flows(model, flows.drop("syn_count"))


@pytest.mark.parametrize("trainer", TRAINERS)
@pytest.mark.parametrize(
    "raw_label, prediction", [("Benign", 0.0), ("Syn", 1.0), (None, 0.0)]
)
def test_training_handles_single_row_or_empty_input(
    spark, trainer, raw_label, prediction
):
    model = trainer(
        build_attack_examples(make_dataframe(spark, [make_flow(1, raw_label)])),
        scale=True,
    )
    scored = models.score_flows(model, make_dataframe(spark, [make_flow(2)])).first()
    assert scored.prediction == prediction
    assert (scored.score == 0.5) == (raw_label is None)
