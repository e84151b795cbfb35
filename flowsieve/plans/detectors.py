"""Queries for detector training, scoring and analysis."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from flowsieve.jobs import scoring, training
from flowsieve.operators import explain, families, models, selection, validation, waves
from flowsieve.operators.cleaning import drop_invalid_flows
from flowsieve.operators.examples import build_attack_examples, to_examples
from flowsieve.operators.sampling import get_train_test
from flowsieve.plans.tables import CAPTURE_TABLES, DataFolder
from flowsieve.runtime import create_scratch_folder


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_attack_examples(DataFolder(spark, data_dir).read("flows"))


def _score_test_set(examples_df: DataFrame, classifier: Estimator) -> DataFrame:
    train_df, test_df = get_train_test(examples_df)
    scored_df = models.score_examples(
        models.fit_detector(classifier, train_df), test_df
    )
    return scored_df.select("flow_id", "label", "score", "prediction")


def train_and_evaluate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on all captures and return one row of counts, test outcomes and metrics."""
    input_paths = DataFolder(spark, data_dir).paths(*CAPTURE_TABLES)
    return training.train_detector(
        spark, input_paths, create_scratch_folder(spark, "detector")
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy and F1 of four classifiers on the same split of the single-attack table."""
    input_paths = DataFolder(spark, data_dir).paths("syn_flows")
    return training.compare_classifiers(
        spark, input_paths, create_scratch_folder(spark, "comparison")
    )


def forest_roc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-tree random forest's ROC curve and AUC on the test split of all captures."""
    input_paths = DataFolder(spark, data_dir).paths(*CAPTURE_TABLES)
    return training.roc_report(spark, input_paths, create_scratch_folder(spark, "roc"))


def training_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure random forest fit times and their ratios on 25, 50, 75 and 100% of all captures."""
    input_paths = DataFolder(spark, data_dir).paths(*CAPTURE_TABLES)
    return training.size_sweep(
        spark, input_paths, create_scratch_folder(spark, "sweep")
    )


def train_and_save_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test flows with the 20-tree random forest before saving and after reloading it."""
    input_paths = DataFolder(spark, data_dir).paths("flows")
    return training.save_forest(
        spark, input_paths, create_scratch_folder(spark, "forest")
    )


def _score_feed(
    spark: SparkSession, data_dir: str, job: Callable = scoring.score
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "scoring")
    training.release_forest(spark, data.paths("flows"), output_dir)
    # Report on the feed even without valid training flows; fitting already warns in that case.
    return job(
        spark,
        data.paths("flow_feed"),
        f"{output_dir}/model",
        output_dir,
        allow_untrained=True,
    )


def explain_flow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature contributions to the saved forest's score for each valid delivery."""
    columns = (
        "delivery_id",
        "flow_id",
        "score",
        "baseline",
        "contributions",
        "top_feature",
    )
    return _score_feed(spark, data_dir, scoring.explain).select(*columns)


def score_new_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed flow's latest delivery with a saved forest trained on all clean flows."""
    scored_df = _score_feed(spark, data_dir)
    return scored_df.select(
        "flow_id", "delivery_id", "target_addr", "scorable", "score", "prediction"
    )


def attack_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the feed flows flagged by the saved forest into attack waves per target."""
    return waves.detect_attack_waves(_score_feed(spark, data_dir))


def feed_accuracy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's daily feed accuracy against analyst labels, without retraining."""
    labels_df = DataFolder(spark, data_dir).read("feed_labels")
    return validation.accuracy_by_day(_score_feed(spark, data_dir), labels_df)


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test flows with the logistic regression detector."""
    return _score_test_set(
        _load_examples(spark, data_dir), models.logistic_regression()
    )


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test flows with the decision tree detector."""
    return _score_test_set(_load_examples(spark, data_dir), models.decision_tree())


def boosted_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test flows with the gradient-boosted tree detector."""
    return _score_test_set(_load_examples(spark, data_dir), models.boosted_trees())


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by their importance in the main job's random forest."""
    input_paths = DataFolder(spark, data_dir).paths("flows")
    return training.rank_features(
        spark, input_paths, create_scratch_folder(spark, "importance")
    )


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract readable rules from the decision tree, with each rule's training support."""
    train_df, _ = get_train_test(_load_examples(spark, data_dir))
    return explain.tree_rules(models.train_decision_tree(train_df), train_df)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression coefficients in original feature units, with goodness of fit."""
    train_df, _ = get_train_test(_load_examples(spark, data_dir))
    return explain.logistic_coefficients(models.train_logistic(train_df), train_df)


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy after each of the 20 boosting rounds to tune the tree count."""
    examples_df = _load_examples(spark, data_dir)
    train_df, _ = get_train_test(examples_df)
    return explain.boosting_curve(models.train_boosted_trees(train_df), examples_df)


def top_features_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forests on all, the top 15 and the top 10 features to assess a cheaper flow meter."""
    return selection.refit_on_top_features(_load_examples(spark, data_dir))


def cross_validate_by_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the random forest, holding out whole captures."""
    return validation.cross_validate_by_capture(_load_examples(spark, data_dir))


def forest_size_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search random forests of 5 and 20 trees at two depths and flag the best one."""
    input_paths = DataFolder(spark, data_dir).paths("flows")
    return training.search_forest_size(
        spark, input_paths, create_scratch_folder(spark, "search")
    )


def attack_family_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test flow's actual family and the family predicted by a random forest."""
    predictions_df = families.classify_families(_load_examples(spark, data_dir))
    return predictions_df.select("flow_id", "family", "predicted_family")


def attack_family_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-family precision, recall and F1 for the multiclass random forest."""
    return families.family_report(
        families.classify_families(_load_examples(spark, data_dir))
    )


def one_vs_rest_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a one-vs-rest decision tree for each common attack label on the test set."""
    valid_df = drop_invalid_flows(DataFolder(spark, data_dir).read("flows"))
    return families.evaluate_one_vs_rest(to_examples(valid_df))


def unseen_family_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the random forest on each common attack family when it is held out of training."""
    return families.evaluate_unseen_families(_load_examples(spark, data_dir))


def daily_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random forest's daily accuracy on the feed with nightly retraining."""
    data = DataFolder(spark, data_dir)
    return validation.daily_retrain_backtest(
        data.read("flow_feed"), data.read("feed_labels")
    )
