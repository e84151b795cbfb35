"""Jobs that train and evaluate detectors."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve import files
from flowsieve.functions.numbers import total
from flowsieve.operators import curves, explain, metrics, models, selection
from flowsieve.operators.cleaning import drop_invalid_flows
from flowsieve.operators.examples import build_attack_examples, to_examples
from flowsieve.operators.labels import class_balance, label_one_vs_rest
from flowsieve.operators.sampling import (
    sample_at_most,
    count_train_test,
    get_train_test,
)
from flowsieve.runtime import map_concurrently, materialize, create_small_dataframe
from flowsieve.sources.captures import read_captures
from flowsieve.sources.exports import write_predictions
from flowsieve.sources.model_store import has_trained_model, load_model, save_model
from flowsieve.sources.reports import write_table, write_tables


def _limit_examples(examples: DataFrame, max_rows: int | None) -> DataFrame:
    if max_rows is None:
        return examples
    return materialize(
        sample_at_most(examples, max_rows).drop("place").repartition("flow_id")
    )


def _get_model_path(output: str, train: DataFrame) -> str:
    """Return the model output path. Raise if an untrained model would overwrite a trained one."""
    spark = train.sparkSession
    model_path = f"{output}/model"
    if (
        files.exists(spark, model_path)
        and train.isEmpty()
        and has_trained_model(spark, model_path)
    ):
        raise ValueError(
            f"no usable flows to train on; the detector in {model_path} is left as it is"
        )
    return model_path


def train_detector(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    trees: int = 5,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Run the main job: clean, label and split captures, then train and evaluate a random forest.

    Writes the detector to ``model``, its test predictions as CSV to ``predictions``, and the
    tables ``summary``, ``class_counts``, ``class_report``, ``roc_points``, ``top_features`` and
    ``fit_time``. ``max_train_rows`` caps the training set for quick experiments; evaluation always
    uses the full test set.
    """
    flows = read_captures(spark, inputs)
    examples = build_attack_examples(flows)
    train, test = get_train_test(examples)
    n_train, n_test = count_train_test(examples)
    train = _limit_examples(train, max_train_rows)
    model_path = _get_model_path(output, train)

    model, fit_seconds = selection.fit_with_timing(
        models.random_forest(numTrees=trees), train, scale=True
    )
    predictions = materialize(
        models.score_examples(model, test).select(
            "label", "prediction", "probability", "score"
        )
    )
    roc_points, auc_df = curves.roc_curve_and_auc(predictions)

    summary = metrics.with_metrics(metrics.outcome_counts(predictions)).select(
        flows.agg(F.count("*")).scalar().alias("n_loaded"),
        F.lit(n_train + n_test).cast("bigint").alias("n_clean"),
        F.least(F.lit(n_train), F.lit(max_train_rows)).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"),
        F.col("n_attack").alias("n_test_attack"),
        *metrics.OUTCOMES,
        *metrics.HEADLINE_METRICS,
        auc_df.select("auc").scalar().alias("auc"),
    )
    reports = {
        "summary": summary.fillna(0.0, metrics.HEADLINE_METRICS),
        "class_counts": class_balance(examples),
        "class_report": metrics.classification_report(predictions),
        "roc_points": roc_points,
        "top_features": explain.top_features(explain.feature_importance(spark, model)),
        "fit_time": create_small_dataframe(spark, [(fit_seconds,)], "seconds double"),
    }
    write_tasks = [
        lambda: write_tables(reports, output),
        lambda: save_model(model, model_path),
        lambda: write_predictions(predictions, f"{output}/predictions"),
    ]
    written_tables, _, _ = map_concurrently(spark, lambda task: task(), write_tasks)
    return written_tables["summary"]


def train_by_capture(
    spark: SparkSession, inputs: Sequence[str], output: str
) -> DataFrame:
    """Train, test and save the 20-tree forest, and report row counts per capture.

    Writes ``model``, per-flow test scores to ``test_predictions``, and each capture's loaded,
    train and test row counts and confusion counts to ``captures``. If the training set is empty,
    no model is saved, and the scores and confusion counts are null.
    """
    flows = read_captures(spark, inputs)
    train, test = get_train_test(build_attack_examples(flows))
    model_path = _get_model_path(output, train)
    model = models.train_random_forest(train)
    if models.is_trained(model):
        save_model(model, model_path)

    def null_if_untrained(name: str) -> Column:
        return F.when(F.lit(models.is_trained(model)), F.col(name)).alias(name)

    scored_df = models.score_examples(model, test).select(
        "flow_id",
        "capture_id",
        "label",
        null_if_untrained("score"),
        null_if_untrained("prediction"),
    )
    predictions = write_table(scored_df, f"{output}/test_predictions")
    n_rows = F.count("*")
    n_attack = F.count_if(F.col("label") == 1)
    loaded_counts = flows.groupBy("capture_id").agg(n_rows.alias("n_loaded"))
    train_counts = train.groupBy("capture_id").agg(n_rows.alias("n_train"))
    test_counts = predictions.groupBy("capture_id").agg(
        n_rows.alias("n_test"),
        n_attack.alias("n_test_attack"),
        *metrics.outcome_count_aggs(),
    )
    counts = loaded_counts.unionByName(train_counts, True).unionByName(
        test_counts, True
    )
    report = counts.groupBy("capture_id").agg(
        *(total(c).alias(c) for c in counts.columns[1:])
    )
    outcomes = {name: null_if_untrained(name) for name in metrics.OUTCOMES}
    return write_table(report.withColumns(outcomes), f"{output}/captures")


def compare_classifiers(
    spark: SparkSession, inputs: Sequence[str], output: str, positive: str = "Syn"
) -> DataFrame:
    """Train and compare four classifier types on a one-vs-rest task for one attack label.

    No deduplication or feature scaling is applied. Writes the table ``comparison``.
    """
    labelled_df = label_one_vs_rest(
        drop_invalid_flows(read_captures(spark, inputs)), positive=positive
    )
    train, test = get_train_test(to_examples(labelled_df))
    return write_table(selection.compare_models(train, test), f"{output}/comparison")


def roc_report(spark: SparkSession, inputs: Sequence[str], output: str) -> DataFrame:
    """Train the 20-tree forest and compute its ROC curve and AUC on the full test set.

    Writes the table ``roc``, with the AUC and class counts repeated on every row.
    """
    train, test = get_train_test(build_attack_examples(read_captures(spark, inputs)))
    model = models.train_random_forest(train, scale=True)
    roc_points, auc_df = curves.roc_curve_and_auc(models.score_examples(model, test))
    auc_row = auc_df.first()
    if auc_row.n_attack + auc_row.n_normal == 0:
        roc_points = create_small_dataframe(
            spark, [(math.inf, 0, 0, None, None)], roc_points.schema.toDDL()
        )
    summary_cols = {
        "auc": F.lit(auc_row.auc).cast("double"),
        "n_test_attack": F.lit(auc_row.n_attack).cast("bigint"),
        "n_test_normal": F.lit(auc_row.n_normal).cast("bigint"),
    }
    return write_table(roc_points.withColumns(summary_cols), f"{output}/roc")


def size_sweep(
    spark: SparkSession, inputs: Sequence[str], output: str, cores: int = 4
) -> DataFrame:
    """Benchmark the main job's forest on 25, 50, 75 and 100 percent of flows. Writes ``sweep``."""
    sweep = selection.benchmark_training_sizes(read_captures(spark, inputs))
    return write_table(selection.add_scaling_metrics(sweep, cores), f"{output}/sweep")


def save_forest(spark: SparkSession, inputs: Sequence[str], output: str) -> DataFrame:
    """Train the 20-tree forest, save it with its scaler and rescore the test set after reloading.

    Writes ``model`` and ``test_scores``, which holds each test flow's score before and after
    reloading so that the round trip can be verified.
    """
    train, test = get_train_test(build_attack_examples(read_captures(spark, inputs)))
    model_path = _get_model_path(output, train)
    model = models.train_random_forest(train, scale=True)
    save_model(model, model_path)
    reloaded_model = load_model(spark, model_path, allow_untrained=True)
    reloaded_scores = models.score_examples(reloaded_model, test).select(
        *test.columns, F.col("score").alias("reloaded_score")
    )
    scores = models.score_examples(model, reloaded_scores).select(
        "flow_id", "label", "score", "reloaded_score", "prediction"
    )
    return write_table(scores, f"{output}/test_scores")


def release_forest(
    spark: SparkSession, inputs: Sequence[str], output: str
) -> DataFrame:
    """Train the 20-tree forest for production scoring on all clean flows, with no holdout set.

    Writes ``model`` and returns its feature importances.
    """
    examples = build_attack_examples(read_captures(spark, inputs))
    model_path = _get_model_path(output, examples)
    model = models.train_random_forest(examples)
    save_model(model, model_path)
    return explain.feature_importance(spark, model)


def rank_features(spark: SparkSession, inputs: Sequence[str], output: str) -> DataFrame:
    """Rank features by their importance in the main job's forest.

    Writes the full ranking to ``importance`` and the top features to ``top_15`` and ``top_10``.
    """
    train, _ = get_train_test(build_attack_examples(read_captures(spark, inputs)))
    model = models.fit_detector(models.quick_forest(), train)
    importance = explain.feature_importance(spark, model)
    top_k_tables = {f"top_{k}": explain.top_features(importance, k) for k in (15, 10)}
    return write_tables({"importance": importance, **top_k_tables}, output)[
        "importance"
    ]


def search_forest_size(
    spark: SparkSession, inputs: Sequence[str], output: str
) -> DataFrame:
    """Run a grid search over forests of 5 and 20 trees at depths 5 and 10.

    Writes the results to ``search`` and the best forest to ``model``.
    """
    examples = build_attack_examples(read_captures(spark, inputs))
    model_path = _get_model_path(output, get_train_test(examples)[0])
    results, best_model = selection.tune_forest_size(examples)
    save_model(best_model, model_path)
    return write_table(results, f"{output}/search")
