"""Test the properties jobs need to scale to large, skewed tables on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from flowsieve import runtime
from flowsieve.operators import curves, models
from flowsieve.operators.cleaning import drop_invalid_flows
from flowsieve.operators.examples import build_attack_examples, to_examples
from flowsieve.operators.labels import label_one_vs_rest
from flowsieve.operators.sampling import get_train_test
from flowsieve.plans import captures, detectors, evaluation, features
from flowsieve.session import temporary_settings
from flowsieve.sources.keyed_table import KeyedTable
from tests.brute_force import clean_flows
from tests.compare import get_physical_plan


@pytest.mark.parametrize(
    "query, columns",
    [
        (captures.label_attacks, {"flow_id", "raw_label"}),
        (captures.distinct_labels, {"capture_id", "raw_label"}),
        (evaluation.confusion_matrix, {"detector", "label", "prediction"}),
    ],
)
def test_scans_prune_unused_columns(spark, odd_dir, query, columns):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(query(spark, odd_dir))
    )
    assert scans and all(set(re.findall(r"(\w+):", scan)) == columns for scan in scans)


@pytest.mark.parametrize(
    "query, n_shuffles",
    [
        (captures.union_drifted_flows, 0),
        (captures.drop_incomplete_flows, 0),
        (captures.split_train_test, 0),
        (captures.split_without_key, 0),
        (captures.drop_duplicate_flows, 1),
        (captures.sample_flows, 1),
        (evaluation.weighted_metrics_by_capture, 1),
    ],
)
def test_queries_avoid_unnecessary_shuffles(spark, odd_dir, query, n_shuffles):
    assert get_physical_plan(query(spark, odd_dir)).count("Exchange") == n_shuffles


@pytest.mark.parametrize(
    "query",
    [
        captures.drop_duplicate_flows,
        captures.capture_quality_report,
        captures.label_conflicts,
        captures.split_leakage,
        evaluation.roc_auc_by_capture,
        evaluation.detector_disagreement,
        evaluation.most_confident_errors,
        evaluation.evaluate_prediction_exports,
    ],
)
def test_queries_scan_once_and_aggregate_before_first_shuffle(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    first_stage = plan.rsplit("Exchange", 1)[1]
    assert "Aggregate(" in first_stage and plan.count("FileScan") == 1


@pytest.mark.usefixtures("many_partitions")
def test_single_detector_curve_avoids_partition_skew(spark):
    scores = spark.range(60_000).selectExpr(
        "'only' AS detector",
        "int(id % 2) AS label",
        "if(id % 3 = 0, 1, 1 - id * 1e-14) AS score",
    )
    curve = curves.precision_recall_curve(scores, ["detector"])
    sizes = [n for _, n in curve.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_001 and max(sizes) < 0.2 * sum(sizes)


def test_exact_curves_shuffle_values_at_most_twice(spark, odd_dir):
    def count_shuffles(query, column):
        exchanges = re.findall(
            r"\- Exchange (.*)", get_physical_plan(query(spark, odd_dir))
        )
        assert not any("rangepartitioning" in exchange for exchange in exchanges)
        return sum(
            column in exchange or "passthrough" in exchange for exchange in exchanges
        )

    assert count_shuffles(features.single_feature_auc, "value") == 2
    # The first shuffle, which counts tied scores, precedes the checkpoint and is not in this plan.
    assert count_shuffles(evaluation.roc_curve, "score") == 1


def test_examples_support_column_and_partition_pruning(spark, odd_dir):
    examples = build_attack_examples(spark.read.parquet(f"{odd_dir}/flows.parquet"))
    assert "ReadSchema: struct<label:int>" in get_physical_plan(
        examples.groupBy("side", "label").count()
    )
    for name, split_df in zip(("train", "test"), get_train_test(examples)):
        assert re.search(
            rf"PartitionFilters: \[.*side#\d+ = {name}", get_physical_plan(split_df)
        )


@pytest.mark.parametrize(
    "study, folder",
    [
        (detectors.training_size_sweep, "first_size"),
        (detectors.daily_retrain_backtest, "day"),
    ],
)
def test_each_experiment_fit_prunes_partitions(
    spark, sample_dir, monkeypatch, study, folder
):
    plans, original_fit = [], models.fit_detector

    def fit_spy(classifier, train, **options):
        plans.append(train._jdf.queryExecution().executedPlan().toString())
        return original_fit(classifier, train, **options)

    monkeypatch.setattr(models, "fit_detector", fit_spy)
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        study(spark, sample_dir)
    assert plans and all(
        re.search(rf"PartitionFilters: [^]]*{folder}#\d+ <", p) for p in plans
    )


@pytest.mark.usefixtures("many_partitions")
def test_training_on_single_file_is_parallel_and_deterministic(spark, odd_dir):
    def compute_importances():
        flows = drop_invalid_flows(spark.read.parquet(f"{odd_dir}/syn_flows.parquet"))
        train, _ = get_train_test(to_examples(label_one_vs_rest(flows)))
        assert train.rdd.getNumPartitions() > 1
        return models.train_random_forest(train).stages[-1].featureImportances

    assert compute_importances() == compute_importances()


def partition_sizes(df):
    return [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.fixture
def boosted_task_sizes(monkeypatch):
    """Record the input partition sizes of every GBTClassifier.fit call made during a test."""
    sizes, original_fit = [], GBTClassifier.fit

    def fit_spy(classifier, train, params):
        sizes.extend(partition_sizes(train))
        return original_fit(classifier, train, params)

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    return sizes


def test_boosting_splits_oversized_partition_without_dropping_rows(
    spark, boosted_task_sizes
):
    flows = spark.range(0, 210_000, numPartitions=1).selectExpr(
        "id % 2 AS syn_count", "int(id % 2) AS label"
    )
    model = models.fit_detector(
        models.boosted_trees(maxIter=2), flows, ["syn_count"], scale=True
    )
    assert boosted_task_sizes == [70_000] * 3
    assert (
        models.score_flows(model, flows).filter("prediction = label").count() == 210_000
    )


def test_boosting_curve_covers_all_flows_after_repartitioning(
    spark, sample_dir, monkeypatch, boosted_task_sizes
):
    monkeypatch.setattr(models, "_BOOSTING_ROWS_PER_TASK", 500, raising=False)
    curve = sorted(detectors.boosting_round_curve(spark, sample_dir).collect())
    n = clean_flows(sample_dir).side.value_counts()
    assert max(boosted_task_sizes) <= 500 and sum(boosted_task_sizes) == n["train"]
    assert [row[:3] for row in curve] == [
        (trees, n["train"], n["test"]) for trees in range(1, 21)
    ]
    assert curve[-1].train_loss < curve[0].train_loss and curve[-1].accuracy > 0.93


def test_limit_partition_size_is_balanced_and_independent_of_row_order(spark):
    ascending = spark.range(0, 900, 1, 1)
    descending = spark.range(899, -1, -1, 1)
    first, second = (
        runtime.limit_partition_size(df, 100) for df in (ascending, descending)
    )
    assert partition_sizes(first) == [100] * 9
    assert (
        first.collect() == second.collect()
        and sorted(first.collect()) == ascending.collect()
    )


@pytest.mark.parametrize("n_rows", [0, 400])
def test_limit_partition_size_is_noop_within_limit(spark, n_rows):
    df = spark.range(0, n_rows, numPartitions=4)
    assert runtime.limit_partition_size(df, 100) is df


def test_keyed_table_is_not_shuffled_on_read_or_lookup(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/Zoë's table", ["id"])
    for version in range(3):
        table.upsert(
            spark.range(version * 50, 200).withColumn("v", F.lit(version)), version
        )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_physical_plan(table.read())
        assert get_physical_plan(table.lookup(spark.range(10))).count("Exchange") == 1
        assert dict(table.read().collect()) == {n: min(n // 50, 2) for n in range(200)}
    assert spark.catalog.listTables() == []


def test_named_queries_do_not_modify_session_config(spark, odd_dir):
    config_key = "spark.sql.codegen.maxFields"
    with temporary_settings(spark, {config_key: "100"}):
        spark.conf.unset(config_key)
        original_config = spark.conf.getAll
        captures.class_balance(spark, odd_dir).collect()
        assert spark.conf.getAll == original_config


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.create_scratch_folder(
        spark, "test"
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
