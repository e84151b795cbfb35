"""Queries that profile, assemble and scale the features."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from flowsieve.functions.times import utc_day
from flowsieve.jobs import preparation
from flowsieve.operators import (
    correlation,
    features,
    feed,
    profiling,
    separation,
    sketches,
)
from flowsieve.operators.cleaning import clean_flows, drop_incomplete
from flowsieve.operators.conform import cast_columns
from flowsieve.operators.examples import build_attack_examples
from flowsieve.operators.labels import label_attacks, label_one_vs_rest
from flowsieve.operators.sampling import get_train_test
from flowsieve.plans.tables import DataFolder
from flowsieve.runtime import create_scratch_folder
from flowsieve.sources.captures import PINNED_TYPES, read_flows


def _load_labelled_clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_attacks(clean_flows(DataFolder(spark, data_dir).read("flows")))


def feature_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's invalid values and range, and flag constant features."""
    return profiling.feature_quality(DataFolder(spark, data_dir).read("flows"))


def select_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the single-attack table's features, upcasting the two counters with schema drift."""
    flows_df = read_flows(spark, DataFolder(spark, data_dir).path("syn_flows"))
    return features.select_features(cast_columns(flows_df, PINNED_TYPES))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble labelled feature vectors from the complete flows in the single-attack table."""
    complete_df = drop_incomplete(DataFolder(spark, data_dir).read("syn_flows"))
    assembled_df = features.assemble_features(label_one_vs_rest(complete_df))
    return assembled_df.select(
        "flow_id", vector_to_array("features").alias("features"), "label"
    )


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and sample standard deviation over all cleaned captures."""
    return profiling.feature_moments(
        clean_flows(DataFolder(spark, data_dir).all_captures())
    )


def scale_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the test features using standard deviations from the training set only."""
    train_df, test_df = get_train_test(
        build_attack_examples(DataFolder(spark, data_dir).read("flows"))
    )
    scaled_df = features.scale_features(test_df, features.fit_scaler(train_df))
    return scaled_df.select("flow_id", vector_to_array("features").alias("features"))


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, label, scale and split the flows, and return the table stored for reuse."""
    input_paths = DataFolder(spark, data_dir).paths("flows")
    return preparation.prepare(
        spark, input_paths, create_scratch_folder(spark, "training-table")
    )


def feature_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range, mean, standard deviation and median per class."""
    return separation.feature_class_summary(_load_labelled_clean_flows(spark, data_dir))


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC for separating attacks from normal flows."""
    return separation.single_feature_auc(_load_labelled_clean_flows(spark, data_dir))


def best_feature_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold for each feature that best separates attacks from normal flows."""
    return separation.best_feature_thresholds(
        _load_labelled_clean_flows(spark, data_dir)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features."""
    return correlation.feature_correlations(
        clean_flows(DataFolder(spark, data_dir).read("flows"))
    )


def feed_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift in the feed, using the cleaned flows as the baseline."""
    data = DataFolder(spark, data_dir)
    latest_df = feed.filter_scorable_deliveries(
        feed.get_latest_deliveries(data.read("flow_feed"))
    )
    dated_df = latest_df.filter("ended_at IS NOT NULL").withColumn(
        "day", utc_day("ended_at")
    )
    return profiling.feature_drift(
        clean_flows(data.read("flows")), dated_df, by=["day"]
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 31 quantiles that divide each feature into 32 equal-frequency bins."""
    return sketches.approx_feature_quantiles(DataFolder(spark, data_dir).read("flows"))


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality to distinguish flags from continuous features."""
    return sketches.approx_feature_cardinality(
        DataFolder(spark, data_dir).read("flows")
    )


def approx_distinct_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of flows remaining after cleaning, per capture and overall."""
    return sketches.approx_distinct_flows(DataFolder(spark, data_dir).read("flows"))
