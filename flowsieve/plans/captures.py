"""Queries that union, clean, label and split the captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.rows import feature_array
from flowsieve.jobs import preparation
from flowsieve.operators import cleaning, labels, profiling, sampling
from flowsieve.plans.tables import DataFolder
from flowsieve.runtime import materialize, create_scratch_folder
from flowsieve.schema import FEATURES

TRIAL_ROWS = {"train": 15_000, "test": 5_000}
SAMPLE_FRACTION = 0.3


def union_drifted_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three labelled tables under a common schema, with the features as an array."""
    union_df = DataFolder(spark, data_dir).all_captures()
    columns = (
        "flow_id",
        "capture_id",
        "raw_label",
        "fwd_header_length",
        "fwd_act_data_packets",
    )
    return union_df.select(*columns, feature_array(FEATURES).alias("features"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature type mismatches between the tables and lossy integer casts."""
    data = DataFolder(spark, data_dir)
    tables = {"flows": "flows", "narrow": "flows_narrow", "syn": "syn_flows"}
    return profiling.schema_drift(
        {alias: data.read(name) for alias, name in tables.items()}
    )


def drop_incomplete_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop flows with a null or NaN in any column. Infinite values and duplicates are kept."""
    complete_df = cleaning.drop_incomplete(DataFolder(spark, data_dir).read("flows"))
    features = feature_array(FEATURES).alias("features")
    return complete_df.select("flow_id", "capture_id", "raw_label", features)


def quarantine_bad_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows rejected for training, with the reason and the invalid columns."""
    input_paths = DataFolder(spark, data_dir).paths("flows")
    rejected_df = preparation.quarantine(
        spark, input_paths, create_scratch_folder(spark, "quarantine")
    )
    return rejected_df.select("flow_id", "capture_id", "reason", "n_bad", "bad_columns")


def drop_duplicate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flows on features and raw label, counting the occurrences of each."""
    deduped_df = cleaning.drop_duplicate_flows(
        DataFolder(spark, data_dir).read("flows")
    )
    features = feature_array(FEATURES).alias("features")
    return deduped_df.select("flow_id", "capture_id", "raw_label", features, "n_copies")


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows across all captures after each stage, from loading to splitting."""
    return cleaning.cleaning_funnel(DataFolder(spark, data_dir).all_captures())


def merge_new_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored clean table after merging captures incrementally and replaying one load."""
    input_paths = DataFolder(spark, data_dir).paths(
        "flows", "flows_narrow", "syn_flows", "flows_narrow"
    )
    merged_df = preparation.merge_captures(
        spark, input_paths, create_scratch_folder(spark, "merged")
    )
    return merged_df.select("flow_id", "raw_label", "first_source", "n_copies")


def capture_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each capture's clean row count, overlap with other captures and class balance."""
    return cleaning.capture_quality(DataFolder(spark, data_dir).read("flows"))


def label_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled flow a family and a binary label: normal (0) or attack (1)."""
    labelled_df = labels.label_attacks(DataFolder(spark, data_dir).read("flows"))
    return labelled_df.select("flow_id", "raw_label", "family", "label")


def label_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode labelled flows in the single-attack table as 1 for exactly 'Syn' and 0 otherwise."""
    labelled_df = labels.label_one_vs_rest(
        DataFolder(spark, data_dir).read("syn_flows")
    )
    return labelled_df.select("flow_id", "raw_label", "label")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw label with its class, row count and capture count."""
    return labels.distinct_labels(DataFolder(spark, data_dir).all_captures())


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and percentages of normal and attack flows in all cleaned captures."""
    clean_df = cleaning.clean_flow_ids(DataFolder(spark, data_dir).all_captures())
    return labels.class_balance(labels.label_attacks(clean_df))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flows with identical features that are not deduplicated because their labels differ."""
    return labels.find_label_conflicts(DataFolder(spark, data_dir).read("flows"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flow to train or test using the 80/20 split by ID shared by all jobs."""
    split_df = sampling.assign_split(DataFolder(spark, data_dir).read("flows"))
    return split_df.select("flow_id", "raw_label", "side")


def split_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the single-attack table 80/20 by content, keeping identical flows in the same split."""
    split_df = sampling.assign_split(
        DataFolder(spark, data_dir).read("syn_flows"), key=None
    )
    return split_df.select("flow_id", "side")


def sample_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 30% sample of the cleaned flows, independent of the split."""
    clean_df = cleaning.clean_flow_ids(DataFolder(spark, data_dir).read("flows"))
    sample_df = sampling.sample_flows(clean_df, SAMPLE_FRACTION)
    return sample_df.select("flow_id", "capture_id", "raw_label")


def _split_clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_df = cleaning.clean_flow_ids(DataFolder(spark, data_dir).read("flows"))
    return sampling.assign_split(labels.label_attacks(clean_df))


def cap_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 15,000 training and 5,000 test flows for quick trials.

    The sample is unbiased and deterministic.
    """
    split_df = materialize(
        _split_clean_flows(spark, data_dir).select("flow_id", "side", "label")
    )
    train_df, test_df = (
        sampling.sample_at_most(split_df.filter(F.col("side") == split), n)
        for split, n in TRIAL_ROWS.items()
    )
    return train_df.union(test_df).select("flow_id", "side", "place", "label")


def family_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each family's percentage of the cleaned flows and its train and test row counts."""
    return labels.family_split_balance(_split_clean_flows(spark, data_dir))


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comparison job's test rows whose features also appear in the training set."""
    return labels.measure_split_leakage(
        sampling.assign_split(DataFolder(spark, data_dir).read("syn_flows"))
    )
