"""Clean flows for training by dropping incomplete, non-finite and duplicate rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions import rows
from flowsieve.functions.labels import to_binary_label
from flowsieve.functions.numbers import percent, total
from flowsieve.operators.sampling import assign_split
from flowsieve.schema import feature_columns


def dedup_key_columns(flows: DataFrame) -> list[str]:
    """Return the deduplication key: all feature columns and the raw, unnormalized label."""
    if "raw_label" not in flows.columns:
        raise ValueError("the flows have no text column Label or raw_label")
    return [*feature_columns(flows), "raw_label"]


def is_valid_flow(flows: DataFrame) -> Column:
    """Return a predicate matching rows that have a label and only finite features."""
    return rows.all_finite(flows, dedup_key_columns(flows))


def drop_incomplete(flows: DataFrame, drop_infinite: bool = False) -> DataFrame:
    """Drop rows with a null or NaN in any column and, optionally, rows with infinite values."""
    predicate = rows.all_finite if drop_infinite else rows.all_present
    return flows.filter(predicate(flows, flows.columns))


def drop_invalid_flows(flows: DataFrame) -> DataFrame:
    """Keep only valid flows. One infinite value would make a feature's standard deviation NaN."""
    return flows.filter(is_valid_flow(flows))


def diagnose_flows(flows: DataFrame) -> DataFrame:
    """Add three columns explaining why a row is invalid; they are null for valid rows.

    ``reason`` is the most severe failure, in the order 'null', 'nan', 'infinite'. ``n_bad``
    counts the invalid values and ``bad_columns`` lists their columns in schema order.
    """
    key_cols = set(dedup_key_columns(flows))
    checked_cols = [name for name in flows.columns if name in key_cols]
    invalid_cols = F.col("faults")
    reason = (
        F.when(invalid_cols.isNull(), None)
        .when(rows.any_null(checked_cols), "null")
        .when(~rows.all_present(flows, checked_cols), "nan")
        .otherwise("infinite")
    )
    invalid_names = F.when(
        ~is_valid_flow(flows), rows.invalid_column_names(flows, checked_cols)
    )
    return (
        flows.withColumn("faults", invalid_names)
        .withColumns(
            {
                "reason": reason,
                "n_bad": F.array_size(invalid_cols),
                "bad_columns": F.array_join(invalid_cols, ","),
            }
        )
        .drop("faults")
    )


def drop_duplicate_flows(
    flows: DataFrame, subset: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on ``subset``, keeping the row with the smallest ``flow_id``.

    ``subset`` defaults to the features and the raw label, so ids are ignored and flows that differ
    only in label spelling are both kept. ``n_copies`` counts the input rows per key, and is summed
    if the column already exists. Partial aggregation collapses duplicates before the shuffle, so
    each task shuffles one row per key, however many duplicates it has.
    """
    subset = list(subset or dedup_key_columns(flows))
    non_key_cols = [name for name in flows.columns if name not in (*subset, "n_copies")]
    n_copies = F.sum("n_copies") if "n_copies" in flows.columns else F.count("*")
    return flows.groupBy(*map(rows.quote, subset)).agg(
        *(F.min_by(rows.quote(name), "flow_id").alias(name) for name in non_key_cols),
        n_copies.alias("n_copies"),
    )


def clean_flows(flows: DataFrame) -> DataFrame:
    """Drop invalid flows and deduplicate the rest."""
    return drop_duplicate_flows(drop_invalid_flows(flows))


def fingerprint_flows(flows: DataFrame) -> DataFrame:
    """Return the valid rows with their feature columns replaced by a ``fingerprint``."""
    features = feature_columns(flows)
    non_feature_cols = [name for name in flows.columns if name not in features]
    return drop_invalid_flows(flows).select(
        *non_feature_cols, rows.fingerprint(flows, features).alias("fingerprint")
    )


def clean_flow_ids(flows: DataFrame) -> DataFrame:
    """Return the rows of :func:`clean_flows` without the features, to avoid shuffling them."""
    deduplicated = drop_duplicate_flows(
        fingerprint_flows(flows), ["fingerprint", "raw_label"]
    )
    return deduplicated.drop("fingerprint")


def count_rows_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named DataFrame as ``(stage, n)``."""
    counts = (
        df.select(F.lit(stage).alias("stage"), F.count("*").alias("n"))
        for stage, df in stages.items()
    )
    return reduce(DataFrame.union, counts)


def _fingerprint_if_valid(flows: DataFrame) -> Column:
    """Return the fingerprint of a valid flow, or null so that invalid rows form one group."""
    return F.when(
        is_valid_flow(flows), rows.fingerprint(flows, dedup_key_columns(flows))
    )


def cleaning_funnel(flows: DataFrame) -> DataFrame:
    """Count the rows remaining after each stage from loading to splitting, in one scan."""
    groups = flows.groupBy(
        rows.all_present(flows, dedup_key_columns(flows)).alias("is_complete"),
        _fingerprint_if_valid(flows).alias("identity"),
    ).agg(F.count("*").alias("n"), F.min("flow_id").alias("flow_id"))
    is_valid = F.col("identity").isNotNull()
    stage_counts = assign_split(groups).agg(
        total("n").alias("loaded"),
        total("n", where=F.col("is_complete")).alias("complete"),
        total("n", where=is_valid).alias("finite"),
        F.count_if(is_valid).alias("distinct"),
        F.count_if(is_valid & (F.col("side") == "train")).alias("train"),
        F.count_if(is_valid & (F.col("side") == "test")).alias("test"),
    )
    return stage_counts.unpivot([], stage_counts.columns, "stage", "n")


def capture_quality(flows: DataFrame) -> DataFrame:
    """Count each capture's loaded, valid and distinct rows, and those kept after global dedup.

    A flow is attributed to the capture containing its smallest id, so a capture with a low
    ``n_kept`` mostly duplicates others. One grouping-sets shuffle finds duplicates both within
    and across captures.
    """
    keyed = flows.select(
        "flow_id",
        "capture_id",
        F.col("capture_id").alias("scope"),
        to_binary_label("raw_label").alias("label"),
        _fingerprint_if_valid(flows).alias("identity"),
    )
    groups = keyed.groupingSets(
        [["identity", "scope"], ["identity"]], "identity", "scope"
    ).agg(
        (F.grouping("scope") == 1).alias("table_wide"),
        F.min_by("capture_id", "flow_id").alias("capture_id"),
        F.max("label").alias("label"),
        F.count("*").alias("n"),
    )
    is_valid = F.col("identity").isNotNull()
    is_per_capture = ~F.col("table_wide")
    report = groups.groupBy("capture_id").agg(
        total("n", where=is_per_capture).alias("n_loaded"),
        total("n", where=is_per_capture & is_valid).alias("n_usable"),
        F.count_if(is_per_capture & is_valid).alias("n_distinct"),
        F.count_if(~is_per_capture & is_valid).alias("n_kept"),
        total("label", where=~is_per_capture & is_valid).alias("n_attack"),
    )
    return report.withColumn("attack_pct", percent(F.col("n_attack"), F.col("n_kept")))
