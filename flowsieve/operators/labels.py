"""Encode raw labels as classes, and report label variants, class balance, conflicts and leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.labels import (
    NORMAL_FAMILY,
    to_binary_label,
    class_name,
    normalize_label,
)
from flowsieve.functions.numbers import percent, total
from flowsieve.operators.cleaning import fingerprint_flows
from flowsieve.runtime import materialize


def label_attacks(
    flows: DataFrame, label_col: str = "raw_label", normal_family: str = NORMAL_FAMILY
) -> DataFrame:
    """Add ``family`` and ``label`` (0 normal, 1 attack). Rows without a raw label are dropped."""
    return flows.filter(F.col(label_col).isNotNull()).withColumns(
        {
            "family": normalize_label(label_col),
            "label": to_binary_label(label_col, normal_family),
        }
    )


def label_one_vs_rest(
    flows: DataFrame, label_col: str = "raw_label", positive: str = "Syn"
) -> DataFrame:
    """Add ``label``: 1 for an exact match with ``positive``, else 0, even for other attacks.

    Rows without a raw label are dropped.
    """
    raw_label = F.col(label_col)
    labelled = flows.filter(raw_label.isNotNull())
    return labelled.withColumn("label", (raw_label == positive).cast("int"))


def distinct_labels(flows: DataFrame, label_col: str = "raw_label") -> DataFrame:
    """List each distinct raw label with its class, to help detect misspelt normal labels."""
    count_aggs = [F.count("*").alias("n_rows")]
    if "capture_id" in flows.columns:
        count_aggs.append(F.count_distinct("capture_id").alias("n_captures"))
    label_counts = flows.groupBy(label_col).agg(*count_aggs)
    return label_attacks(label_counts, label_col).select(
        label_col, "family", "label", *label_counts.columns[1:]
    )


def class_counts(flows: DataFrame, label_col: str = "label") -> DataFrame:
    """Count the rows in each class: ``(label_col, n)``."""
    return flows.groupBy(label_col).agg(F.count("*").alias("n"))


def _with_percentage(counts: DataFrame) -> DataFrame:
    counts = materialize(counts)
    return counts.withColumn(
        "pct", percent(F.col("n"), counts.agg(F.sum("n")).scalar())
    )


def class_shares(flows: DataFrame, label_col: str = "label") -> DataFrame:
    """Return the row count and percentage of each class: ``(label_col, n, pct)``."""
    return _with_percentage(class_counts(flows, label_col))


def class_balance(labelled: DataFrame) -> DataFrame:
    """Return the distribution of normal and attack flows: ``(label, class_name, n, pct)``."""
    return class_shares(labelled).select(
        "label", class_name(F.col("label")).alias("class_name"), "n", "pct"
    )


def family_split_balance(split_flows: DataFrame) -> DataFrame:
    """Return each family's percentage and train/test counts.

    A rare family may be absent from one split.
    """
    counts = split_flows.groupBy("family").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("side") == "train").alias("n_train"),
        F.count_if(F.col("side") == "test").alias("n_test"),
    )
    return _with_percentage(counts).select("family", "n", "pct", "n_train", "n_test")


def find_label_conflicts(flows: DataFrame) -> DataFrame:
    """Return one row per group of valid flows with identical features but different raw labels."""
    label_counts = (
        fingerprint_flows(flows)
        .groupBy("fingerprint", "raw_label")
        .agg(F.min("flow_id").alias("flow_id"), F.count("*").alias("n"))
    )
    groups = (
        label_attacks(label_counts)
        .groupBy("fingerprint")
        .agg(
            F.min("flow_id").alias("flow_id"),
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_spellings"),
            F.count_distinct("family").alias("n_families"),
            total("n", where=F.col("label") == 0).alias("n_normal"),
            total("n", where=F.col("label") == 1).alias("n_attack"),
        )
    )
    return groups.filter(F.col("n_spellings") > 1).drop("fingerprint")


def measure_split_leakage(split_flows: DataFrame) -> DataFrame:
    """Count, per family, the valid test rows whose features are duplicated in the training set.

    A model can memorise these rows, which inflates its test accuracy. Returns
    ``(family, n_test, n_leaked, leaked_pct)`` for the families that have test rows.
    """
    is_test = F.col("side") == "test"
    fingerprint_counts = (
        fingerprint_flows(split_flows)
        .groupBy("fingerprint", normalize_label("raw_label").alias("family"))
        .agg(F.count_if(is_test).alias("n_test"), F.bool_or(~is_test).alias("trains"))
    )
    # Duplicates from flood attacks are already reduced to one row per family, so windows are small.
    flagged = fingerprint_counts.withColumn(
        "leaked", F.bool_or("trains").over(Window.partitionBy("fingerprint"))
    )
    counts = (
        flagged.filter(F.col("n_test") > 0)
        .groupBy("family")
        .agg(
            F.sum("n_test").alias("n_test"),
            total("n_test", F.col("leaked")).alias("n_leaked"),
        )
    )
    return counts.withColumn("leaked_pct", percent(F.col("n_leaked"), F.col("n_test")))
