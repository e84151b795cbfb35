"""Incrementally update the cleaned flows, family counts and feature scaler as flows arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve import files
from flowsieve.functions.rows import FINGERPRINT_FORMAT, fingerprint, quote
from flowsieve.operators import cleaning
from flowsieve.operators.features import feature_name, unpivot_features
from flowsieve.operators.feed import filter_scorable_deliveries
from flowsieve.operators.labels import label_attacks
from flowsieve.operators.profiling import value_moments
from flowsieve.runtime import create_small_dataframe
from flowsieve.schema import FEATURES, feature_columns
from flowsieve.session import temporary_settings
from flowsieve.sources.keyed_table import KeyedTable
from flowsieve.streaming.arrivals import (
    append_to_table,
    deduplicate_stream,
    upsert_to_table,
    state_partition_settings,
)


def start_cleaning(
    flows: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Clean, deduplicate and label incoming captures, and append the new flows.

    The state stores a fingerprint of each flow rather than its features. ID columns are dropped,
    since the ID retained among duplicates would depend on arrival order.
    """
    key_columns = cleaning.dedup_key_columns(flows)
    valid_df = cleaning.drop_invalid_flows(flows).selectExpr(*map(quote, key_columns))
    fingerprinted_df = valid_df.withColumn(
        "fingerprint", fingerprint(valid_df, key_columns)
    )
    new_flows = label_attacks(
        deduplicate_stream(fingerprinted_df, ["fingerprint"]).drop("fingerprint")
    )
    checkpoint_dir = f"{output}/progress/training_flows"
    files.ensure_state_format(flows.sparkSession, checkpoint_dir, FINGERPRINT_FORMAT)
    return append_to_table(new_flows, f"{output}/training_flows", checkpoint_dir, drain)


def read_clean_flows(spark: SparkSession, output: str) -> DataFrame:
    """Read the distinct valid flows so far, with ``raw_label``, ``family`` and ``label``."""
    return spark.read.parquet(f"{output}/training_flows")


def _family_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/family_counts", key=["family"])


def start_family_counts(
    flows: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Maintain running counts of total and valid labelled rows per family."""
    counts = (
        label_attacks(flows)
        .groupBy("family", "label")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(cleaning.is_valid_flow(flows)).alias("n_usable"),
        )
    )
    table = _family_table(flows.sparkSession, output)
    return upsert_to_table(counts, table, f"{output}/progress/family_counts", drain)


def read_family_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current counts as ``(family, label, n_rows, n_usable)``."""
    return _family_table(spark, output).read()


def _scaler_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/feature_scaler", key=["feature"])


def start_feature_scaler(
    feed: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Track each feature's mean and standard deviation in one pass over all scorable deliveries."""
    features = feature_columns(feed)
    moments = value_moments(
        unpivot_features(filter_scorable_deliveries(feed), features)
    )
    stats_df = moments.select(feature_name(features), "n", "mean", "std")
    table = _scaler_table(feed.sparkSession, output)
    # The state is one row per feature, regardless of feed size.
    with temporary_settings(feed.sparkSession, state_partition_settings(1)):
        return upsert_to_table(
            stats_df, table, f"{output}/progress/feature_scaler", drain
        )


def read_feature_scaler(
    spark: SparkSession, output: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read ``(feature, n, mean, std)`` for every feature, even before any scorable delivery."""
    names_df = create_small_dataframe(
        spark, ((name,) for name in features), "feature string"
    )
    stats_df = _scaler_table(spark, output).read()
    return names_df.join(stats_df, "feature", "left").fillna({"n": 0, "std": 0.0})
