"""Streaming jobs that read directories of incoming Parquet files and write to an output directory.

Each job runs until it is stopped or, with ``drain``, until all available input is processed. It
then returns its output table. ``files_per_batch`` limits the micro-batch size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsieve.schema import (
    FEED_SCHEMA,
    FLOW_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    VERDICT_SCHEMA,
)
from flowsieve.sources.captures import read_captures
from flowsieve.streaming import (
    captures,
    ingestion,
    labelling,
    monitoring,
    retraining,
    scoring,
)
from flowsieve.streaming.arrivals import await_all, read_arrivals, read_arrival_paths


def ingest(
    spark: SparkSession,
    flows: str,
    output: str,
    files_per_batch: int | None = 10_000,
    drain: bool = False,
) -> DataFrame:
    """Ingest captures of any schema to ``flows``; log accepted and rejected files in ``files``."""
    path_stream = read_arrival_paths(spark, flows, files_per_batch)
    await_all(ingestion.start_ingestion(path_stream, output, drain))
    return ingestion.read_file_ledger(spark, output)


def clean(
    spark: SparkSession,
    flows: str,
    output: str,
    files_per_batch: int | None = None,
    drain: bool = False,
) -> DataFrame:
    """Clean, deduplicate and label incoming captures, appending new flows to ``training_flows``."""
    stream = read_arrivals(spark, flows, FLOW_SCHEMA, files_per_batch)
    await_all(captures.start_cleaning(stream, output, drain))
    return captures.read_clean_flows(spark, output)


def count_families(
    spark: SparkSession,
    flows: str,
    output: str,
    files_per_batch: int | None = None,
    drain: bool = False,
) -> DataFrame:
    """Maintain running row counts per family for incoming captures in ``family_counts``."""
    stream = read_arrivals(spark, flows, FLOW_SCHEMA, files_per_batch)
    await_all(captures.start_family_counts(stream, output, drain))
    return captures.read_family_counts(spark, output)


def track_scaler(
    spark: SparkSession,
    feed: str,
    output: str,
    files_per_batch: int | None = None,
    drain: bool = False,
) -> DataFrame:
    """Track each feature's mean and standard deviation over the feed in ``feature_scaler``."""
    stream = read_arrivals(spark, feed, FEED_SCHEMA, files_per_batch)
    await_all(captures.start_feature_scaler(stream, output, drain))
    return captures.read_feature_scaler(spark, output)


def score(
    spark: SparkSession,
    feed: str,
    model: str,
    output: str,
    files_per_batch: int | None = None,
    drain: bool = False,
) -> DataFrame:
    """Score every delivery in the feed with a saved detector, appending to ``delivery_scores``."""
    stream = read_arrivals(spark, feed, FEED_SCHEMA, files_per_batch)
    await_all(scoring.start_scoring(stream, model, output, drain))
    return scoring.read_scores(spark, output)


def count_targets(
    spark: SparkSession,
    feed: str,
    model: str,
    output: str,
    window_minutes: int = 5,
    files_per_batch: int | None = None,
    drain: bool = False,
) -> DataFrame:
    """Count the feed's total and flagged flows per target and window in ``target_counts``."""
    stream = read_arrivals(spark, feed, FEED_SCHEMA, files_per_batch)
    await_all(
        monitoring.start_target_counts(stream, model, output, window_minutes, drain)
    )
    return monitoring.read_target_counts(spark, output)


def track_metrics(
    spark: SparkSession,
    predictions: str,
    output: str,
    files_per_batch: int | None = None,
    drain: bool = False,
) -> DataFrame:
    """Track each detector's hourly confusion matrix and accuracy in ``hourly_metrics``."""
    stream = read_arrivals(spark, predictions, PREDICTION_LOG_SCHEMA, files_per_batch)
    await_all(monitoring.start_hourly_metrics(stream, output, drain))
    return monitoring.read_hourly_metrics(spark, output)


def label(
    spark: SparkSession,
    feed: str,
    verdicts: str,
    output: str,
    files_per_batch: int | None = None,
    drain: bool = False,
) -> DataFrame:
    """Build new training data from the feed and analyst verdicts, regardless of arrival order."""
    delivery_stream = read_arrivals(spark, feed, FEED_SCHEMA, files_per_batch)
    verdict_stream = read_arrivals(spark, verdicts, VERDICT_SCHEMA, files_per_batch)
    await_all(
        *labelling.start_labelling(delivery_stream, verdict_stream, output, drain)
    )
    return labelling.read_labelled_feed(spark, output)


def retrain(
    spark: SparkSession,
    inputs: Sequence[str],
    feed: str,
    verdicts: str,
    output: str,
    min_new_verdicts: int = retraining.MIN_NEW_VERDICTS,
    files_per_batch: int | None = None,
    drain: bool = False,
) -> DataFrame:
    """Score the feed without interruption while retraining the random forest as verdicts arrive.

    The initial model is trained only on the labelled captures in ``inputs``.
    """
    delivery_stream = read_arrivals(spark, feed, FEED_SCHEMA, files_per_batch)
    verdict_stream = read_arrivals(spark, verdicts, VERDICT_SCHEMA, files_per_batch)
    training_query = retraining.start_retraining(
        read_captures(spark, inputs),
        feed,
        verdict_stream,
        output,
        min_new_verdicts,
        drain,
    )
    await_all(
        training_query,
        retraining.start_versioned_scoring(delivery_stream, output, drain),
    )
    return retraining.read_versioned_scores(spark, output)
