"""Windowed aggregations that count each flow once, even with late or duplicate deliveries.

Rows are deduplicated by flow and partially aggregated in each task before the shuffle by window,
so the load from a hot key (a target under attack or a busy hour) is spread across the cluster.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.times import period_start
from flowsieve.operators import metrics
from flowsieve.operators.models import score_flows
from flowsieve.sources.keyed_table import KeyedTable
from flowsieve.sources.model_store import load_model
from flowsieve.streaming.arrivals import deduplicate_stream, upsert_to_table

_TARGET_WINDOW = ("target_addr", "window_start")
_DETECTOR_HOUR = ("detector", "hour_start")


def _target_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/target_counts", key=_TARGET_WINDOW)


def start_target_counts(
    feed: DataFrame,
    model_path: str,
    output: str,
    window_minutes: int = 5,
    drain: bool = False,
    allow_untrained: bool = False,
) -> StreamingQuery:
    """Count scorable and flagged flows per target and ``ended_at`` window.

    A flow counts as flagged once any of its deliveries in that window is flagged, possibly in a
    later batch than it was first counted in. ``seen`` and ``flagged`` are thus separate events.
    """
    valid_df = feed.filter(
        F.col("target_addr").isNotNull() & F.col("ended_at").isNotNull()
    )
    detector = load_model(feed.sparkSession, model_path, allow_untrained)
    scored_df = score_flows(detector, valid_df).filter("scorable")
    event_types = F.when(
        F.col("prediction") == 1, F.lit(["seen", "flagged"])
    ).otherwise(F.lit(["seen"]))
    events = scored_df.select(
        "target_addr",
        period_start("ended_at", timedelta(minutes=window_minutes)).alias(
            "window_start"
        ),
        "flow_id",
        F.explode(event_types).alias("kind"),
    )
    counts = (
        deduplicate_stream(events, events.columns)
        .groupBy(*_TARGET_WINDOW)
        .agg(
            F.count_if(F.col("kind") == "seen").alias("n_flows"),
            F.count_if(F.col("kind") == "flagged").alias("n_flagged"),
        )
    )
    table = _target_table(feed.sparkSession, output)
    return upsert_to_table(counts, table, f"{output}/progress/target_counts", drain)


def read_target_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current counts as ``(target_addr, window_start, n_flows, n_flagged)``."""
    return _target_table(spark, output).read()


def _hourly_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/hourly_metrics", key=_DETECTOR_HOUR)


def start_hourly_metrics(
    predictions: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Track each detector's confusion matrix and accuracy per UTC hour of ``scored_at``."""
    events = predictions.filter(
        F.col("scored_at").isNotNull() & metrics.is_binary()
    ).select(
        "detector",
        "flow_id",
        period_start("scored_at", timedelta(hours=1)).alias("hour_start"),
        "label",
        "prediction",
    )
    confusion_counts = metrics.outcome_counts(
        deduplicate_stream(events, ["detector", "flow_id"]), _DETECTOR_HOUR
    )
    hourly_metrics = metrics.with_metrics(confusion_counts).select(
        *confusion_counts.columns, "accuracy"
    )
    table = _hourly_table(predictions.sparkSession, output)
    return upsert_to_table(
        hourly_metrics, table, f"{output}/progress/hourly_metrics", drain
    )


def read_hourly_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the current confusion matrix counts and accuracy per detector and hour."""
    return _hourly_table(spark, output).read()
