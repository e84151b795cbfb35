"""Deduplicate and label the live feed, where flows are redelivered and analysts revise verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.labels import to_binary_label
from flowsieve.functions.rows import all_finite, to_struct
from flowsieve.schema import feature_columns

DELIVERY_ORDER = ("received_at", "delivery_id")
VERDICT_ORDER = ("decided_at", "verdict_id")


def deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    latest: bool = True,
) -> DataFrame:
    """Keep the last row per key by ``order_cols``, or the first if ``latest`` is false.

    Uses an aggregate rather than a window: partial aggregation emits one row per key per task,
    so a hot key cannot overload a single task.
    """
    agg_func = F.max_by if latest else F.min_by
    value_cols = [name for name in df.columns if name not in key_cols]
    return (
        df.groupBy(*key_cols)
        .agg(agg_func(to_struct(value_cols), to_struct(order_cols)).alias("row"))
        .select(*key_cols, "row.*")
    )


def filter_scorable_deliveries(feed: DataFrame) -> DataFrame:
    """Keep deliveries whose features are all non-null and finite."""
    return feed.filter(all_finite(feed, feature_columns(feed)))


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery for each flow, even if its features are invalid."""
    return deduplicate_by_key(feed, ["flow_id"], DELIVERY_ORDER)


def get_latest_verdicts(
    verdicts: DataFrame, key_cols: Sequence[str] = ("flow_id",)
) -> DataFrame:
    """Return the latest verdict for each flow, ignoring verdicts with a null ``raw_label``."""
    return deduplicate_by_key(
        verdicts.filter(F.col("raw_label").isNotNull()), key_cols, VERDICT_ORDER
    )


def join_verdicts(deliveries: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add ``verdict_id``, ``raw_label`` and ``label``, which are null for flows without a verdict.

    Both inputs must have one row per flow.
    """
    label = to_binary_label("raw_label").alias("label")
    labels = verdicts.select("flow_id", "verdict_id", "raw_label", label)
    return deliveries.join(labels, "flow_id", "left")
