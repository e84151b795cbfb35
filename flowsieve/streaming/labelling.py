"""Build new training data from incoming flows and late-arriving or revised analyst verdicts.

Flows and verdicts are stored in separate tables and joined on read. They can therefore arrive in
any order, neither is buffered in memory, and revising a verdict does not rewrite any features.
Both tables are bucketed by flow, so the join needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowsieve.operators import feed as feeds
from flowsieve.runtime import create_small_dataframe
from flowsieve.schema import VERDICT_SCHEMA
from flowsieve.sources.keyed_table import KeyedTable
from flowsieve.streaming.arrivals import for_each_batch


def delivery_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that holds each flow's latest delivery."""
    return KeyedTable(
        spark, f"{output}/deliveries", ["flow_id"], order=feeds.DELIVERY_ORDER
    )


def verdict_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that holds each flow's latest verdict."""
    return KeyedTable(
        spark, f"{output}/verdicts", ["flow_id"], order=feeds.VERDICT_ORDER
    )


def start_delivery_upserts(
    feed: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Start a query that upserts each flow's latest delivery, including its features."""
    target_table = delivery_table(feed.sparkSession, output)

    def upsert_deliveries(batch_df: DataFrame, batch_id: int) -> None:
        target_table.upsert(feeds.get_latest_deliveries(batch_df), batch_id)

    return for_each_batch(
        feed, upsert_deliveries, f"{output}/progress/deliveries", drain
    )


def start_labelling(
    feed: DataFrame, verdicts: DataFrame, output: str, drain: bool = False
) -> list[StreamingQuery]:
    """Start queries that upsert each flow's latest delivery (with features) and latest verdict."""
    verdict_store = verdict_table(feed.sparkSession, output)

    def upsert_verdicts(batch_df: DataFrame, batch_id: int) -> None:
        verdict_store.upsert(feeds.get_latest_verdicts(batch_df), batch_id)

    return [
        start_delivery_upserts(feed, output, drain),
        for_each_batch(verdicts, upsert_verdicts, f"{output}/progress/verdicts", drain),
    ]


def read_labelled_feed(spark: SparkSession, output: str) -> DataFrame:
    """Read all delivered flows, with ``verdict_id``, ``raw_label`` and ``label`` if available."""
    verdict_store = verdict_table(spark, output)
    has_no_verdicts = verdict_store.version() < 0
    verdicts = (
        create_small_dataframe(spark, [], VERDICT_SCHEMA.toDDL())
        if has_no_verdicts
        else verdict_store.read()
    )
    return feeds.join_verdicts(delivery_table(spark, output).read(), verdicts)
