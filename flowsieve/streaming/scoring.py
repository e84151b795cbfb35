"""Score flows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowsieve.operators.models import score_flows
from flowsieve.sources.model_store import load_model
from flowsieve.streaming.arrivals import append_to_table

SCORE_COLUMNS = ("delivery_id", "flow_id", "scorable", "score", "prediction")


def start_scoring(
    feed: DataFrame,
    model_path: str,
    output: str,
    drain: bool = False,
    allow_untrained: bool = False,
) -> StreamingQuery:
    """Score every delivery with the detector saved at ``model_path`` and append the results.

    The query is stateless and needs no shuffle. Unscorable deliveries get a row with a null score.
    """
    detector = load_model(feed.sparkSession, model_path, allow_untrained)
    scores = score_flows(detector, feed).select(*SCORE_COLUMNS)
    return append_to_table(
        scores, f"{output}/delivery_scores", f"{output}/progress/delivery_scores", drain
    )


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores written so far, one row per delivery."""
    return spark.read.parquet(f"{output}/delivery_scores")
