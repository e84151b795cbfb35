"""Batch inference jobs that apply a saved detector to new flows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.rows import invalid_column_names
from flowsieve.operators.explain import explain_scores
from flowsieve.operators.feed import DELIVERY_ORDER, get_latest_deliveries
from flowsieve.operators.models import get_model_features, score_flows
from flowsieve.runtime import create_small_dataframe
from flowsieve.sources.captures import read_captures
from flowsieve.sources.model_store import load_model
from flowsieve.sources.reports import write_partitioned, write_tables


def score(
    spark: SparkSession,
    inputs: Sequence[str],
    model: str,
    output: str,
    keep_features: bool = False,
    allow_untrained: bool = False,
) -> DataFrame:
    """Score new flows with the detector saved at ``model``, quarantining unscorable flows.

    If a feed delivers a flow more than once, only the latest delivery is kept. Writes
    ``scores/outcome=scored`` and ``scores/outcome=unscorable``, where ``bad_columns`` lists the
    invalid columns. ``keep_features`` retains the feature columns so that flows without ids can
    be identified. A detector fitted on empty data is rejected unless ``allow_untrained`` is set.
    """
    detector = load_model(spark, model, allow_untrained)
    flows = read_captures(spark, inputs)
    feature_cols = get_model_features(detector)
    is_scorable = F.col("scorable")
    scores = score_flows(detector, flows).select(
        *(name for name in flows.columns if keep_features or name not in feature_cols),
        is_scorable,
        "score",
        "prediction",
        F.when(~is_scorable, invalid_column_names(flows, feature_cols)).alias(
            "bad_columns"
        ),
    )
    if set(DELIVERY_ORDER).issubset(flows.columns):
        # Deduplicate after scoring to shuffle only a few columns instead of all features.
        scores = get_latest_deliveries(scores)
    tagged_df = scores.withColumn(
        "outcome", F.when(is_scorable, "scored").otherwise("unscorable")
    )
    written_df = write_partitioned(
        tagged_df, f"{output}/scores", "outcome", ["scored", "unscorable"]
    )
    return written_df.drop("outcome")


def explain(
    spark: SparkSession,
    inputs: Sequence[str],
    model: str,
    output: str,
    allow_untrained: bool = False,
) -> DataFrame:
    """Compute per-feature contributions to the saved forest's score for each scorable flow.

    Writes ``explanations`` and a ``features`` table mapping each index of ``contributions`` to its
    feature name. An untrained forest is rejected unless ``allow_untrained`` is set, in which case
    no flows are explained.
    """
    detector = load_model(spark, model, allow_untrained)
    feature_lookup = create_small_dataframe(
        spark, enumerate(get_model_features(detector)), "slot int, feature string"
    )
    explanations = explain_scores(detector, read_captures(spark, inputs))
    return write_tables(
        {"explanations": explanations, "features": feature_lookup}, output
    )["explanations"]
