"""Retrain the random forest as verdicts arrive, and hot-swap each new model into the scorer.

Training and scoring are separate queries that share only a directory of versioned models. A long
training run never blocks scoring, and the two can run in different applications.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.operators import feed as feeds
from flowsieve.operators.examples import build_attack_examples
from flowsieve.operators.features import assemble_features, get_feature_names
from flowsieve.operators.models import score_flows, train_random_forest
from flowsieve.schema import FEED_SCHEMA
from flowsieve.sources.model_store import ModelVersions, UntrainedModelError
from flowsieve.sources.reports import write_table
from flowsieve.streaming import labelling
from flowsieve.streaming.arrivals import await_all, for_each_batch, read_arrivals
from flowsieve.streaming.scoring import SCORE_COLUMNS

MIN_NEW_VERDICTS = 10_000


def _model_versions(spark: SparkSession, output: str) -> ModelVersions:
    return ModelVersions(spark, f"{output}/models")


def start_retraining(
    flows: DataFrame,
    feed_dir: str,
    verdicts: DataFrame,
    output: str,
    min_new_verdicts: int = MIN_NEW_VERDICTS,
    drain: bool = False,
    allow_untrained: bool = False,
) -> StreamingQuery:
    """Publish a model trained on the labelled captures ``flows``, then retrain as verdicts arrive.

    Whenever another ``min_new_verdicts`` flows have received a verdict, a new random forest is
    trained on the captures plus all flows in ``feed_dir`` that have a verdict. The captures are
    cleaned only on the first run, and each feed file is preprocessed once and then stored.
    Raises ``UntrainedModelError`` if the captures have no valid flows, unless ``allow_untrained``.
    """
    spark = flows.sparkSession
    trainer_dir = f"{output}/trainer"
    versions = _model_versions(spark, output)
    verdict_store = labelling.verdict_table(spark, trainer_dir)

    def train_and_publish(examples: DataFrame, batch_id: int) -> None:
        versions.publish(
            train_random_forest(examples), json.dumps({"last_batch": batch_id})
        )

    def build_feed_examples(features: Sequence[str]) -> DataFrame | None:
        delivery_stream = feeds.filter_scorable_deliveries(
            read_arrivals(spark, feed_dir, FEED_SCHEMA)
        )
        await_all(
            labelling.start_delivery_upserts(delivery_stream, trainer_dir, drain=True)
        )
        if labelling.delivery_table(spark, trainer_dir).version() < 0:
            return None
        labelled_df = labelling.read_labelled_feed(spark, trainer_dir).filter(
            "label IS NOT NULL"
        )
        examples = assemble_features(labelled_df, features).select("label", "features")
        return None if labelled_df.isEmpty() else examples

    def retrain_if_due(batch_df: DataFrame, batch_id: int) -> None:
        verdict_store.upsert(feeds.get_latest_verdicts(batch_df), batch_id)
        last_trained_id = json.loads(versions.note(versions.latest()))["last_batch"]
        if (
            batch_id > last_trained_id
            and verdict_store.read(changed_after=last_trained_id).count()
            >= min_new_verdicts
        ):
            capture_examples = spark.read.parquet(f"{trainer_dir}/captured")
            if (
                feed_examples := build_feed_examples(
                    get_feature_names(capture_examples)
                )
            ) is not None:
                train_and_publish(capture_examples.union(feed_examples), batch_id)

    if versions.latest() < 0:
        examples = build_attack_examples(flows).select("label", "features")
        if not allow_untrained and examples.isEmpty():
            raise UntrainedModelError("the captures have no usable flows to train on")
        train_and_publish(write_table(examples, f"{trainer_dir}/captured"), batch_id=-1)
    return for_each_batch(verdicts, retrain_if_due, f"{output}/progress/trainer", drain)


def start_versioned_scoring(
    feed: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Score each batch with the latest published model, and record its ``model_version``."""
    versions = _model_versions(feed.sparkSession, output)
    if versions.latest() < 0:
        raise FileNotFoundError(f"no model has been published in {output} yet")
    load_cached_model = lru_cache(maxsize=1)(versions.load)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = versions.latest()
        scores = score_flows(load_cached_model(version), batch_df).select(
            *SCORE_COLUMNS, F.lit(version).alias("model_version")
        )
        # A batch replayed after a restart overwrites its own partition.
        write_table(scores, f"{output}/versioned_scores/batch={batch_id}")

    return for_each_batch(
        feed, score_batch, f"{output}/progress/versioned_scores", drain
    )


def read_versioned_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores written so far, one row per delivery, with the model version used."""
    return spark.read.parquet(f"{output}/versioned_scores").drop("batch")
