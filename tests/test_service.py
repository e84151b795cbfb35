"""Test inference with saved detectors: scoring, feature contributions and untrained models."""

import numpy as np
import pandas as pd
import pytest

from flowsieve.jobs import scoring, training
from flowsieve.operators import explain, models
from flowsieve.plans import detectors
from flowsieve.plans.shared_sql import IS_FINITE
from flowsieve.schema import FEATURES, FEED_SCHEMA
from flowsieve.sources.model_store import UntrainedModelError
from flowsieve.streaming import jobs, jobs_sql
from tests import made_up
from tests.brute_force import clean_flows
from tests.compare import query_duckdb, assert_same_rows, collect_rows


def test_score_new_flows_uses_latest_delivery(spark, sample_dir):
    scores = detectors.score_new_flows(spark, sample_dir)
    sql = f"""
        SELECT flow_id, delivery_id, target_addr, {IS_FINITE}, label
        FROM ({jobs_sql.LABELLED_FEED}) JOIN flow_feed USING (flow_id, delivery_id)
    """
    latest = query_duckdb(sql, sample_dir)
    assert_same_rows(scores.drop("score", "prediction"), [row[:4] for row in latest])
    predictions = dict(collect_rows(scores.where("scorable"), "flow_id", "prediction"))
    is_correct = [
        predictions[row[0]] == row[4] for row in latest if row[3] and row[4] is not None
    ]
    assert sum(is_correct) > 0.9 * len(is_correct)


def test_baseline_and_contributions_sum_to_score_for_valid_flows(spark, data_dir):
    explained = detectors.explain_flow_scores(spark, data_dir).toPandas()
    valid_ids = query_duckdb(
        f"SELECT delivery_id FROM flow_feed WHERE {IS_FINITE}", data_dir
    )
    assert_same_rows(zip(explained.delivery_id), valid_ids)
    contributions = np.stack(explained.contributions)
    assert (
        np.abs(explained.baseline + contributions.sum(axis=1) - explained.score).max()
        < 1e-12
    )
    assert list(explained.top_feature) == [
        FEATURES[i] for i in contributions.argmax(axis=1)
    ]
    clean = clean_flows(data_dir)
    assert explained.baseline[0] == pytest.approx(clean.label.mean(), abs=0.02)
    assert not contributions[:, clean[list(FEATURES)].nunique() == 1].any()


def test_contributions_match_known_tree(spark):
    rows = (
        [(0.0, b, 0) for b in (0.0, 1.0, 1.0, 1.0)]
        + [(1.0, 0.0, 0)]
        + [(1.0, 1.0, 1)] * 3
    )
    flows = spark.createDataFrame(rows, "a double, b double, label int")
    params = {"numTrees": 2, "bootstrap": False, "featureSubsetStrategy": "all"}
    forest = models.train_random_forest(flows, **params)
    explained = explain.explain_scores(forest, flows.distinct().drop("label"))
    expected = [(0.0, 0.375, [-0.375, 0.0], "b")] * 2
    expected += [(0.0, 0.375, [0.375, -0.75], "a"), (1.0, 0.375, [0.375, 0.25], "a")]
    assert_same_rows(explained, expected)
    with pytest.raises(ValueError, match="lack features"):
        explain.explain_scores(forest, flows.drop("b"))


def test_baseline_and_contributions_sum_to_score_with_empty_bootstrap_samples(spark):
    flows = spark.createDataFrame([(0.0, 0), (1.0, 1)], "a double, label int")
    explained = explain.explain_scores(
        models.train_random_forest(flows), flows
    ).collect()
    assert [row.baseline + row.contributions[0] for row in explained] == pytest.approx(
        [row.score for row in explained]
    )


def test_untrained_model_is_rejected_by_default_and_can_be_replaced(spark, tmp_path):
    def write_input(name, table):
        return made_up.write_tables({"part": table}, tmp_path / name)

    invalid_dir = write_input(
        "unusable", made_up.table([made_up.make_flow(1, protocol=None)])
    )
    feed = write_input(
        "feed", made_up.table([made_up.make_delivery(1, 1, 0)], FEED_SCHEMA)
    )
    output_dir = f"{tmp_path}/output"
    model_dir = f"{tmp_path}/output/model"
    for _ in range(2):
        training.release_forest(spark, [invalid_dir], output_dir)
    for run_job in (
        lambda: scoring.score(spark, [feed], model_dir, output_dir),
        lambda: scoring.explain(spark, [feed], model_dir, output_dir),
        lambda: jobs.score(spark, feed, model_dir, output_dir, drain=True),
        lambda: jobs.count_targets(spark, feed, model_dir, output_dir, drain=True),
        lambda: jobs.retrain(spark, [invalid_dir], feed, feed, output_dir, drain=True),
    ):
        with pytest.raises(UntrainedModelError):
            run_job()
    assert (
        scoring.score(
            spark, [feed], model_dir, output_dir, allow_untrained=True
        ).count()
        == 1
    )
    assert (
        scoring.explain(
            spark, [feed], model_dir, output_dir, allow_untrained=True
        ).count()
        == 0
    )

    valid_dir = write_input(
        "usable", made_up.table(made_up.make_valid_flows(range(30)))
    )
    training.release_forest(spark, [valid_dir], output_dir)
    assert scoring.explain(spark, [feed], model_dir, output_dir).count() == 1
    assert tuple(pd.read_parquet(f"{output_dir}/features").feature) == FEATURES
