"""Test that splits, samples and row limits are deterministic functions of the row values."""

import math

import pytest

from flowsieve.operators import sampling
from flowsieve.plans import captures
from flowsieve.plans.shared_sql import FEATURE_LIST
from tests.compare import query_duckdb, collect_rows


def ids(df):
    return {flow_id for (flow_id,) in collect_rows(df, "flow_id")}


@pytest.fixture(scope="module")
def flows(spark):
    return spark.range(5000).selectExpr("id AS flow_id", "id * 3 AS fwd_bytes")


@pytest.mark.parametrize("key", ["flow_id", None])
def test_split_is_complete_disjoint_and_independent_of_partitioning(flows, key):
    train_ids, test_ids = map(ids, sampling.split_train_test(flows, key=key))
    assert train_ids | test_ids == ids(flows) and not train_ids & test_ids
    assert len(train_ids) == pytest.approx(4000, abs=120)
    assert ids(sampling.split_train_test(flows.repartition(3), key=key)[0]) == train_ids
    assert (
        ids(sampling.split_train_test(flows, weights=(4, 1), key=key)[0]) == train_ids
    )
    assert ids(sampling.split_train_test(flows, seed=7, key=key)[0]) != train_ids


def test_samples_are_nested_and_independent_of_split(flows):
    small_ids, large_ids = (
        ids(sampling.sample_flows(flows, fraction)) for fraction in (0.3, 0.6)
    )
    _, test_ids = map(ids, sampling.split_train_test(flows))
    assert small_ids < large_ids
    assert len(small_ids) == pytest.approx(1500, abs=130)
    assert len(small_ids & test_ids) / len(small_ids) == pytest.approx(0.2, abs=0.04)


@pytest.mark.parametrize("n", [0, 1, 700, 5001])
def test_sample_at_most_keeps_rows_with_lowest_hashes(flows, n):
    hashed = flows.selectExpr(
        "substr(md5('cap:42:' || flow_id), 1, 8) AS head", "flow_id"
    )
    expected = [
        (rank, row[1])
        for rank, row in enumerate(sorted(collect_rows(hashed))[:n], start=1)
    ]
    assert (
        sorted(collect_rows(sampling.sample_at_most(flows, n), "place", "flow_id"))
        == expected
    )


def test_rejects_invalid_weights_and_fraction(flows):
    with pytest.raises(ValueError, match="weights"):
        sampling.assign_split(flows, weights=(0, 0))
    with pytest.raises(ValueError, match="fraction"):
        sampling.sample_flows(flows, 1.5)


def test_split_without_key_assigns_duplicates_to_same_split(spark, data_dir):
    assignments = collect_rows(captures.split_without_key(spark, data_dir))
    split_by_id = dict(assignments)
    id_groups = query_duckdb(
        f"SELECT list(flow_id) FROM syn_flows GROUP BY {FEATURE_LIST}", data_dir
    )
    splits = [{split_by_id[flow_id] for flow_id in group} for (group,) in id_groups]
    assert len(assignments) == sum(len(group) for (group,) in id_groups)
    assert all(len(group_splits) == 1 for group_splits in splits)
    assert (
        abs(splits.count({"train"}) - 0.8 * len(splits))
        <= 2 * math.sqrt(len(splits)) + 2
    )
