"""Tests for flow unions, casting, cleaning and feature assembly."""

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.functions import vector_to_array

from flowsieve.operators import cleaning, conform, features, feed
from flowsieve.runtime import create_small_dataframe
from flowsieve.schema import FEATURES, FEED_SCHEMA, FLOW_SCHEMA, feature_columns
from flowsieve.session import temporary_settings
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import (
    INF,
    NAN,
    timestamp_at,
    make_delivery,
    make_flow,
    make_dataframe,
)


def test_declared_schemas_match_sample_tables(spark, sample_dir):
    assert len(FEATURES) == 77
    assert spark.read.parquet(f"{sample_dir}/flows.parquet").schema == FLOW_SCHEMA
    assert spark.read.parquet(f"{sample_dir}/flow_feed.parquet").schema == FEED_SCHEMA


def test_union_matches_columns_by_name_and_widens_types(spark):
    first_df = create_small_dataframe(
        spark, [(1, 0.5, 16_777_217)], "a tinyint, b float, c int"
    )
    second_df = create_small_dataframe(
        spark, [(0.5, 2.0, 2**40)], "c float, b float, a bigint"
    )
    union_df = conform.union_flows([first_df, second_df])
    assert union_df.dtypes == [("a", "bigint"), ("b", "float"), ("c", "double")]
    assert_same_rows(union_df, [(1, 0.5, 16_777_217.0), (2**40, 2.0, 0.5)])


def test_union_error_identifies_table_with_missing_column(spark):
    complete_df = create_small_dataframe(spark, [(1, 2)], "a int, b int")
    with pytest.raises(
        conform.SchemaMismatchError, match=r"tuesday .* missing columns \['b'\]"
    ):
        conform.union_flows({"monday": complete_df, "tuesday": complete_df.drop("b")})


def test_union_rejects_mixed_string_and_numeric_types(spark):
    dfs = [
        create_small_dataframe(spark, [(1,)], "a int"),
        create_small_dataframe(spark, [("1",)], "a string"),
    ]
    with pytest.raises(conform.SchemaMismatchError, match="do not mix"):
        conform.union_flows(dfs)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "value, stored", [(3 * 10**9, "bigint"), (1.5, "double"), (NAN, "double")]
)
def test_lossy_cast_raises(spark, ansi, value, stored):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        lossless_df = create_small_dataframe(spark, [(7,), (None,)], f"x {stored}")
        assert collect_rows(conform.cast_columns(lossless_df, {"x": "int"})) == [
            (7,),
            (None,),
        ]
        lossy_df = create_small_dataframe(spark, [(value,)], f"x {stored}")
        with pytest.raises(PySparkException, match="in column x does not fit int"):
            conform.cast_columns(lossy_df, {"x": "int"}).collect()


def test_standardizes_flow_meter_column_names(spark):
    df = create_small_dataframe(spark, [(1, 2, "Syn")], "a int, b int, c string")
    renamed_df = conform.standardize_names(
        df.toDF(" Fwd Header Length.1", "Flow Bytes/s", "Label")
    )
    assert renamed_df.columns == [
        "fwd_header_length_1",
        "flow_bytes_per_s",
        "raw_label",
    ]
    with pytest.raises(conform.SchemaMismatchError, match="same name"):
        conform.standardize_names(df.toDF("Idle Min", "idle.min", "Label"))


def test_drops_incomplete_rows_and_optionally_infinite_values(spark):
    values = [(1, NAN, ""), (2, INF, ""), (3, None, ""), (4, -1.0, ""), (5, 1.0, None)]
    df = create_small_dataframe(
        spark, values, "flow_id int, x double, raw_label string"
    )
    assert collect_rows(cleaning.drop_incomplete(df), "flow_id") == [(2,), (4,)]
    assert collect_rows(
        cleaning.drop_incomplete(df, drop_infinite=True), "flow_id"
    ) == [(4,)]


def test_deduplication_keeps_smallest_id_and_is_idempotent(spark):
    duplicates = [
        make_flow(9, like=1),
        make_flow(2, like=1, idle_min=-0.0),
        make_flow(9, like=1),
    ]
    flows_df = make_dataframe(
        spark, [*duplicates, make_flow(5, "syn", like=1), make_flow(1, protocol=None)]
    )
    clean_df = cleaning.clean_flows(flows_df)
    assert_same_rows(
        clean_df.select("flow_id", "capture_id", "n_copies"), [(2, 1, 3), (5, 4, 1)]
    )
    assert_same_rows(
        cleaning.clean_flows(clean_df).select(clean_df.columns), collect_rows(clean_df)
    )


def test_deduplicates_without_id_columns(spark):
    df = create_small_dataframe(
        spark, [(1, "a"), (1, "a"), (1, "b")], "`Idle Min` int, raw_label string"
    )
    assert_same_rows(cleaning.drop_duplicate_flows(df), [(1, "a", 2), (1, "b", 1)])


def test_feature_vector_preserves_column_order_and_names(spark):
    ddl = "flow_id bigint, z boolean, raw_label string, a float"
    examples_df = features.assemble_features(
        create_small_dataframe(spark, [(7, True, "Syn", 0.5)], ddl)
    )
    assert features.get_feature_names(examples_df) == ["z", "a"]
    assert collect_rows(examples_df.select("flow_id", vector_to_array("features"))) == [
        (7, [1.0, 0.5])
    ]
    assert features.get_feature_names(features.slice_features(examples_df, ["a"])) == [
        "a"
    ]


def test_string_feature_raises_type_error(spark):
    df = create_small_dataframe(
        spark, [(1, "eth0")], "fwd_packets int, interface string"
    )
    with pytest.raises(TypeError, match="'interface' is string"):
        features.assemble_features(df)
    assert feature_columns(df, exclude=["interface"]) == ["fwd_packets"]


def test_scaling_divides_by_sample_stddev_without_centering(spark):
    def make_examples(values):
        return features.assemble_features(
            create_small_dataframe(spark, values, "a double, constant double")
        )

    scaler = features.fit_scaler(
        make_examples([(2.0, 0.1), (4.0, 0.1), (6.0, 0.1)]).repartition(3)
    )
    scaled_df = features.scale_features(
        make_examples([(-3.0, 9.0), (0.0, 0.1)]), scaler
    )
    assert_same_rows(
        scaled_df.select(vector_to_array("features")), [([-1.5, 0.0],), ([0.0, 0.0],)]
    )
    assert features.get_feature_names(scaled_df) == ["a", "constant"]


def test_latest_delivery_orders_by_arrival_time_then_id(spark):
    late_delivery = make_delivery(1, 1, 0, received_at=timestamp_at(9), protocol=None)
    rows = [
        make_delivery(5, 1, 0),
        late_delivery,
        make_delivery(2, 2, 0),
        make_delivery(3, 2, 0),
    ]
    latest_df = feed.get_latest_deliveries(make_dataframe(spark, rows, FEED_SCHEMA))
    assert_same_rows(
        latest_df.select("flow_id", "delivery_id", "protocol"),
        [(1, 1, None), (2, 3, 6)],
    )
