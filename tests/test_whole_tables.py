"""Tests that table reads return the same rows regardless of file and partition layout."""

import shutil

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from flowsieve import files
from flowsieve.jobs import preparation, training
from flowsieve.plans import captures, captures_sql
from flowsieve.plans.tables import CAPTURE_TABLES
from flowsieve.schema import FEATURES, FLOW_SCHEMA, feature_columns
from flowsieve.sources import listing
from flowsieve.sources.captures import read_captures
from flowsieve.sources.model_store import load_model
from tests import made_up
from tests.brute_force import clean_flows
from tests.compare import (
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)


def write_part(table, path):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def without_suffixes(table, folder):
    write_part(table[::2], folder / "part-0.parquet")
    write_part(table[1::2], folder / "000001_0")


def in_plain_subfolders(table, folder):
    write_part(table[::2], folder / "a+b 100%.parquet")
    write_part(table[1::2].select(table.column_names[::-1]), folder / "later/b.parquet")


def partitioned(table, folder):
    for capture_id in pc.unique(table["capture_id"]).to_pylist():
        rows = table.filter(pc.field("capture_id") == capture_id).drop_columns(
            "capture_id"
        )
        for hour, name in enumerate(["part-0.parquet", "000001_0", "x"]):
            write_part(
                rows[hour::3], folder / f"capture_id={capture_id}/hour={hour}/{name}"
            )


def write_with_layout(layout_writer, source_path, folder):
    table = pq.read_table(source_path)
    layout_writer(table, folder)
    write_part(table, folder / "_temporary/0/stray.parquet")
    (folder / "_SUCCESS").touch()
    (folder / ".note.crc").write_text("not a part")
    return str(folder)


@pytest.fixture(
    scope="module", params=[without_suffixes, in_plain_subfolders, partitioned]
)
def laid_out(request, odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name in CAPTURE_TABLES:
        write_with_layout(
            request.param, f"{odd_dir}/{name}.parquet", folder / f"{name}.parquet"
        )
    return str(folder)


def test_reads_all_part_files_and_excludes_partition_columns_from_features(
    spark, odd_dir, laid_out
):
    flows = read_captures(spark, [f"{laid_out}/flows.parquet"])
    expected_df = spark.read.parquet(f"{odd_dir}/flows.parquet")
    assert tuple(feature_columns(flows)) == FEATURES and set(flows.dtypes) == set(
        expected_df.dtypes
    )
    assert_same_rows(flows.select(FLOW_SCHEMA.names), collect_rows(expected_df))


@pytest.mark.parametrize(
    "name", ["quarantine_bad_flows", "class_balance", "merge_new_captures"]
)
def test_query_results_are_independent_of_layout(spark, odd_dir, laid_out, name):
    result = getattr(captures, name)(spark, laid_out)
    assert_matches_sql(result, getattr(captures_sql, name.upper()), odd_dir)


def test_file_outside_partition_directories_raises(spark, odd_dir, tmp_path):
    table_path = write_with_layout(
        partitioned, f"{odd_dir}/flows.parquet", tmp_path / "flows"
    )
    shutil.copy(f"{odd_dir}/flows.parquet", table_path)
    with pytest.raises(ValueError, match="outside its partition folders"):
        read_captures(spark, [table_path])


def test_glob_pattern_excludes_non_capture_files(spark, tmp_path):
    input_dir = made_up.write_tables(
        {"a": made_up.table(made_up.make_valid_flows(range(9)))}, tmp_path
    )
    (tmp_path / "notes.txt").write_text("not a capture")
    assert read_captures(spark, [f"{input_dir}/*.parquet"]).count() == 9


def test_jvm_call_count_does_not_scale_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    original_send = client.send_command

    def count_and_send(command, *args, **kwargs):
        call_counts[-1] += command.startswith("c")
        return original_send(command, *args, **kwargs)

    single_flow = made_up.table([made_up.make_flow(1)]).select(["flow_id", "protocol"])
    for n_files in (20, 600):
        input_dir = made_up.write_tables(
            dict.fromkeys(map(str, range(n_files)), single_flow), tmp_path
        )
        call_counts.append(0)
        monkeypatch.setattr(client, "send_command", count_and_send)
        assert read_captures(spark, [input_dir]).count() == n_files
    assert call_counts[1] < call_counts[0] + 100


def test_listed_paths_preserve_special_characters(spark, tmp_path):
    name = "a+b %20 [é]"
    made_up.write_tables({name: made_up.table([])}, tmp_path)
    listed_paths = collect_rows(
        listing.list_table_files(spark, str(tmp_path)).listing, "path"
    )
    assert listed_paths == [
        (files.get_qualified_path(spark, f"{tmp_path}/{name}.parquet"),)
    ]


def test_training_report_covers_every_capture(spark, data_dir, tmp_path):
    table_path = write_with_layout(
        partitioned, f"{data_dir}/flows.parquet", tmp_path / "flows"
    )
    report = training.train_by_capture(spark, [table_path], str(tmp_path)).toPandas()
    report = report.set_index("capture_id")
    assert report.n_loaded.to_dict() == dict(
        query_duckdb("SELECT capture_id, count(*) FROM flows GROUP BY ALL", data_dir)
    )
    clean_df = clean_flows(data_dir)
    for split, split_df in clean_df.groupby("side"):
        counts = report[f"n_{split}"]
        assert (
            counts[counts > 0].to_dict() == split_df.capture_id.value_counts().to_dict()
        )
    assert (report.fn + report.tp).equals(report.n_test_attack)
    assert (report.tn + report.fp).equals(report.n_test - report.n_test_attack)
    assert (report.tn + report.tp).sum() > 0.9 * report.n_test.sum()
    assert len(pd.read_parquet(tmp_path / "test_predictions")) == report.n_test.sum()
    assert (
        tuple(load_model(spark, f"{tmp_path}/model").stages[0].getInputCols())
        == FEATURES
    )


def test_no_model_is_saved_when_training_set_is_empty(spark, tmp_path):
    invalid_flows = made_up.table([made_up.make_flow(1, protocol=None)])
    input_dir = made_up.write_tables({"flows": invalid_flows}, tmp_path / "in")
    report = training.train_by_capture(spark, [input_dir], str(tmp_path))
    assert collect_rows(report) == [(0, 1, 0, 0, 0, None, None, None, None)]
    assert not (tmp_path / "model").exists()


def test_merge_rejects_modified_file_and_skips_relocated_load(spark, tmp_path):
    def write_and_merge(flow_ids, folder, *load_names):
        input_tables = {"today": made_up.table(made_up.make_valid_flows(flow_ids))}
        input_dir = made_up.write_tables(input_tables, tmp_path / folder)
        merged_df = preparation.merge_captures(
            spark, [input_dir], f"{tmp_path}/output", load_names
        )
        return sorted(collect_rows(merged_df, "flow_id", "n_copies"))

    assert write_and_merge([1, 2], "in") == [(1, 1), (2, 1)]
    with pytest.raises(ValueError, match=r"today\.parquet has changed"):
        write_and_merge([3, 4], "in")
    expected = [(1, 1), (2, 2), (3, 1)]
    assert (
        write_and_merge([2, 3], "in", "tuesday")
        == write_and_merge([2, 3], "archive", "tuesday")
        == expected
    )
    unnamed_load_result = preparation.merge_captures(
        spark, [f"{tmp_path}/in"], f"{tmp_path}/output"
    )
    assert_same_rows(unnamed_load_result.select("flow_id", "n_copies"), expected)
    with pytest.raises(ValueError, match="has changed"):
        write_and_merge(range(50), "archive", "tuesday")
