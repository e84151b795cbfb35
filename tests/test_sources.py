"""Tests for capture directory reads, CSV exports, model persistence and keyed tables."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowsieve import files
from flowsieve.operators import models
from flowsieve.operators.examples import build_attack_examples
from flowsieve.plans import evaluation
from flowsieve.runtime import create_small_dataframe
from flowsieve.session import temporary_settings
from flowsieve.sources import captures, exports, model_store, reports
from flowsieve.sources.keyed_table import KeyedTable
from tests.compare import (
    query_duckdb,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.made_up import make_dataframe, make_valid_flows, write_tables


def make_capture(index):
    """Build a one-row capture with raw flow meter headers and no IDs, in one of three schemas."""
    int_type, float_type = [("int64", "double"), ("int16", "float"), ("int8", "int64")][
        index % 3
    ]
    columns = {
        "Fwd Header Length": pa.array([index], int_type),
        "Fwd Act Data Packets": pa.array([1], int_type),
        "Flow Bytes/s": pa.array([2], float_type),
        "Label": ["Syn"],
    }
    return pa.table(dict(sorted(columns.items())) if index % 3 else columns)


@pytest.mark.parametrize("n_files", [5, 40])
def test_reads_files_with_schema_drift_in_two_scans(spark, tmp_path, n_files):
    input_dir = tmp_path / "day [1]"
    write_tables(
        {f"capture {{{n:02}}}*": make_capture(n) for n in range(n_files)}, input_dir
    )
    write_tables({"older": make_capture(99)}, input_dir / "day=0")
    write_tables({"inner": make_capture(99)}, input_dir / "folder.parquet")
    shutil.copy(input_dir / "day=0/older.parquet", input_dir / "older.parquet.bak")
    (input_dir / "notes.txt").write_text("not a capture")

    flows = captures.read_flow_dir(spark, str(input_dir))
    assert flows.dtypes == [
        ("fwd_header_length", "bigint"),
        ("fwd_act_data_packets", "int"),
        ("flow_bytes_per_s", "double"),
        ("raw_label", "string"),
        ("flow_id", "bigint"),
    ]
    assert_same_rows(
        flows.drop("flow_id"), [(n, 1, 2.0, "Syn") for n in range(n_files)]
    )
    assert get_physical_plan(flows).count("FileScan") == 2


@pytest.mark.parametrize("dictionary", [True, False])
@pytest.mark.parametrize("vectorized", ["true", "false"])
def test_widens_numeric_types_losslessly_in_one_scan(
    spark, tmp_path, dictionary, vectorized
):
    boundary_values = {
        "int8": -128,
        "uint8": 255,
        "int16": -32768,
        "uint16": 65535,
        "int32": 2**31 - 1,
    }
    int_values = {**boundary_values, "uint32": 2**32 - 1, "int64": 2**63 - 1}
    float_values = {**boundary_values, "float": float("-inf"), "double": 0.1}
    expected = []
    for (int_type, a), (float_type, b) in zip(int_values.items(), float_values.items()):
        table = pa.table(
            {"a": pa.array([a, None], int_type), "b": pa.array([None, b], float_type)}
        )
        pq.write_table(
            table, tmp_path / f"{int_type}.parquet", use_dictionary=dictionary
        )
        expected += [(a, None), (None, float(b))]
    with temporary_settings(
        spark, {"spark.sql.parquet.enableVectorizedReader": vectorized}
    ):
        flows = captures.read_flow_dir(spark, str(tmp_path)).drop("flow_id")
        assert_same_rows(flows, expected)
        assert (
            flows.filter("a > 3000000000").count() == 2
            and flows.filter("b < 0.5").count() == 4
        )
    assert get_physical_plan(flows.select("a")).count("FileScan") == 1


def test_generated_flow_ids_are_stable_across_schemas(spark, tmp_path):
    duplicate_flow = make_capture(1).set_column(
        2, "Fwd Header Length", pa.array([0], "int16")
    )
    input_dir = write_tables(
        {"a": make_capture(0), "b": duplicate_flow, "c": make_capture(3)}, tmp_path
    )
    a, b, c = (
        captures.read_flows(spark, f"{input_dir}/{name}.parquet").first().flow_id
        for name in "abc"
    )
    assert a == b != c


def test_schema_mismatch_error_names_the_file(spark, tmp_path):
    input_dir = write_tables(
        {"a": make_capture(0), "b": make_capture(1).drop_columns("Label")}, tmp_path
    )
    with pytest.raises(
        ValueError, match=r"b\.parquet differs .* missing columns \['raw_label'\]"
    ):
        captures.read_flow_dir(spark, input_dir)


def test_directory_without_parquet_files_raises(spark, tmp_path):
    write_tables({"a": make_capture(0)}, tmp_path / "deeper")
    with pytest.raises(FileNotFoundError, match="no Parquet files"):
        captures.read_flow_dir(spark, str(tmp_path))


def test_csv_round_trip_preserves_predictions(spark, any_dir):
    sql = """
        SELECT detector, label, prediction, probability, probability[1], probability[2]
        FROM detector_scores
    """

    def parse_probabilities(text):
        tokens = text and filter(None, text[1:-1].split(","))
        return text and [None if token == "null" else float(token) for token in tokens]

    rows = collect_rows(evaluation.write_predictions_csv(spark, any_dir))
    assert_same_rows(
        [(*row[:3], parse_probabilities(row[3]), *row[4:]) for row in rows],
        query_duckdb(sql, any_dir),
    )


def test_export_writes_header_per_file_and_overwrites_on_rerun(spark, tmp_path):
    columns = (
        "1 AS label",
        "1D AS prediction",
        "array(0.0008D, 0.9992D) AS probability",
    )
    for n_files in (3, 2):
        predictions = spark.range(0, n_files, numPartitions=n_files).selectExpr(
            *columns
        )
        exports.write_predictions(predictions, f"{tmp_path}/export")
    expected = 'label,prediction,probability_str\n1,1.0,"[8.0E-4,0.9992]"\n'
    assert [file.read_text() for file in tmp_path.glob("export/*.csv")] == [
        expected
    ] * 2


def test_write_refuses_to_overwrite_unmanaged_files_or_its_input(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    spark.range(3).write.parquet(f"{tmp_path}/foreign")
    for path in (tmp_path, tmp_path / "notes.txt", tmp_path / "foreign"):
        with pytest.raises(FileExistsError):
            reports.write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"

    written_df = reports.write_table(
        spark.read.parquet(f"{tmp_path}/foreign"), f"{tmp_path}/own copy"
    )
    with pytest.raises(ValueError, match="would replace the input"):
        reports.write_table(written_df, f"{tmp_path}/own copy/")
    assert written_df.count() == 3


def test_save_overwrites_model_and_load_rejects_metadata_only_model(spark, tmp_path):
    flows = make_dataframe(spark, make_valid_flows(range(60)))
    model_dir = str(tmp_path / "model")
    examples = build_attack_examples(flows)
    model_store.save_model(models.train_decision_tree(examples), model_dir)
    forest = models.train_random_forest(
        examples, ["syn_count", "fwd_bytes"], scale=True
    )
    model_store.save_model(forest, model_dir)

    loaded = model_store.load_model(spark, model_dir)
    assert models.get_model_features(loaded) == ["syn_count", "fwd_bytes"]
    before, after = (
        collect_rows(models.score_flows(model, flows), "score")
        for model in (forest, loaded)
    )
    assert before == after

    shutil.copytree(
        model_dir, tmp_path / "hollow", ignore=shutil.ignore_patterns("data")
    )
    with pytest.raises(model_store.IncompleteModelError):
        model_store.load_model(spark, str(tmp_path / "hollow"))


def test_counts_sequential_files(spark, tmp_path):
    for n in range(10):
        assert (
            files.count_sequential_files(spark, lambda index: f"{tmp_path}/{index}")
            == n
        )
        files.write_text_atomically(spark, f"{tmp_path}/{n}", "")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, f"{tmp_path}/0", "")


def test_keyed_table_matches_dict_across_compactions_and_replays(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    expected = {}
    for version in range(10):
        updates = {key: version for key in range(version, 14, 1 + version % 3)}
        assert table.upsert(
            create_small_dataframe(spark, updates.items(), "k int, v int"), version
        )
        assert not table.upsert(
            create_small_dataframe(spark, [(0, -1)], "k int, v int"), version
        )
        expected.update(updates)
    assert_same_rows(table.read(), expected.items())
    assert_same_rows(
        table.read(changed_after=5), [(k, v) for k, v in expected.items() if v > 5]
    )
    assert_same_rows(table.read(changed_after=9), [])
    assert_same_rows(
        table.lookup(create_small_dataframe(spark, [(3,), (99,)], "k int")),
        [(3, expected[3])],
    )
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 3


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    df = spark.range(4).withColumn("v", F.lit(1))
    table.upsert(df, 0)
    with pytest.raises(PySparkException):
        table.upsert(
            df.withColumn("v", F.expr("if(id < 3, 2, raise_error('stop'))")), 1
        )
    with pytest.raises(ValueError, match="differ"):
        table.upsert(df.drop("v"), 1)
    assert_same_rows(table.read(), collect_rows(df))
    assert table.upsert(df, 1)
    for out_of_order_version in (0, 3):
        with pytest.raises(ValueError, match="cannot take"):
            table.upsert(df, out_of_order_version)
