"""End-to-end tests for the batch job CLI commands and their output files."""

import csv

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from flowsieve import cli
from flowsieve.jobs.preparation import merge_captures
from flowsieve.plans import captures_sql
from flowsieve.plans.shared_sql import ALL_CAPTURES, IS_FINITE
from flowsieve.plans.tables import CAPTURE_TABLES
from flowsieve.schema import FEATURES, FLOW_SCHEMA
from flowsieve.sources.exports import write_predictions
from flowsieve.sources.keyed_table import KeyedTable
from tests import made_up
from tests.brute_force import clean_flows, pairwise_auc
from tests.compare import query_duckdb, assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args):
    cli.main([*map(str, args), "--show", "0"])


def capture_paths(data_dir):
    return [f"{data_dir}/{name}.parquet" for name in CAPTURE_TABLES]


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    run_cli("train", "--inputs", *capture_paths(data_dir), "--output", output_dir)
    return output_dir


def test_train_job_reports_row_counts_and_high_accuracy(data_dir, trained):
    summary = pd.read_parquet(trained / "summary").iloc[0]
    clean = clean_flows(data_dir, ALL_CAPTURES)
    test = clean[clean.side == "test"]
    [(n_loaded,)] = query_duckdb(f"SELECT count(*) FROM {ALL_CAPTURES}", data_dir)
    expected_counts = [
        n_loaded,
        len(clean),
        len(clean) - len(test),
        len(test),
        test.label.sum(),
    ]
    assert list(summary[:5]) == expected_counts
    assert summary.accuracy > 0.93
    class_counts = pd.read_parquet(trained / "class_counts").set_index("label").n
    assert class_counts.to_dict() == clean.label.value_counts().to_dict()


def test_train_job_reports_match_exported_predictions(trained):
    summary = pd.read_parquet(trained / "summary").iloc[0]
    csv_texts = (file.read_text() for file in (trained / "predictions").glob("*.csv"))
    exported = pd.DataFrame(
        row for text in csv_texts for row in csv.DictReader(text.splitlines())
    )
    labels = exported.label.astype(int)
    predictions = exported.prediction.astype(float)
    scores = exported.probability_str.str.extract(r",(.*)\]")[0].astype(float)
    assert list(summary[["tn", "fp", "fn", "tp"]]) == list(
        pd.crosstab(labels, predictions).stack()
    )
    assert summary.auc == pytest.approx(
        pairwise_auc(labels.to_numpy(), scores.to_numpy())
    )

    points = pd.read_parquet(trained / "roc_points").sort_values(
        "threshold", ascending=False
    )
    report = pd.read_parquet(trained / "class_report").set_index("row_name")
    assert np.trapezoid(points.tpr, points.fpr) == pytest.approx(summary.auc)
    assert report.f1["weighted avg"] == pytest.approx(summary.weighted_f1)
    assert list(pd.read_parquet(trained / "top_features").place) == list(range(1, 16))
    assert pd.read_parquet(trained / "fit_time").seconds.item() > 0


def test_import_csv_round_trips_export_and_preserves_malformed_lines(trained, tmp_path):
    # The second line is intentionally malformed.
    (tmp_path / "old.csv").write_bytes(b'0,0.0,"[1.0,0.0]"\r\n1,1.0,"[0.1,\r\n')
    run_cli("import-csv", "--export", tmp_path / "old.csv", "--output", tmp_path)
    malformed = pd.read_parquet(tmp_path / "lines/status=malformed")
    assert list(malformed.line_text) == ['1,1.0,"[0.1,\r']

    run_cli("import-csv", "--export", trained / "predictions", "--output", tmp_path)
    n_test = pd.read_parquet(trained / "summary").n_test.item()
    assert len(pd.read_parquet(tmp_path / "lines/status=valid")) == n_test
    assert pd.read_parquet(tmp_path / "lines/status=malformed").empty


def test_score_job_scores_latest_delivery_per_flow(odd_dir, trained, tmp_path):
    feed_path = f"{odd_dir}/flow_feed.parquet"
    run_cli(
        "score",
        "--inputs",
        feed_path,
        "--model",
        trained / "model",
        "--output",
        tmp_path,
    )
    scored = pd.read_parquet(tmp_path / "scores/outcome=scored")
    unscorable = pd.read_parquet(tmp_path / "scores/outcome=unscorable").set_index(
        "flow_id"
    )
    sql = f"""
        SELECT delivery_id FROM flow_feed QUALIFY {IS_FINITE} AND
            row_number() OVER (PARTITION BY flow_id ORDER BY received_at DESC, delivery_id DESC) = 1
    """
    assert_same_rows(zip(scored.delivery_id), query_duckdb(sql, odd_dir))
    assert scored.score.between(0, 1).all() and unscorable.score.isna().all()
    invalid_columns = unscorable.bad_columns.map(list).to_dict()
    assert invalid_columns == {2: ["flow_bytes_per_s"], 900: ["protocol"]}


def test_score_job_keeps_features_of_flows_without_ids_or_labels(trained, tmp_path):
    features_only = made_up.table(made_up.make_valid_flows(range(9))).select(
        FEATURES[::-1]
    )
    input_dir = made_up.write_tables({"new": features_only}, tmp_path / "in")
    path_args = (
        "--inputs",
        input_dir,
        "--model",
        trained / "model",
        "--output",
        tmp_path,
    )
    run_cli("score", *path_args, "--keep-features")
    scored = pd.read_parquet(tmp_path / "scores/outcome=scored")
    assert scored[features_only.column_names].equals(features_only.to_pandas())


def test_capped_training_recovers_from_crash_and_keeps_model_on_bad_input(
    spark, odd_dir, tmp_path
):
    failing_df = spark.range(1).selectExpr(
        "int(raise_error('stop')) AS label",
        "1D AS prediction",
        "array(1D) AS probability",
    )
    with pytest.raises(PySparkException, match="stop"):
        write_predictions(failing_df, f"{tmp_path}/predictions")
    # Simulate a killed process, which cannot clean up its temporary files.
    stale_dir = tmp_path / "predictions/_temporary/0"
    stale_dir.mkdir(parents=True, exist_ok=True)
    run_cli(
        "train",
        "--inputs",
        *capture_paths(odd_dir),
        "--output",
        tmp_path,
        "--max-train-rows",
        100,
    )
    summary = pd.read_parquet(tmp_path / "summary").iloc[0]
    n_test = sum(clean_flows(odd_dir, ALL_CAPTURES).side == "test")
    assert (summary.n_train, summary.n_test) == (100, n_test) and not stale_dir.exists()
    assert (
        sum(len(pd.read_csv(part)) for part in tmp_path.glob("predictions/*.csv"))
        == n_test
    )

    model_files = sorted((tmp_path / "model").rglob("*"))
    invalid_flows = made_up.table([made_up.make_flow(1, protocol=None)])
    input_dir = made_up.write_tables({"flows": invalid_flows}, tmp_path / "in")
    with pytest.raises(ValueError, match="no usable flows"):
        run_cli("train", "--inputs", input_dir, "--output", tmp_path)
    assert sorted((tmp_path / "model").rglob("*")) == model_files


def test_roc_job_covers_full_test_split(data_dir, tmp_path):
    run_cli("roc", "--inputs", *capture_paths(data_dir), "--output", tmp_path)
    curve = pd.read_parquet(tmp_path / "roc").sort_values("threshold", ascending=False)
    clean = clean_flows(data_dir, ALL_CAPTURES)
    n_normal, n_attack = np.bincount(clean.label[clean.side == "test"])
    first, last = curve.iloc[0], curve.iloc[-1]
    assert (first.threshold, first.tp, first.fp) == (np.inf, 0, 0)
    assert (
        (last.tp, last.fp)
        == (last.n_test_attack, last.n_test_normal)
        == (n_attack, n_normal)
    )
    assert (
        np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(last.auc)
        and last.auc > 0.95
    )


def test_prepare_job_writes_split_partitions_scaler_and_counts(odd_dir, tmp_path):
    for table in ("syn_flows", "flows"):
        run_cli(
            "prepare", "--inputs", f"{odd_dir}/{table}.parquet", "--output", tmp_path
        )
    clean = clean_flows(odd_dir)
    for split, flows in clean.groupby("side"):
        stored = pd.read_parquet(tmp_path / f"examples/side={split}")
        assert sorted(stored.flow_id) == sorted(flows.index)
    scaler = pd.read_parquet(tmp_path / "scaler")
    assert tuple(scaler.feature) == FEATURES
    assert list(scaler["std"]) == pytest.approx(list(clean[list(FEATURES)].std()))
    [(n_loaded,)] = query_duckdb("SELECT count(*) FROM flows", odd_dir)
    expected_counts = {
        "loaded": n_loaded,
        "cleaned": len(clean),
        **clean.side.value_counts(),
    }
    assert (
        pd.read_parquet(tmp_path / "counts").set_index("stage").n.to_dict()
        == expected_counts
    )


def test_quarantine_job_preserves_all_rows_and_columns(spark, odd_dir, tmp_path):
    input_path = f"{odd_dir}/flows.parquet"
    run_cli("quarantine", "--inputs", input_path, "--output", tmp_path)
    accepted = spark.read.parquet(f"{tmp_path}/flows/outcome=accepted")
    quarantined = spark.read.parquet(f"{tmp_path}/flows/outcome=quarantined")
    assert set(collect_rows(accepted, "reason")) == {(None,)}
    assert set(collect_rows(quarantined, "reason")) == {
        ("null",),
        ("nan",),
        ("infinite",),
    }
    stored = accepted.union(quarantined).select(FLOW_SCHEMA.names)
    assert_same_rows(stored, collect_rows(spark.read.parquet(input_path)))


def test_merge_preserves_features_and_is_independent_of_load_order(
    spark, odd_dir, tmp_path
):
    flows_path, narrow_path, syn_path = capture_paths(odd_dir)
    for input_path in (syn_path, narrow_path, syn_path, flows_path):
        run_cli("merge", "--inputs", input_path, "--output", tmp_path)
    table = KeyedTable(spark, f"{tmp_path}/clean_flows", ["fingerprint"]).read()
    expected = query_duckdb(
        f"SELECT flow_id, n_copies FROM ({captures_sql.MERGE_NEW_CAPTURES})", odd_dir
    )
    assert_same_rows(table.select("flow_id", "n_copies"), expected)
    stored = table.toPandas().set_index("flow_id")[list(FEATURES)]
    assert (
        stored.to_dict() == clean_flows(odd_dir, ALL_CAPTURES)[list(FEATURES)].to_dict()
    )


def test_merge_handles_schema_drift_and_missing_ids(spark, tmp_path):
    first = pa.table(
        {"Total Packets": [1, 2], "Flow IAT Mean": [3, 4], "Label": ["Syn"] * 2}
    )
    second = pa.table(
        {"Label": ["Syn"] * 2, "Flow IAT Mean": [4, 4.5], "Total Packets": [2, 2]}
    )
    input_dir = made_up.write_tables(
        {"first": first, "second": second}, tmp_path / "in"
    )
    input_paths = [f"{input_dir}/first.parquet", f"{input_dir}/second.parquet"]
    table = merge_captures(spark, input_paths, str(tmp_path))
    expected = [(3.0, "first", 1), (4.0, "first", 2), (4.5, "second", 1)]
    assert_same_rows(
        table.select("flow_iat_mean", "first_source", "n_copies"), expected
    )


def test_merge_deduplicates_input_files_by_resolved_path(spark, tmp_path):
    single_flow = made_up.table([made_up.make_flow(1)])
    for n_copies, (day, name) in enumerate(
        [("mon", "a"), ("tue", "a"), ("mon", "b")], start=1
    ):
        input_dir = made_up.write_tables({name: single_flow}, tmp_path / day)
        table = merge_captures(
            spark, [input_dir, f"{input_dir}/./{name}.parquet"], str(tmp_path)
        )
        assert collect_rows(table, "first_source", "n_copies") == [("mon", n_copies)]


def test_evaluate_job_writes_consistent_tables(odd_dir, tmp_path):
    run_cli(
        "evaluate",
        "--predictions",
        f"{odd_dir}/detector_scores.parquet",
        "--output",
        tmp_path,
    )
    metrics = pd.read_parquet(tmp_path / "metrics").set_index("detector")
    for name in ("class_shares", "confusion"):
        totals = pd.read_parquet(tmp_path / name).groupby("detector").n.sum()
        assert totals.to_dict() == metrics.n.to_dict()
    points = pd.read_parquet(tmp_path / "roc_points").sort_values(
        "threshold", ascending=False
    )
    aucs = {
        name: np.trapezoid(curve.tpr, curve.fpr)
        for name, curve in points.groupby("detector")
    }
    assert aucs == pytest.approx(metrics.auc.to_dict(), nan_ok=True)


def test_query_command_writes_and_prints_result(odd_dir, tmp_path, capsys):
    cli.main(
        [
            "query",
            "--name",
            "class_balance",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert pd.read_parquet(tmp_path / "class_balance").pct.sum() == pytest.approx(100)
    assert "Attack" in capsys.readouterr().out


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--output OUTPUT" in capsys.readouterr().out
