"""Tests that files with schema drift (column names, types or count) are never silently dropped."""

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from flowsieve.jobs.training import release_forest
from flowsieve.schema import FEED_SCHEMA, FLOW_SCHEMA
from flowsieve.streaming import ingestion, jobs
from tests import made_up
from tests.compare import assert_same_rows, collect_rows

HEADINGS = {"fwd_header_length": "Fwd Header Length", "raw_label": "Label"}


def make_flows(start_id):
    rows = made_up.make_valid_flows(range(start_id, start_id + 6))
    return made_up.table({**row, "capture_id": 1} for row in rows)


def expected_protocols(start_id):
    return make_flows(start_id)["protocol"].to_pylist()


def replace_column(table, name, values):
    return table.set_column(table.column_names.index(name), name, values)


def test_renamed_columns_fail_clean_stream_until_file_is_fixed(spark, tmp_path):
    input_tables = {
        "plain": make_flows(0),
        "drifted": make_flows(10).rename_columns(HEADINGS),
    }
    input_dir = made_up.write_tables(input_tables, tmp_path / "in")
    expected_error = r"drifted\.parquet lacks the columns fwd_header_length, raw_label"
    with pytest.raises(StreamingQueryException, match=expected_error):
        jobs.clean(spark, input_dir, f"{tmp_path}/output", drain=True)
    made_up.write_tables({"drifted": make_flows(10)}, tmp_path / "in")
    assert jobs.clean(spark, input_dir, f"{tmp_path}/output", drain=True).count() == 12


def test_missing_feature_fails_scoring_stream(spark, odd_dir, tmp_path):
    release_forest(spark, [f"{odd_dir}/flows.parquet"], str(tmp_path))
    feed = made_up.table([made_up.make_delivery(1, 1, 0)], FEED_SCHEMA)
    incomplete_feed = feed.drop_columns(["ended_at", "protocol", "idle_std"])
    input_dir = made_up.write_tables({"short": incomplete_feed}, tmp_path / "in")
    expected_error = r"short\.parquet lacks the columns ended_at, protocol, idle_std"
    with pytest.raises(StreamingQueryException, match=expected_error):
        jobs.score(spark, input_dir, f"{tmp_path}/model", str(tmp_path), drain=True)


def test_ingestion_accounts_for_every_file_and_row_after_replay(spark, tmp_path):
    narrow_flows = replace_column(
        make_flows(10),
        "protocol",
        pa.array([*expected_protocols(10)[:5], None], "int8"),
    )
    first_run_tables = {
        "plain": pa.concat_tables([make_flows(0), make_flows(0)]),
        "drifted": narrow_flows.select(narrow_flows.column_names[::-1]).rename_columns(
            HEADINGS
        ),
        "short": make_flows(20).drop_columns(["idle_std", "capture_id"]),
        "empty": make_flows(0)[:0],
    }
    second_run_tables = {
        "wide": replace_column(
            make_flows(30), "protocol", [expected_protocols(30)]
        ).append_column("x", [["x"] * 6]),
        "too wide": replace_column(make_flows(40), "protocol", pa.array([2**40] * 6)),
        "text": replace_column(make_flows(50), "protocol", pa.array(["tcp"] * 6)),
    }
    output_dir = tmp_path / "output"
    for input_tables in (first_run_tables, second_run_tables):
        for commit_file in sorted(output_dir.glob("progress/*/commits/[0-9]"))[-1:]:
            commit_file.unlink()
            commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        input_dir = made_up.write_tables(input_tables, tmp_path / "in")
        # This file is intentionally corrupt.
        (tmp_path / "in/broken.parquet").write_text("not a Parquet file at all")
        audit_df = jobs.ingest(
            spark, input_dir, str(output_dir), files_per_batch=3, drain=True
        )

    named_audit_df = audit_df.selectExpr(
        "regexp_extract(source_file, '([^/]*).parquet$') AS name", "*"
    )
    expected = [
        ("plain", 1, 12, 0, 0, 12, None, []),
        ("drifted", 1, 6, 0, 1, 5, None, []),
        ("short", None, 6, 6, 0, 0, "lacks columns", ["capture_id", "idle_std"]),
        ("empty", None, 0, 0, 0, 0, None, []),
        ("broken", None, 0, 0, 0, 0, "unreadable", []),
        ("wide", 1, 6, 0, 0, 6, None, []),
        ("too wide", 1, 6, 6, 0, 0, "values do not fit", ["protocol"]),
        ("text", 1, 6, 6, 0, 0, "lacks columns", ["protocol"]),
    ]
    assert_same_rows(
        named_audit_df.drop("source_file", "n_attack", "max_header_length", "batch"),
        expected,
    )

    ingested_df = ingestion.read_ingested_flows(spark, str(output_dir))
    valid_flows = pa.concat_tables(
        [make_flows(0), make_flows(0), make_flows(10)[:5], make_flows(30)]
    )
    assert ingested_df.schema == FLOW_SCHEMA
    assert_same_rows(
        ingested_df, [tuple(row.values()) for row in valid_flows.to_pylist()]
    )
    n_attack = sum(
        label.lower() != "benign" for label in valid_flows["raw_label"].to_pylist()
    )
    assert collect_rows(ingestion.ingestion_totals(audit_df)) == [
        (42, 18, 1, 23, n_attack, 0)
    ]
