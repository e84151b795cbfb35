"""Tests for integers beyond double precision and features near the limits of the double range."""

import pytest

from flowsieve import files
from flowsieve.functions.rows import fingerprint
from flowsieve.operators.correlation import feature_correlations
from flowsieve.plans import captures, captures_sql, features
from flowsieve.session import temporary_settings
from flowsieve.streaming import jobs
from tests import made_up
from tests.compare import assert_matches_sql, collect_rows

DOUBLE_EXACT_INT_LIMIT = 2**53


@pytest.fixture(scope="module")
def swapped_dir(tmp_path_factory):
    """Write flows whose features differ only by swapping header lengths 2^53 and 2^53 + 1."""

    def make_swapped_flow(flow_id, raw_label, fwd_offset):
        lengths = {
            "fwd_header_length": DOUBLE_EXACT_INT_LIMIT + fwd_offset,
            "bwd_header_length": DOUBLE_EXACT_INT_LIMIT + 1 - fwd_offset,
        }
        return {
            **made_up.make_flow(flow_id, like=1, capture_id=1, **lengths),
            "raw_label": raw_label,
        }

    flows = made_up.table(
        [
            make_swapped_flow(1, "Syn", 1),
            make_swapped_flow(2, "Syn", 0),
            make_swapped_flow(3, "Benign", 0),
        ]
    )
    tables = {"flows": flows, "flows_narrow": flows[:0], "syn_flows": flows}
    return made_up.write_tables(tables, tmp_path_factory.mktemp("swapped"))


@pytest.mark.parametrize(
    "name",
    """
    class_balance cleaning_stage_counts sample_flows cap_split_rows family_split_balance
    capture_quality_report label_conflicts merge_new_captures split_leakage
    """.split(),
)
def test_flows_with_swapped_large_values_are_distinct(spark, swapped_dir, name):
    result_df = getattr(captures, name)(spark, swapped_dir)
    assert_matches_sql(result_df, getattr(captures_sql, name.upper()), swapped_dir)


def test_clean_stream_does_not_deduplicate_swapped_large_values(
    spark, swapped_dir, tmp_path
):
    assert jobs.clean(spark, swapped_dir, str(tmp_path), drain=True).count() == 3


@pytest.mark.parametrize(
    "value, equal", [(2**60, True), (2**60 + 1, False), (2**63 - 1, False)]
)
def test_bigint_and_double_fingerprints_match_only_for_equal_values(
    spark, value, equal
):
    df = spark.range(1).selectExpr(f"{value}L AS whole", f"double({value}) AS real")
    fingerprints_match = fingerprint(df, ["whole"]) == fingerprint(df, ["real"])
    assert df.select(fingerprints_match).first()[0] == equal


def test_rejects_incompatible_fingerprint_state_format(spark, tmp_path):
    for _ in range(2):
        files.ensure_state_format(spark, f"{tmp_path}/new", "one")
    (tmp_path / "old/state").mkdir(parents=True)
    for state_dir in ("new", "old"):
        with pytest.raises(ValueError, match="format"):
            files.ensure_state_format(spark, f"{tmp_path}/{state_dir}", "two")


def test_adjacent_large_values_are_distinct(spark, swapped_dir):
    def get_header_length_row(query):
        return query(spark, swapped_dir).filter("feature = 'fwd_header_length'").first()

    assert not get_header_length_row(features.feature_quality_profile).is_constant
    assert get_header_length_row(features.approx_feature_cardinality).n_distinct == 2
    assert get_header_length_row(features.single_feature_auc)[1:3] == (2, 0.75)
    threshold_row = get_header_length_row(features.best_feature_thresholds)
    assert threshold_row[1:] == (
        pytest.approx(1 / 3),
        float(DOUBLE_EXACT_INT_LIMIT),
        2,
        1,
    )


@pytest.mark.parametrize("factor", ["1e160", "1e-170", "1e300"])
def test_correlations_are_scale_invariant(spark, factor):
    def compute_correlations(scale):
        columns = (
            f"(id * id - 9000) * {scale} AS a",
            "sin(id) * 50 + id AS b",
            f"{scale} AS c",
        )
        return sorted(
            collect_rows(
                feature_correlations(spark.range(0, 300, 1, 3).selectExpr(*columns))
            )
        )

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        scaled = compute_correlations(factor)
    unscaled = compute_correlations("1D")
    assert (
        scaled[0][3] == pytest.approx(unscaled[0][3], rel=1e-12)
        and 0.5 < unscaled[0][3] < 1
    )
    assert [row[3] for row in scaled[1:]] == [None, None]
