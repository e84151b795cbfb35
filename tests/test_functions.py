"""Tests for column expressions: labels, sampling, fingerprints, probabilities and UTC periods."""

import hashlib
from datetime import date, datetime, timedelta, timezone

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from flowsieve.functions import draws, labels, rows, scores, times
from flowsieve.runtime import create_small_dataframe
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import INF, NAN


def evaluate(df, expression):
    return [value for (value,) in collect_rows(df.select(expression.alias("value")))]


def make_single_column_df(spark, values, data_type):
    return create_small_dataframe(
        spark, ((value,) for value in values), f"x {data_type}"
    )


def test_normalize_label_lowercases_and_trims_only_spaces(spark):
    df = make_single_column_df(
        spark, [" BENIGN ", "\tBenign", "Benign\xa0", "Ü b", "", None], "string"
    )
    expected = ["benign", "\tbenign", "benign\xa0", "ü b", "", None]
    assert evaluate(df, labels.normalize_label("x")) == expected
    assert evaluate(df, labels.to_binary_label("x")) == [0, 1, 1, 1, 1, None]


def test_uniform_from_key_uses_md5_prefix(spark):
    keys = [0, -7, 2**63 - 1, None]
    hash_inputs = [f"split:42:{'null' if key is None else key}" for key in keys]
    expected = [
        int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32
        for text in hash_inputs
    ]
    df = make_single_column_df(spark, keys, "bigint")
    assert evaluate(df, draws.uniform_from_key(F.col("x"), "split")) == expected


def test_content_hash_matches_grouping_equality(spark):
    duplicate_rows = [
        (0.0, 1),
        (-0.0, 1),
        (NAN, 1),
        (-NAN, 1),
        (None, None),
        (None, None),
    ]
    distinct_rows = [
        (1.0, None),
        (None, 1),
        (0.0, 2**53),
        (0.0, 2**53 + 1),
        (INF, 1),
        (-INF, 1),
    ]
    df = create_small_dataframe(
        spark, duplicate_rows + distinct_rows, "a double, b bigint"
    )
    hashes = evaluate(df, rows.content_hash(df, df.columns, seed=3))
    assert hashes[0:6:2] == hashes[1:6:2]
    assert len(set(hashes)) == df.distinct().count() == 9


def test_fingerprint_ignores_numeric_width_but_not_position_or_case(spark):
    values = [(1, 2.0, "Syn"), (2, 1.0, "Syn"), (1, 2.0, "syn")]
    wide_df = create_small_dataframe(spark, values, "a bigint, b double, c string")
    narrow_df = create_small_dataframe(spark, values, "a tinyint, b float, c string")
    fingerprints = evaluate(wide_df, rows.fingerprint(wide_df, wide_df.columns))
    assert fingerprints == evaluate(
        narrow_df, rows.fingerprint(narrow_df, narrow_df.columns)
    )
    assert (
        len(
            {
                hash_value
                for fingerprint in fingerprints
                for hash_value in fingerprint.values()
            }
        )
        == 6
    )


def test_row_validation_handles_special_characters_in_column_names(spark):
    df = create_small_dataframe(spark, [(1.0, 1), (INF, None)], "a double, b int").toDF(
        "Bytes/s", "x.`y"
    )
    assert evaluate(df, rows.all_finite(df, df.columns)) == [True, False]
    assert evaluate(df, rows.invalid_column_names(df, df.columns)) == [
        [],
        ["Bytes/s", "x.`y"],
    ]


def test_probability_serialization_round_trips_exactly(spark):
    probabilities = [[0.25, 0.75], [1 / 3, 5e-324], [NAN, None, -INF], [], None]
    df = make_single_column_df(spark, probabilities, "array<double>")
    text_col = scores.vector_to_text(F.col("x"))
    serialized = evaluate(df, text_col)
    assert [serialized[0], *serialized[2:]] == [
        "[0.25,0.75]",
        "[NaN,null,-Infinity]",
        "[]",
        None,
    ]
    assert repr(evaluate(df, scores.text_to_vector(text_col))) == repr(probabilities)


def test_attack_score_is_second_element_of_array_or_vector(spark):
    arrays_df = make_single_column_df(spark, [[0.25, 0.75], [1.0], []], "array<double>")
    for df in (arrays_df, arrays_df.select(array_to_vector(F.col("x")).alias("x"))):
        assert evaluate(df, scores.attack_score(scores.as_array(df, "x"))) == [
            0.75,
            None,
            None,
        ]


def test_periods_align_to_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 30),
    ]
    df = make_single_column_df(
        spark, [ts.replace(tzinfo=timezone.utc) for ts in timestamps], "timestamp"
    )
    periods_df = df.select(
        times.period_start("x", timedelta(hours=1)), times.utc_day("x")
    )
    expected = [
        (datetime(2025, 3, 3, 23), date(2025, 3, 3)),
        (datetime(1969, 12, 31, 23), date(1969, 12, 31)),
    ]
    assert_same_rows(periods_df, expected)
