"""Row-wise expressions over multiple columns.

Expressions are built as SQL strings, which takes one JVM call instead of several for each of
77 columns.

Row filters must remain simple conjunctions of single-column predicates. For a multi-column
predicate such as ``dropna``, Catalyst infers a constraint for every subset of the columns that are
cast or aliased nearby, so query planning hangs on a union of captures with schema drift.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FLOAT_TYPES = ("float", "double")

# Spark orders NaN above infinity.
_NOT_NAN_SQL = "{} <= double('inf')"
_IS_FINITE_SQL = "abs({}) < double('inf')"

# Every integer up to this magnitude is exactly representable as a double.
_MAX_EXACT_DOUBLE_INT = 2**53

# Format version of persisted fingerprints. Bump it whenever the computed values change.
FINGERPRINT_FORMAT = "fingerprints 2"


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing spaces, dots and slashes."""
    return "`" + name.replace("`", "``") + "`"


def to_struct(columns: Sequence[str]) -> Column:
    """Combine the columns into a struct."""
    return F.expr(f"struct({', '.join(map(quote, columns))})")


def feature_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, keeping null, NaN and infinity in place."""
    return F.expr(f"array({', '.join(f'double({quote(name)})' for name in columns)})")


def _build_validity_checks(
    df: DataFrame, columns: Sequence[str], float_check: str
) -> list[str]:
    """Build a SQL not-null check per column, also applying ``float_check`` to float types."""
    dtypes = dict(df.dtypes)
    return [
        (
            f"({float_check.format(quote(name))}) IS TRUE"
            if dtypes[name] in _FLOAT_TYPES
            else f"{quote(name)} IS NOT NULL"
        )
        for name in columns
    ]


def all_present(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return true if no column is null or NaN. The result is never null."""
    return F.expr(" AND ".join(_build_validity_checks(df, columns, _NOT_NAN_SQL)))


def all_finite(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return true if no column is null, NaN or infinite. The result is never null."""
    return F.expr(" AND ".join(_build_validity_checks(df, columns, _IS_FINITE_SQL)))


def invalid_column_names(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the names of the columns that are null, NaN or infinite, in the given order."""
    checks = _build_validity_checks(df, columns, _IS_FINITE_SQL)
    indices_sql = ", ".join(
        f"if({check}, NULL, {index})" for index, check in enumerate(checks)
    )
    invalid_indices = F.expr(f"array_compact(array({indices_sql}))")
    return F.transform(invalid_indices, lambda index: name_at_index(columns, index))


def any_null(columns: Sequence[str]) -> Column:
    """Return true if any of the columns is null."""
    return F.expr(" OR ".join(f"{quote(name)} IS NULL" for name in columns))


def name_at_index(names: Sequence[str], index: Column) -> Column:
    """Look up a name by its zero-based index."""
    return F.get(F.from_json(F.lit(json.dumps(list(names))), "array<string>"), index)


def _in_exact_double_range_sql(name: str) -> str:
    return f"{quote(name)} BETWEEN -{_MAX_EXACT_DOUBLE_INT} AND {_MAX_EXACT_DOUBLE_INT}"


def _round_trips_as_double_sql(name: str) -> str:
    # Exclude the maximum bigint, which only round-trips because the cast saturates.
    column = quote(name)
    return (
        f"try_cast(double({column}) AS bigint) = {column} AND {column} < {2**63 - 1}L"
    )


def oversized_bigint_or_null(name: str) -> Column:
    """Return the bigint value if casting it to double may lose precision, otherwise null."""
    return F.expr(f"if({_in_exact_double_range_sql(name)}, NULL, {quote(name)})")


def _normalize_hash_inputs(df: DataFrame, columns: Sequence[str]) -> str:
    """Build SQL hash arguments that are independent of the columns' numeric type widths."""
    dtypes = dict(df.dtypes)
    double_exprs, other_exprs = [], []
    for index, name in enumerate(columns):
        column = quote(name)
        if dtypes[name].startswith(("string", "decimal")):
            other_exprs.append(column)
        else:
            double_exprs.append(f"double({column})")
        if dtypes[name] == "bigint":
            is_lossless = f"{_in_exact_double_range_sql(name)} OR {_round_trips_as_double_sql(name)}"
            # The hash skips nulls, so include the index to identify the source column.
            other_exprs.append(f"if({is_lossless}, NULL, array({index}L, {column}))")
    return ", ".join([f"array({', '.join(double_exprs)})", *other_exprs])


def content_hash(df: DataFrame, columns: Sequence[str], seed: int) -> Column:
    """Compute a 64-bit hash of the column values, independent of numeric type width.

    Barring collisions, hash equality matches ``groupBy`` semantics: null equals null, NaN equals
    NaN and -0.0 equals 0.0.
    """
    # xxhash64 skips nulls, so without the flags (1, null) would collide with (null, 1).
    null_flags = ", ".join(f"{quote(name)} IS NULL" for name in columns)
    return F.expr(
        f"xxhash64({seed}L, array({null_flags}), {_normalize_hash_inputs(df, columns)})"
    )


def fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Compute a 128-bit fingerprint of non-null columns to shuffle instead of the full values.

    A fingerprint is 1/40 the size of a flow. Among a trillion distinct flows, the probability of
    any collision is about one in 10^15.
    """
    hash_args = _normalize_hash_inputs(df, columns)
    return F.expr(
        f"struct(xxhash64(1L, {hash_args}) AS high, xxhash64(2L, {hash_args}) AS low)"
    )
