"""Conform captures from different exporters to a common schema: column names, order and types."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.rows import content_hash, quote
from flowsieve.schema import FLOW_SCHEMA, feature_columns

# Ordered from narrowest to widest.
_INTEGRAL_TYPES = ("boolean", "tinyint", "smallint", "int", "bigint")
_NUMERIC_TYPES = (*_INTEGRAL_TYPES, "float", "double", "decimal")


class SchemaMismatchError(ValueError):
    """Raised when column names or types cannot be conformed to a common schema."""


def standard_name(header: str, data_type: str) -> str:
    """Return the column name that :func:`standardize_names` assigns to ``header``."""
    name = re.sub(r"\W+", "_", re.sub(r"/s\b", " per s", header.lower())).strip("_")
    return "raw_label" if (name, data_type) == ("label", "string") else name


def standardize_names(flows: DataFrame) -> DataFrame:
    """Rename flow-meter headers to snake case, e.g. ``Flow Bytes/s`` to ``flow_bytes_per_s``.

    A string column named ``Label`` becomes ``raw_label``. Spark column names are case-insensitive,
    so the binary ``label`` would otherwise overwrite it and the attack family would be lost.
    """
    names = [standard_name(header, data_type) for header, data_type in flows.dtypes]
    collisions = [
        header for header, name in zip(flows.columns, names) if names.count(name) > 1
    ]
    if collisions:
        raise SchemaMismatchError(f"columns {collisions} would get the same name")
    return flows if names == flows.columns else flows.toDF(*names)


def ensure_flow_id(flows: DataFrame) -> DataFrame:
    """Add a ``flow_id`` hashed from the features if the column is missing.

    Identical flows get the same id, so they stay together in every split and sample.
    """
    if "flow_id" in flows.columns:
        return flows
    return flows.withColumn(
        "flow_id", content_hash(flows, sorted(feature_columns(flows)), seed=0)
    )


def are_types_compatible(left: str, right: str) -> bool:
    """Return whether two types are identical or both numeric."""
    return left == right or (
        left.startswith(_NUMERIC_TYPES) and right.startswith(_NUMERIC_TYPES)
    )


def _is_widening_cast(source: str, target: str) -> bool:
    return (
        are_types_compatible(source, target)
        and common_type("", {source, target}) == target
    )


def find_uncastable_columns(
    flows: DataFrame, types: Mapping[str, str], by: str
) -> dict[str, list[str]]:
    """Map each affected value of ``by`` to the columns that would fail :func:`cast_columns`."""
    dtypes = dict(flows.dtypes)
    narrowed_cols = [
        name for name in types if not _is_widening_cast(dtypes[name], types[name])
    ]
    if not narrowed_cols:
        return {}
    checks = ", ".join(
        f"if(try_cast({quote(name)} AS {types[name]}) <=> {quote(name)}, NULL, {name!r})"
        for name in narrowed_cols
    )
    failures = flows.selectExpr(
        quote(by), f"explode(array_compact(array({checks}))) AS name"
    )
    return dict(failures.groupBy(by).agg(F.sort_array(F.collect_set("name"))).collect())


def _cast_sql(name: str, source: str, target: str) -> str:
    column = quote(name)
    if source == target:
        return column
    if _is_widening_cast(source, target):
        return f"CAST({column} AS {target}) AS {column}"
    cast_expr = f"try_cast({column} AS {target})"
    error_message = f"concat({column}, {f' in column {name} does not fit {target}'!r})"
    return f"if({cast_expr} <=> {column}, {cast_expr}, raise_error({error_message})) AS {column}"


def cast_columns(flows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named numeric columns to types such as ``"int"`` or ``"bigint"``.

    A value that does not fit the target type fails the job instead of silently overflowing or
    being truncated, regardless of ANSI mode.
    """
    missing = sorted(set(types) - set(flows.columns))
    if missing:
        raise SchemaMismatchError(f"cannot cast missing columns {missing}")
    return _conform_to_types(flows, {**dict(flows.dtypes), **types})


def to_storage_layout(flows: DataFrame) -> DataFrame:
    """Reorder and cast columns to a storage schema determined only by the column names.

    Standard columns come first, as in ``FLOW_SCHEMA``. Extra features follow as doubles, sorted
    by name.
    """
    declared = get_column_types(FLOW_SCHEMA)
    standard_types = {
        name: declared[name] for name in declared if name in flows.columns
    }
    extra_features = sorted(set(feature_columns(flows)) - set(standard_types))
    return _conform_to_types(
        flows, {**standard_types, **dict.fromkeys(extra_features, "double")}
    )


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map each column name to its Spark SQL type string."""
    return {field.name: field.dataType.simpleString() for field in schema}


def _conform_to_types(flows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    if flows.dtypes == list(types.items()):
        return flows
    dtypes = dict(flows.dtypes)
    return flows.selectExpr(
        *(_cast_sql(name, dtypes[name], types[name]) for name in types)
    )


def common_type(name: str, types: set[str]) -> str:
    """Return the common type to use when unioning a column with the given source ``types``."""
    if len(types) == 1:
        return next(iter(types))
    if types.issubset(_INTEGRAL_TYPES):
        return max(types, key=_INTEGRAL_TYPES.index)
    if all(data_type.startswith(_NUMERIC_TYPES) for data_type in types):
        return "double"
    raise SchemaMismatchError(
        f"column {name!r} has types {sorted(types)}, which do not mix"
    )


def union_flows(
    tables: Mapping[str, DataFrame] | Sequence[DataFrame],
    schema: StructType | None = None,
) -> DataFrame:
    """Union flow tables by column name, keeping duplicates.

    The result uses the column order and types of ``schema``, or by default the first table's order
    and each column's widest type. Mismatched column names raise an error that identifies the table
    by its key in ``tables``: filling in nulls would make cleaning silently drop that entire table.
    """
    if not isinstance(tables, Mapping):
        tables = {
            f"table {position}": df for position, df in enumerate(tables, start=1)
        }
    if not tables:
        raise ValueError("there are no tables to unite")
    first = next(iter(tables))
    reference, names = (
        ("the schema", schema.names) if schema else (first, tables[first].columns)
    )
    for source, df in tables.items():
        missing = set(names) - set(df.columns)
        extra = set(df.columns) - set(names)
        if missing or extra:
            raise SchemaMismatchError(
                f"{source} differs from {reference}: "
                f"missing columns {sorted(missing)}, extra columns {sorted(extra)}"
            )
    if schema:
        types = get_column_types(schema)
    else:
        schemas = [dict(df.dtypes) for df in tables.values()]
        types = {
            name: common_type(name, {dtypes[name] for dtypes in schemas})
            for name in names
        }
    return reduce(
        DataFrame.union, (_conform_to_types(df, types) for df in tables.values())
    )
