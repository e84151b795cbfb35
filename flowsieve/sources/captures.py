"""Read Parquet captures whose column names, column order and numeric types vary between files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve import files
from flowsieve.functions.rows import quote
from flowsieve.operators.conform import (
    cast_columns,
    common_type,
    ensure_flow_id,
    standard_name,
    standardize_names,
    get_column_types,
    union_flows,
)
from flowsieve.runtime import map_concurrently
from flowsieve.schema import FEED_SCHEMA, FLOW_SCHEMA
from flowsieve.sources import listing
from flowsieve.sources.listing import FileSet

# The width of these two counters varies by exporter, so they are always cast to fixed types.
PINNED_TYPES = {"fwd_header_length": "bigint", "fwd_act_data_packets": "int"}

_STANDARD_TYPES = get_column_types(FLOW_SCHEMA) | get_column_types(FEED_SCHEMA)

# Spark can read these as any wider numeric type. Converting bigint to double requires a cast.
_WIDENED_ON_READ = ("tinyint", "smallint", "int", "float")


def read_flows(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet flow table with its stored types, standardised names and a ``flow_id``."""
    return ensure_flow_id(standardize_names(spark.read.parquet(path)))


def _widen_schemas(schemas: Sequence[Mapping[str, str]]) -> list[str]:
    """Return each schema as DDL, widened to common types where the Parquet reader allows it."""
    types_by_column = defaultdict(set)
    for schema in schemas:
        for column, data_type in schema.items():
            types_by_column[column].add(data_type)

    def build_column_ddl(column: str, data_type: str) -> str:
        widest_type = common_type(column, types_by_column[column])
        return f"{quote(column)} {widest_type if data_type in _WIDENED_ON_READ else data_type}"

    return [
        ", ".join(
            build_column_ddl(column, schema[column])
            for column in types_by_column
            if column in schema
        )
        for schema in schemas
    ]


def _scan_by_schema(
    file_set: FileSet, with_source: bool
) -> Iterator[tuple[str, DataFrame]]:
    """Group files by read schema and yield a representative path and a DataFrame per group."""
    spark = file_set.listing.sparkSession
    file_schemas = listing.FileSchemas(file_set)
    sample_paths = file_schemas.samples
    if not sample_paths:
        raise FileNotFoundError(
            f"{file_set.whole or 'the folder'} holds no Parquet files"
        )
    partition_names = {
        column: standard_name(column, data_type)
        for column, data_type in file_set.partitions.items()
    }
    partition_types = {
        column: _STANDARD_TYPES[name]
        for column, name in partition_names.items()
        if name in _STANDARD_TYPES
    }

    def read_file_schema(path: str) -> dict[str, str]:
        return listing.read_column_types(spark, path) | partition_types

    read_schemas = dict(
        zip(
            sample_paths,
            _widen_schemas(map_concurrently(spark, read_file_schema, sample_paths)),
        )
    )
    if file_set.whole and len(set(read_schemas.values())) == 1:
        paths_by_schema = dict.fromkeys(read_schemas.values())
    else:
        paths_by_schema = defaultdict(list)
        for sample_path, paths in file_schemas.members().items():
            paths_by_schema[read_schemas[sample_path]].extend(paths)
    for schema, paths in paths_by_schema.items():
        df = file_set.scan(schema, paths)
        if with_source:
            df = df.withColumn("source_file", F.col("_metadata.file_path"))
        yield paths[0] if paths else file_set.whole, df.drop(
            *(partition_names.keys() - partition_types.keys())
        )


def read_file_sets(
    file_sets: Sequence[FileSet],
    schema: StructType | None = None,
    with_source: bool = False,
) -> DataFrame:
    """Read sets of capture files into one DataFrame; see :func:`read_captures`."""
    if with_source:
        schema = schema and StructType(list(schema)).add("source_file", "string")
    dfs_by_source = {}
    for input_number, file_set in enumerate(file_sets, start=1):
        for source, df in _scan_by_schema(file_set, with_source):
            dfs_by_source[
                (
                    f"{source} of input {input_number}"
                    if source in dfs_by_source
                    else source
                )
            ] = standardize_names(df)
    union_df = union_flows(dfs_by_source, schema)
    pinned_types = {
        name: data_type
        for name, data_type in PINNED_TYPES.items()
        if name in union_df.columns
    }
    return ensure_flow_id(cast_columns(union_df, pinned_types))


def read_captures(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None = None,
    with_source: bool = False,
) -> DataFrame:
    """Read Parquet files, glob patterns and flat or partitioned tables into one DataFrame.

    Columns are matched by standardised name and cast to their widest type, or the type in
    ``schema``. Mismatched columns raise an error naming the file. Files that differ only in column
    order and numeric width usually share a scan. ``with_source`` adds a ``source_file`` column.

    Partition folders such as ``capture_id=7`` add a column. Non-standard partitions such as
    ``hour=7`` are read, but their storage-only column is dropped so it cannot become a feature.
    """
    file_sets = []
    for are_files, group in groupby(paths, lambda path: files.is_file(spark, path)):
        if are_files:
            file_sets.append(
                listing.list_named_files(
                    spark,
                    [files.get_qualified_path(spark, file_path) for file_path in group],
                )
            )
        else:
            file_sets.extend(listing.list_table_files(spark, path) for path in group)
    return read_file_sets(file_sets, schema, with_source)


def read_flow_dir(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    with_source: bool = False,
) -> DataFrame:
    """Read only the top-level ``*.parquet`` files in a folder; see :func:`read_captures`."""
    return read_file_sets(
        [listing.list_folder_files(spark, folder)], schema, with_source
    )
