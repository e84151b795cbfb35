"""Ingest capture files with varying column names, type widths and order, and audit every row.

The input is a stream of file paths. Each batch inspects the Parquet footers, reads files with the
same schema together, and overwrites its own partition of both tables, so replays are idempotent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.labels import to_binary_label
from flowsieve.functions.rows import quote
from flowsieve.operators import conform
from flowsieve.operators.cleaning import drop_invalid_flows, is_valid_flow
from flowsieve.runtime import map_concurrently, create_small_dataframe
from flowsieve.schema import FLOW_SCHEMA
from flowsieve.sources import listing
from flowsieve.sources.reports import write_tables
from flowsieve.streaming.arrivals import for_each_batch

_STORED_TYPES = conform.get_column_types(FLOW_SCHEMA)
_COUNTS = ("n_arrived", "n_rejected", "n_dropped", "n_stored", "n_attack")
_FAULT_DDL = "fault string, faulty_columns array<string>"
_LEDGER_DDL = (
    f"source_file string, capture_id bigint, {', '.join(f'{name} bigint' for name in _COUNTS)},"
    f" max_header_length bigint, {_FAULT_DDL}"
)


@dataclass(frozen=True)
class _FileGroup:
    """Files with the same schema and validation result. ``fault`` is None if they are accepted."""

    paths: Sequence[str]
    rows: DataFrame | None
    fault: str | None = None
    faulty_columns: Sequence[str] = ()


def _try_read_column_types(spark: SparkSession, path: str) -> dict[str, str] | None:
    """Return column types, or None if not supported Parquet. Transient storage errors propagate."""
    try:
        return listing.read_column_types(spark, path)
    except (Py4JJavaError, PySparkException) as error:
        if "is not a Parquet file" in str(error) or "PARQUET_TYPE_" in str(error):
            return None
        raise


def _validate_files(
    file_set: listing.FileSet, paths: Sequence[str]
) -> Iterator[_FileGroup]:
    """Validate files that share a schema and yield one group per validation result."""
    source_types = _try_read_column_types(file_set.listing.sparkSession, paths[0])
    if source_types is None:
        yield _FileGroup(paths, None, "unreadable")
        return
    raw_names = defaultdict(list)
    for raw_name, dtype in source_types.items():
        raw_names[conform.standard_name(raw_name, dtype)].append(raw_name)
    column_mapping = {
        name: raw_names[name][0]
        for name, target_type in _STORED_TYPES.items()
        if len(raw_names[name]) == 1
        and conform.are_types_compatible(source_types[raw_names[name][0]], target_type)
    }

    def read_files(file_paths: Sequence[str]) -> DataFrame:
        schema = ", ".join(
            f"{quote(raw_name)} {source_types[raw_name]}"
            for raw_name in column_mapping.values()
        )
        raw_df = file_set.scan(schema or "nothing int", file_paths)
        rename_exprs = (
            f"{quote(raw_name)} AS {name}" for name, raw_name in column_mapping.items()
        )
        with_source_df = raw_df.withColumn("source_file", listing.file_path())
        return with_source_df.selectExpr("source_file", *rename_exprs)

    df = read_files(paths)
    if missing_columns := [
        name for name in _STORED_TYPES if name not in column_mapping
    ]:
        yield _FileGroup(paths, df, "lacks columns", missing_columns)
        return
    paths_by_uncastable_columns = defaultdict(list)
    uncastable_by_path = conform.find_uncastable_columns(
        df, _STORED_TYPES, by="source_file"
    )
    for path in paths:
        paths_by_uncastable_columns[tuple(uncastable_by_path.get(path, ()))].append(
            path
        )
    for columns, group_paths in paths_by_uncastable_columns.items():
        yield _FileGroup(
            group_paths,
            read_files(group_paths),
            "values do not fit" if columns else None,
            columns,
        )


def _count_accepted_rows(flows: DataFrame) -> DataFrame:
    is_valid = F.col("is_usable")
    validated_df = flows.withColumn("is_usable", is_valid_flow(flows))
    return validated_df.groupBy("source_file", "capture_id").agg(
        F.count("*").alias("n_arrived"),
        F.count_if(~is_valid).alias("n_dropped"),
        F.count_if(is_valid).alias("n_stored"),
        F.count_if(is_valid & (to_binary_label("raw_label") == 1)).alias("n_attack"),
        F.max(F.when(is_valid, F.col("fwd_header_length"))).alias("max_header_length"),
    )


def _count_rejected_rows(df: DataFrame) -> DataFrame:
    capture_id = F.col("capture_id") if "capture_id" in df.columns else F.lit(None)
    return df.groupBy(
        "source_file", capture_id.try_cast("bigint").alias("capture_id")
    ).agg(F.count("*").alias("n_arrived"), F.count("*").alias("n_rejected"))


def _build_ledger(file_groups: Sequence[_FileGroup], flows: DataFrame) -> DataFrame:
    """Build the audit ledger with one row per file and capture. Empty files also get a row."""
    spark = flows.sparkSession
    empty_ledger = create_small_dataframe(spark, [], _LEDGER_DDL)
    counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            _count_rejected_rows(group.rows)
            for group in file_groups
            if group.fault and group.rows is not None
        ),
        _count_accepted_rows(flows).withColumn("n_rejected", F.lit(0)),
    )
    statuses = (
        (path, group.fault, list(group.faulty_columns))
        for group in file_groups
        for path in group.paths
    )
    status_df = create_small_dataframe(
        spark, statuses, f"source_file string, {_FAULT_DDL}"
    )
    return (
        status_df.join(counts, "source_file", "left")
        .fillna(0, _COUNTS)
        .to(empty_ledger.schema)
    )


def start_ingestion(
    path_stream: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Append valid rows from the files in ``path_stream`` to ``flows``, without deduplicating.

    Columns are matched by standardised name and widened to the standard schema; extra columns are
    dropped. An entire file is rejected if it is not Parquet, if a column is missing, duplicated or
    a string instead of numeric, or if a value does not fit the target type. Rejections do not stop
    the stream, and ``files`` records the status of every file.
    """
    spark = path_stream.sparkSession
    empty_flows = create_small_dataframe(
        spark, [], f"source_file string, {FLOW_SCHEMA.toDDL()}"
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_set = listing.list_named_files(
            spark, [path for (path,) in batch_df.collect()]
        )
        schema_groups = listing.FileSchemas(file_set).members().values()
        results = map_concurrently(
            spark, lambda paths: list(_validate_files(file_set, paths)), schema_groups
        )
        file_groups = [group for result in results for group in result]

        accepted_dfs = [group.rows for group in file_groups if not group.fault]
        flows = conform.union_flows(accepted_dfs or [empty_flows], empty_flows.schema)
        tables = {
            "flows": drop_invalid_flows(flows).drop("source_file"),
            "files": _build_ledger(file_groups, flows),
        }
        write_tables(
            {f"{name}/batch={batch_id}": table for name, table in tables.items()},
            output,
        )

    return for_each_batch(
        path_stream, ingest_batch, f"{output}/progress/ingestion", drain
    )


def read_ingested_flows(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows ingested so far, in the standard flow schema."""
    return spark.read.parquet(f"{output}/flows").drop("batch")


def read_file_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read the audit ledger: row counts and any ``fault`` per ``source_file`` and capture."""
    return spark.read.parquet(f"{output}/files")


def ingestion_totals(ledger: DataFrame, *group_by: Column | str) -> DataFrame:
    """Aggregate the ledger across files, for example by exporter and capture."""
    sums = (F.sum(name).alias(name) for name in _COUNTS)
    max_header_length = F.max("max_header_length").alias("max_header_length")
    return (
        ledger.filter("n_arrived > 0").groupBy(*group_by).agg(*sums, max_header_length)
    )
