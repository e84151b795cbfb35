"""Write job results as Parquet tables, overwriting the previous run's output."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter

from flowsieve import files
from flowsieve.runtime import map_concurrently

_log = logging.getLogger(__name__)


def _check_not_overwriting_input(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    output_prefix = f"{files.get_qualified_path(spark, path)}/"
    for input_dir in {posixpath.dirname(unquote(uri)) for uri in df.inputFiles()}:
        if f"{files.get_qualified_path(spark, input_dir)}/".startswith(output_prefix):
            raise ValueError(f"writing {path} would replace the input in {input_dir}")


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that fully overwrites previous output at ``path``, but no other data."""
    _check_not_overwriting_input(df, path)
    files.claim_output_path(df.sparkSession, path)
    _log.info("writing %s", path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    create_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Write tables concurrently to ``<output>/<name>`` and read them back, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{output}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


def write_partitioned(
    df: DataFrame, path: str, column: str, partition_values: Sequence[str]
) -> DataFrame:
    """Write a table partitioned by ``column`` in a single pass and read it back.

    Partitions with no rows are written as empty tables, so each can always be read on its own.
    """
    spark = df.sparkSession
    create_overwrite_writer(df, path).partitionBy(column).parquet(path)
    for value in partition_values:
        if not files.exists(spark, f"{path}/{column}={value}"):
            df.drop(column).limit(0).write.parquet(f"{path}/{column}={value}")
    return spark.read.schema(df.schema).parquet(path)
