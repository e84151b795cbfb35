"""Locate the standard tables in a data folder, where each is stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.schema import FLOW_SCHEMA
from flowsieve.sources.captures import read_captures

CAPTURE_TABLES = ("flows", "flows_narrow", "syn_flows")


class DataFolder:
    """A folder containing the standard tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self._folder}/{name}.parquet"

    def paths(self, *names: str) -> list[str]:
        """Return the paths of the given tables."""
        return [self.path(name) for name in names]

    def read(self, name: str) -> DataFrame:
        """Read a table, preserving its stored types and column order."""
        return self._spark.read.parquet(self.path(name))

    def all_captures(self) -> DataFrame:
        """Return the union of the three labelled tables, conformed to the standard flow schema."""
        return read_captures(self._spark, self.paths(*CAPTURE_TABLES), FLOW_SCHEMA)
