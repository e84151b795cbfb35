"""Upserts into plain Parquet, for clusters without a transactional table format.

Each upsert writes only its own rows to a new folder, then commits a small manifest listing the
table's folders. An interrupted write has no manifest, so it is never visible to readers. Files
are never deleted, so concurrent reads are safe.

All folders use the same bucketing on the key. This co-locates all versions of a key in one task,
so reads and lookups never shuffle stored rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve import files
from flowsieve.functions.rows import to_struct, quote
from flowsieve.runtime import is_local_mode, get_shuffle_partitions

# Tiered compaction: every 8th commit merges the last 8 folders, every 64th merges the last 8 of
# those, and so on. The folder count and write amplification both grow logarithmically.
_COMPACTION_FACTOR = 8


class KeyedTable:
    """A single-writer table with one row per key and versions numbered from 0.

    The current row for a key is the latest by the ``order`` columns, with ties broken by version.
    Keys must be non-null. The first commit fixes the bucket count: one per shuffle partition on a
    cluster, or one per core in local mode.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._key = list(key)
        self._order = list(order)
        self._path = files.get_qualified_path(spark, path)

    def version(self) -> int:
        """Return the latest version, or -1 before the first commit."""
        return files.count_sequential_files(self._spark, self._manifest_path) - 1

    def read(self, changed_after: int = -1) -> DataFrame:
        """Return the latest row per key across all versions, or those after ``changed_after``."""
        manifest = self._manifest()
        folders = [
            entry for entry in manifest["folders"] if entry["version"] > changed_after
        ]
        df = self._scan(manifest, folders or manifest["folders"][-1:])
        df = df.filter(F.col("_version") > changed_after)
        return (self._current(df) if len(folders) > 1 else df).drop("_version")

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, shuffling only the lookup keys."""
        return self.read().join(
            keys_df.select(self._key).hint("shuffle_hash"), self._key, "left_semi"
        )

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert rows with unique keys and return whether a new version was committed.

        Repeating the latest version is a no-op. Pass the streaming batch ID as ``version`` for
        exactly-once writes across restarts. A stream that has lost its checkpoint fails.
        """
        latest_version = self.version()
        if version == latest_version:
            return False
        if version != latest_version + 1:
            raise ValueError(
                f"{self._path} is at version {latest_version} and cannot take {version}"
            )

        df = df.withColumn("_version", F.lit(version).cast("bigint"))
        manifest = self._manifest() if version else self._first_manifest(df)
        table_schema = StructType.fromJson(manifest["schema"])
        mismatched_columns = set(df.dtypes) ^ {
            (f.name, f.dataType.simpleString()) for f in table_schema
        }
        if mismatched_columns:
            raise ValueError(
                f"the rows differ from {self._path} in columns {sorted(mismatched_columns)}"
            )

        folders = manifest["folders"]
        folders.append(self._write(manifest, df, version))
        n_commits = version + 1
        while n_commits % _COMPACTION_FACTOR == 0:
            compacted_df = self._current(
                self._scan(manifest, folders[-_COMPACTION_FACTOR:])
            )
            folders[-_COMPACTION_FACTOR:] = [
                self._write(manifest, compacted_df, version)
            ]
            n_commits //= _COMPACTION_FACTOR

        files.write_text_atomically(
            self._spark, self._manifest_path(version), json.dumps(manifest)
        )
        return True

    def _current(self, df: DataFrame) -> DataFrame:
        """Keep the latest row per key, aggregating only ordering columns to avoid a full-row sort."""
        current_version = F.max(to_struct([*self._order, "_version"]))[
            "_version"
        ].alias("_winner")
        duplicate_keys_df = (
            df.groupBy(self._key)
            .agg(current_version, F.count("*").alias("_n"))
            .filter("_n > 1")
        )
        joined_df = df.join(duplicate_keys_df.hint("shuffle_hash"), self._key, "left")
        current_df = joined_df.filter("_winner IS NULL OR _winner = _version")
        return current_df.selectExpr(*map(quote, df.columns))

    def _manifest_path(self, version: int) -> str:
        return f"{self._path}/versions/{version}.json"

    def _first_manifest(self, df: DataFrame) -> dict:
        spark = self._spark
        local_parallelism = (
            is_local_mode(spark) and spark.sparkContext.defaultParallelism
        )
        n_buckets = local_parallelism or get_shuffle_partitions(spark)
        return {"schema": df.schema.jsonValue(), "buckets": n_buckets, "folders": []}

    def _manifest(self) -> dict:
        version = self.version()
        if version < 0:
            raise FileNotFoundError(f"nothing has been written to {self._path} yet")
        manifest = json.loads(
            files.read_text(self._spark, self._manifest_path(version))
        )
        if "buckets" not in manifest:
            raise ValueError(
                f"{self._path} has no buckets; rebuild it in a new output folder"
            )
        return manifest

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
        """
        table_name = f"flowsieve_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _scan(self, manifest: dict, folders: Sequence[dict]) -> DataFrame:
        table_schema = StructType.fromJson(manifest["schema"])
        ddl = ", ".join(
            f"{quote(f.name)} {f.dataType.simpleString()}" for f in table_schema
        )
        folder_names = ",".join(entry["name"] for entry in folders)
        location = f"{self._path}/data/{{{folder_names}}}"
        with self._catalog_entry() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({ddl}) USING parquet LOCATION {location!r} CLUSTERED BY"
                f" ({', '.join(map(quote, self._key))}) INTO {manifest['buckets']} BUCKETS"
            )
            return self._spark.table(table_name)

    def _write(self, manifest: dict, df: DataFrame, version: int) -> dict:
        folder = f"{version}-{uuid4().hex}"
        n_buckets = manifest["buckets"]
        writer = df.repartition(n_buckets, *self._key).write.bucketBy(
            n_buckets, *self._key
        )
        with self._catalog_entry() as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=f"{self._path}/data/{folder}"
            )
        return {"name": folder, "version": version}
