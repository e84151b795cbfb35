"""List the Parquet files in a table or folder and group them by schema.

Spark lists the files in the JVM and returns a DataFrame. If all files share a read schema, the
table is scanned by its root path, avoiding per-file calls and collecting the listing to the driver.
"""

from __future__ import annotations

import logging
import math
import posixpath
import re
import urllib.parse
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from hashlib import sha256

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_schema
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve import files
from flowsieve.runtime import materialize, create_small_dataframe

_log = logging.getLogger(__name__)

# Up to this many files are opened individually, which is faster than starting Python workers.
_SMALL_LISTING_THRESHOLD = 16
_FOOTERS_PER_TASK = 200


def file_path() -> Column:
    """Return a ``path`` column with each row's URL-decoded source file path."""
    escaped_path = F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    return F.regexp_replace(F.url_decode(escaped_path), r"^(\w+):///", "$1:/").alias(
        "path"
    )


@dataclass(frozen=True)
class FileSet:
    """A set of Parquet files, with a ``listing`` of each file's ``path`` and the read options.

    ``partitions`` maps partition columns to their types. ``whole`` is an optional path or glob that
    matches all the files when read with ``options``. If ``in_order`` is set, the listing is in
    caller-specified order; otherwise files are ordered by path.
    """

    listing: DataFrame
    whole: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    partitions: dict[str, str] = field(default_factory=dict)
    in_order: bool = False

    def only(self, listing: DataFrame) -> FileSet:
        """Return a copy restricted to the files in ``listing``, keeping the partition columns."""
        return replace(self, listing=listing, whole=None)

    def scan(self, schema: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the given files with ``schema``, or all files if ``paths`` is omitted."""
        reader = self.listing.sparkSession.read.schema(schema).options(**self.options)
        return reader.parquet(
            *([self.whole] if paths is None else map(files.escape_glob, paths))
        )


def _discover_files(spark: SparkSession, pattern: str, **options: str) -> FileSet:
    files_df = spark.read.format("binaryFile").options(**options).load(pattern)
    size = F.col("length").alias("size")
    modified = F.unix_millis("modificationTime").alias("modified")
    listing = files_df.select(file_path(), size, modified)
    partitions_df = files_df.drop("path", "modificationTime", "length", "content")
    return FileSet(listing, pattern, options, dict(partitions_df.dtypes))


def list_named_files(spark: SparkSession, paths: Sequence[str]) -> FileSet:
    """Build a file set from fully qualified file paths, preserving their order."""
    return FileSet(
        create_small_dataframe(spark, zip(paths), "path string"), in_order=True
    )


def list_folder_files(spark: SparkSession, folder: str) -> FileSet:
    """List the top-level ``*.parquet`` files in a folder, with ``size`` and ``modified``."""
    root = files.get_qualified_path(spark, folder)
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
    recursive_listing = _discover_files(
        spark, files.escape_glob(root), **options
    ).listing
    return FileSet(
        recursive_listing.filter(F.regexp_replace("path", "/[^/]*$", "") == root)
    )


def list_table_files(spark: SparkSession, path: str) -> FileSet:
    """Recursively list a table's files, regardless of extension, with ``size`` and ``modified``.

    ``path`` is a file, folder or glob pattern. Spark ignores names that start with a dot or an
    underscore, which excludes marker files, checksums and uncommitted output.
    """
    pattern = files.escape_glob(path) if files.exists(spark, path) else path
    all_files = _discover_files(spark, pattern, recursiveFileLookup="true")
    if not files.is_directory(spark, path) or not files.count_glob_matches(
        spark, path, "[^._]*=*"
    ):
        return all_files
    partitioned_files = _discover_files(spark, pattern, basePath=path)
    if partitioned_files.listing.count() != all_files.listing.count():
        raise ValueError(
            f"{path} has files outside its partition folders, which Spark would skip"
        )
    return partitioned_files


def _with_schema_fingerprints(listing: DataFrame) -> DataFrame:
    """Add a ``layout`` fingerprint to each ``path``, shared only by files with equal schemas.

    Executors read only the Parquet footers.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system_cache = {}

        def fingerprint_schema(path: str) -> str | None:
            folder, name = posixpath.split(path)
            try:
                if folder not in file_system_cache:
                    uri = urllib.parse.quote(
                        re.sub(r"^s3[an]:", "s3:", folder), safe="/:@"
                    )
                    file_system_cache[folder] = FileSystem.from_uri(uri)
                file_system, base_path = file_system_cache[folder]
                schema = read_schema(f"{base_path}/{name}", filesystem=file_system)
            except (OSError, pa.ArrowException):
                return None
            return sha256(schema.remove_metadata().serialize()).hexdigest()

        for batch in batches:
            fingerprints = [
                fingerprint_schema(path) for path in batch.column("path").to_pylist()
            ]
            yield batch.append_column("layout", pa.array(fingerprints, pa.string()))

    repartitioned_df = listing.repartition(
        math.ceil(listing.count() / _FOOTERS_PER_TASK)
    )
    fingerprints_df = materialize(
        repartitioned_df.mapInArrow(fingerprint_batches, "path string, layout string")
    )
    if n_unreadable := fingerprints_df.filter("layout IS NULL").count():
        _log.warning(
            "Arrow cannot open %d files, so Spark reads each footer in a job",
            n_unreadable,
        )
    return fingerprints_df.withColumn("layout", F.coalesce("layout", "path"))


class FileSchemas:
    """Files grouped by schema. ``samples`` holds one representative path per group."""

    def __init__(self, file_set: FileSet) -> None:
        paths_df = file_set.listing.select("path")
        self.samples = [path for (path,) in paths_df.take(_SMALL_LISTING_THRESHOLD + 1)]
        self._described = None
        if len(self.samples) > _SMALL_LISTING_THRESHOLD:
            self._described = _with_schema_fingerprints(paths_df)
            self._sample_of = dict(
                self._described.groupBy("layout").agg(F.min("path")).collect()
            )
            self.samples = sorted(self._sample_of.values())
        elif not file_set.in_order:
            self.samples.sort()

    def members(self) -> dict[str, list[str]]:
        """Map each sample path to the files in its group. Only this method collects a row per file."""
        pairs = zip(self.samples, self.samples)
        if self._described is not None:
            pairs = (
                (path, self._sample_of[fingerprint])
                for path, fingerprint in self._described.collect()
            )
        paths_by_sample = {sample_path: [] for sample_path in self.samples}
        for path, sample_path in sorted(pairs):
            paths_by_sample[sample_path].append(path)
        return paths_by_sample


def read_column_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Return a mapping of column names to types for one file, in schema order."""
    return dict(spark.read.parquet(files.escape_glob(path)).dtypes)
