"""Execution helpers for shared storage, checkpointing, caching and concurrent Spark jobs."""

from __future__ import annotations

import io
import math
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve import files
from flowsieve.functions.rows import quote

Item = TypeVar("Item")
Result = TypeVar("Result")

_PACKAGE = Path(__file__).parent
_SHIP_PACKAGE_LOCK = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def _get_local_folder(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = f"{Path(tempfile.gettempdir()).as_uri()}/flowsieve-{uuid4().hex}"
    files.create_temp_directory(spark, folder)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured_dir or _get_local_folder(spark))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique subfolder of the shared folder that lasts until the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"
    files.create_temp_directory(spark, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder.

    Subsequent reads return the same rows, partitioning and order even after executor loss.
    Bagging and slicing by partition ID depend on this.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def limit_partition_size(df: DataFrame, max_rows: int) -> DataFrame:
    """Repartition ``df`` so that no partition exceeds roughly ``max_rows`` rows.

    Return ``df`` unchanged if its partitions are small enough. Otherwise, repartition it
    round-robin, which balances even identical rows, and checkpoint it with :func:`materialize`.
    """
    partition_sizes = df.groupBy(F.spark_partition_id()).count()
    n_partitions, n_rows, largest_size = partition_sizes.agg(
        F.count("*"), F.sum("count"), F.max("count")
    ).first()
    if n_partitions == 0 or largest_size <= max_rows:
        return df
    repartitioned_df = df.repartition(max(n_partitions, math.ceil(n_rows / max_rows)))
    # Seeded sampling depends on row order, which is nondeterministic after a shuffle.
    return materialize(
        repartitioned_df.sortWithinPartitions(F.xxhash64(*map(quote, df.columns)))
    )


def store(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and read it back.

    Unlike :func:`materialize`, this allows column and partition pruning, but does not preserve
    row order or the original partitioning.
    """
    spark = df.sparkSession
    table_path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.partitionBy(*partition_by).parquet(table_path)
    return spark.read.schema(df.schema).parquet(table_path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, unless it was already submitted as a zip."""
    zip_name = f"{_PACKAGE.name}.zip"
    with _SHIP_PACKAGE_LOCK:
        is_shipped = any(
            path.endswith(f"/{zip_name}") for path in spark.sparkContext.listFiles
        )
        if is_shipped or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        path = f"{create_scratch_folder(spark, 'code')}/{zip_name}"
        files.publish(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model parameters, preserving order."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 4,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Model fitting runs short stages with idle time between them, so concurrent fits improve
    executor utilisation. The threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
