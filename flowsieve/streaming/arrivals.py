"""Shared streaming utilities: file sources, deduplication and sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flowsieve.functions.rows import quote
from flowsieve.operators.conform import get_column_types
from flowsieve.runtime import is_local_mode
from flowsieve.session import get_unset_settings, temporary_settings
from flowsieve.sources.keyed_table import KeyedTable
from flowsieve.sources.listing import file_path

# State grows with the number of flows, so it must stay off the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Default for a missing column, for each type in the standard schemas. No sensor emits these values.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147480123",
    "bigint": "-9223372036854770123L",
    "double": "-1.2345678901234E-300D",
    "string": "'<no such column in this file>'",
    "timestamp": "TIMESTAMP'1902-03-04 05:06:07.890123Z'",
    "array<double>": "array(-1.2345678901234E-300D)",
}


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.options(maxFileAge="36500d", pathGlobFilter="*.parquet")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def read_arrivals(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the ``*.parquet`` files that arrive in ``input_dir``, oldest first.

    If a column of ``schema`` is missing or misnamed in a file, the stream fails with an error
    naming that file; replace it with a corrected file and resume. Spark would otherwise read the
    column as nulls, and cleaning would silently drop the whole file. To detect this, each column
    gets a sentinel default, and the first row of every file is checked for sentinels.
    """
    types = get_column_types(schema)
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS[dtype] for name, dtype in types.items()
    }
    read_schema = StructType()
    for field in schema:
        read_schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
    raw_df = (
        _create_stream_reader(spark, files_per_batch)
        .schema(read_schema)
        .parquet(input_dir)
    )

    checks = (
        f"if({quote(name)} <=> {value}, {name!r}, NULL)"
        for name, value in sentinels.items()
    )
    missing_columns = F.expr(f"concat_ws(', ', {', '.join(checks)})")
    # input_file_name is nondeterministic, so Spark cannot push other filters below this one.
    error_message = F.concat(
        F.input_file_name(), F.lit(" lacks the columns "), missing_columns
    )
    is_valid = (F.col("_metadata.row_index") > 0) | (missing_columns == "")
    validated_df = raw_df.where(
        F.when(is_valid, True).otherwise(F.raise_error(error_message))
    )
    # These no-op casts strip the default metadata so it does not leak into output tables.
    return validated_df.selectExpr(
        *(f"CAST({quote(n)} AS {types[n]}) AS {quote(n)}" for n in types)
    )


def read_arrival_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new ``*.parquet`` file in ``input_dir`` without opening it."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = (
        _create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(schema)
    )
    return reader.load(input_dir).select(file_path())


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key_columns``, however late the duplicates arrive. Keys must be non-null.

    Spark's streaming deduplication sends all rows with the same key to one task. To limit skew,
    duplicates within each Arrow batch are dropped before the shuffle, which reduces a hot key to
    one row per batch. Only a 128-bit hash of the key is sent to Python.
    """

    @F.pandas_udf("boolean")
    def is_first_in_batch(hashes: pd.DataFrame) -> pd.Series:
        return ~hashes.duplicated()

    hash_columns = (
        F.xxhash64(F.lit(seed), *key_columns).alias(f"half_{seed}") for seed in (1, 2)
    )
    prefiltered_df = stream.where(
        is_first_in_batch.asNondeterministic()(F.struct(*hash_columns))
    )
    return prefiltered_df.dropDuplicates(list(key_columns))


def state_partition_settings(num_partitions: int) -> dict[str, str]:
    """Return the setting for a new query's state partition count, which cannot change later."""
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, drain: bool
) -> StreamingQuery:
    if drain:
        writer = writer.trigger(availableNow=True)
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each batch commits every state partition, and Spark defaults to 200 of them.
        defaults.update(state_partition_settings(spark.sparkContext.defaultParallelism))
    # A query copies the session settings when it starts.
    with temporary_settings(spark, get_unset_settings(spark, defaults)):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def append_to_table(
    stream: DataFrame, path: str, checkpoint_dir: str, drain: bool
) -> StreamingQuery:
    """Start a query that appends every row exactly once to the Parquet table at ``path``."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return _start_query(stream.sparkSession, writer, checkpoint_dir, drain)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    drain: bool,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its ID."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, checkpoint_dir, drain)


def upsert_to_table(
    aggregated_df: DataFrame, table: KeyedTable, checkpoint_dir: str, drain: bool
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation after each batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # A replayed batch is already written, but must be consumed for Spark to update state.
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(aggregated_df, upsert_batch, checkpoint_dir, drain)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
