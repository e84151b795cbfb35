"""Sort-based exact deduplication using only built-in expressions.

Texts are range-partitioned evenly by their bytes, using sampled boundaries. Spark's external sort
makes equal texts adjacent within each partition, and a full byte comparison with the previous row
detects where each group starts. Equality never depends on a hash.

A boundary may fall between rows with the same text, so a skewed group can span as many partitions
as it needs. The first rows from those partitions are then compared with each other in the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowsieve.llm.frames import (
    array_literal,
    bucket_index,
    sample_range_bounds,
    salt_hash,
    text_bytes,
    unpack_row,
    pack_row,
)
from flowsieve.runtime import store

KeepStrategy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_SPLITTER_BYTES = 16


def unchanged(text: Column) -> Column:
    """Return the text as is, so only identical texts match."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase and trim the text, collapsing runs of ASCII whitespace to a single space."""
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def _place(content: Column) -> Column:
    """Build a short range key that sorts by byte prefix, with a hash to spread shared prefixes."""
    prefix = F.substring(content, 1, _SPLITTER_BYTES)
    return F.concat(F.hex(prefix), F.lit(" "), F.hex(F.xxhash64(content)), F.lit(" "))


def _id_sort_order(keep: KeepStrategy) -> Column:
    return {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]("id")


def _mark_run_heads(
    docs: DataFrame, keep: KeepStrategy, normalise: Normaliser, key: str, text: str
) -> DataFrame:
    """Range-partition and sort rows, flagging the first of each run of equal texts as ``is_head``.

    If a run may cross a partition boundary, its first row also gets its bytes as ``cut_content``.
    """
    rows = docs.select(pack_row())
    row_id = F.col("row")[key]
    normalised = text_bytes(normalise(F.col("row")[text]))
    range_key = F.concat(_place(normalised), F.hex(salt_hash(row_id)))
    bounds = sample_range_bounds(rows, range_key)
    partitioned = (
        rows.withColumn("slice", bucket_index(bounds, range_key, "string"))
        .repartitionById(len(bounds) + 1, "slice")
        .withColumns({"content": normalised, "id": row_id})
    )
    content = F.col("content")
    bounds_array = array_literal(bounds, "string")
    window = Window.partitionBy("slice").orderBy(content, _id_sort_order(keep))
    marked = partitioned.withColumns(
        {
            "is_head": ~content.eqNullSafe(F.lag(content).over(window)),
            "position": F.row_number().over(window),
        }
    )
    lower, upper = (F.get(bounds_array, F.col("slice") + offset) for offset in (-1, 0))
    on_boundary = lower.startswith(_place(content)) | upper.startswith(_place(content))
    return marked.withColumn(
        "cut_content", F.when(F.col("is_head") & on_boundary, content)
    )


def _split_run_window(keep: KeepStrategy) -> WindowSpec:
    """Return a window over a text's run heads (at most one per partition). The first is kept."""
    return Window.partitionBy("cut_content").orderBy(_id_sort_order(keep), "slice")


def _assign_runs(marked: DataFrame) -> DataFrame:
    """Assign each row its partition-local ``run``, with that run's first id and size."""
    heads = F.when(F.col("is_head"), F.struct("position", F.col("id").alias("keep_id")))
    window = Window.partitionBy("slice").orderBy("position")
    with_head = marked.withColumn("head", F.last(heads, ignorenulls=True).over(window))
    return with_head.select(
        *("row", "id", "slice", "is_head", "cut_content", "head.keep_id"),
        F.struct("slice", "head.position").alias("run"),
        F.count("*")
        .over(Window.partitionBy("slice", "head.position"))
        .alias("group_size"),
    )


def _merge_split_runs(runs: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Merge runs split across partitions. At two per boundary, they are safe to broadcast."""
    group_stats = F.struct(
        F.first("id").over(_split_run_window(keep)).alias("keep_id"),
        F.sum("group_size").over(Window.partitionBy("cut_content")).alias("group_size"),
        (F.row_number().over(_split_run_window(keep)) == 1).alias("leads"),
    )
    split_runs = runs.filter(F.isnotnull("cut_content")).select(
        "run", group_stats.alias("whole")
    )
    return runs.join(F.broadcast(split_runs), "run", "left").withColumns(
        {
            "keep_id": F.coalesce("whole.keep_id", "keep_id"),
            "group_size": F.coalesce("whole.group_size", "group_size"),
            "kept": F.col("is_head") & F.coalesce("whole.leads", F.lit(True)),
        }
    )


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = unchanged,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row and drop the text column.

    Among rows whose full texts match after ``normalise``, the one with the smallest or largest id
    is kept. Null text is treated as empty. Exactly one row per group is kept, even with duplicate
    rows or tied ids; a null id is kept only if its group has no other. Result columns overwrite
    input columns of the same name, and empty input returns no rows. The texts are shuffled once.
    """
    metadata = F.struct(
        *(F.col("row")[name].alias(name) for name in docs.drop(text).columns)
    )
    marked = _mark_run_heads(docs, keep, normalise, key, text).withColumn(
        "row", metadata
    )
    return unpack_row(
        _merge_split_runs(store(_assign_runs(marked)), keep),
        "keep_id",
        "group_size",
        "kept",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = unchanged,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with all input columns unchanged."""
    heads = _mark_run_heads(docs, keep, normalise, key, text).filter("is_head")
    on_boundary = F.isnotnull("cut_content")
    ranked = heads.filter(on_boundary).withColumn(
        "part", F.row_number().over(_split_run_window(keep))
    )
    # Both sides of the union reuse one shuffle, which is cheaper than storing the texts again.
    return unpack_row(heads.filter(~on_boundary)).union(
        unpack_row(ranked.filter("part = 1"))
    )
