"""Jobs that prepare raw captures for training."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve import files
from flowsieve.functions.rows import FINGERPRINT_FORMAT, fingerprint
from flowsieve.operators import cleaning, features
from flowsieve.operators.conform import to_storage_layout
from flowsieve.operators.examples import build_attack_examples
from flowsieve.operators.sampling import get_train_test
from flowsieve.runtime import materialize
from flowsieve.sources.captures import read_captures, read_file_sets
from flowsieve.sources.keyed_table import KeyedTable
from flowsieve.sources.listing import FileSet, list_table_files
from flowsieve.sources.reports import write_partitioned, write_table, write_tables

_log = logging.getLogger(__name__)


def prepare(spark: SparkSession, inputs: Sequence[str], output: str) -> DataFrame:
    """Clean, label, scale and split captures, and store the result for later training.

    Writes ``examples/side=train`` and ``examples/side=test``, the feature order and standard
    deviations to ``scaler``, and per-stage row counts to ``counts``. The scaler is fitted on the
    train and test splits combined.
    """
    flows = read_captures(spark, inputs)
    examples = build_attack_examples(flows)
    scaler = features.fit_scaler(examples)
    scaled_df = features.scale_features(examples, scaler).select(
        "flow_id",
        "raw_label",
        "label",
        "side",
        vector_to_array("features").alias("features"),
    )
    written_df = write_partitioned(
        scaled_df, f"{output}/examples", "side", ["train", "test"]
    )
    train, test = get_train_test(written_df)
    stages = {"loaded": flows, "cleaned": written_df, "train": train, "test": test}
    counts = cleaning.count_rows_by_stage(stages)
    write_tables(
        {"scaler": features.scaler_table(examples, scaler), "counts": counts}, output
    )
    return written_df.select(scaled_df.columns)


def quarantine(spark: SparkSession, inputs: Sequence[str], output: str) -> DataFrame:
    """Quarantine flows that are invalid for training, keeping the full record and the reason.

    Writes ``flows/outcome=accepted`` and ``flows/outcome=quarantined`` in a single pass, reconciles
    their total row count with the input, and returns the quarantined flows.
    """
    flows = read_captures(spark, inputs)
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    tagged_df = cleaning.diagnose_flows(flows).withColumn("outcome", outcome)
    written_df = write_partitioned(
        tagged_df, f"{output}/flows", "outcome", ["accepted", "quarantined"]
    )
    counts = dict(
        cleaning.count_rows_by_stage({"read": flows, "written": written_df}).collect()
    )
    if counts["read"] != counts["written"]:
        raise RuntimeError(
            f"accepted and quarantined rows do not add up to the input: {counts}"
        )
    return written_df.filter(F.col("outcome") == "quarantined").drop("outcome")


def _merge_with_existing(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge incoming flows with existing rows that have the same fingerprint.

    Sums ``n_copies``, preserves the existing ``first_source`` and keeps the ids of the row with
    the smaller ``flow_id``.
    """
    id_cols = [
        name for name in ("flow_id", "capture_id") if name in incoming_df.columns
    ]
    lookup_df = existing_df.select(
        "fingerprint", F.struct(*id_cols, "n_copies", "first_source").alias("old")
    )
    keep_old_ids = F.col("old.flow_id") <= F.col("flow_id")
    updates = {
        **{
            name: F.when(keep_old_ids, F.col("old")[name]).otherwise(F.col(name))
            for name in id_cols
        },
        "n_copies": F.col("n_copies") + F.zeroifnull("old.n_copies"),
        "first_source": F.coalesce("old.first_source", "first_source"),
    }
    return (
        incoming_df.join(lookup_df, "fingerprint", "left")
        .withColumns(updates)
        .drop("old")
    )


def _build_file_manifest(
    spark: SparkSession, file_set: FileSet, path: str, load_name: str | None
) -> DataFrame:
    """Build a load's file manifest, keyed by ``identity`` with a ``stamp`` for change detection."""
    if load_name is None:
        file_key = F.col("path")
        signature = F.concat_ws(" bytes of ", "size", "modified")
    else:
        relative_path = F.replace("path", F.lit(files.get_qualified_path(spark, path)))
        file_key = F.concat(F.lit(f"load {load_name}"), relative_path)
        signature = F.concat("size", F.lit(" bytes"))
    return file_set.listing.withColumns({"identity": file_key, "stamp": signature})


def _filter_unprocessed_files(
    manifest: DataFrame, load_log_path: str, version: int
) -> DataFrame:
    """Return the files not yet processed as of ``version``. Raise if a processed file changed."""
    if version < 0:
        return manifest
    processed_files = manifest.sparkSession.read.parquet(load_log_path).filter(
        F.col("version") <= version
    )
    signatures = processed_files.select("identity", F.col("stamp").alias("applied"))
    unmatched_files = manifest.join(
        processed_files, ["path", "size", "modified"], "anti"
    )
    joined_df = materialize(unmatched_files.join(signatures, "identity", "left"))
    if changed_file := joined_df.filter("stamp <> applied").first():
        raise ValueError(
            f"{changed_file.path} has changed since it was merged; give it a new path or load name"
        )
    return joined_df.filter("applied IS NULL").drop("applied")


def merge_captures(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    load_names: Sequence[str] = (),
) -> DataFrame:
    """Upsert new captures into the ``clean_flows`` table, with one load per input.

    New flows are inserted. Existing flows have ``n_copies`` incremented and keep their smallest id
    and ``first_source``, the name of the first load that contained them. Only inserted and updated
    rows are written, stored features are not read, and no stored row is shuffled.

    Each file is processed once and recorded in ``loads``, so the job can run incrementally on the
    same directory. It fails if a recorded file's size or modification time has changed. With
    ``load_names`` (one per input), files are identified by load name, relative path and size, so
    a load is still recognised after being moved or copied.
    """
    if load_names and len(load_names) != len(inputs):
        raise ValueError("there must be one load name for each input")
    files.ensure_state_format(spark, f"{output}/clean_flows", FINGERPRINT_FORMAT)
    table = KeyedTable(spark, f"{output}/clean_flows", key=["fingerprint"])
    for input_path, load_name in zip_longest(inputs, load_names):
        file_set = list_table_files(spark, input_path)
        version = table.version() + 1
        manifest = _build_file_manifest(spark, file_set, input_path, load_name)
        new_files = _filter_unprocessed_files(manifest, f"{output}/loads", version - 1)
        n_new_files = new_files.count()
        _log.info("%s has %d new files", input_path, n_new_files)
        if not n_new_files:
            continue
        source_name = load_name or posixpath.basename(
            input_path.rstrip("/")
        ).removesuffix(".parquet")
        flows = cleaning.clean_flows(
            to_storage_layout(read_file_sets([file_set.only(new_files)]))
        )
        merge_key = fingerprint(flows, cleaning.dedup_key_columns(flows))
        incoming_df = flows.withColumns(
            {"fingerprint": merge_key, "first_source": F.lit(source_name)}
        )
        if version > 0:
            incoming_df = materialize(incoming_df)
            incoming_df = _merge_with_existing(incoming_df, table.lookup(incoming_df))
        # Load log entries only take effect once the table commits the corresponding version.
        write_table(new_files, f"{output}/loads/version={version}")
        table.upsert(incoming_df, version)
    return table.read().drop("fingerprint")
