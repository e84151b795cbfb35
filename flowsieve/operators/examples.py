"""Convert raw flows to examples: a narrow table of feature vectors for model training."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from flowsieve.operators.cleaning import clean_flows
from flowsieve.operators.features import assemble_features
from flowsieve.operators.labels import label_attacks
from flowsieve.operators.sampling import assign_split
from flowsieve.runtime import store


def _store_examples(labelled: DataFrame, partitions: Mapping[str, Column]) -> DataFrame:
    examples = assign_split(assemble_features(labelled)).withColumns(dict(partitions))
    partition_cols = ["side", *partitions]
    # Bagging samples by row position, and row order after a shuffle is nondeterministic.
    sort_cols = [name for name in ("flow_id", "raw_label") if name in examples.columns]
    return store(
        examples.sortWithinPartitions(*partition_cols, *sort_cols), partition_cols
    )


def to_examples(labelled: DataFrame) -> DataFrame:
    """Add a split (``side``) and a ``features`` vector to valid, labelled flows and store them.

    Each fit scans its input several times and an experiment runs several fits, so storing the
    result avoids repeated loading, cleaning and vector assembly. The table is Parquet partitioned
    by ``side``, so counts skip the vectors and fits skip the test rows. Rows are rebalanced by id,
    so training parallelism depends on the data size rather than the number of input files.
    """
    return _store_examples(labelled.hint("rebalance", "flow_id"), {})


def build_attack_examples(flows: DataFrame, **partitions: Column) -> DataFrame:
    """Clean raw flows, label them normal or attack, and store them as :func:`to_examples` does.

    ``partitions`` defines additional partition columns that readers can use for partition pruning.
    """
    return _store_examples(label_attacks(clean_flows(flows)), partitions)
