"""Deterministic train/test splits, samples and row limits.

Each takes a ``key``: the column that determines a row's pseudorandom value. With ``key=None`` the
row's features are used instead, which requires no IDs and keeps identical flows together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.draws import (
    DEFAULT_SEED,
    uniform_from_content,
    uniform_from_key,
)
from flowsieve.schema import feature_columns

TRAIN_TEST_WEIGHTS = (0.8, 0.2)


def _uniform_from_column(
    flows: DataFrame, key: str | None, purpose: str, seed: int
) -> Column:
    if key is None:
        return uniform_from_content(
            flows, sorted(feature_columns(flows)), purpose, seed
        )
    return uniform_from_key(F.col(key), purpose, seed)


def assign_split(
    flows: DataFrame,
    weights: tuple[float, float] = TRAIN_TEST_WEIGHTS,
    seed: int = DEFAULT_SEED,
    key: str | None = "flow_id",
) -> DataFrame:
    """Add ``side`` ('train' or 'test'). The split is unstratified and stable as rows are added."""
    train_weight, test_weight = weights
    if min(weights) < 0 or train_weight + test_weight == 0:
        raise ValueError(f"weights must not be negative or both 0, got {weights}")
    is_train = _uniform_from_column(flows, key, "split", seed) < train_weight / (
        train_weight + test_weight
    )
    return flows.withColumn("side", F.when(is_train, "train").otherwise("test"))


def get_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a DataFrame with a ``side`` column."""
    return split_df.filter(F.col("side") == "train"), split_df.filter(
        F.col("side") == "test"
    )


def count_train_test(split_df: DataFrame) -> tuple[int, int]:
    """Count the training and test rows of a DataFrame with a ``side`` column."""
    side = F.col("side")
    return tuple(
        split_df.agg(F.count_if(side == "train"), F.count_if(side == "test")).first()
    )


def split_train_test(
    flows: DataFrame,
    weights: tuple[float, float] = TRAIN_TEST_WEIGHTS,
    seed: int = DEFAULT_SEED,
    key: str | None = "flow_id",
) -> tuple[DataFrame, DataFrame]:
    """Split flows into training and test sets without a sort or a shuffle."""
    train, test = get_train_test(assign_split(flows, weights, seed, key))
    return train.drop("side"), test.drop("side")


def sample_flows(
    flows: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    key: str | None = "flow_id",
    purpose: str = "sample",
) -> DataFrame:
    """Return a Bernoulli sample. Samples with the same purpose and seed are nested subsets."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, got {fraction}")
    return flows.filter(_uniform_from_column(flows, key, purpose, seed) < fraction)


def sample_at_most(
    flows: DataFrame, n: int, seed: int = DEFAULT_SEED, key: str | None = "flow_id"
) -> DataFrame:
    """Uniformly sample up to ``n`` rows by taking the lowest random draws, ranked in ``place``.

    A plain top-n would send ``n`` rows from every partition to one task. Instead, a histogram of
    the draws with power-of-two buckets gives a threshold that keeps at most about ``2n`` rows.
    This reads the input twice, so it should be materialised.
    """
    with_draw = flows.withColumn("draw", _uniform_from_column(flows, key, "cap", seed))
    bit_length = F.length(F.bin((F.col("draw") * 2.0**32).cast("bigint")))
    threshold, cumulative_count = 0.0, 0
    for bits, count in sorted(with_draw.groupBy(bit_length).count().collect()):
        if cumulative_count < n:
            threshold = 2.0 ** (bits - 32)
            cumulative_count = cumulative_count + count
    sort_columns = ["draw"] if key is None else ["draw", key]
    sample = with_draw.filter(F.col("draw") < threshold).orderBy(*sort_columns).limit(n)
    return sample.withColumn(
        "place", F.row_number().over(Window.orderBy(*sort_columns))
    ).drop("draw")
