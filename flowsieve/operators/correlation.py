"""Pearson correlations between all features, in one pass."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.numbers import total
from flowsieve.functions.rows import feature_array, name_at_index
from flowsieve.schema import feature_columns

_PARTIAL_DDL = (
    "a int, b int, n bigint, mean_a double, mean_b double, aa double, bb double, ab double,"
    " power_a int, power_b int"
)
_SMALLEST_DOUBLE = 5e-324


def _compute_partial_comoments(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute means and co-moments (sums of centred products) per partition and feature pair.

    One matrix product per Arrow batch replaces roughly 3,000 aggregate expressions. Batches
    are merged as in Chan, Golub and LeVeque, "Algorithms for computing the sample variance", 1983.
    Each feature is divided by a power of two close to its maximum absolute value, to prevent
    overflow and underflow in the products.
    """
    n_features = len(features)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n = 0
        origin = None
        exponent = np.frexp(np.full(n_features, _SMALLEST_DOUBLE))[1]
        mean = np.zeros(n_features)
        comoments = np.zeros((n_features, n_features))
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().reshape(-1, n_features)
            max_abs = np.abs(values).max(axis=0, initial=_SMALLEST_DOUBLE)
            prev_exponent = exponent
            exponent = np.maximum(exponent, np.frexp(max_abs)[1])
            scale = np.ldexp(1.0, prev_exponent - exponent)
            mean = mean * scale
            comoments = comoments * np.outer(scale, scale)
            # Subtract the first row so that a constant feature stays exactly 0.
            origin = values[0].copy() if origin is None else origin
            values = np.ldexp(values, -exponent) - np.ldexp(origin, -exponent)
            batch_mean = values.mean(axis=0)
            values -= batch_mean
            delta = batch_mean - mean
            batch_weight = len(values) / (n + len(values))
            comoments += values.T @ values + np.outer(delta, delta) * n * batch_weight
            mean += delta * batch_weight
            n += len(values)
        if n:
            a, b = (
                indices.astype("int32") for indices in np.triu_indices(n_features, k=1)
            )
            mean += np.ldexp(origin, -exponent)
            yield pa.RecordBatch.from_pydict(
                {
                    "a": a,
                    "b": b,
                    "n": np.full(len(a), n),
                    "mean_a": mean[a],
                    "mean_b": mean[b],
                    "aa": comoments[a, a],
                    "bb": comoments[b, b],
                    "ab": comoments[a, b],
                    "power_a": exponent[a],
                    "power_b": exponent[b],
                }
            )

    return flows.select(feature_array(features).alias("values")).mapInArrow(
        summarize_partition, _PARTIAL_DDL
    )


def feature_correlations(flows: DataFrame) -> DataFrame:
    """Compute pairwise feature correlations of finite flows; null if either feature is constant."""
    features = feature_columns(flows)
    last_index = len(features) - 1
    all_pairs = flows.sparkSession.range(0, last_index, numPartitions=1).selectExpr(
        "int(id) AS a", f"explode(sequence(int(id) + 1, {last_index})) AS b"
    )
    partials = _compute_partial_comoments(flows, features).unionByName(
        all_pairs, allowMissingColumns=True
    )

    # Each pair has one row per partition. Shift by an observed value so constants stay exactly 0.
    window = Window.partitionBy("a", "b")
    n = F.col("n")
    a, b = (
        2.0 ** (F.col(name) - F.max(name).over(window))
        for name in ("power_a", "power_b")
    )
    scales = {"mean_a": a, "mean_b": b, "aa": a * a, "bb": b * b, "ab": a * b}
    partials = partials.withColumns(
        {name: F.col(name) * scale for name, scale in scales.items()}
    )
    means = ("mean_a", "mean_b")
    shifted = partials.withColumns(
        {name: F.col(name) - F.min(name).over(window) for name in means}
    )
    centred = shifted.withColumns(
        {
            name: F.col(name)
            - F.sum(n * F.col(name)).over(window) / F.sum(n).over(window)
            for name in means
        }
    )
    delta_a, delta_b = map(F.col, means)
    norm_a = F.sqrt(F.sum(F.col("aa") + n * delta_a * delta_a))
    norm_b = F.sqrt(F.sum(F.col("bb") + n * delta_b * delta_b))
    corr = F.try_divide(F.sum(F.col("ab") + n * delta_a * delta_b), norm_a * norm_b)
    pairs = centred.groupBy("a", "b").agg(
        total(n).alias("n"),
        F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr).alias("correlation"),
    )
    return pairs.select(
        name_at_index(features, F.col("a")).alias("feature_a"),
        name_at_index(features, F.col("b")).alias("feature_b"),
        "n",
        "correlation",
    )
