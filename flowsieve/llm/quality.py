"""Score document quality with a factorisation machine.

Each document is encoded as a sparse vector of hashed words, text statistics and hashed metadata.
Every feature has a linear weight and a latent factor vector, and pairwise interactions are the
dot products of those factors. The sum over all pairs is half of (square of the sum - sum of the
squares), so scoring is linear in document length (Rendle, "Factorization machines", 2010).
"""

from __future__ import annotations

import logging
import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flowsieve.llm.frames import text_bytes
from flowsieve.llm.texts import RaggedArray, hash_words, shingle_sets, make_text_udf
from flowsieve.operators.joins import broadcast_if_small
from flowsieve.runtime import materialize

_log = logging.getLogger(__name__)

MIN_SCORE = 0.7

# Byte classes whose relative frequencies are used as text statistics.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    bytes(range(0x80, 0x100)),
)
_N_STATISTICS = len(_BYTE_CLASSES) + 6
# Each statistic is encoded as piecewise-linear ramp features to allow non-linear effects.
_RAMPS_PER_STATISTIC = 8

# Feature vector layout: bias, ramp features, metadata buckets, word buckets.
_METADATA_BUCKETS = 1 << 12
_WORD_BUCKETS = 1 << 16
_METADATA_FEATURE_OFFSET = 1 + _N_STATISTICS * _RAMPS_PER_STATISTIC
_WORD_FEATURE_OFFSET = _METADATA_FEATURE_OFFSET + _METADATA_BUCKETS

_ROWS_PER_STEP, _MIN_STEPS_PER_PASS = 16, 150
_LEARNING_RATE, _WEIGHT_DECAY = 0.1, 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. ``parameters`` has one row per feature: its weight, then its factors."""

    parameters: np.ndarray
    metadata: tuple[str, ...]
    n_trained: int


def _compute_text_statistics(
    texts: RaggedArray, words: RaggedArray, word_counts: RaggedArray
) -> np.ndarray:
    """Compute character, length and repetition statistics in [0, 1] for each text."""
    n_bytes = np.maximum(texts.sizes, 1)
    n_words = np.maximum(words.sizes, 1)
    histogram = np.array([np.bincount(text, minlength=256) for text in texts])
    adjacent_repeats = [np.count_nonzero(row[1:] == row[:-1]) for row in words]
    statistics = [
        *(
            np.sqrt(histogram[:, list(byte_class)].sum(axis=1) / n_bytes)
            for byte_class in _BYTE_CLASSES
        ),
        np.log1p(words.sizes) / math.log(100_000),
        texts.sizes / n_words / 20,
        word_counts.sizes / n_words,
        [counts.max(initial=1) - 1 for counts in word_counts] / n_words,
        adjacent_repeats / n_words,
        shingle_sets(words, 3).sizes / np.maximum(words.sizes - 2, 1),
    ]
    return np.minimum(np.column_stack(statistics), 1)


def _extract_features(texts: pa.Array, metadata: pa.Array) -> pa.StructArray:
    """Encode each document as a sparse feature vector of ``index`` and ``value`` lists."""
    raw_bytes = RaggedArray.of_bytes(texts)
    metadata_buckets = RaggedArray.of_lists(metadata)
    words = hash_words(raw_bytes)
    buckets = (words.values % np.uint64(_WORD_BUCKETS)).view(np.int64)
    flat_indices, counts = np.unique(
        words.owners * _WORD_BUCKETS + buckets, return_counts=True
    )
    word_row, bucket = np.divmod(flat_indices, _WORD_BUCKETS)
    word_counts = RaggedArray.of_sizes(
        counts, np.bincount(word_row, minlength=len(texts))
    )

    ramps = _compute_text_statistics(raw_bytes, words, word_counts)[
        :, :, None
    ] * _RAMPS_PER_STATISTIC - np.arange(_RAMPS_PER_STATISTIC)
    dense = np.column_stack(
        [np.ones(len(texts)), ramps.clip(0, 1).reshape(len(texts), -1)]
    )
    dense_row, dense_col = np.nonzero(dense)

    row = np.concatenate([dense_row, metadata_buckets.owners, word_row])
    index = np.concatenate(
        [
            dense_col,
            _METADATA_FEATURE_OFFSET + metadata_buckets.values,
            _WORD_FEATURE_OFFSET + bucket,
        ]
    )
    frequencies = np.sqrt(counts / words.sizes[word_row])
    value = np.concatenate(
        [
            dense[dense_row, dense_col],
            np.ones(len(metadata_buckets.values)),
            frequencies,
        ]
    )
    order = np.argsort(row, kind="stable")
    sizes = np.bincount(row)
    fields = index[order].astype(np.int32), value[order].astype(np.float32)
    lists = [RaggedArray.of_sizes(field, sizes).to_arrow() for field in fields]
    return pa.StructArray.from_arrays(lists, ["index", "value"])


def _metadata_buckets(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each metadata value with its column name, binning numeric values on a log2 scale."""
    buckets = []
    for name in columns:
        value = docs[name]
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.rint(F.log2(F.abs(value.cast("double"))))
        buckets.append(F.pmod(F.xxhash64(F.lit(name), value), F.lit(_METADATA_BUCKETS)))
    return F.array_distinct(F.array(*buckets).cast("array<int>"))


def predict(terms: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's predicted probability and the sum of its terms.

    A term is a feature's parameters times its value; ``offsets`` marks the document boundaries.
    """
    sums = np.add.reduceat(terms, offsets[:-1]).astype(np.float64)
    squares = np.add.reduceat(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), offsets[:-1]
    )
    margin = sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - squares) / 2
    return (1 + np.tanh(margin / 2)) / 2, sums


def _compute_feature_terms(parameters: np.ndarray, features: pa.StructArray) -> tuple:
    index, value = map(RaggedArray.of_lists, features.flatten())
    values = value.values[:, None]
    return index, values, parameters.take(index.values, axis=0) * values


def _adagrad_step(
    parameters: np.ndarray, grad_sq_sum: np.ndarray, batch: pa.RecordBatch
) -> None:
    """Apply one in-place AdaGrad update for the logistic loss of a mini-batch."""
    index, values, terms = _compute_feature_terms(parameters, batch["features"])
    probability, sums = predict(terms, index.offsets)
    row_indices = index.owners
    term_grads = sums[row_indices] - terms
    term_grads[:, 0] = 1
    term_grads *= values * (probability - batch["label"].to_numpy())[row_indices, None]

    active_features, inverse = np.unique(index.values, return_inverse=True)
    gradient = np.column_stack(
        [np.bincount(inverse, column) for column in term_grads.T]
    )
    gradient += _WEIGHT_DECAY * len(batch) * parameters[active_features]
    grad_sq_sum[active_features] += np.square(gradient)
    parameters[active_features] -= (
        _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[active_features])
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch], start: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Train a copy of the ``start`` parameters on one partition."""
    parameters = start.copy()
    grad_sq_sum = np.ones_like(start)
    n_rows = 0
    for batch in batches:
        offsets = range(0, len(batch), _ROWS_PER_STEP)
        for offset in list(offsets) * math.ceil(_MIN_STEPS_PER_PASS / len(offsets)):
            _adagrad_step(parameters, grad_sq_sum, batch.slice(offset, _ROWS_PER_STEP))
        n_rows += len(batch)
    yield pa.record_batch({"parameters": [parameters.tobytes()], "n_rows": [n_rows]})


def _sample_training_rows(
    inputs: DataFrame, labels: DataFrame, max_rows: int, n_tasks: int, seed: int
) -> DataFrame:
    """Sample the ids with the lowest hashes: one training row each, in deterministic order."""
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    id_hash = F.xxhash64("id", F.lit(seed))
    matched_labels = mean_labels.join(inputs.select("id").distinct(), "id")
    sampled_labels = matched_labels.orderBy(id_hash, "id").limit(max_rows)
    features_udf = make_text_udf(
        inputs.sparkSession, _extract_features, "index array<int>, value array<float>"
    )
    return materialize(
        inputs.join(broadcast_if_small(sampled_labels, max_rows), "id")
        .select(
            id_hash.alias("draw"),
            "label",
            features_udf("text", "metadata").alias("features"),
        )
        .groupBy("draw", "label")
        .agg(F.min("features").alias("features"))
        .repartitionById(n_tasks, F.pmod("draw", F.lit(n_tasks)).cast("int"))
        .sortWithinPartitions("draw", "label")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    rank: int = 8,
    max_train_rows: int = 20_000,
    n_passes: int = 4,
    n_tasks: int = 4,
    seed: int = 42,
) -> QualityModel:
    """Fit the model on at most ``max_train_rows`` labelled rows, sampled by id hash.

    In each pass, ``n_tasks`` tasks train on one partition each and their parameters are averaged.
    Only parameters are collected to the driver. The model is independent of the input
    partitioning.

    Labels other than 0 and 1, null ids and labels without a document are ignored. Multiple labels
    for an id are averaged, and documents sharing an id are deduplicated deterministically.
    If there are no usable labels, there is no basis for rejecting a document, so a warning is
    logged and the model scores every document 1.
    """
    inputs = docs.select(
        F.col(key).alias("id"),
        text_bytes(text).alias("text"),
        _metadata_buckets(docs, metadata).alias("metadata"),
    )
    targets = labels.select(
        F.col(key).alias("id"), F.col(label).cast("double").alias("label")
    )
    train_df = _sample_training_rows(inputs, targets, max_train_rows, n_tasks, seed)

    shape = (_WORD_FEATURE_OFFSET + _WORD_BUCKETS, 1 + rank)
    parameters = np.random.default_rng(seed).normal(0, 0.01, shape).astype(np.float32)
    n_trained = train_df.count()
    if not n_trained:
        _log.warning("no document has a quality label, so every document will pass")
    for _ in range(n_passes if n_trained else 0):
        train = partial(_train_partition, start=parameters)
        results = train_df.mapInArrow(train, "parameters binary, n_rows long").collect()
        weighted = (
            np.frombuffer(buffer, np.float32) * (n / n_trained) for buffer, n in results
        )
        parameters = sum(weighted).reshape(shape)
    return QualityModel(parameters, tuple(metadata), n_trained)


def _score_batch(
    parameters: np.ndarray, texts: pa.Array, metadata: pa.Array
) -> pa.Array:
    index, _, terms = _compute_feature_terms(
        parameters, _extract_features(texts, metadata)
    )
    return pa.array(predict(terms, index.offsets)[0])


def _score_column(docs: DataFrame, model: QualityModel, text: str) -> Column:
    if not model.n_trained:
        return F.lit(1.0)
    score_udf = make_text_udf(
        docs.sparkSession, partial(_score_batch, model.parameters), "double"
    )
    return score_udf(text_bytes(text), _metadata_buckets(docs, model.metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability of label 1, without a shuffle.

    Text is never truncated. Null text is treated as empty, null metadata is a distinct category,
    and identical rows get identical scores. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("score", _score_column(docs, model, text))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Keep rows that :func:`score_quality` scores at least ``min_score``, preserving the schema."""
    return docs.filter(_score_column(docs, model, text) >= min_score)
