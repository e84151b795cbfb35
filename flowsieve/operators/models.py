"""Fit classifiers and score flows with them.

A fitted detector is a single ``PipelineModel``: an assembler that fixes the feature order, an
optional scaler, and the classifier. It can therefore score raw feature columns directly.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.draws import DEFAULT_SEED
from flowsieve.functions.rows import all_finite
from flowsieve.functions.scores import attack_score
from flowsieve.operators.features import (
    assemble_features,
    make_placeholder_examples,
    fit_scaler,
    slice_features,
    get_feature_names,
)
from flowsieve.runtime import limit_partition_size

_log = logging.getLogger(__name__)

_TREE_SETTINGS = {"maxDepth": 5, "maxBins": 32, "seed": DEFAULT_SEED}
_MODEL_OUTPUTS = ("rawPrediction", "probability", "score", "prediction")

# Boosting caches each partition as one block (about 1.1 kB per flow) and reads it three times per
# tree level. Spark sizes scan partitions by compressed bytes, which does not bound the block size.
_BOOSTING_ROWS_PER_TASK = 100_000

# Sentinel UID for a detector fitted on empty input. It persists across save and load.
_UNTRAINED = "UntrainedDetector"


def random_forest(**params) -> RandomForestClassifier:
    """Create a random forest (Gini, 20 trees, depth 5). Spark ML ``params`` override defaults."""
    return RandomForestClassifier(**{**_TREE_SETTINGS, "numTrees": 20, **params})


def quick_forest(**params) -> RandomForestClassifier:
    """Create the five-tree random forest used by the main job."""
    return random_forest(**{"numTrees": 5, **params})


def decision_tree(**params) -> DecisionTreeClassifier:
    """Create a decision tree (Gini, depth 5)."""
    return DecisionTreeClassifier(**{**_TREE_SETTINGS, **params})


def boosted_trees(**params) -> GBTClassifier:
    """Create a gradient-boosted classifier (20 trees, depth 5, logistic loss, step size 0.1)."""
    return GBTClassifier(**{**_TREE_SETTINGS, "maxIter": 20, "stepSize": 0.1, **params})


def logistic_regression(**params) -> LogisticRegression:
    """Create an unregularised logistic regression with an intercept and at most 100 iterations."""
    return LogisticRegression(
        **{"maxIter": 100, "regParam": 0.0, "tol": 1e-6, **params}
    )


def _prepare_training_input(
    classifier: Estimator, train: DataFrame, n_classes: int
) -> DataFrame:
    if isinstance(classifier, LogisticRegression):
        # Skip class metadata: if two classes are declared but only one is present, logistic
        # regression treats that one as the attack class.
        return train
    if isinstance(classifier, GBTClassifier):
        train = limit_partition_size(train, _BOOSTING_ROWS_PER_TASK)
    # Declaring the class count avoids a scan and reserves a slot for classes absent from the data.
    return train.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )


def fit_detector(
    classifier: Estimator,
    train: DataFrame,
    feature_cols: Sequence[str] | None = None,
    scale: bool = False,
    n_classes: int = 2,
) -> PipelineModel:
    """Fit a classifier on rows with a ``label`` and feature columns or a ``features`` vector.

    ``train`` is scanned several times, so materialize it first if it is expensive to compute.
    With ``scale``, features are divided by standard deviations computed on ``train`` only. If it
    is empty, the detector scores every flow 0.5 and flags none, and :func:`is_trained` is false.
    """
    if "features" not in train.columns:
        train = assemble_features(train, feature_cols)
    elif feature_cols:
        train = slice_features(train, feature_cols)
    overrides, is_empty = {}, train.isEmpty()
    if is_empty:
        _log.warning("there are no rows to train on; the detector will flag nothing")
        train = make_placeholder_examples(train, n_classes)
        if classifier.hasParam("bootstrap"):
            overrides[classifier.bootstrap] = False
    train = _prepare_training_input(
        classifier, train.select("features", "label"), n_classes
    )

    # Invalid values must not fail scoring; score_flows marks those rows as unscorable instead.
    stages = [
        VectorAssembler(
            inputCols=get_feature_names(train),
            outputCol="features",
            handleInvalid="keep",
        )
    ]
    if scale:
        scaler = fit_scaler(train)
        stages.append(scaler)
        train = scaler.transform(train)
        overrides[classifier.featuresCol] = scaler.getOutputCol()
    _log.info("fitting a %s", type(classifier).__name__)
    model = PipelineModel([*stages, classifier.fit(train, overrides)])
    if is_empty:
        model.uid = _UNTRAINED
    return model


def is_trained(model: PipelineModel) -> bool:
    """Return whether the detector was fitted on a non-empty training set."""
    return model.uid != _UNTRAINED


def train_random_forest(
    train: DataFrame,
    feature_cols: Sequence[str] | None = None,
    scale: bool = False,
    **params,
) -> PipelineModel:
    """Fit :func:`random_forest`; see :func:`fit_detector`."""
    return fit_detector(random_forest(**params), train, feature_cols, scale)


def train_decision_tree(
    train: DataFrame,
    feature_cols: Sequence[str] | None = None,
    scale: bool = False,
    **params,
) -> PipelineModel:
    """Fit :func:`decision_tree`; see :func:`fit_detector`."""
    return fit_detector(decision_tree(**params), train, feature_cols, scale)


def train_boosted_trees(
    train: DataFrame,
    feature_cols: Sequence[str] | None = None,
    scale: bool = False,
    **params,
) -> PipelineModel:
    """Fit :func:`boosted_trees`; see :func:`fit_detector`."""
    return fit_detector(boosted_trees(**params), train, feature_cols, scale)


def train_logistic(
    train: DataFrame,
    feature_cols: Sequence[str] | None = None,
    scale: bool = False,
    **params,
) -> PipelineModel:
    """Fit :func:`logistic_regression`; see :func:`fit_detector`."""
    return fit_detector(logistic_regression(**params), train, feature_cols, scale)


def get_model_features(model: PipelineModel) -> list[str]:
    """Return the detector's input columns, in slot order."""
    return model.stages[0].getInputCols()


def require_model_features(model: PipelineModel, flows: DataFrame) -> list[str]:
    """Return :func:`get_model_features`, raising ``ValueError`` if ``flows`` is missing any."""
    features = get_model_features(model)
    missing = [name for name in features if name not in flows.columns]
    if missing:
        raise ValueError(f"the flows lack features that the model needs: {missing}")
    return features


def classify_examples(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Apply a binary or multiclass model to rows that already have a ``features`` vector."""
    if get_feature_names(examples) != get_model_features(model):
        examples = slice_features(examples, get_model_features(model))
    return PipelineModel(model.stages[1:]).transform(examples)


def _with_prediction(classified: DataFrame) -> DataFrame:
    scored = classified.withColumn(
        "score", attack_score(vector_to_array(F.col("probability")))
    )
    return scored.withColumn("prediction", (F.col("score") > 0.5).cast("double"))


def score_examples(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``probability``, ``score`` (attack probability) and ``prediction`` to examples."""
    return _with_prediction(classify_examples(model, examples))


def score_flows(model: PipelineModel, flows: DataFrame) -> DataFrame:
    """Score a batch or a stream of flows from their raw feature columns, keeping every row.

    Adds ``scorable``, which is false if any feature is null, NaN or infinite. Also adds
    ``rawPrediction``, ``probability``, ``score`` and ``prediction``, all null for unscorable rows.
    """
    validated = flows.withColumn(
        "scorable", all_finite(flows, require_model_features(model, flows))
    )
    scored = _with_prediction(model.transform(validated)).drop(
        "features", "scaled_features"
    )
    return scored.withColumns(
        {name: F.when(F.col("scorable"), F.col(name)) for name in _MODEL_OUTPUTS}
    )
