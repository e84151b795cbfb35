"""Model interpretability: feature importances, rules, coefficients, curves and attributions."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.numbers import softplus
from flowsieve.functions.rows import all_finite, name_at_index
from flowsieve.operators.features import make_placeholder_examples
from flowsieve.operators.models import (
    classify_examples,
    is_trained,
    get_model_features,
    require_model_features,
    score_flows,
)
from flowsieve.runtime import create_scratch_folder, create_small_dataframe


def _get_feature_scales(model: PipelineModel) -> list[float]:
    """Return the scaler's standard deviation for each feature, or 1.0 if there is no scaler."""
    for stage in model.stages:
        if isinstance(stage, StandardScalerModel):
            return stage.std.toArray().tolist()
    return [1.0] * len(get_model_features(model))


def rank_features(model: PipelineModel) -> list[tuple[str, float]]:
    """Return ``(feature, importance)`` pairs by descending impurity importance, then by name."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    return sorted(
        zip(get_model_features(model), importances),
        key=lambda pair: (-pair[1], pair[0]),
    )


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return :func:`rank_features` as a DataFrame of ``(feature, importance, place)``."""
    rows = ((*pair, rank) for rank, pair in enumerate(rank_features(model), start=1))
    return create_small_dataframe(
        spark, rows, "feature string, importance double, place int"
    )


def top_features(importances: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` features in descending order of importance."""
    return importances.orderBy(F.desc("importance"), "feature").limit(k)


def _load_tree_nodes(spark: SparkSession, model: PipelineModel) -> list[Row]:
    """Save the model and read its tree nodes from Parquet, as PySpark has no accessor for them."""
    model_path = f"{create_scratch_folder(spark, 'tree')}/model"
    model.stages[-1].save(model_path)
    return spark.read.parquet(f"{model_path}/data").collect()


def _with_leaf_column(model: PipelineModel) -> PipelineModel:
    """Return a copy of the model that also outputs ``leaf``, the preorder leaf index per tree."""
    *feature_stages, classifier = model.stages
    return PipelineModel(
        [*feature_stages, classifier.copy({classifier.leafCol: "leaf"})]
    )


def _tree_splits(spark: SparkSession, model: PipelineModel) -> dict[int, tuple]:
    """Map node numbers to ``(feature, threshold)`` in preorder; leaves map to ``(None, None)``."""
    features = get_model_features(model)
    scales = _get_feature_scales(model)
    node_numbers, splits = {0: 1}, {}
    for node in sorted(_load_tree_nodes(spark, model), key=lambda node: node.id):
        node_number = node_numbers[node.id]
        splits[node_number] = None, None
        if node.leftChild >= 0:
            node_numbers.update(
                {node.leftChild: 2 * node_number, node.rightChild: 2 * node_number + 1}
            )
            slot = node.split.featureIndex
            splits[node_number] = (
                features[slot],
                node.split.leftCategoriesOrThreshold[0] * scales[slot],
            )
    return splits


def tree_rules(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return one row per decision tree node with its split, example counts and majority class.

    The root is node 1. Node ``k`` routes a flow to ``2k`` if the unscaled feature value is at
    most the threshold, and to ``2k + 1`` otherwise. Leaves have a null feature and threshold.
    """
    spark = examples.sparkSession
    splits = _tree_splits(spark, model)
    leaves = [
        node_number for node_number, (feature, _) in splits.items() if feature is None
    ]
    leaf_counts = (
        classify_examples(_with_leaf_column(model), examples)
        .groupBy("leaf", "label")
        .count()
    )

    n, n_attack = Counter(), Counter()
    for leaf, label, count in leaf_counts.collect():
        node_number = leaves[int(leaf)]
        while node_number:
            n[node_number] += count
            n_attack[node_number] += count * label
            node_number //= 2
    rows = (
        (k, *splits[k], n[k], n_attack[k], float(2 * n_attack[k] > n[k]))
        for k in splits
    )
    ddl = "node int, feature string, threshold double, n bigint, n_attack bigint, prediction double"
    return create_small_dataframe(spark, rows, ddl)


def _attack_fraction(node: Row) -> float:
    return node.impurityStats[1] / (sum(node.impurityStats) or 1)


def _leaf_contributions(nodes: Mapping[int, Row], n_features: int) -> np.ndarray:
    """Sum the changes in attack fraction per feature along each leaf's decision path."""
    contributions = {0: np.zeros(n_features)}
    for node_id, node in sorted(nodes.items()):
        if node.leftChild >= 0:
            parent_contributions = contributions.pop(node_id)
            for child in (node.leftChild, node.rightChild):
                contributions[child] = parent_contributions.copy()
                delta = _attack_fraction(nodes[child]) - _attack_fraction(node)
                contributions[child][node.split.featureIndex] += delta
    return np.array([contributions[leaf] for leaf in sorted(contributions)])


def explain_scores(model: PipelineModel, flows: DataFrame) -> DataFrame:
    """Decompose each scorable flow's forest score into feature contributions, without a shuffle.

    Replaces the feature columns with ``score``, ``baseline``, ``contributions`` (in slot order) and
    ``top_feature``, the largest contributor towards attack. The baseline is the mean attack
    fraction at the tree roots. Each split on the decision path changes that fraction, and the
    change is attributed to the split's feature, so the baseline and contributions sum to the
    score. Returns no rows for an untrained forest.
    """
    features = get_model_features(model)
    forest = defaultdict(dict)
    for tree_id, node in _load_tree_nodes(flows.sparkSession, model):
        forest[tree_id][node.id] = node
    # On tiny datasets, bagging can give a tree an empty sample. Such trees do not vote.
    n_voting_trees = sum(any(nodes[0].impurityStats) for nodes in forest.values()) or 1
    baseline = (
        sum(_attack_fraction(nodes[0]) for nodes in forest.values()) / n_voting_trees
    )
    lookup_tables = [
        _leaf_contributions(forest[tree_id], len(features))
        for tree_id in sorted(forest)
    ]

    @F.arrow_udf("array<double>")
    def compute_contributions(leaves: pa.Array) -> pa.Array:
        leaf_indices = (
            leaves.flatten().to_numpy().astype(int).reshape(-1, len(lookup_tables))
        )
        mean = (
            sum(table[leaf] for table, leaf in zip(lookup_tables, leaf_indices.T))
            / n_voting_trees
        )
        offsets = np.arange(len(mean) + 1, dtype=np.int32) * mean.shape[1]
        return pa.ListArray.from_arrays(offsets, mean.ravel())

    scorable = flows.filter(
        all_finite(flows, require_model_features(model, flows)) & is_trained(model)
    )
    explained = score_flows(_with_leaf_column(model), scorable).select(
        *(name for name in flows.columns if name not in features),
        "score",
        F.lit(baseline).alias("baseline"),
        compute_contributions(vector_to_array(F.col("leaf"))).alias("contributions"),
    )
    top_slot = (
        F.array_position("contributions", F.array_max("contributions")).cast("int") - 1
    )
    return explained.withColumn("top_feature", name_at_index(features, top_slot))


def _log_loss(log_odds: Column) -> Column:
    return softplus(F.when(F.col("label") == 1, -log_odds).otherwise(log_odds))


def logistic_coefficients(model: PipelineModel, train: DataFrame) -> DataFrame:
    """Return logistic regression coefficients as attack log-odds per unscaled feature unit.

    Every row also includes ``n_train``, ``iterations`` and the mean training ``log_loss``.
    Requires a newly fitted model, which still has its training summary.
    """
    classifier = model.stages[-1]
    weights = zip(
        get_model_features(model),
        classifier.coefficients.toArray().tolist(),
        _get_feature_scales(model),
    )
    terms = [
        (name, weight / scale if scale else 0.0) for name, weight, scale in weights
    ]
    loss = _log_loss(vector_to_array(F.col("rawPrediction"))[1])
    n_train, log_loss = (
        classify_examples(model, train).agg(F.count("*"), F.avg(loss)).first()
    )
    fit_stats = (n_train, classifier.summary.totalIterations, log_loss)
    rows = (
        (*term, *fit_stats) for term in [("intercept", classifier.intercept), *terms]
    )
    ddl = "term string, coefficient double, n_train bigint, iterations int, log_loss double"
    return create_small_dataframe(train.sparkSession, rows, ddl)


def boosting_curve(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Compute train and test log loss, and test accuracy, after each boosting iteration.

    Each tree is applied once, and a single scan covers all iterations. Metrics for an empty split
    are null.
    """
    gbt_model = model.stages[-1]
    # A placeholder example in neither split ensures one row per iteration, even for empty input.
    padded = examples.select("side", "label", "features").unionByName(
        make_placeholder_examples(examples, 1), allowMissingColumns=True
    )
    transformed = PipelineModel(model.stages[1:-1]).transform(padded)
    partial_sums, previous_sum = [], "0"
    for iteration, (tree, weight) in enumerate(
        zip(gbt_model.trees, gbt_model.treeWeights), start=1
    ):
        tree.setFeaturesCol(gbt_model.getFeaturesCol()).setPredictionCol(
            f"tree_{iteration}"
        )
        transformed = tree.transform(transformed)
        # The ensemble's margin is half the log-odds.
        partial_sums.append(
            f"{previous_sum} + {2 * weight!r}D * tree_{iteration} AS cut_{iteration}"
        )
        previous_sum = f"cut_{iteration}"
    cumulative = transformed.selectExpr(
        "side = 'test' AS held_out", "label", *partial_sums
    )
    staged = cumulative.select(
        "held_out",
        "label",
        F.posexplode(F.array(*cumulative.columns[2:])).alias("position", "log_odds"),
    )

    is_test = F.col("held_out")
    log_odds = F.col("log_odds")
    is_correct = ((log_odds > 0) == (F.col("label") == 1)).cast("int")
    return staged.groupBy((F.col("position") + 1).alias("n_trees")).agg(
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.avg(F.when(~is_test, _log_loss(log_odds))).alias("train_loss"),
        F.avg(F.when(is_test, _log_loss(log_odds))).alias("test_loss"),
        F.avg(F.when(is_test, is_correct)).alias("accuracy"),
    )
