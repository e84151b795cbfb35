"""Model selection: compare classifiers, forest sizes, feature sets and training set sizes.

Each experiment reads stored examples, fits its models on the cluster and collects only one row of
counts per model to the driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flowsieve.functions.draws import uniform_from_key
from flowsieve.operators import models
from flowsieve.operators.examples import build_attack_examples
from flowsieve.operators.explain import rank_features
from flowsieve.operators.features import fit_scaler, scale_features
from flowsieve.operators.metrics import OUTCOMES, outcome_counts, with_metrics
from flowsieve.operators.sampling import count_train_test, get_train_test
from flowsieve.runtime import cached, map_concurrently, create_small_dataframe

OUTCOMES_DDL = ", ".join(f"{name} bigint" for name in OUTCOMES)


def evaluate_on_holdout(model: PipelineModel, test: DataFrame) -> Row:
    """Return a detector's ``tn``, ``fp``, ``fn`` and ``tp`` counts on held-out examples."""
    return outcome_counts(models.score_examples(model, test)).first()


def standard_classifiers() -> dict[str, Estimator]:
    """Return the four classifiers compared by default, keyed by display name."""
    return {
        "Logistic Regression": models.logistic_regression(),
        "Decision Tree": models.decision_tree(),
        "Random Forest": models.random_forest(),
        "GBT": models.boosted_trees(),
    }


def compare_models(
    train: DataFrame,
    test: DataFrame,
    classifiers: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Fit several classifiers on one split and report their confusion counts, accuracy and F1."""
    spark = train.sparkSession
    classifiers = classifiers or standard_classifiers()
    n_train = train.count()

    def fit_and_evaluate(name: str) -> tuple:
        model = models.fit_detector(classifiers[name], train)
        return name, n_train, *evaluate_on_holdout(model, test)

    rows = map_concurrently(spark, fit_and_evaluate, classifiers)
    counts_df = create_small_dataframe(
        spark, rows, f"model string, n_train bigint, {OUTCOMES_DDL}"
    )
    return with_metrics(counts_df, if_empty=0.0).select(
        "model",
        "n_train",
        F.col("n").alias("n_test"),
        F.col("n_attack").alias("n_test_positive"),
        *OUTCOMES,
        "accuracy",
        "weighted_f1",
    )


def tune_forest_size(
    examples: DataFrame,
    tree_counts: Sequence[int] = (5, 20),
    depths: Sequence[int] = (5, 10),
) -> tuple[DataFrame, PipelineModel]:
    """Run a grid search over tree count and depth, and return the results and the best model.

    The best model has the highest weighted F1; ties are broken by fewer trees, then lower depth.
    """
    spark = examples.sparkSession
    train, test = get_train_test(examples)
    n_train = train.count()

    def fit_and_evaluate(params: tuple[int, int]) -> tuple[PipelineModel, Row]:
        model = models.train_random_forest(
            train, numTrees=params[0], maxDepth=params[1]
        )
        return model, evaluate_on_holdout(model, test)

    param_grid = list(product(tree_counts, depths))
    trials = dict(
        zip(param_grid, map_concurrently(spark, fit_and_evaluate, param_grid))
    )
    rows = [(*params, n_train, *outcomes) for params, (_, outcomes) in trials.items()]
    ddl = f"n_trees int, max_depth int, n_train bigint, {OUTCOMES_DDL}"
    metrics_df = with_metrics(create_small_dataframe(spark, rows, ddl), if_empty=0.0)
    best = metrics_df.orderBy(F.desc("weighted_f1"), "n_trees", "max_depth").first()
    is_best = (F.col("n_trees") == best.n_trees) & (
        F.col("max_depth") == best.max_depth
    )
    results = metrics_df.select(
        "n_trees",
        "max_depth",
        "n_train",
        F.col("n").alias("n_test"),
        *OUTCOMES,
        "accuracy",
        "weighted_f1",
        is_best.alias("is_best"),
    )
    return results, trials[best.n_trees, best.max_depth][0]


def refit_on_top_features(
    examples: DataFrame, feature_counts: Sequence[int] = (15, 10)
) -> DataFrame:
    """Fit a forest on all features, then on only its most important ones, and compare accuracy."""
    spark = examples.sparkSession
    train, test = get_train_test(examples)
    n_train, n_test = count_train_test(examples)
    full_model = models.train_random_forest(train)
    ranked_features = [name for name, _ in rank_features(full_model)]

    def fit_and_evaluate(n_features: int) -> tuple:
        top_features = ranked_features[:n_features]
        model = (
            full_model
            if top_features == ranked_features
            else models.train_random_forest(train, top_features)
        )
        return (
            n_features,
            ",".join(top_features),
            n_train,
            n_test,
            *evaluate_on_holdout(model, test),
        )

    subset_sizes = [size for size in feature_counts if size < len(ranked_features)]
    rows = map_concurrently(
        spark, fit_and_evaluate, [len(ranked_features), *subset_sizes]
    )
    ddl = f"n_features int, features string, n_train bigint, n_test bigint, {OUTCOMES_DDL}"
    return with_metrics(create_small_dataframe(spark, rows, ddl)).select(
        "n_features", "features", "n_train", "n_test", "accuracy"
    )


def benchmark_training_sizes(
    flows: DataFrame,
    classifier_factory: Callable[[], Estimator] = models.quick_forest,
    sizes_pct: Sequence[int] = (25, 50, 75, 100),
) -> DataFrame:
    """Time a fit on nested samples of the clean flows: ``(size_pct, n_sample, n_train, seconds)``.

    Examples are stored by the smallest sample that contains them, so a fit reads only its own rows.
    These are scaled and cached before timing starts, and the fits run sequentially, so
    ``seconds`` measures only the fit.
    """
    draw = uniform_from_key(F.col("flow_id"), "sweep")
    min_size_pct = F.coalesce(
        *(F.when(draw < size / 100, size) for size in sorted(sizes_pct))
    )
    examples = build_attack_examples(flows, first_size=min_size_pct).filter(
        "first_size IS NOT NULL"
    )
    counts = examples.groupBy("first_size").count().collect()
    train, _ = get_train_test(examples)
    scaler = fit_scaler(train)
    rows = []
    for size_pct in sizes_pct:
        sample = train.filter(F.col("first_size") <= size_pct).select(
            "label", "features"
        )
        with cached(scale_features(sample, scaler)) as scaled_sample:
            n_train = scaled_sample.count()
            _, seconds = fit_with_timing(classifier_factory(), scaled_sample)
        rows.append(
            (
                size_pct,
                sum(n for size, n in counts if size <= size_pct),
                n_train,
                seconds,
            )
        )
    ddl = "size_pct int, n_sample bigint, n_train bigint, seconds double"
    return create_small_dataframe(flows.sparkSession, rows, ddl)


def fit_with_timing(
    classifier: Estimator, train: DataFrame, scale: bool = False
) -> tuple[PipelineModel, float]:
    """Fit a detector and return it with the elapsed time in seconds."""
    start_time = time.perf_counter()
    model = models.fit_detector(classifier, train, scale=scale)
    return model, time.perf_counter() - start_time


def add_scaling_metrics(timings: DataFrame, cores: int = 4) -> DataFrame:
    """Add ``speedup`` (smallest sample's time / each sample's time) and per-core ``efficiency``.

    These compare data sizes on the same cluster, not core counts: a speedup that stays
    near 1 as the sample grows means that fixed overhead dominates the fit.
    """
    speedup = timings.agg(F.min_by("seconds", "size_pct")).scalar() / F.col("seconds")
    return timings.withColumn("speedup", speedup).withColumn(
        "efficiency", F.col("speedup") / cores
    )
