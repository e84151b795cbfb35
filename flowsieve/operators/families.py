"""Attack family models: multiclass, one-vs-rest and leave-one-family-out evaluation."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flowsieve.functions.labels import to_binary_label
from flowsieve.functions.numbers import ratio_or_zero
from flowsieve.operators import models
from flowsieve.operators.labels import label_one_vs_rest
from flowsieve.operators.metrics import OUTCOMES, classification_report
from flowsieve.operators.sampling import count_train_test, get_train_test
from flowsieve.operators.selection import OUTCOMES_DDL, evaluate_on_holdout
from flowsieve.runtime import map_concurrently, create_small_dataframe

RARE_FAMILY = "other"


def _get_frequent_values(
    examples: DataFrame, column: str, min_pct: float, n_total: int
) -> list[Row]:
    """Collect values in at least ``min_pct``% of ``n_total`` rows (at most ``100 / min_pct``)."""
    if min_pct <= 0:
        raise ValueError(f"min_pct must be positive, got {min_pct}")
    counts = examples.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("n"), F.count_if(F.col("side") == "train").alias("n_train")
    )
    return sorted(counts.filter(100 * F.col("n") >= min_pct * n_total).collect())


def classify_families(examples: DataFrame, min_pct: float = 1) -> DataFrame:
    """Fit a multiclass random forest and add ``predicted_family`` to the test examples.

    Families with less than ``min_pct`` percent of the training rows become 'other' in both splits,
    so typos and free-text notes cannot inflate the number of classes.
    """
    train, _ = get_train_test(examples)
    frequent_families = [
        row.value
        for row in _get_frequent_values(train, "family", min_pct, train.count())
    ]
    classes = sorted({*frequent_families, RARE_FAMILY})
    family = F.when(F.col("family").isin(frequent_families), F.col("family")).otherwise(
        RARE_FAMILY
    )
    label = (F.array_position(F.lit(classes), family) - 1).cast("int")
    train, test = get_train_test(
        examples.withColumns({"family": family, "label": label})
    )

    model = models.fit_detector(
        models.random_forest(), train, n_classes=max(len(classes), 2)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_family", labels=classes
    )
    return models.classify_examples(PipelineModel([*model.stages, label_decoder]), test)


def family_report(predictions: DataFrame) -> DataFrame:
    """Build a per-family classification report from the output of :func:`classify_families`."""
    return classification_report(
        predictions.select(
            F.col("family").alias("label"),
            F.col("predicted_family").alias("prediction"),
        )
    )


def evaluate_one_vs_rest(examples: DataFrame, min_pct: float = 5) -> DataFrame:
    """Evaluate a one-vs-rest decision tree for each frequent raw attack label (exact match)."""
    spark = examples.sparkSession
    n_train, n_test = count_train_test(examples)
    attacks = examples.filter(to_binary_label("raw_label") == 1)

    def evaluate_label(raw_label: Row) -> tuple:
        train, test = get_train_test(
            label_one_vs_rest(examples, positive=raw_label.value)
        )
        outcomes = evaluate_on_holdout(models.train_decision_tree(train), test)
        return raw_label.value, n_train, n_test, outcomes.fn + outcomes.tp, *outcomes

    raw_labels = _get_frequent_values(attacks, "raw_label", min_pct, n_train + n_test)
    ddl = f"raw_label string, n_train bigint, n_test bigint, n_test_positive bigint, {OUTCOMES_DDL}"
    results = create_small_dataframe(
        spark, map_concurrently(spark, evaluate_label, raw_labels), ddl
    )
    _, fp, fn, tp = map(F.col, OUTCOMES)
    return results.withColumn("f1", ratio_or_zero(2 * tp, 2 * tp + fp + fn))


def evaluate_unseen_families(examples: DataFrame, min_pct: float = 5) -> DataFrame:
    """For each frequent attack family, evaluate a random forest trained with that family held out.

    ``detection_rate`` is computed over all rows of the held-out family, and ``false_alarm_rate``
    over the normal test rows. Both are null if no training rows remain.
    """
    spark = examples.sparkSession
    is_train = F.col("side") == "train"
    is_test_normal = ~is_train & (F.col("label") == 0)
    n_total, n_train_total, n_test_normal = examples.agg(
        F.count("*"), F.count_if(is_train), F.count_if(is_test_normal)
    ).first()

    def evaluate_family(family: Row) -> tuple:
        is_unseen = F.col("family") == family.value
        n_train = n_train_total - family.n_train
        detection_rate = false_alarm_rate = None
        if n_train:
            train = examples.filter(is_train & ~is_unseen)
            model = models.fit_detector(models.quick_forest(), train)
            outcomes = evaluate_on_holdout(
                model, examples.filter(is_unseen | is_test_normal)
            )
            detection_rate = outcomes.tp / family.n
            false_alarm_rate = outcomes.fp / n_test_normal if n_test_normal else None
        return (
            family.value,
            n_train,
            family.n,
            n_test_normal,
            detection_rate,
            false_alarm_rate,
        )

    families = _get_frequent_values(
        examples.filter(F.col("label") == 1), "family", min_pct, n_total
    )
    ddl = (
        "family string, n_train bigint, n_family bigint, n_test_normal bigint, "
        "detection_rate double, false_alarm_rate double"
    )
    return create_small_dataframe(
        spark, map_concurrently(spark, evaluate_family, families), ddl
    )
