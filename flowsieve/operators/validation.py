"""Model validation on held-out captures and days, which is stricter than a random split."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from flowsieve.functions.labels import to_binary_label
from flowsieve.functions.times import utc_day
from flowsieve.operators import feed as feeds
from flowsieve.operators import models
from flowsieve.operators.curves import evaluate
from flowsieve.operators.features import assemble_features
from flowsieve.operators.metrics import OUTCOMES, with_metrics
from flowsieve.operators.selection import OUTCOMES_DDL, evaluate_on_holdout
from flowsieve.runtime import map_concurrently, create_small_dataframe, store


def _count_test_rows(examples: DataFrame, column: str) -> list[Row]:
    counts = examples.groupBy(column).agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n_attack")
    )
    return sorted(counts.collect())


def cross_validate_by_capture(examples: DataFrame, n_folds: int = 5) -> DataFrame:
    """Cross-validate the forest with whole captures held out; a fold is ``capture_id % n_folds``.

    Flows in a capture are correlated, so splitting by flow overestimates performance. Confusion
    counts and accuracy are null for a fold whose training set is empty.
    """
    spark = examples.sparkSession
    with_fold = examples.withColumn(
        "fold", F.pmod("capture_id", F.lit(n_folds)).cast("int")
    )
    fold_counts = _count_test_rows(with_fold, "fold")
    n_total = sum(counts.n for counts in fold_counts)

    def evaluate_fold(counts: Row) -> tuple:
        is_test = F.col("fold") == counts.fold
        n_train = n_total - counts.n
        outcomes = [None] * len(OUTCOMES)
        if n_train:
            model = models.train_random_forest(with_fold.filter(~is_test))
            outcomes = evaluate_on_holdout(model, with_fold.filter(is_test))
        return counts.fold, n_train, counts.n, counts.n_attack, *outcomes

    ddl = (
        f"fold int, n_train bigint, n_test bigint, n_test_attack bigint, {OUTCOMES_DDL}"
    )
    results = create_small_dataframe(
        spark, map_concurrently(spark, evaluate_fold, fold_counts, n_folds), ddl
    )
    return with_metrics(results).select(*results.columns, "accuracy")


def accuracy_by_day(scored: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Evaluate a deployed detector against analysts' latest verdicts, per UTC arrival day.

    ``scored`` has one row per flow. ``n_flows`` counts a day's flows and ``n_checked`` those with
    both a prediction and a verdict. Confusion counts, ``accuracy`` and ``auc`` use only the latter.
    """
    labelled = feeds.join_verdicts(scored, feeds.get_latest_verdicts(verdicts))
    daily_metrics = evaluate(
        labelled.withColumn("day", utc_day("received_at")), by=["day"]
    )
    count_columns = F.col("n_rows").alias("n_flows"), F.col("n").alias("n_checked")
    return daily_metrics.select("day", *count_columns, *OUTCOMES, "accuracy", "auc")


def build_label_history(feed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Build examples from the feed with their label history, one row per flow and verdict day.

    A row's ``label`` is valid from the end of ``decided_day`` to the end of ``revised_day``, which
    is null for the flow's final verdict. ``day`` is when its first scorable delivery arrived.
    """
    daily_verdicts = feeds.get_latest_verdicts(
        verdicts.withColumn("decided_day", utc_day("decided_at")),
        ["flow_id", "decided_day"],
    )
    labels = daily_verdicts.select(
        "flow_id",
        to_binary_label("raw_label").alias("label"),
        "decided_day",
        F.lead("decided_day")
        .over(Window.partitionBy("flow_id").orderBy("decided_day"))
        .alias("revised_day"),
    )
    first_deliveries = feeds.deduplicate_by_key(
        feeds.filter_scorable_deliveries(feed),
        ["flow_id"],
        feeds.DELIVERY_ORDER,
        latest=False,
    )
    flows = assemble_features(first_deliveries).select(
        "flow_id", utc_day("received_at").alias("day"), "features"
    )
    return flows.join(labels, "flow_id")


def _training_rows_as_of(history: DataFrame, day: date) -> DataFrame:
    is_current = F.coalesce(F.col("revised_day") >= day, F.lit(True))
    return history.filter(
        (F.col("day") < day) & (F.col("decided_day") < day) & is_current
    )


def _count_train_test_by_day(history: DataFrame) -> list[Row]:
    """Count test rows and previously available training rows by class, for each day with test rows.

    A row enters the training set the day after both its flow and verdict have arrived, and is
    removed the day after its revision. A single aggregation counts these events, and their
    cumulative sum gives the training set size.
    """
    valid_from = F.date_add(F.greatest("day", "decided_day"), 1)
    valid_to = F.greatest(valid_from, F.date_add("revised_day", 1))

    def make_event(day: Column, train_delta: int, test_delta: int) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(train_delta).alias("train"),
            F.lit(test_delta).alias("test"),
        )

    test_event = F.when(F.col("revised_day").isNull(), make_event(F.col("day"), 0, 1))
    events = F.array(
        make_event(valid_from, 1, 0), test_event.otherwise(make_event(valid_to, -1, 0))
    )
    cumulative_window = Window.orderBy("day")
    label = F.col("label")
    daily_counts = (
        history.select(label, F.inline(events))
        .groupBy("day")
        .agg(
            F.sum(F.sum("train")).over(cumulative_window).alias("n_train"),
            F.sum(F.sum(label * F.col("train")))
            .over(cumulative_window)
            .alias("n_train_attack"),
            F.sum("test").alias("n_test"),
            F.sum(label * F.col("test")).alias("n_test_attack"),
        )
    )
    return sorted(daily_counts.filter("n_test > 0").collect())


def daily_retrain_backtest(feed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Backtest nightly retraining and report each model's accuracy on the following UTC day.

    Each forest uses only flows and verdicts available at training time; the day's flows are
    evaluated against their final verdicts. Accuracy is null until training has both classes.
    """
    spark = feed.sparkSession
    history = build_label_history(feed, verdicts).sortWithinPartitions(
        "day", "flow_id", "decided_day"
    )
    history = store(history, partition_by=["day"])
    final_examples = history.filter(F.col("revised_day").isNull())

    def evaluate_day(counts: Row) -> tuple:
        accuracy = None
        if 0 < counts.n_train_attack < counts.n_train:
            model = models.fit_detector(
                models.quick_forest(), _training_rows_as_of(history, counts.day)
            )
            outcomes = evaluate_on_holdout(
                model, final_examples.filter(F.col("day") == counts.day)
            )
            accuracy = (outcomes.tn + outcomes.tp) / counts.n_test
        return counts.day, counts.n_train, counts.n_test, counts.n_test_attack, accuracy

    rows = map_concurrently(spark, evaluate_day, _count_train_test_by_day(history))
    ddl = (
        "day date, n_train bigint, n_test bigint, n_test_attack bigint, accuracy double"
    )
    return create_small_dataframe(spark, rows, ddl)
