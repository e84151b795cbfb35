"""Jobs that evaluate stored predictions, export them to CSV and import those exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.functions.labels import class_name
from flowsieve.functions.numbers import percent
from flowsieve.operators import curves, metrics
from flowsieve.sources import exports
from flowsieve.sources.reports import write_partitioned, write_table, write_tables


def evaluate(spark: SparkSession, predictions: str, output: str) -> DataFrame:
    """Evaluate every detector in a Parquet prediction log.

    Writes the tables ``metrics``, ``class_shares``, ``confusion`` and ``roc_points``.
    """
    predictions_df = spark.read.parquet(predictions).filter(metrics.is_binary())
    group_cols = ["detector"]
    confusion_df = write_table(
        metrics.confusion_matrix(predictions_df, group_cols), f"{output}/confusion"
    )
    roc_points, auc_df = curves.roc_curve_and_auc(predictions_df, group_cols)

    metrics_df = metrics.binary_metrics(confusion_df, group_cols, weight="n")
    summary = metrics_df.join(
        auc_df.select(*group_cols, "auc"), group_cols, "left"
    ).select(
        *group_cols,
        "n",
        "n_normal",
        "n_attack",
        percent(F.col("n_attack"), F.col("n")).alias("attack_pct"),
        *metrics.OUTCOMES,
        *metrics.HEADLINE_METRICS,
        "auc",
    )
    class_counts = confusion_df.groupBy(*group_cols, "label").agg(F.sum("n").alias("n"))
    class_distribution = class_counts.withColumns(
        {
            "class_name": class_name(F.col("label")),
            "pct": percent(F.col("n"), F.sum("n").over(Window.partitionBy(group_cols))),
        }
    )
    reports = {
        "metrics": summary,
        "class_shares": class_distribution,
        "roc_points": roc_points,
    }
    return write_tables(reports, output)["metrics"]


def export_csv(spark: SparkSession, predictions: str, output: str) -> DataFrame:
    """Export a Parquet prediction log to CSV under ``predictions``, partitioned by detector."""
    path = f"{output}/predictions"
    exports.write_predictions(
        spark.read.parquet(predictions), path, folder_per="detector"
    )
    return exports.read_predictions(spark, path, folder_per="detector")


def ingest_export_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse raw export lines and write them partitioned by status in a single pass.

    ``lines/status=valid`` holds the typed records. ``lines/status=malformed`` holds quarantined
    lines and is the only partition that retains ``line_text``.
    """
    parsed_df = exports.parse_export_lines(lines).withColumn(
        "line_text", F.when(F.col("status") == "malformed", F.col("line_text"))
    )
    return write_partitioned(
        parsed_df, f"{output}/lines", "status", exports.LINE_STATUSES
    )


def import_csv(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Import CSV exports into the typed table ``lines``, quarantining malformed lines."""
    return ingest_export_lines(exports.read_export_lines(spark, export), output)
