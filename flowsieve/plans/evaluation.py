"""Queries that evaluate logged predictions and their CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.jobs import evaluation
from flowsieve.operators import calibration, curves, errors, metrics, sketches
from flowsieve.plans.tables import DataFolder
from flowsieve.runtime import create_scratch_folder
from flowsieve.sources.exports import parse_export_lines

_DETECTOR = ("detector",)
_DETECTOR_AND_CAPTURE = ("detector", "capture_id")


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("detector_scores")


def _read_log_with_capture_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_prediction_log(spark, data_dir).filter(F.col("capture_id").isNotNull())


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance, confusion matrix, headline metrics and ROC AUC per detector."""
    log_path = DataFolder(spark, data_dir).path("detector_scores")
    return evaluation.evaluate(
        spark, log_path, create_scratch_folder(spark, "evaluation")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by detector, actual class and predicted class."""
    return metrics.confusion_matrix(_read_prediction_log(spark, data_dir), _DETECTOR)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each detector's per-class precision, recall, F1 and support, with averages."""
    binary_df = _read_prediction_log(spark, data_dir).filter(metrics.is_binary())
    return metrics.classification_report(binary_df, _DETECTOR)


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four headline metrics per detector, keeping abstentions as a separate class."""
    return metrics.headline_metrics(_read_prediction_log(spark, data_dir), _DETECTOR)


def weighted_metrics_by_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 per detector and capture."""
    metrics_df = metrics.binary_metrics(
        _read_log_with_capture_ids(spark, data_dir), _DETECTOR_AND_CAPTURE
    )
    return metrics_df.select(*_DETECTOR_AND_CAPTURE, "n", *metrics.HEADLINE_METRICS)


def bootstrap_accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's accuracy with a 95% confidence interval."""
    return metrics.accuracy_interval(_read_prediction_log(spark, data_dir), _DETECTOR)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact ROC curve, dropping redundant points."""
    return curves.roc_curve(_read_prediction_log(spark, data_dir), _DETECTOR)


def roc_auc_by_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per detector and capture."""
    return curves.roc_auc(
        _read_log_with_capture_ids(spark, data_dir), _DETECTOR_AND_CAPTURE
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's attack-class precision, recall and F1 at every threshold."""
    return curves.precision_recall_curve(
        _read_prediction_log(spark, data_dir), _DETECTOR
    )


def false_alarm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each detector's best threshold for false positive rate limits of 0.1%, 1% and 5%."""
    return curves.false_alarm_thresholds(
        _read_prediction_log(spark, data_dir), _DETECTOR
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each detector's ROC AUC in a single pass."""
    return sketches.approx_roc_auc(_read_prediction_log(spark, data_dir), _DETECTOR)


def approx_roc_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each detector's ROC curve with 101 plot points, regardless of input size."""
    return sketches.approx_roc_grid(_read_prediction_log(spark, data_dir), _DETECTOR)


def detection_rate_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's per-family detection rate, which binary metrics do not show."""
    return errors.detection_rate_by_family(
        _read_prediction_log(spark, data_dir), _DETECTOR
    )


def detector_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detectors pairwise on shared flows to test whether accuracy gaps are significant."""
    return errors.detector_disagreement(_read_prediction_log(spark, data_dir))


def most_confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each detector's top 100 false positives and top 100 false negatives for review."""
    return errors.most_confident_errors(
        _read_prediction_log(spark, data_dir), _DETECTOR
    )


def score_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each detector's mean score with the observed attack rate in ten bins."""
    return calibration.calibration_bins(
        _read_prediction_log(spark, data_dir), _DETECTOR
    )


def calibrate_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve per detector that maps its scores to calibrated probabilities."""
    return calibration.fit_calibration(_read_prediction_log(spark, data_dir), _DETECTOR)


def write_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all logged predictions to CSV and read them back."""
    log_path = DataFolder(spark, data_dir).path("detector_scores")
    exported_df = evaluation.export_csv(
        spark, log_path, create_scratch_folder(spark, "export")
    )
    return exported_df.select(
        "detector", "label", "prediction", "probability_str", "p_normal", "p_attack"
    )


def read_prediction_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse past exports, returning each raw line's status and, if valid, its typed values."""
    lines_df = DataFolder(spark, data_dir).read("export_lines")
    ingested_df = evaluation.ingest_export_lines(
        lines_df, create_scratch_folder(spark, "import")
    )
    value_columns = ("label", "prediction", "p_normal", "p_attack")
    return ingested_df.select("line_id", "export_id", "status", *value_columns)


def evaluate_prediction_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each past run's confusion matrix, accuracy and ROC AUC from its export alone."""
    parsed_df = parse_export_lines(DataFolder(spark, data_dir).read("export_lines"))
    metrics_df = curves.evaluate(
        parsed_df.withColumnRenamed("p_attack", "score"), by=["export_id"]
    )
    return metrics_df.select(
        "export_id",
        F.col("n_rows").alias("n_lines"),
        F.col("n").alias("n_valid"),
        *metrics.OUTCOMES,
        "accuracy",
        "auc",
    )
