"""Spark session creation and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Whole-stage codegen fuses operators into one method, which is too large for the JVM to compile
# with 77 columns. Restricting it to narrower operators makes cleaning four times as fast.
_WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": "50"}


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def tune_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Tune codegen for wide rows, unless already configured. This affects performance only."""
    for name, value in get_unset_settings(spark, _WIDE_ROW_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def build_session(app_name: str) -> SparkSession:
    """Get or create a session for a job. Master, memory and parallelism come from the launcher."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        }
    )
    return tune_for_wide_rows(builder.getOrCreate())
