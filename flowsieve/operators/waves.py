"""Sessionize flagged flows into incidents (attack waves) per target."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.times import period_start

_MINUTE = timedelta(minutes=1)


def detect_attack_waves(scored: DataFrame, quiet_minutes: int = 5) -> DataFrame:
    """Group each target's flagged flows into waves separated by gaps longer than ``quiet_minutes``.

    Takes one row per flow, with ``target_addr``, ``ended_at`` and ``prediction``. Returns one row
    per wave: ``(target_addr, wave, first_at, last_at, n_flagged, peak_per_minute)``, where
    ``wave`` numbers a target's waves from 1 and the peak is over one-minute tumbling windows.

    Flows are pre-aggregated per minute. This is lossless because a gap between waves cannot fall
    within one minute, and it limits each target to 1,440 rows a day regardless of traffic volume.
    """
    if quiet_minutes < 1:
        raise ValueError(f"quiet_minutes must be at least 1, got {quiet_minutes}")
    minute_counts = (
        scored.filter(
            "prediction = 1 AND target_addr IS NOT NULL AND ended_at IS NOT NULL"
        )
        .groupBy("target_addr", period_start("ended_at", _MINUTE).alias("minute"))
        .agg(
            F.min("ended_at").alias("first_at"),
            F.max("ended_at").alias("last_at"),
            F.count("*").alias("n"),
        )
    )
    target_window = Window.partitionBy("target_addr").orderBy("minute")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(target_window)
    )
    is_new_wave = F.coalesce(gap_micros / 60e6 > quiet_minutes, F.lit(True))
    return (
        minute_counts.withColumn("starts_wave", is_new_wave)
        .withColumn("wave", F.count_if("starts_wave").over(target_window).cast("int"))
        .groupBy("target_addr", "wave")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n").alias("n_flagged"),
            F.max("n").alias("peak_per_minute"),
        )
    )
