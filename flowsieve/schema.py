"""Schemas of the standard tables and feature column selection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_INSTANT = TimestampType()


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _summary_stat_fields(metric: str, *extra_stats: str) -> list[StructField]:
    """Return fields for the summary statistics a flow meter reports for a per-packet metric."""
    statistics = ("min", "max", "mean", "std", *extra_stats)
    return _fields(_DOUBLE, *(f"{metric}_{statistic}" for statistic in statistics))


# The 77 flow features, in feature vector order. Times are in microseconds and sizes in bytes.
_FEATURE_FIELDS = [
    *_fields(_INT, "protocol"),
    *_fields(_LONG, "flow_duration"),
    *_fields(_INT, "fwd_packets", "bwd_packets", "fwd_act_data_packets"),
    *_fields(_LONG, "fwd_header_length", "bwd_header_length"),
    *_fields(_DOUBLE, "fwd_bytes", "bwd_bytes", "flow_bytes_per_s"),
    *_fields(_DOUBLE, "flow_packets_per_s", "fwd_packets_per_s", "bwd_packets_per_s"),
    *_summary_stat_fields("fwd_length"),
    *_summary_stat_fields("bwd_length"),
    *_summary_stat_fields("packet_length", "variance"),
    *_summary_stat_fields("flow_gap"),
    *_summary_stat_fields("fwd_gap", "total"),
    *_summary_stat_fields("bwd_gap", "total"),
    *_fields(_INT, "fwd_psh_flags", "bwd_psh_flags", "fwd_urg_flags", "bwd_urg_flags"),
    *_fields(_INT, "fin_count", "syn_count", "rst_count", "psh_count"),
    *_fields(_INT, "ack_count", "urg_count", "cwr_count", "ece_count"),
    *_fields(
        _DOUBLE,
        "down_up_ratio",
        "wire_size_mean",
        "fwd_segment_mean",
        "bwd_segment_mean",
    ),
    *_fields(_INT, "fwd_header_min"),
    *_fields(_DOUBLE, "fwd_bulk_bytes", "fwd_bulk_packets", "fwd_bulk_rate"),
    *_fields(_DOUBLE, "bwd_bulk_bytes", "bwd_bulk_packets", "bwd_bulk_rate"),
    *_fields(_INT, "subflow_fwd_packets", "subflow_bwd_packets"),
    *_fields(_DOUBLE, "subflow_fwd_bytes", "subflow_bwd_bytes"),
    *_fields(_INT, "fwd_init_window", "bwd_init_window"),
    *_summary_stat_fields("active"),
    *_summary_stat_fields("idle"),
]

FEATURES = tuple(field.name for field in _FEATURE_FIELDS)

FLOW_SCHEMA = StructType(
    [
        *_fields(_LONG, "flow_id", "capture_id"),
        *_FEATURE_FIELDS,
        *_fields(_TEXT, "raw_label"),
    ]
)

FEED_SCHEMA = StructType(
    [
        *_fields(_LONG, "delivery_id", "flow_id"),
        *_fields(_TEXT, "target_addr"),
        *_fields(_INSTANT, "ended_at", "received_at"),
        *_FEATURE_FIELDS,
    ]
)

VERDICT_SCHEMA = StructType(
    [
        *_fields(_LONG, "verdict_id", "flow_id"),
        *_fields(_TEXT, "raw_label"),
        *_fields(_INSTANT, "decided_at"),
    ]
)

PREDICTION_LOG_SCHEMA = StructType(
    [
        *_fields(_LONG, "flow_id"),
        *_fields(_TEXT, "detector"),
        *_fields(_LONG, "capture_id"),
        *_fields(_INSTANT, "scored_at"),
        *_fields(_TEXT, "raw_label"),
        *_fields(_INT, "label"),
        *_fields(_DOUBLE, "prediction"),
        *_fields(ArrayType(_DOUBLE), "probability"),
    ]
)

# IDs, addresses, timestamps, labels and metadata added by operators. Never used as model input.
NON_FEATURES = frozenset("""
    flow_id capture_id delivery_id verdict_id target_addr ended_at received_at decided_at
    raw_label family label side source_file first_source n_copies fingerprint features
    """.split())


def feature_columns(flows: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of all columns not in ``NON_FEATURES`` or ``exclude``, in schema order.

    A column's position in the list is its feature vector index. Columns that are neither numeric
    nor boolean raise ``TypeError``, so an export with wrong types cannot silently drop features.
    """
    excluded_columns = NON_FEATURES.union(exclude)
    fields = [field for field in flows.schema if field.name not in excluded_columns]
    for field in fields:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            raise TypeError(
                f"feature column {field.name!r} is {field.dataType.simpleString()}; "
                "features must be numeric or boolean"
            )
    return [field.name for field in fields]
