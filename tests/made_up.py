"""Test data builders. All flows, addresses, verdicts and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve import schema

NAN, INF = math.nan, math.inf
START = datetime(2025, 3, 3, tzinfo=timezone.utc)

_ATTACK_SIGNAL_FEATURES = [
    name for name in schema.FEATURES if "_count" in name or "_length_" in name
]
_UDP_SIGNAL_FEATURES = [
    name for name in schema.FEATURES if name.startswith(("subflow_", "bwd_gap_"))
]
_EDGE_CASE_LABELS = (
    "BENIGN",
    " benign ",
    "\tBenign",
    "Benign\xa0",
    "benign\n",
    "",
    "   ",
    "syn",
    " Syn ",
    "ÜBERFLUT",
    "überflut",
    "洪水",
    "other",
    "Syn,UDP",
    "see ticket " * 400,
    None,
)


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after the start of the feed."""
    return START + timedelta(minutes=minutes)


def make_features(seed: int, attack: bool = True) -> dict:
    """Generate features that fit the narrowest types. As in real traffic, attacks affect many."""
    rng = random.Random(seed)
    random_features = (
        "flow_duration",
        "fwd_packets",
        "fwd_bytes",
        "flow_gap_mean",
        "idle_std",
    )
    return {
        **dict.fromkeys(schema.FEATURES, 0),
        **{name: rng.randrange(100) for name in random_features},
        "protocol": 6,
        "down_up_ratio": 0.25,
        **{
            name: rng.randrange(5, 9) if attack else rng.randrange(2)
            for name in _ATTACK_SIGNAL_FEATURES
        },
    }


def make_flow(
    flow_id: int, raw_label: str | None = "Syn", like: int | None = None, **overrides
) -> dict:
    """Build a labelled flow. Flows with the same label and ``like`` seed have equal features."""
    is_attack = (raw_label or "").strip(" ").lower() != "benign"
    features = make_features(flow_id if like is None else like, is_attack)
    if raw_label == "UDP":
        features.update(dict.fromkeys(_UDP_SIGNAL_FEATURES, 9), protocol=17)
    ids = {"flow_id": flow_id, "capture_id": flow_id % 7 - 1}
    return {**ids, **features, "raw_label": raw_label, **overrides}


def make_delivery(
    delivery_id: int, flow_id: int, minute: float, attack: bool = True, **overrides
) -> dict:
    """Build a feed delivery with its event time and arrival time at the given minute."""
    ids = {"delivery_id": delivery_id, "flow_id": flow_id, "target_addr": "192.0.2.1"}
    timestamps = {"ended_at": timestamp_at(minute), "received_at": timestamp_at(minute)}
    return {**ids, **timestamps, **make_features(flow_id, attack), **overrides}


def make_verdict(
    verdict_id: int, flow_id: int, raw_label: str | None, minute: float
) -> dict:
    """Build an analyst verdict row."""
    ids = {"verdict_id": verdict_id, "flow_id": flow_id}
    return {**ids, "raw_label": raw_label, "decided_at": timestamp_at(minute)}


def make_log_row(
    flow_id: int, detector: str, label: int | None, score: float, **overrides
) -> dict:
    """Build a row of a detector's prediction log."""
    return {
        "flow_id": flow_id,
        "detector": detector,
        "capture_id": flow_id % 4,
        "scored_at": timestamp_at(flow_id),
        "raw_label": "UDP" if label else " Benign",
        "label": label,
        "prediction": float(score > 0.5),
        "probability": [1 - score, score],
        **overrides,
    }


def table(
    rows: Iterable[dict], spark_schema: StructType = schema.FLOW_SCHEMA
) -> pa.Table:
    """Build an Arrow table from rows using one of the standard schemas."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[dict],
    spark_schema: StructType = schema.FLOW_SCHEMA,
) -> DataFrame:
    """Build a DataFrame from rows using one of the standard schemas."""
    return spark.createDataFrame(table(rows, spark_schema), spark_schema)


def write_tables(tables: Mapping[str, pa.Table], output_dir: Path) -> str:
    """Write each table to ``output_dir`` as ``<name>.parquet`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, arrow_table in tables.items():
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_path = output_dir / f".{name}.draft"
        pq.write_table(arrow_table, temp_path)
        temp_path.rename(output_dir / f"{name}.parquet")
    return str(output_dir)


def make_valid_flows(flow_ids: Iterable[int]) -> list[dict]:
    """Build valid flows, a third of which are benign."""
    return [
        make_flow(flow_id, ("Benign", "Syn", "UDP")[flow_id % 3])
        for flow_id in flow_ids
    ]


def _make_dirty_flows(start_id: int) -> list[dict]:
    edge_cases = (
        {"protocol": None},
        {"flow_bytes_per_s": NAN},
        {"flow_bytes_per_s": None},
        {"flow_bytes_per_s": INF},
        {"flow_bytes_per_s": -INF, "flow_packets_per_s": NAN},
        {
            "flow_bytes_per_s": NAN,
            "idle_mean": None,
            "idle_std": None,
            "raw_label": None,
        },
        {"active_min": -0.0},
        {"active_min": 0.0},
        {"fwd_init_window": -1},
    )
    dirty_flows = [
        make_flow(start_id + n, like=start_id, **overrides)
        for n, overrides in enumerate(edge_cases * 2)
    ]
    label_variants = [
        make_flow(start_id + 30 + n, label, like=1)
        for n, label in enumerate(_EDGE_CASE_LABELS)
    ]
    label_conflict = {**make_flow(start_id + 60, like=1), "raw_label": "Benign"}
    return [
        *dirty_flows,
        *label_variants,
        label_conflict,
        *dirty_flows[:3],
        *label_variants[:3],
    ]


def _cast_flows(
    flows: pa.Table, type_map: Mapping[pa.DataType, pa.DataType], feature_order: list
) -> pa.Table:
    fields = [flows.schema.field(name) for name in feature_order]
    cast_fields = [
        field.with_type(type_map.get(field.type, field.type)) for field in fields
    ]
    passthrough_fields = [
        flows.schema.field(name) for name in ("flow_id", "capture_id", "raw_label")
    ]
    target_schema = pa.schema([*passthrough_fields, *cast_fields])
    return flows.select(target_schema.names).cast(target_schema)


def _make_capture_tables() -> dict[str, pa.Table]:
    duplicates = [make_flow(2000 - n, like=4) for n in range(150)]
    # Adjacent integers that cast to the same double, plus the minimum and maximum ids.
    extremes = [
        make_flow(-(2**63), like=7, fwd_header_length=2**53),
        make_flow(2**63 - 1, like=7, fwd_header_length=2**53 + 1),
        make_flow(-5, fwd_header_length=-(2**40)),
    ]
    flows = table(
        [*make_valid_flows(range(240)), *duplicates, *_make_dirty_flows(300), *extremes]
    )
    narrow_flows = table(
        [
            *make_valid_flows(range(220, 280)),
            *_make_dirty_flows(400),
            make_flow(-9, like=4),
        ]
    )
    syn_flows = table(
        [
            *make_valid_flows(range(3000, 4100)),
            *make_valid_flows(range(9)),
            *_make_dirty_flows(700),
        ]
    )
    features = list(schema.FEATURES)
    return {
        "flows": flows,
        "flows_narrow": _cast_flows(
            narrow_flows,
            {pa.int32(): pa.int16(), pa.float64(): pa.float32()},
            features[::-1],
        ),
        "syn_flows": _cast_flows(
            syn_flows, {pa.int32(): pa.int8(), pa.int64(): pa.int16()}, features
        ),
    }


def _make_feed_tables() -> dict[str, pa.Table]:
    flow_ids = range(120)
    deliveries = [
        *(
            make_delivery(n, n, 45 * n, n % 3 > 0, target_addr=f"192.0.2.{n % 2}")
            for n in flow_ids
        ),
        *(make_delivery(200 + n, 7, 45 * 7) for n in range(60)),
        make_delivery(300, 1, 45, received_at=timestamp_at(3000)),
        make_delivery(301, 2, 90, flow_bytes_per_s=NAN),
        make_delivery(302, 4, -10, flow_bytes_per_s=INF),
        make_delivery(303, 900, 10, protocol=None),
        make_delivery(304, 901, 10, target_addr=None),
        make_delivery(305, 902, 10, ended_at=None),
        make_delivery(306, 903, 1440, target_addr="2001:db8::1"),
        make_delivery(307, 904, 10, attack=False, ended_at=START.replace(year=9999)),
        make_delivery(
            308,
            905,
            10,
            attack=False,
            ended_at=START.replace(year=1500),
            target_addr="",
        ),
    ]
    verdicts = [
        *(
            make_verdict(500 - n, n, "DNS" if n % 3 else "Benign", 45 * n + 200)
            for n in flow_ids[:100]
        ),
        make_verdict(1, 3, "UDP", 2000),
        make_verdict(2, 3, " BENIGN", 3500),
        make_verdict(3, 5, None, 9000),
        make_verdict(4, 6, "Syn", 45 * 6 + 200),
        make_verdict(5, 110, "NTP", -60),
        make_verdict(6, 111, None, 0),
        make_verdict(7, 99999, "Syn", 0),
    ]
    return {
        "flow_feed": table(deliveries, schema.FEED_SCHEMA),
        "feed_labels": table(verdicts, schema.VERDICT_SCHEMA),
    }


def _make_prediction_log() -> pa.Table:
    rng, rows = random.Random(1), []
    for flow_id in range(200):
        label = int(rng.random() < 0.7)
        score = min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * label, 0.25)))
        rows.append(make_log_row(flow_id, "smooth", label, score))
        rows.append(make_log_row(flow_id, "Coarse v=2/a", label, round(score * 4) / 4))
        rows.append(make_log_row(flow_id, "crowded", label, 1 - (1 - score) * 1e-9))
        if flow_id % 5 == 0:
            rows.append(make_log_row(flow_id, "全部 ü%20", label, 1.0))
            rows.append(make_log_row(flow_id, "007", 1, score))
            rows.append(make_log_row(flow_id, "", label, float(label)))
    edge_cases = (
        *(
            {"probability": p}
            for p in (None, [], [0.5], [NAN, NAN], [20.0, 80.0], [0.1, None])
        ),
        {"probability": [1.0, -0.0], "prediction": -0.0},
        {"probability": [5e-324, 1.0, INF]},
        *({"prediction": prediction} for prediction in (None, NAN, INF, -1.0, 0.5)),
        *({name: None} for name in ("label", "raw_label", "capture_id", "scored_at")),
        {"label": -1},
        {"label": None, "prediction": None, "probability": None},
    )
    rows += (
        {**make_log_row(300 + n, "smooth", 1, 0.9), **overrides}
        for n, overrides in enumerate(edge_cases)
    )
    rows += [make_log_row(400, "smooth", 0, 0.8)] * 300
    rows.append(make_log_row(401, "unusable", None, 0.5))
    return table(rows, schema.PREDICTION_LOG_SCHEMA)


def _make_export_lines() -> pa.Table:
    valid_line = '1,1.0,"[8.0E-4,0.9992]"'
    header = "label,prediction,probability_str"
    edge_case_lines = (
        header,
        f"{header}\r",
        "",
        "\r",
        None,
        f"{valid_line}\r",
        f"{valid_line}\r\r",
        f"{valid_line}\n",
        f" {valid_line}",
        valid_line[:-4],
        valid_line * 300,
        f"{valid_line},",
        valid_line.replace('"', ""),
        '1,1.0,"[NaN,NaN]"',
        '1,1.0,"[0.0,1.5]"',
        '2,1.0,"[0.5,0.5]"',
        '0,0.0,"[1.0E-400,1.0E400]"',
        '0,0.0,"[٠.٥,0.5]"',
        '0,1.0,"[0.0,10.0E-1]"',
        '0,1,"[0.5,0.5]"',
    )
    lines = [
        *(
            (n % 3, f'{n % 2},{n % 5 // 3}.0,"[0.{9 - n % 7},0.{n % 7}]"')
            for n in range(90)
        ),
        *((0, line) for line in edge_case_lines),
        (3, valid_line),
        (4, header),
    ]
    export_ids, texts = zip(*lines)
    return pa.table(
        {"line_id": range(len(lines)), "export_id": export_ids, "line_text": texts}
    )


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build all standard tables with every kind of bad record and many duplicates in large ones."""
    logs = {
        "detector_scores": _make_prediction_log(),
        "export_lines": _make_export_lines(),
    }
    return {**_make_capture_tables(), **_make_feed_tables(), **logs}
