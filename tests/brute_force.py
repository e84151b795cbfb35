"""Brute-force, single-machine reference implementations used to verify results in tests."""

from __future__ import annotations

import numpy as np
import pandas as pd

from flowsieve.plans.shared_sql import clean_flows_sql
from tests.compare import query_duckdb, connect_duckdb


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float | None:
    """Return the fraction of attack-normal pairs where the attack scores higher; ties count 0.5."""
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def scores_by_detector(data_dir: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return each detector's binary labels and valid scores."""
    sql = """
        SELECT detector, list(label), list(probability[2]) FROM detector_scores
        WHERE label IN (0, 1) AND probability[2] BETWEEN 0 AND 1 GROUP BY detector
    """
    return {
        name: tuple(map(np.array, columns))
        for name, *columns in query_duckdb(sql, data_dir)
    }


def clean_flows(data_dir: str, table: str = "flows") -> pd.DataFrame:
    """Return a table's valid, deduplicated flows with ``family``, ``label`` and ``side``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(f"SELECT * FROM {clean_flows_sql(table)}")
        column_names = [column[0] for column in result.description]
        return pd.DataFrame(result.fetchall(), columns=column_names).set_index(
            "flow_id"
        )
