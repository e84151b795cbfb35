"""DuckDB reference queries for the final output of the streaming jobs that do not use a model."""

from flowsieve.plans.shared_sql import (
    FAMILY,
    FEATURE_ARRAY,
    FEATURE_SLOTS,
    IS_FINITE,
    LABEL,
    STD,
    clean_flows_sql,
    unpivot_features_sql,
)

CLEAN_FLOWS = f"SELECT {FEATURE_ARRAY} AS features, raw_label, label FROM {clean_flows_sql('flows')}"

FAMILY_COUNTS = f"""
SELECT {FAMILY} AS family, {LABEL} AS label, count(*) AS n_rows,
       count(*) FILTER ({IS_FINITE}) AS n_usable
FROM flows WHERE raw_label IS NOT NULL GROUP BY ALL
"""

FEATURE_SCALER = f"""
WITH scorable AS (SELECT * FROM flow_feed WHERE {IS_FINITE})
SELECT feature, count(value) AS n, avg(value) AS mean, {STD} AS std
FROM {FEATURE_SLOTS} LEFT JOIN {unpivot_features_sql("scorable")} USING (feature) GROUP BY feature
"""

HOURLY_METRICS = """
SELECT detector, date_trunc('hour', make_timestamp(epoch_us(scored_at))) AS hour_start,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       (tn + tp) / count(*) AS accuracy
FROM (SELECT DISTINCT detector, flow_id, scored_at, label, prediction FROM detector_scores)
WHERE scored_at IS NOT NULL AND label IN (0, 1) AND prediction IN (0, 1)
GROUP BY detector, hour_start
"""

LABELLED_FEED = f"""
WITH deliveries AS (
    SELECT flow_id, delivery_id FROM flow_feed
    QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY received_at DESC, delivery_id DESC) = 1
), verdicts AS (
    SELECT flow_id, verdict_id, raw_label FROM feed_labels WHERE raw_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY decided_at DESC, verdict_id DESC) = 1
)
SELECT flow_id, delivery_id, verdict_id, raw_label, {LABEL} AS label
FROM deliveries LEFT JOIN verdicts USING (flow_id)
"""
