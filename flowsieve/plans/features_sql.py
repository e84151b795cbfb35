"""DuckDB SQL queries that produce the same results as :mod:`flowsieve.plans.features`."""

from flowsieve.plans.shared_sql import (
    ALL_CAPTURES,
    FEATURE_ARRAY,
    FEATURE_SLOTS,
    IS_COMPLETE,
    IS_FINITE,
    STD,
    clean_flows_sql,
    unpivot_features_sql,
)
from flowsieve.schema import FEATURES

FEATURE_QUALITY_PROFILE = f"""
SELECT feature, slot, count(observed) - count(value) AS n_null,
       count(*) FILTER (isnan(value)) AS n_nan, count(*) FILTER (isinf(value)) AS n_infinite,
       count(finite) AS n_finite,
       count(*) FILTER (finite < 0) AS n_negative, count(*) FILTER (finite = 0) AS n_zero,
       min(finite) AS min_value, max(finite) AS max_value,
       count(DISTINCT finite) = 1 AS is_constant
FROM {FEATURE_SLOTS}
LEFT JOIN (
    SELECT *, if(isfinite(value), value, NULL) AS finite FROM {unpivot_features_sql("flows", "1 AS observed")}
) USING (feature)
GROUP BY feature, slot
"""

SELECT_FEATURE_COLUMNS = """
SELECT * EXCLUDE (flow_id, capture_id, raw_label)
         REPLACE (fwd_header_length::BIGINT AS fwd_header_length,
                  fwd_act_data_packets::INT AS fwd_act_data_packets)
FROM syn_flows
"""

ASSEMBLE_FEATURE_VECTORS = f"""
SELECT flow_id, {FEATURE_ARRAY} AS features, (raw_label = 'Syn')::INT AS label
FROM syn_flows WHERE {IS_COMPLETE}
"""

FIT_FEATURE_SCALER = f"""
SELECT feature, slot, count(value) AS n, avg(value) AS mean, {STD} AS std
FROM {FEATURE_SLOTS} LEFT JOIN {unpivot_features_sql(clean_flows_sql(ALL_CAPTURES))} USING (feature)
GROUP BY feature, slot
"""

_CLEAN_VALUES = unpivot_features_sql(
    clean_flows_sql("flows"), "flow_id", "raw_label", "label", "side"
)


def _scaled_flows_sql(fit_predicate: str) -> str:
    return f"""(
        WITH cells AS {_CLEAN_VALUES},
        scaler AS (SELECT feature, {STD} AS std FROM cells WHERE {fit_predicate} GROUP BY feature)
        SELECT flow_id, raw_label, label, side,
               list(if(std > 0, value / std, 0) ORDER BY slot) AS features
        FROM cells JOIN {FEATURE_SLOTS} USING (feature) LEFT JOIN scaler USING (feature)
        GROUP BY ALL
    )"""


SCALE_TEST_FEATURES = f"""
SELECT flow_id, features FROM {_scaled_flows_sql("side = 'train'")} WHERE side = 'test'
"""

PREPARE_TRAINING_TABLE = f"SELECT * FROM {_scaled_flows_sql('true')}"

FEATURE_CLASS_SUMMARY = f"""
SELECT feature, label, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean, {STD} AS std, median(value) AS median
FROM {_CLEAN_VALUES} GROUP BY feature, label
"""


def _cumulative_counts_sql(table: str, order: str) -> str:
    return f"""(
        SELECT *, sum(attacks) OVER upwards AS low_attacks, sum(attacks) OVER whole AS all_attacks,
               sum(normals) OVER upwards AS low_normals, sum(normals) OVER whole AS all_normals
        FROM (
            SELECT feature, {order},
                   sum(label)::DOUBLE AS attacks, sum(1 - label)::DOUBLE AS normals
            FROM {table} GROUP BY ALL
        )
        WINDOW whole AS (PARTITION BY feature), upwards AS (PARTITION BY feature ORDER BY {order})
    )"""


_AS_INTEGERS = ", ".join(f"TRY_CAST({name} AS BIGINT)" for name in FEATURES)
_EXACT_VALUES = unpivot_features_sql(
    clean_flows_sql("flows"), "label", f"unnest([{_AS_INTEGERS}]) AS integer_value"
)

SINGLE_FEATURE_AUC = f"""
SELECT feature, count(value) AS n_values,
       sum(attacks * (low_normals - normals / 2)) / nullif(sum(attacks) * sum(normals), 0) AS auc,
       greatest(auc, 1 - auc) AS strength
FROM {FEATURE_SLOTS} LEFT JOIN {_cumulative_counts_sql(_EXACT_VALUES, "value, integer_value")} USING (feature)
GROUP BY feature
"""

BEST_FEATURE_THRESHOLDS = f"""
SELECT feature,
       (2 * low_attacks * low_normals / (low_attacks + low_normals)
        + 2 * high_attacks * high_normals / (high_attacks + high_normals))
       / (all_attacks + all_normals) AS impurity,
       value AS threshold, (low_attacks + low_normals)::BIGINT AS n_low,
       low_attacks::BIGINT AS n_low_attack
FROM (
    SELECT *, all_attacks - low_attacks AS high_attacks, all_normals - low_normals AS high_normals
    FROM {_cumulative_counts_sql(_CLEAN_VALUES, "value")}
)
WHERE high_attacks + high_normals > 0
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY impurity, value) = 1
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (SELECT * FROM {_CLEAN_VALUES} JOIN {FEATURE_SLOTS} USING (feature)),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
              corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b ON a.flow_id = b.flow_id AND a.slot < b.slot
    GROUP BY a.feature, b.feature
)
SELECT feature_a, feature_b, coalesce(n, 0) AS n, correlation
FROM (
    SELECT a.feature AS feature_a, b.feature AS feature_b
    FROM {FEATURE_SLOTS} a JOIN {FEATURE_SLOTS} b ON a.slot < b.slot
) LEFT JOIN measured USING (feature_a, feature_b)
"""

FEED_FEATURE_DRIFT = f"""
WITH latest AS (
    SELECT * FROM flow_feed
    QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY received_at DESC, delivery_id DESC) = 1
), dated AS (
    SELECT *, make_timestamp(epoch_us(ended_at))::DATE AS day
    FROM latest WHERE ended_at IS NOT NULL AND {IS_FINITE}
), observed AS (
    SELECT day, feature, count(*) AS n, avg(value) AS mean
    FROM {unpivot_features_sql("dated", "day")} GROUP BY day, feature
), baseline AS (
    SELECT feature, avg(value) AS centre, {STD} AS std FROM {_CLEAN_VALUES} GROUP BY feature
)
SELECT day, feature, n, mean, (mean - centre) / nullif(std, 0) AS shift
FROM observed LEFT JOIN baseline USING (feature)
"""
