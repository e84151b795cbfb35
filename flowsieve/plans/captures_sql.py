"""DuckDB SQL equivalents of the queries in :mod:`flowsieve.plans.captures`."""

from flowsieve.plans.shared_sql import (
    ALL_CAPTURES,
    FAMILY,
    FEATURE_ARRAY,
    FEATURE_LIST,
    FEATURE_SLOTS,
    IS_COMPLETE,
    IS_USABLE,
    LABEL,
    SPLIT,
    clean_flows_sql,
    uniform_hash_sql,
    unpivot_features_sql,
)
from flowsieve.schema import FEATURES

UNION_DRIFTED_FLOWS = f"""
SELECT flow_id, capture_id, raw_label, fwd_header_length::BIGINT AS fwd_header_length,
       fwd_act_data_packets::INT AS fwd_act_data_packets, {FEATURE_ARRAY} AS features
FROM {ALL_CAPTURES}
"""


def _column_types_sql(table: str, alias: str) -> str:
    type_expr = "replace(lower(column_type), 'integer', 'int')"
    return f"(SELECT column_name AS feature, {type_expr} AS {alias} FROM (DESCRIBE {table}))"


def _integer_values_sql(table: str) -> str:
    cast_exprs = (
        f"if({name} = trunc({name}), TRY_CAST({name} AS BIGINT), NULL)"
        for name in FEATURES
    )
    return f"SELECT * FROM {unpivot_features_sql(table, 'unnest([' + ', '.join(cast_exprs) + ']) AS whole')}"


SCHEMA_DRIFT_REPORT = f"""
WITH every_value AS (
    {_integer_values_sql("flows")}
    UNION ALL {_integer_values_sql("flows_narrow")}
    UNION ALL {_integer_values_sql("syn_flows")}
), fits AS (
    SELECT feature,
           count(value) - count(*) FILTER (whole BETWEEN -2147483648 AND 2147483647) AS n_not_int,
           CASE WHEN count(value) = 0 OR count(whole) < count(value) THEN NULL
                WHEN min(whole) >= -128 AND max(whole) <= 127 THEN 'tinyint'
                WHEN min(whole) >= -32768 AND max(whole) <= 32767 THEN 'smallint'
                WHEN min(whole) >= -2147483648 AND max(whole) <= 2147483647 THEN 'int'
                ELSE 'bigint' END AS narrowest_integer
    FROM {FEATURE_SLOTS} LEFT JOIN every_value USING (feature) GROUP BY feature
)
SELECT feature, type_flows, type_narrow, type_syn,
       type_flows <> type_narrow OR type_flows <> type_syn AS drifted, n_not_int, narrowest_integer
FROM fits
JOIN {_column_types_sql("flows", "type_flows")} USING (feature)
JOIN {_column_types_sql("flows_narrow", "type_narrow")} USING (feature)
JOIN {_column_types_sql("syn_flows", "type_syn")} USING (feature)
"""

DROP_INCOMPLETE_FLOWS = f"""
SELECT flow_id, capture_id, raw_label, {FEATURE_ARRAY} AS features FROM flows WHERE {IS_COMPLETE}
"""

QUARANTINE_BAD_FLOWS = f"""
WITH cells AS (
    SELECT flow_id, capture_id,
           list_zip({[*FEATURES, "raw_label"]},
                    list_append({FEATURE_ARRAY}, if(raw_label IS NULL, NULL, 0))) AS cells
    FROM flows
), faults AS (
    SELECT flow_id, capture_id,
           list_filter(cells, lambda cell: NOT coalesce(isfinite(cell[2]), false)) AS bad
    FROM cells
)
SELECT flow_id, capture_id,
       CASE WHEN list_bool_or(list_transform(bad, lambda cell: cell[2] IS NULL)) THEN 'null'
            WHEN list_bool_or(list_transform(bad, lambda cell: isnan(cell[2]))) THEN 'nan'
            ELSE 'infinite' END AS reason,
       len(bad)::INT AS n_bad,
       array_to_string(list_transform(bad, lambda cell: cell[1]), ',') AS bad_columns
FROM faults WHERE len(bad) > 0
"""

DROP_DUPLICATE_FLOWS = f"""
SELECT min(flow_id) AS flow_id, arg_min(capture_id, flow_id) AS capture_id, raw_label,
       {FEATURE_ARRAY} AS features, count(*) AS n_copies
FROM flows GROUP BY {FEATURE_LIST}, raw_label
"""

CLEANING_STAGE_COUNTS = f"""
WITH loaded AS {ALL_CAPTURES}, kept AS {clean_flows_sql("loaded")}
SELECT 'loaded' AS stage, count(*) AS n FROM loaded
UNION ALL SELECT 'complete', count(*) FROM loaded WHERE {IS_COMPLETE}
UNION ALL SELECT 'finite', count(*) FROM loaded WHERE {IS_USABLE}
UNION ALL SELECT 'distinct', count(*) FROM kept
UNION ALL SELECT 'train', count(*) FROM kept WHERE side = 'train'
UNION ALL SELECT 'test', count(*) FROM kept WHERE side = 'test'
"""

MERGE_NEW_CAPTURES = f"""
SELECT min(flow_id) AS flow_id, raw_label, arg_min(source, turn) AS first_source,
       count(*) AS n_copies
FROM (
    SELECT *, 'flows' AS source, 1 AS turn FROM flows
    UNION ALL BY NAME SELECT *, 'flows_narrow' AS source, 2 AS turn FROM flows_narrow
    UNION ALL BY NAME SELECT *, 'syn_flows' AS source, 3 AS turn FROM syn_flows
)
WHERE {IS_USABLE} GROUP BY {FEATURE_LIST}, raw_label
"""

CAPTURE_QUALITY_REPORT = f"""
WITH loaded AS (
    SELECT capture_id, count(*) AS n_loaded, count(*) FILTER ({IS_USABLE}) AS n_usable
    FROM flows GROUP BY capture_id
), different AS (
    SELECT capture_id, count(*) AS n
    FROM (SELECT DISTINCT capture_id, {FEATURE_LIST}, raw_label FROM flows WHERE {IS_USABLE})
    GROUP BY capture_id
), kept AS (
    SELECT capture_id, count(*) AS n, sum(label)::BIGINT AS attacks
    FROM {clean_flows_sql("flows")} GROUP BY capture_id
)
SELECT capture_id, n_loaded, n_usable, coalesce(different.n, 0) AS n_distinct,
       coalesce(kept.n, 0) AS n_kept, coalesce(attacks, 0) AS n_attack,
       100 * attacks / kept.n AS attack_pct
FROM loaded LEFT JOIN different USING (capture_id) LEFT JOIN kept USING (capture_id)
"""

LABEL_ATTACKS = f"""
SELECT flow_id, raw_label, {FAMILY} AS family, {LABEL} AS label
FROM flows WHERE raw_label IS NOT NULL
"""

LABEL_ONE_VS_REST = """
SELECT flow_id, raw_label, (raw_label = 'Syn')::INT AS label
FROM syn_flows WHERE raw_label IS NOT NULL
"""

DISTINCT_LABELS = f"""
SELECT raw_label, {FAMILY} AS family, {LABEL} AS label,
       count(*) AS n_rows, count(DISTINCT capture_id) AS n_captures
FROM {ALL_CAPTURES} WHERE raw_label IS NOT NULL GROUP BY raw_label
"""

CLASS_BALANCE = f"""
SELECT label, if(label = 0, 'Normal', 'Attack') AS class_name, count(*) AS n,
       100 * count(*) / sum(count(*)) OVER () AS pct
FROM {clean_flows_sql(ALL_CAPTURES)} GROUP BY label
"""

LABEL_CONFLICTS = f"""
SELECT min(flow_id) AS flow_id, count(*) AS n_rows, count(DISTINCT raw_label) AS n_spellings,
       count(DISTINCT {FAMILY}) AS n_families,
       count(*) FILTER ({LABEL} = 0) AS n_normal, count(*) FILTER ({LABEL} = 1) AS n_attack
FROM flows WHERE {IS_USABLE} GROUP BY {FEATURE_LIST} HAVING n_spellings > 1
"""

SPLIT_TRAIN_TEST = f"SELECT flow_id, raw_label, {SPLIT} AS side FROM flows"

SAMPLE_FLOWS = f"""
SELECT flow_id, capture_id, raw_label FROM {clean_flows_sql("flows")} WHERE {uniform_hash_sql("sample")} < 0.3
"""

CAP_SPLIT_ROWS = f"""
SELECT flow_id, side,
       (row_number() OVER (PARTITION BY side ORDER BY {uniform_hash_sql("cap")}, flow_id))::INT AS place, label
FROM {clean_flows_sql("flows")} QUALIFY place <= if(side = 'train', 15000, 5000)
"""

FAMILY_SPLIT_BALANCE = f"""
SELECT family, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct,
       count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'test') AS n_test
FROM {clean_flows_sql("flows")} GROUP BY family
"""

SPLIT_LEAKAGE = f"""
SELECT family, count(*) AS n_test, count(*) FILTER (leaked) AS n_leaked,
       100 * n_leaked / n_test AS leaked_pct
FROM (
    SELECT {FAMILY} AS family, {SPLIT} AS side,
           bool_or({SPLIT} = 'train') OVER (PARTITION BY {FEATURE_LIST}) AS leaked
    FROM syn_flows WHERE {IS_USABLE}
)
WHERE side = 'test' GROUP BY family
"""
