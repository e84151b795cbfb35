"""DuckDB SQL equivalents of the exact queries in :mod:`flowsieve.plans.evaluation`."""

from flowsieve.plans.shared_sql import FAMILY

_LOG = """(
    SELECT *, if(probability[2] BETWEEN 0 AND 1, probability[2], NULL) AS score FROM detector_scores
)"""
_BINARY = f"(SELECT * FROM {_LOG} WHERE label IN (0, 1) AND prediction IN (0, 1))"
_SCORED = f"(SELECT * FROM {_LOG} WHERE label IN (0, 1) AND score IS NOT NULL)"

_CELLS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp
"""


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _weighted_average_sql(normal: str, attack: str) -> str:
    return f"({normal} * (tn + fp) + {attack} * (fn + tp)) / n"


_METRICS = f"""
    (tn + tp) / n AS accuracy,
    {_weighted_average_sql(_safe_divide_sql("tn", "tn + fn"), _safe_divide_sql("tp", "tp + fp"))} AS weighted_precision,
    {_weighted_average_sql(_safe_divide_sql("tn", "tn + fp"), _safe_divide_sql("tp", "tp + fn"))} AS weighted_recall,
    {_weighted_average_sql(_safe_divide_sql("2 * tn", "2 * tn + fp + fn"), _safe_divide_sql("2 * tp", "2 * tp + fp + fn"))}
        AS weighted_f1
"""


def _threshold_counts_sql(relation: str, by: str) -> str:
    return f"""(
        SELECT *, (sum(attacks) OVER down)::BIGINT AS tp, (sum(normals) OVER down)::BIGINT AS fp,
               (sum(attacks) OVER whole)::BIGINT AS n_attack,
               (sum(normals) OVER whole)::BIGINT AS n_normal,
               row_number() OVER down AS place,
               lead(attacks) OVER down = attacks AND lead(normals) OVER down = normals AS repeats
        FROM (
            SELECT {by}, score AS threshold, sum(label) AS attacks, sum(1 - label) AS normals
            FROM {relation} WHERE score IS NOT NULL GROUP BY ALL
        )
        WINDOW whole AS (PARTITION BY {by}), down AS (PARTITION BY {by} ORDER BY threshold DESC)
    )"""


def _roc_auc_sql(relation: str, by: str) -> str:
    return f"""(
        SELECT {by}, n_attack, n_normal,
               sum(normals * (tp - attacks / 2)) / nullif(n_attack * n_normal, 0) AS auc
        FROM {_threshold_counts_sql(relation, by)} GROUP BY {by}, n_attack, n_normal
    )"""


_POINTS = _threshold_counts_sql(_SCORED, "detector")

EVALUATION_REPORT = f"""
SELECT detector, n, tn + fp AS n_normal, fn + tp AS n_attack, 100 * (fn + tp) / n AS attack_pct,
       tn, fp, fn, tp, {_METRICS}, auc
FROM (SELECT detector, count(*) AS n, {_CELLS} FROM {_BINARY} GROUP BY detector)
LEFT JOIN {_roc_auc_sql(_BINARY, "detector")} USING (detector)
"""

CONFUSION_MATRIX = """
SELECT detector, label, prediction, count(*) AS n
FROM detector_scores WHERE label IS NOT NULL AND NOT isnan(prediction) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH tallies AS (
    SELECT detector, class, count(*) FILTER (label = class AND prediction = class) AS hits,
           count(*) FILTER (prediction = class) AS called,
           count(*) FILTER (label = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM {_BINARY}) GROUP BY detector, class
), classes AS (
    SELECT detector, class, support, hits, {_safe_divide_sql("hits", "called")} AS p,
           {_safe_divide_sql("hits", "support")} AS r, {_safe_divide_sql("2 * p * r", "p + r")} AS f
    FROM tallies WHERE called + support > 0
)
SELECT detector, class::VARCHAR AS row_name, p AS "precision", r AS recall, f AS f1, support
FROM classes
UNION ALL
SELECT detector, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY detector
UNION ALL
SELECT detector, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY detector
UNION ALL
SELECT detector, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY detector
"""

HEADLINE_METRICS = f"""
WITH judged AS (SELECT * FROM detector_scores WHERE label IS NOT NULL AND NOT isnan(prediction)),
classes AS (
    SELECT detector, support, hits, {_safe_divide_sql("hits", "called")} AS p, hits / support AS r,
           {_safe_divide_sql("2 * p * r", "p + r")} AS f
    FROM (
        SELECT detector, label AS class, count(*) AS support,
               count(*) FILTER (prediction = label) AS hits
        FROM judged GROUP BY ALL
    )
    LEFT JOIN (SELECT detector, prediction AS class, count(*) AS called FROM judged GROUP BY ALL)
    USING (detector, class)
)
SELECT detector, sum(support)::BIGINT AS n, sum(hits) / n AS accuracy,
       sum(p * support) / n AS weighted_precision, sum(r * support) / n AS weighted_recall,
       sum(f * support) / n AS weighted_f1
FROM classes GROUP BY detector
"""

WEIGHTED_METRICS_BY_CAPTURE = f"""
SELECT detector, capture_id, n, {_METRICS}
FROM (
    SELECT detector, capture_id, count(*) AS n, {_CELLS}
    FROM {_BINARY} WHERE capture_id IS NOT NULL GROUP BY detector, capture_id
)
"""

ROC_CURVE = f"""
WITH points AS {_POINTS}
SELECT detector, threshold, tp, fp, tp / nullif(n_attack, 0) AS tpr, fp / nullif(n_normal, 0) AS fpr
FROM (
    SELECT detector, threshold, tp, fp, n_attack, n_normal
    FROM points WHERE place = 1 OR repeats IS NOT TRUE
    UNION ALL
    SELECT detector, 'inf'::DOUBLE, 0, 0, n_attack, n_normal FROM points WHERE place = 1
)
"""

ROC_AUC_BY_CAPTURE = f"""
SELECT * FROM {_roc_auc_sql(_SCORED, "detector, capture_id")} WHERE capture_id IS NOT NULL
"""

PRECISION_RECALL_CURVE = f"""
SELECT detector, threshold, tp, fp, n_attack - tp AS fn, {_safe_divide_sql("tp", "tp + fp")} AS "precision",
       {_safe_divide_sql("tp", "tp + fn")} AS recall, {_safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1
FROM {_POINTS}
"""

FALSE_ALARM_THRESHOLDS = f"""
WITH choices AS (SELECT *, unnest([1, 10, 50]) AS budget_per_mille FROM {_POINTS}),
best AS (
    SELECT detector, budget_per_mille, threshold, tp, fp
    FROM choices WHERE 1000 * fp <= budget_per_mille * n_normal
    QUALIFY row_number() OVER (PARTITION BY detector, budget_per_mille ORDER BY threshold) = 1
)
SELECT detector, budget_per_mille, best.threshold,
       coalesce(best.tp, 0) AS tp, coalesce(best.fp, 0) AS fp,
       coalesce(best.tp, 0) / n_attack AS tpr, coalesce(best.fp, 0) / n_normal AS fpr
FROM choices LEFT JOIN best USING (detector, budget_per_mille)
WHERE place = 1 AND n_attack > 0 AND n_normal > 0
"""

DETECTION_RATE_BY_FAMILY = f"""
SELECT detector, {FAMILY} AS family, count(*) AS n,
       count(*) FILTER (prediction = 1) AS n_flagged, n_flagged / n AS flagged_rate
FROM detector_scores WHERE raw_label IS NOT NULL AND prediction IN (0, 1)
GROUP BY detector, family
"""

DETECTOR_DISAGREEMENT = f"""
WITH calls AS (SELECT DISTINCT flow_id, detector, label = prediction AS hit FROM {_BINARY})
SELECT a.detector AS detector_a, b.detector AS detector_b, count(*) AS n_shared,
       count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
       {_safe_divide_sql("(only_a_right - only_b_right) ** 2", "only_a_right + only_b_right")} AS mcnemar
FROM calls a JOIN calls b ON a.flow_id = b.flow_id AND a.detector < b.detector
GROUP BY a.detector, b.detector
"""

MOST_CONFIDENT_ERRORS = f"""
SELECT detector, if(label = 0, 'false_alarm', 'miss') AS kind,
       (row_number() OVER (PARTITION BY detector, label
                           ORDER BY if(label = 0, -score, score), flow_id))::INT AS place,
       flow_id, score
FROM (
    SELECT DISTINCT detector, label, flow_id, score
    FROM {_BINARY} WHERE label <> prediction AND score IS NOT NULL
)
QUALIFY place <= 100
"""

SCORE_CALIBRATION_BINS = f"""
SELECT detector, least(floor(10 * score), 9)::INT AS bin, count(*) AS n,
       sum(label)::BIGINT AS n_attack, avg(score) AS mean_score, avg(label) AS attack_rate,
       avg((score - label) ** 2) AS brier
FROM {_SCORED} GROUP BY ALL
"""

_PARSED_LINES = r"""(
    WITH matched AS (
        SELECT line_id, export_id, regexp_replace(coalesce(line_text, ''), '\r\z', '') AS line,
               regexp_extract(
                   line,
                   '\A([01]),([01]\.0),"\[(\d+\.\d+(?:E-?\d+)?),(\d+\.\d+(?:E-?\d+)?)\]"\z',
                   ['l', 'p', 'a', 'b']
               ) AS part
        FROM export_lines
    ), checked AS (
        SELECT *, TRY_CAST(part.a AS DOUBLE) <= 1 AND TRY_CAST(part.b AS DOUBLE) <= 1 AS ok
        FROM matched
    )
    SELECT line_id, export_id,
           CASE WHEN ok THEN 'valid' WHEN line = 'label,prediction,probability_str' THEN 'header'
                WHEN line = '' THEN 'blank' ELSE 'malformed' END AS status,
           if(ok, part.l, NULL)::INT AS label, if(ok, part.p, NULL)::DOUBLE AS prediction,
           if(ok, part.a, NULL)::DOUBLE AS p_normal, if(ok, part.b, NULL)::DOUBLE AS p_attack
    FROM checked
)"""

READ_PREDICTION_EXPORTS = f"SELECT * FROM {_PARSED_LINES}"

EVALUATE_PREDICTION_EXPORTS = f"""
WITH parsed AS (SELECT *, p_attack AS score FROM {_PARSED_LINES})
SELECT export_id, n_lines, n_valid, tn, fp, fn, tp, (tn + tp) / nullif(n_valid, 0) AS accuracy, auc
FROM (
    SELECT export_id, count(*) AS n_lines, count(label) AS n_valid, {_CELLS}
    FROM parsed GROUP BY export_id
) LEFT JOIN {_roc_auc_sql("parsed", "export_id")} USING (export_id)
"""
