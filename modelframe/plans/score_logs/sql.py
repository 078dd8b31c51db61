"""DuckDB reference queries for the deterministic score log jobs. Tests compare the job outputs against them."""

_BINARY_CTES = """
known AS (SELECT truth = 'class1' AS event, * FROM binary_scores WHERE truth IN ('class1', 'class2')),
scored AS (SELECT event, prob_class1 AS score FROM known WHERE prob_class1 BETWEEN 0 AND 1 AND NOT isnan(score))"""

_MULTICLASS_CTES = """
classes AS (SELECT unnest(['VF', 'F', 'M', 'L']) AS label),
known AS (SELECT * FROM multiclass_scores WHERE obs IN (FROM classes)),
labeled AS (SELECT * FROM known WHERE pred IN (FROM classes)),
valid AS (
    SELECT * FROM known
    WHERE prob_vf BETWEEN 0 AND 1 AND prob_f BETWEEN 0 AND 1 AND prob_m BETWEEN 0 AND 1 AND prob_l BETWEEN 0 AND 1
      AND NOT isnan(prob_vf + prob_f + prob_m + prob_l)
),
scored AS (
    SELECT *, obs = class_label AS event
    FROM (SELECT resample, obs, unnest(['VF', 'F', 'M', 'L']) AS class_label,
                 unnest([prob_vf, prob_f, prob_m, prob_l]) AS score FROM valid)
)"""

# Rank-sum (Mann-Whitney U) formula for ROC AUC. Expects an `event` flag and the score's mid-rank in `place`.
_AUC_SQL = """(sum(place) FILTER (event) - count_if(event) * (count_if(event) + 1) / 2)
           / nullif(count_if(event) * count_if(NOT event), 0)"""


def _mid_rank_sql(group_keys: str) -> str:
    return f"rank() OVER (PARTITION BY {group_keys} ORDER BY score) + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2"


def _roc_points_sql(table: str, group_keys: str) -> str:
    return f"""
counts AS (
    SELECT {group_keys}, score, count_if(event) AS events, count_if(NOT event) AS others FROM {table} GROUP BY ALL
), inner_points AS (
    SELECT {group_keys}, row_number() OVER up AS point, score AS threshold,
           sum(events) OVER down / sum(events) OVER whole AS sensitivity,
           1 - sum(others) OVER down / sum(others) OVER whole AS specificity
    FROM counts
    WINDOW whole AS (PARTITION BY {group_keys}), up AS (PARTITION BY {group_keys} ORDER BY score),
           down AS (PARTITION BY {group_keys} ORDER BY score DESC)
    QUALIFY sum(events) OVER whole > 0 AND sum(others) OVER whole > 0
), points AS (
    FROM inner_points
    UNION ALL SELECT DISTINCT {group_keys}, 0, NULL, 1, 0 FROM inner_points
    UNION ALL SELECT {group_keys}, max(point) + 1, NULL, 0, 1 FROM inner_points GROUP BY {group_keys}
)"""


BINARY_MODEL_REPORT_SQL = f"""
WITH {_BINARY_CTES},
cells AS (
    SELECT count(*) AS n,
           count_if(event AND predicted = 'class1')::DOUBLE AS tp, count_if(event) - tp AS fn,
           count_if(NOT event AND predicted = 'class1')::DOUBLE AS fp, count_if(NOT event) - fp AS tn
    FROM known WHERE predicted IN ('class1', 'class2')
)
SELECT unnest(['accuracy', 'kap', 'mcc', 'sensitivity', 'specificity', 'f_meas', 'f_meas_second']) AS metric,
       unnest([(tp + tn) / nullif(n, 0),
               2 * (tp * tn - fn * fp) / nullif((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn), 0),
               (tp * tn - fn * fp) / nullif(sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0),
               tp / nullif(tp + fn, 0),
               tn / nullif(tn + fp, 0),
               2 * tp / nullif(2 * tp + fp + fn, 0),
               2 * tn / nullif(2 * tn + fp + fn, 0)]) AS estimate,
       n AS n_rows
FROM cells
UNION ALL SELECT 'roc_auc', {_AUC_SQL}, count(*) FROM (SELECT event, {_mid_rank_sql("TRUE")} AS place FROM scored)
UNION ALL SELECT 'log_loss', avg(-ln(greatest(IF(event, score, 1 - score), pow(2, -52)))), count(*) FROM scored
"""

BINARY_ROC_CURVE_SQL = f"""
WITH {_BINARY_CTES}, {_roc_points_sql("(SELECT 1 AS curve, * FROM scored)", "curve")}
SELECT * EXCLUDE (curve) FROM points
"""

BINARY_THRESHOLD_SWEEP_SQL = f"""
WITH {_BINARY_CTES},
calls AS (SELECT *, score >= pct / 100 AS called FROM (SELECT *, unnest(range(5, 100, 5)) AS pct FROM scored))
SELECT pct::INT AS cutoff_pct,
       count(*) FILTER (event AND called) AS tp, count(*) FILTER (event AND NOT called) AS fn,
       count(*) FILTER (NOT event AND called) AS fp, count(*) FILTER (NOT event AND NOT called) AS tn,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity, (tp + tn) / count(*) AS accuracy
FROM calls GROUP BY pct
"""

MULTICLASS_CONFUSION_MATRIX_SQL = f"""
WITH {_MULTICLASS_CTES},
cells AS (
    SELECT obs, pred, count(task_id) AS n_rows
    FROM (SELECT label AS obs, unnest(['VF', 'F', 'M', 'L']) AS pred FROM classes) LEFT JOIN labeled USING (obs, pred)
    GROUP BY ALL
)
SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY obs), 0) AS obs_share FROM cells
"""

MULTICLASS_CLASS_METRICS_SQL = f"""
WITH {_MULTICLASS_CTES},
totals AS (
    SELECT (SELECT count(*) FROM labeled WHERE obs = label)::DOUBLE AS t,
           (SELECT count(*) FROM labeled WHERE pred = label)::DOUBLE AS p,
           (SELECT count(*) FROM labeled WHERE obs = label AND pred = label)::DOUBLE AS c
    FROM classes
)
SELECT unnest(['accuracy', 'kap', 'mcc', 'sens_macro', 'sens_macro_weighted', 'sens_micro']) AS metric,
       unnest([sum(c) / nullif(sum(t), 0),
               (sum(c) * sum(t) - sum(t * p)) / nullif(sum(t) ** 2 - sum(t * p), 0),
               (sum(c) * sum(t) - sum(t * p))
                   / nullif(sqrt((sum(t) ** 2 - sum(p * p)) * (sum(t) ** 2 - sum(t * t))), 0),
               avg(c / nullif(t, 0)),
               sum(t * c / nullif(t, 0)) / nullif(sum(t), 0),
               sum(c) / nullif(sum(t), 0)]) AS estimate,
       sum(t)::BIGINT AS n_rows
FROM totals
"""

MULTICLASS_CLASS_SENSITIVITY_SQL = f"""
WITH {_MULTICLASS_CTES}
SELECT class_label, count(*) FILTER (obs = class_label) AS n_true, count(*) FILTER (obs = pred) AS n_correct,
       n_true / (SELECT count(*) FROM labeled) AS weight, n_correct / nullif(n_true, 0) AS sensitivity
FROM (SELECT *, unnest(list_distinct([obs, pred])) AS class_label FROM labeled)
GROUP BY class_label
"""

MULTICLASS_PROBABILITY_METRICS_SQL = f"""
WITH {_MULTICLASS_CTES},
duels AS (
    FROM (SELECT *, unnest(['VF', 'F', 'M', 'L']) AS rival FROM scored)
    WHERE rival != class_label AND (event OR obs = rival)
), pairs AS (
    SELECT {_AUC_SQL} AS area
    FROM (SELECT *, {_mid_rank_sql("class_label, rival")} AS place FROM duels) GROUP BY class_label, rival
), against_rest AS (
    SELECT {_AUC_SQL} AS area, count_if(event) AS n
    FROM (SELECT *, {_mid_rank_sql("class_label")} AS place FROM scored) GROUP BY class_label
)
SELECT unnest(['roc_auc_pairwise', 'roc_auc_macro_weighted', 'log_loss']) AS metric,
       unnest([(SELECT avg(area) FROM pairs),
               (SELECT sum(area * n) / sum(n) FROM against_rest),
               (SELECT avg(-ln(greatest(score, pow(2, -52)))) FROM scored WHERE event)]) AS estimate,
       (SELECT count(*) FROM valid) AS n_rows
"""

MULTICLASS_FOLD_ACCURACY_SQL = f"""
WITH {_MULTICLASS_CTES},
folds AS (
    SELECT resample, count(*) AS n_rows, avg((obs = pred)::INT) AS accuracy
    FROM labeled WHERE resample IS NOT NULL GROUP BY resample
)
SELECT *, count(*) OVER () AS n_resamples, avg(accuracy) OVER () AS mean_accuracy,
       stddev_samp(accuracy) OVER () / sqrt(count(*) OVER ()) AS std_err
FROM folds
"""

MULTICLASS_ROC_BY_FOLD_SQL = f"""
WITH {_MULTICLASS_CTES}, {_roc_points_sql("(FROM scored WHERE resample IS NOT NULL)", "resample, class_label")}
SELECT * FROM points
"""

MULTICLASS_GAIN_LIFT_PRECISION_SQL = f"""
WITH {_MULTICLASS_CTES},
steps AS (
    SELECT DISTINCT class_label, score AS threshold, count(*) OVER down AS n_tested,
           sum(event::INT) OVER down::BIGINT AS n_found,
           count(*) OVER whole AS n_rows, sum(event::INT) OVER whole AS n_events
    FROM scored
    WINDOW whole AS (PARTITION BY class_label), down AS (PARTITION BY class_label ORDER BY score DESC)
)
SELECT class_label, threshold, n_tested, n_found, 100 * n_tested / n_rows AS pct_tested,
       100 * n_found / n_events AS pct_found, pct_found / pct_tested AS lift, n_found / n_tested AS "precision"
FROM steps WHERE n_events > 0
"""

MULTICLASS_STREAM_RECALL_SQL = f"""
WITH {_MULTICLASS_CTES}
SELECT resample, class_label, count(*) FILTER (obs = class_label) AS n_true,
       count(*) FILTER (pred = class_label) AS n_predicted, count(*) FILTER (obs = pred) AS n_correct,
       n_correct / nullif(n_true, 0) AS recall, n_correct / nullif(n_predicted, 0) AS "precision"
FROM (SELECT *, unnest(list_distinct([obs, pred])) AS class_label FROM labeled)
GROUP BY resample, class_label
"""
