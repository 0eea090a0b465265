"""DuckDB SQL equivalents of the exact prediction log metrics. Queries read views named after the tables."""

from fieldbench.plans.common_sql import present

_IS_VALID_PROBABILITY_SQL = f"{present('probability')} BETWEEN 0 AND 1"

USABLE_CASES_SQL = f"SELECT DISTINCT * FROM model_scores WHERE true_label IN (0, 1) AND {_IS_VALID_PROBABILITY_SQL}"


def confusion_count_columns(threshold: str) -> str:
    """Return SELECT expressions for the TN, FP, FN and TP counts at ``threshold``."""
    return f"""
    count(*) FILTER (true_label = 0 AND probability < {threshold}) AS tn,
    count(*) FILTER (true_label = 0 AND probability >= {threshold}) AS fp,
    count(*) FILTER (true_label = 1 AND probability < {threshold}) AS fn,
    count(*) FILTER (true_label = 1 AND probability >= {threshold}) AS tp"""


_CONFUSION_COUNTS_SQL = f"SELECT model_name, data_split, {confusion_count_columns('0.5')} FROM ({USABLE_CASES_SQL}) GROUP BY ALL"

CONFUSION_MATRIX_SQL = f"""
SELECT *, n_cases / nullif(sum(n_cases) OVER (PARTITION BY model_name, data_split, true_label), 0) AS class_share
FROM (
    SELECT model_name, data_split, unnest([0, 0, 1, 1]) AS true_label, unnest([0, 1, 0, 1]) AS predicted_label,
        unnest([tn, fp, fn, tp]) AS n_cases
    FROM ({_CONFUSION_COUNTS_SQL})
)
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH outcomes AS (
    SELECT model_name, data_split, unnest(['class_0', 'class_1']) AS report_row, unnest([tn, tp]) AS hits,
        unnest([tn + fn, tp + fp]) AS called, unnest([tn + fp, tp + fn]) AS support
    FROM ({_CONFUSION_COUNTS_SQL})
), classes AS (
    SELECT *, hits / greatest(called, 1) AS p, hits / greatest(support, 1) AS r,
        2 * hits / greatest(called + support, 1) AS f
    FROM outcomes
)
SELECT model_name, data_split, report_row, p AS precision_value, r AS recall_value, f AS f1_value, support
FROM classes
UNION ALL
SELECT model_name, data_split, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY ALL
UNION ALL
SELECT model_name, data_split, 'weighted', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f, support), sum(support)::BIGINT
FROM classes GROUP BY model_name, data_split
UNION ALL
SELECT model_name, data_split, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name, data_split
"""

_SWEEP_METRICS_SQL = f"""
SELECT model_name, data_split, threshold_pct, tp / greatest(tp + fp, 1) AS precision_up,
    tp / greatest(tp + fn, 1) AS recall_up, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_up,
    (tn + tp) / n AS accuracy, n
FROM (
    SELECT model_name, data_split, threshold_pct, count(*) AS n, {confusion_count_columns("threshold_pct / 100")}
    FROM (SELECT *, unnest(range(30, 71))::INTEGER AS threshold_pct FROM ({USABLE_CASES_SQL}))
    GROUP BY ALL
)
"""

THRESHOLD_SWEEP_SQL = f"SELECT * EXCLUDE (n) FROM ({_SWEEP_METRICS_SQL})"

BEST_THRESHOLD_SQL = f"""
WITH sweep AS ({_SWEEP_METRICS_SQL}), best AS (
    SELECT * FROM sweep
    QUALIFY row_number() OVER (PARTITION BY model_name, data_split ORDER BY f1_up DESC, threshold_pct) = 1
)
SELECT model_name, best.data_split AS tuned_on, threshold_pct, best.f1_up AS tuning_f1,
    coalesce(test.n, 0) AS n_test, test.f1_up AS test_f1, test.accuracy AS test_accuracy
FROM best LEFT JOIN (SELECT * FROM sweep WHERE data_split = 'test') AS test USING (model_name, threshold_pct)
"""

_PROBABILITY_DESC_WINDOW = "WINDOW descending AS (PARTITION BY model_name, data_split ORDER BY probability DESC)"

_ROC_POINTS_SQL = f"""
SELECT DISTINCT model_name, data_split, probability,
    sum(1 - true_label) OVER descending::BIGINT AS fp, sum(true_label) OVER descending::BIGINT AS tp,
    sum(1 - true_label) OVER (PARTITION BY model_name, data_split)::BIGINT AS n_negative,
    sum(true_label) OVER (PARTITION BY model_name, data_split)::BIGINT AS n_positive
FROM ({USABLE_CASES_SQL}) {_PROBABILITY_DESC_WINDOW}
"""

ROC_CURVE_SQL = f"""
WITH corners AS (
    SELECT * FROM ({_ROC_POINTS_SQL}) WHERE n_negative > 0 AND n_positive > 0 {_PROBABILITY_DESC_WINDOW}
    QUALIFY coalesce(
        lag(fp) OVER descending + lead(fp) OVER descending <> 2 * fp
        OR lag(tp) OVER descending + lead(tp) OVER descending <> 2 * tp, true)
)
SELECT model_name, data_split, row_number() OVER descending AS point_no, probability AS threshold, fp, tp,
    fp / n_negative AS fpr, tp / n_positive AS tpr
FROM corners {_PROBABILITY_DESC_WINDOW}
UNION ALL
SELECT DISTINCT model_name, data_split, 0, NULL, 0, 0, 0, 0 FROM corners
"""

RANKING_METRICS_SQL = f"""
SELECT model_name, data_split, n_positive, n_negative,
    sum((fp - fp_before) * (tp + tp_before) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc,
    sum((tp - tp_before) * tp / (tp + fp)) / nullif(n_positive, 0) AS average_precision
FROM (
    SELECT *, lag(fp, 1, 0) OVER descending AS fp_before, lag(tp, 1, 0) OVER descending AS tp_before
    FROM ({_ROC_POINTS_SQL}) {_PROBABILITY_DESC_WINDOW}
)
GROUP BY model_name, data_split, n_positive, n_negative
"""

BASELINE_COMPARISON_SQL = f"""
WITH measures AS (
    SELECT model_name, data_split, unnest(['recall', 'precision', 'roc']) AS metric,
        unnest([tp / greatest(tp + fn, 1), tp / greatest(tp + fp, 1), roc_auc]) AS measured,
        unnest([least(n_positive, 1), n_positive / (n_positive + n_negative), 0.5]) AS baseline
    FROM ({_CONFUSION_COUNTS_SQL}) JOIN ({RANKING_METRICS_SQL}) USING (model_name, data_split)
)
SELECT model_name, metric, test.baseline AS baseline_value, test.measured AS test_value,
    train.measured AS train_value
FROM (SELECT * FROM measures WHERE data_split = 'test') AS test
LEFT JOIN (SELECT * FROM measures WHERE data_split = 'train') AS train USING (model_name, metric)
"""

MODEL_ALIGNMENT_SQL = f"""
WITH scored AS (
    SELECT DISTINCT case_id, model_name, if({_IS_VALID_PROBABILITY_SQL}, probability, NULL) AS p FROM model_scores
)
SELECT case_id, if(f.model_name <> l.model_name, 'both', coalesce(f.model_name, l.model_name)) AS scored_by,
    f.p AS forest_probability, l.p AS logistic_probability, f.p - l.p AS probability_gap,
    (f.p >= 0.5) <> (l.p >= 0.5) AS disagree
FROM (SELECT * FROM scored WHERE model_name = 'forest') AS f
FULL JOIN (SELECT * FROM scored WHERE model_name = 'logistic') AS l USING (case_id)
"""
