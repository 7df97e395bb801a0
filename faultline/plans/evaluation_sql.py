"""DuckDB SQL for the queries that evaluate logged predictions."""

_SCORED = """
scored AS (SELECT * FROM prediction_log WHERE true_class IS NOT NULL AND predicted_class IS NOT NULL),
classes AS (SELECT DISTINCT run_id, model_name, unnest([true_class, predicted_class]) AS class_id FROM scored)"""

ACCURACY = f"""WITH {_SCORED},
commonest AS (
    SELECT run_id, model_name, max(n) AS most
    FROM (SELECT run_id, model_name, true_class, count(*) AS n FROM scored GROUP BY ALL) GROUP BY ALL)
SELECT run_id, model_name, count(true_class = predicted_class) AS n_scored, count(*) - n_scored AS n_unscored,
    count(*) FILTER (true_class = predicted_class) AS n_correct, n_correct / nullif(n_scored, 0) AS accuracy,
    min(most) / nullif(n_scored, 0) AS baseline
FROM prediction_log LEFT JOIN commonest USING (run_id, model_name) GROUP BY run_id, model_name"""

CLASS_REPORT = f"""WITH {_SCORED},
counts AS (
    SELECT run_id, model_name, class_id, count(*) FILTER (true_class = class_id) AS support,
        count(*) FILTER (predicted_class = class_id) AS named,
        count(*) FILTER (true_class = class_id AND predicted_class = class_id) AS hits
    FROM classes JOIN scored USING (run_id, model_name) GROUP BY ALL),
scores AS (
    SELECT *, if(named = 0, 0, hits / named) AS p, if(support = 0, 0, hits / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counts)
SELECT run_id, model_name, 'class' AS row_kind, class_id,
    p AS precision_score, r AS recall_score, f AS f1_score, support FROM scores
UNION ALL SELECT run_id, model_name, 'macro', NULL, avg(p), avg(r), avg(f), sum(support)::BIGINT
    FROM scores GROUP BY run_id, model_name
UNION ALL SELECT run_id, model_name, 'weighted', NULL, sum(p * support) / sum(support),
    sum(r * support) / sum(support), sum(f * support) / sum(support), sum(support)::BIGINT
    FROM scores GROUP BY run_id, model_name
UNION ALL SELECT run_id, model_name, 'accuracy', NULL, sum(hits) / sum(support) AS share, share, share,
    sum(support)::BIGINT FROM scores GROUP BY run_id, model_name"""

CONFUSION_CELLS = f"""WITH {_SCORED},
grid AS (
    SELECT run_id, model_name, a.class_id AS true_class, b.class_id AS predicted_class
    FROM classes a JOIN classes b USING (run_id, model_name)),
cells AS (
    SELECT run_id, model_name, true_class, predicted_class, count(case_id) AS n
    FROM grid LEFT JOIN scored USING (run_id, model_name, true_class, predicted_class) GROUP BY ALL)
SELECT *, n / greatest(sum(n) OVER (PARTITION BY run_id, model_name, true_class), 1) AS true_share FROM cells"""

PAIRED_OUTCOMES = f"""WITH {_SCORED},
latest AS (
    SELECT *, true_class = predicted_class AS correct FROM scored
    QUALIFY row_number() OVER (
        PARTITION BY run_id, model_name, case_id ORDER BY logged_at DESC NULLS LAST, predicted_class, true_class) = 1)
SELECT run_id, a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cases,
    count(*) FILTER (a.predicted_class = b.predicted_class) AS n_agree,
    count(*) FILTER (a.correct AND b.correct) AS n_both_right,
    count(*) FILTER (a.correct AND NOT b.correct) AS n_only_a_right,
    count(*) FILTER (b.correct AND NOT a.correct) AS n_only_b_right,
    count(*) FILTER (NOT a.correct AND NOT b.correct) AS n_both_wrong
FROM latest a JOIN latest b USING (run_id, case_id) WHERE a.model_name < b.model_name GROUP BY ALL"""
