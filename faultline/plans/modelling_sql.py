"""DuckDB SQL for the two deterministic models: k-nearest neighbours and naive Bayes."""

from faultline.plans.inputs_sql import (
    CLEANING,
    HAS_ALL_FEATURES,
    HOLD_OUT,
    REQUESTS,
    SAMPLES,
    format_each,
    model_units_sql,
    unpivot_sql,
    scale_sql,
    scaling_ctes,
    hash_bucket_sql,
)


def neighbour_ctes(query_table: str, id_col: str) -> str:
    """Build the ``neighbours`` and ``ballots`` CTEs for scaled query rows by brute-force search of ``train``."""
    distance = f"sqrt({format_each('pow(q.{0} - t.{0}, 2)', joint=' + ')})"
    return f"""
nearest AS (
    SELECT q.{id_col} AS id, min({{'tie': round({distance}, 9), 'sample_id': t.sample_id}}, 5) AS five
    FROM {query_table} q, train t GROUP BY q.{id_col}),
neighbours AS (
    SELECT id, place::INTEGER AS place, t.sample_id, t.trouble_codes, {distance} AS distance
    FROM (SELECT id, unnest(five).sample_id AS found, generate_subscripts(five, 1) AS place FROM nearest)
    JOIN {query_table} q ON q.{id_col} = id JOIN train t ON t.sample_id = found),
ballots AS (
    SELECT id AS {id_col}, trouble_codes AS predicted_code, count(*)::INTEGER AS votes
    FROM neighbours GROUP BY id, trouble_codes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY votes DESC, trouble_codes) = 1)"""


def bayes_parameters_cte(train_table: str = "train") -> str:
    """Build the ``parameters`` CTE, which fits naive Bayes to ``train_table``."""
    return f"""
parameters AS (
    SELECT trouble_codes, feature, count(*) AS n_rows, count(*) / (SELECT count(*) FROM {train_table}) AS prior,
        avg(value) AS mean,
        var_pop(value) + 1e-9 * (SELECT coalesce(nullif(greatest({format_each("var_pop({0})")}), 0), 1) FROM {train_table})
            AS variance
    FROM ({unpivot_sql(train_table, "trouble_codes")}) GROUP BY trouble_codes, feature)"""


def posterior_ctes(query_table: str, id_col: str) -> str:
    """Build the CTEs for ``posteriors``: the most likely code and its probability for each scaled query row."""
    return f"""{bayes_parameters_cte()},
scores AS (
    SELECT {id_col}, trouble_codes,
        ln(prior) - sum((ln(2 * pi() * variance) + pow(value - mean, 2) / variance) / 2 ORDER BY feature) AS score
    FROM ({unpivot_sql(query_table, id_col)}) JOIN parameters USING (feature) GROUP BY {id_col}, trouble_codes, prior),
posteriors AS (
    SELECT {id_col}, min(trouble_codes) FILTER (score = best) AS predicted_code,
        1 / sum(exp(score - best)) AS probability
    FROM (SELECT *, max(score) OVER (PARTITION BY {id_col}) AS best FROM scores) GROUP BY {id_col})"""


SCALED_REQUESTS = (
    f"{HOLD_OUT}, {REQUESTS}, scaled_requests AS ({scale_sql('valid_requests')})"
)

DIAGNOSED_REQUESTS = f"""{SCALED_REQUESTS}, {posterior_ctes("scaled_requests", "request_id")},
diagnosed AS (SELECT * FROM requests LEFT JOIN posteriors USING (request_id))"""

NEIGHBOUR_VOTES = f"""WITH {HOLD_OUT}, {neighbour_ctes("validation", "sample_id")}
SELECT sample_id, trouble_codes, predicted_code, votes FROM validation JOIN ballots USING (sample_id)"""

NEAREST_SAMPLES = f"""WITH {SCALED_REQUESTS}, {neighbour_ctes("scaled_requests", "request_id")}
SELECT id AS request_id, place, sample_id, trouble_codes, distance FROM neighbours"""

BAYES_PARAMETERS = f"WITH {HOLD_OUT}, {bayes_parameters_cte()} SELECT * FROM parameters"

BAYES_PREDICTIONS = f"""WITH {HOLD_OUT}, {posterior_ctes("validation", "sample_id")}
SELECT sample_id, trouble_codes, predicted_code, probability FROM validation JOIN posteriors USING (sample_id)"""


def _fold_accuracy_sql(fold: int) -> str:
    return f"""(WITH divided AS (
    SELECT * REPLACE (if({hash_bucket_sql("vehicle_id", 5)} = {fold}, 'test', 'train') AS split)
    FROM complete WHERE vehicle_id IS NOT NULL),
{scaling_ctes("divided")},
train AS (SELECT * FROM scaled WHERE split = 'train'), test AS (SELECT * FROM scaled WHERE split = 'test'),
{posterior_ctes("test", "sample_id")}
SELECT {fold} AS fold, (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
    count(DISTINCT vehicle_id) AS n_test_vehicles, count(*) FILTER (predicted_code = trouble_codes) AS n_correct,
    avg((predicted_code = trouble_codes)::INTEGER) AS accuracy
FROM test LEFT JOIN posteriors USING (sample_id))"""


FOLD_ACCURACIES = (
    f"WITH {SAMPLES} {' UNION ALL '.join(map(_fold_accuracy_sql, range(5)))}"
)

DIAGNOSED_READINGS = f"""WITH {HOLD_OUT}, {CLEANING},
typed AS ({model_units_sql("imputed")}),
scaled_readings AS (FROM ({scale_sql("typed")}) WHERE {HAS_ALL_FEATURES}),
{posterior_ctes("scaled_readings", "row_id")}
SELECT row_id, vehicle_id, trouble_codes, predicted_code, predicted_code = trouble_codes AS agrees
FROM typed LEFT JOIN posteriors USING (row_id)"""

VEHICLE_RANKING = f"""WITH {DIAGNOSED_REQUESTS},
per_code AS (
    SELECT vehicle_id, predicted_code, count(*) AS n
    FROM diagnosed WHERE vehicle_id IS NOT NULL AND predicted_code IS NOT NULL GROUP BY ALL)
SELECT vehicle_id, sum(n)::BIGINT AS n_scored, sum(if(predicted_code = 'NIL', 0, n))::BIGINT AS n_faults,
    n_faults / n_scored AS fault_share,
    first(predicted_code ORDER BY n DESC, predicted_code) FILTER (predicted_code != 'NIL') AS top_code,
    rank() OVER (ORDER BY n_faults DESC) AS place
FROM per_code GROUP BY vehicle_id"""

BAYES_ALARM_COUNTS = f"""WITH {HOLD_OUT}, {posterior_ctes("validation", "sample_id")},
risks AS (
    SELECT sample_id, round(sum(if(trouble_codes = 'NIL', 0, exp(score - best))) / sum(exp(score - best)), 6) AS risk
    FROM (SELECT *, max(score) OVER (PARTITION BY sample_id) AS best FROM scores) GROUP BY sample_id),
alarms AS (
    SELECT percent, trouble_codes != 'NIL' AS faulty, risk >= percent / 100 AS alarm
    FROM validation JOIN risks USING (sample_id), range(101) AS thresholds(percent))
SELECT percent::INTEGER AS threshold_percent, count(*) FILTER (faulty) AS n_faulty,
    count(*) FILTER (NOT faulty) AS n_healthy, count(*) FILTER (faulty AND alarm) AS n_caught,
    count(*) FILTER (NOT faulty AND alarm) AS n_false_alarms, n_caught / nullif(n_faulty, 0) AS detection_rate,
    n_false_alarms / nullif(n_healthy, 0) AS false_alarm_rate
FROM alarms GROUP BY percent"""

BAYES_MONTHLY_SCORES = f"""WITH diagnosed AS (
    SELECT date_trunc('month', loaded_at)::DATE AS load_month, scored.trouble_codes AS truth, predicted_code AS said
    FROM ({DIAGNOSED_READINGS}) scored JOIN obd_readings USING (row_id)),
commonest AS (WITH {HOLD_OUT} SELECT trouble_codes AS usual FROM train GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
per_code AS (
    SELECT load_month, count(*) FILTER (is_truth) AS support, count(*) FILTER (truth = said) / count(*) AS f1
    FROM (SELECT *, unnest([truth, said]) AS code, unnest([true, false]) AS is_truth FROM diagnosed)
    WHERE said IS NOT NULL GROUP BY load_month, code),
averages AS (
    SELECT load_month, avg(f1) AS macro_f1, sum(f1 * support) / sum(support) AS weighted_f1 FROM per_code GROUP BY 1)
SELECT load_month, count(said) AS n_scored, count(*) - count(said) AS n_incomplete,
    avg((truth = said)::INTEGER) AS accuracy, macro_f1, weighted_f1,
    avg((truth = usual)::INTEGER) FILTER (said IS NOT NULL) AS baseline
FROM diagnosed LEFT JOIN averages USING (load_month), commonest GROUP BY ALL"""
