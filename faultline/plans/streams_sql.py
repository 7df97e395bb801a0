"""DuckDB SQL for the final tables of streaming jobs that have no batch equivalent."""

from faultline.plans.inputs_sql import SAMPLES
from faultline.plans.inspection_sql import TEXTS_AND_NUMBERS
from faultline.plans.modelling_sql import (
    DIAGNOSED_REQUESTS,
    SCALED_REQUESTS,
    neighbour_ctes,
    bayes_parameters_cte,
)

DAILY_MISSING_RATES = f"""WITH {TEXTS_AND_NUMBERS}
SELECT loaded_at::DATE AS load_day, measure, count(*) AS n_rows, count(*) - count(value) AS n_null,
    count(value) - count(number) AS n_unparsable, (count(*) - count(number)) / count(*) AS missing_rate
FROM measured GROUP BY ALL"""

UNSCALED_BAYES_PARAMETERS = (
    f"WITH {SAMPLES}, {bayes_parameters_cte('complete')} SELECT * FROM parameters"
)

BAYES_DIAGNOSES = f"""WITH {DIAGNOSED_REQUESTS}
SELECT request_id, vehicle_id, status, predicted_code, probability FROM diagnosed"""

NEIGHBOUR_DIAGNOSES = f"""WITH {SCALED_REQUESTS}, {neighbour_ctes("scaled_requests", "request_id")}
SELECT request_id, predicted_code, votes FROM requests LEFT JOIN ballots USING (request_id)"""

VEHICLE_STATUS = f"""WITH {DIAGNOSED_REQUESTS}
SELECT vehicle_id, request_id AS last_request_id, taken_at AS last_taken_at, predicted_code AS current_code,
    count(*) OVER vehicle AS n_scored, max(taken_at) FILTER (predicted_code != 'NIL') OVER vehicle AS last_fault_at
FROM diagnosed WHERE vehicle_id IS NOT NULL AND taken_at IS NOT NULL AND predicted_code IS NOT NULL
WINDOW vehicle AS (PARTITION BY vehicle_id)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY taken_at DESC, request_id DESC) = 1"""

HOURLY_COUNTS = f"""WITH {DIAGNOSED_REQUESTS},
counts AS (
    SELECT date_trunc('hour', taken_at) AS hour_start, predicted_code, count(*) AS n_requests,
        count(DISTINCT vehicle_id) AS n_vehicles
    FROM diagnosed WHERE taken_at IS NOT NULL AND predicted_code IS NOT NULL GROUP BY ALL)
SELECT *, n_requests / sum(n_requests) OVER (PARTITION BY hour_start) AS hour_share FROM counts"""
