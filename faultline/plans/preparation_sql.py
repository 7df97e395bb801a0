"""DuckDB SQL for label encoding, splitting, scaling and feature vector assembly."""

from faultline.plans.inputs_sql import (
    FEATURE_LIST,
    FEATURE_NAMES,
    FEATURE_TABLE,
    HAS_ALL_FEATURES,
    HOLD_OUT,
    REQUESTS,
    SAMPLES,
    unpivot_sql,
    scaling_ctes,
    hash_bucket_sql,
)

_ENCODED_LABEL_SQL = (
    "(dense_rank() OVER (ORDER BY trouble_codes) - 1)::INTEGER AS label"
)


def _exact_split_sql(id_col: str) -> str:
    rank = f"row_number() OVER (ORDER BY md5('20:' || {id_col}), {id_col})"
    return f"if({rank} <= (3 * count(*) OVER () + 9) // 10, 'validation', 'train') AS split"


MODEL_INPUT = f"""WITH {FEATURE_TABLE},
divided AS (SELECT *, {_exact_split_sql("row_id")} FROM (SELECT *, {_ENCODED_LABEL_SQL} FROM features) WHERE {HAS_ALL_FEATURES}),
{scaling_ctes("divided")}
SELECT row_id, split, trouble_codes, label, {FEATURE_LIST} FROM scaled"""

ENCODED_LABELS = (
    f"SELECT sample_id, trouble_codes, {_ENCODED_LABEL_SQL} FROM fault_samples"
)

FEATURE_VECTORS = f"WITH {SAMPLES} SELECT sample_id, [{FEATURE_LIST}] AS features, trouble_codes FROM complete"

UNPACKED_REQUESTS = f"WITH {REQUESTS} SELECT request_id, vehicle_id, n_deliveries, status, {FEATURE_LIST} FROM requests"

EXACT_SPLIT = f"SELECT sample_id, trouble_codes, {_exact_split_sql('sample_id')} FROM fault_samples"

VEHICLE_SPLIT = f"""
SELECT sample_id, vehicle_id, CASE WHEN vehicle_id IS NULL THEN 'unassigned'
    WHEN {hash_bucket_sql("vehicle_id", 10000)} < 3000 THEN 'validation' ELSE 'train' END AS split
FROM fault_samples"""

SPLIT_SUMMARY = f"""WITH {SAMPLES},
sided AS (SELECT *, count(DISTINCT split) OVER (PARTITION BY trouble_codes) AS sides FROM complete)
SELECT split, count(sample_id) AS n_rows, 9 AS n_features,
    (SELECT count(*) FROM samples WHERE samples.split = names.split) - count(sample_id) AS n_incomplete,
    count(DISTINCT trouble_codes)::INTEGER AS n_classes,
    (count(DISTINCT trouble_codes) FILTER (sides = 1))::INTEGER AS n_own_classes
FROM (VALUES ('train'), ('validation')) names(split) LEFT JOIN sided USING (split) GROUP BY names.split"""

SCALER_STATISTICS = f"""WITH {SAMPLES}, {FEATURE_NAMES},
points AS (FROM ({unpivot_sql("complete", "split")}) WHERE split = 'train')
SELECT feature, count(value) AS n, quantile_cont(value, 0.25) AS q1, median(value) AS median,
    quantile_cont(value, 0.75) AS q3, if(q3 = q1, 1, q3 - q1) AS scale
FROM feature_names LEFT JOIN points USING (feature) GROUP BY feature"""

SCALED_FEATURES = f"WITH {HOLD_OUT} SELECT sample_id, split, trouble_codes, {FEATURE_LIST} FROM scaled"
