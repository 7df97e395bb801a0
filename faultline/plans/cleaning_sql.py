"""DuckDB reference SQL for the cleaning queries."""

from collections.abc import Sequence

from faultline.plans.inputs_sql import (
    CLEANING,
    FEATURE_LIST,
    FEATURE_TABLE,
    HAS_ALL_KEYS,
    HAS_REQUIRED,
    KEY_LIST,
    SAMPLES,
    format_each,
    model_units_sql,
    interpolate_sql,
    unpivot_sql,
)
from faultline.vehicles import (
    FEATURES,
    KEYS,
    LABEL,
    MEAN_POLICIES,
    MEASURES,
    FUEL_TRIM,
    VEHICLE_SPEC,
)

_AS_DOUBLE = "{0}::DOUBLE AS {0}"

PARSED_READINGS = f"""WITH {CLEANING}
SELECT row_id, parsed.vehicle_id, {format_each("parsed.{0}::DOUBLE AS {0}", MEASURES)}, parsed.trouble_codes,
    {format_each("(raw.{0} IS NOT NULL AND parsed.{0} IS NULL)::INTEGER", MEASURES, " + ")} AS n_unparsable
FROM parsed JOIN obd_readings raw USING (row_id)"""

MINUTE_MEANS = f"""WITH {CLEANING}
SELECT {KEY_LIST}, n_rows,
    {", ".join(f"mean_{name}::{policy.sql_type} AS mean_{name}" for name, policy in MEAN_POLICIES.items())}
FROM means"""

IMPUTED_READINGS = f"WITH {CLEANING} SELECT row_id, vehicle_id, {format_each(_AS_DOUBLE, [*MEASURES, FUEL_TRIM])} FROM imputed"

FALLBACK_FILLS = f"""WITH {CLEANING},
measured AS ({unpivot_sql("parsed", f"row_id, {KEY_LIST}", VEHICLE_SPEC.narrowed().measures, "measure")}),
offers AS (
    SELECT *,
        if({HAS_ALL_KEYS}, avg(value) OVER (PARTITION BY measure, {KEY_LIST}), NULL) AS by_minute,
        if(vehicle_id IS NULL, NULL, avg(value) OVER (PARTITION BY measure, vehicle_id)) AS by_vehicle,
        if(car_mark IS NULL OR car_model IS NULL, NULL,
            avg(value) OVER (PARTITION BY measure, car_mark, car_model)) AS by_car_model,
        avg(value) OVER (PARTITION BY measure) AS by_fleet
    FROM measured)
SELECT row_id, measure,
    CASE {format_each("WHEN by_{0} IS NOT NULL THEN '{0}'", ["minute", "vehicle", "car_model", "fleet"], " ")}
        ELSE 'none' END AS fill_level,
    coalesce(by_minute, by_vehicle, by_car_model, by_fleet) AS filled_value
FROM offers WHERE value IS NULL"""

IMPUTATION_SHIFT = f"WITH {CLEANING} " + format_each(
    f"""SELECT '{{0}}' AS measure, * FROM
    (SELECT count({{0}}) AS n_before, avg({{0}}) AS mean_before, stddev_pop({{0}}) AS stddev_before FROM parsed),
    (SELECT count({{0}}) AS n_after, avg({{0}}) AS mean_after, stddev_pop({{0}}) AS stddev_after,
        count(*) FILTER ({{0}} IS NULL AND NOT ({HAS_ALL_KEYS})) AS n_open_null_key,
        count(*) FILTER ({{0}} IS NULL AND {HAS_ALL_KEYS}) AS n_open_no_donor FROM imputed)""",
    MEASURES,
    " UNION ALL ",
)

CLEAN_READINGS = f"WITH {CLEANING} SELECT row_id, {format_each(_AS_DOUBLE)}, trouble_codes FROM clean"

REJECTED_READINGS = f"""WITH {CLEANING}
SELECT row_id, vehicle_id, trouble_codes, engine_rpm IS NULL AS no_rpm, engine_power IS NULL AS no_power,
    short_term_fuel_trim_bank IS NULL AS no_trim, obs_year IS NULL AS no_year
FROM imputed WHERE NOT ({HAS_REQUIRED})"""


def _missing_counts_sql(stage: str, table: str, cols: Sequence[str]) -> str:
    return f"""SELECT '{stage}' AS stage, unnest({list(cols)}) AS column_name, count(*) AS n_rows,
        unnest([{format_each("count(*) - count({0})", cols)}]) AS n_missing FROM {table}"""


MISSING_BY_STAGE = f"""WITH {CLEANING}
{_missing_counts_sql("parsed", "parsed", [*KEYS, *MEASURES, LABEL])}
UNION ALL {_missing_counts_sql("imputed", "imputed", [*KEYS, *MEASURES, LABEL, FUEL_TRIM])}
UNION ALL {_missing_counts_sql("filtered", "filtered", [*FEATURES, LABEL])}
UNION ALL {_missing_counts_sql("distinct", "clean", [*FEATURES, LABEL])}"""

CLEANING_YIELD = f"""WITH {CLEANING},
twins AS (
    SELECT row_id, min(row_id) OVER equal_rows AS twin_id, first_value(vehicle_id) OVER equal_rows AS twin_vehicle
    FROM filtered WINDOW equal_rows AS (PARTITION BY {FEATURE_LIST}, trouble_codes ORDER BY row_id))
SELECT vehicle_id, count(*) AS n_raw, count(*) FILTER (twin_id IS NULL) AS n_dropped,
    count(*) FILTER (twin_id < row_id) AS n_duplicate,
    count(*) FILTER (twin_id < row_id AND twin_vehicle IS DISTINCT FROM vehicle_id) AS n_foreign_duplicate,
    count(*) FILTER (twin_id = row_id) AS n_kept
FROM obd_readings LEFT JOIN twins USING (row_id) GROUP BY vehicle_id"""

CODE_SUMMARY = f"""WITH {CLEANING}
SELECT trouble_codes, count(*) AS n_rows, avg(engine_coolant_temp) AS mean_coolant_temp,
    avg(engine_load) AS mean_load, avg(timing_advance) AS mean_timing_advance
FROM ({model_units_sql("clean")}) GROUP BY trouble_codes"""

INTERPOLATED_FEATURES = f"WITH {FEATURE_TABLE} SELECT * FROM features"

DISTINCT_SAMPLES = f"""
SELECT min(sample_id) AS sample_id, {format_each("CASE WHEN isfinite({0}::DOUBLE) THEN {0} END AS {0}")}, trouble_codes,
    count(*) AS n_copies, count(DISTINCT vehicle_id) AS n_vehicles
FROM fault_samples GROUP BY ALL"""

TABLE_INTERPOLATION = f"""WITH {SAMPLES}
SELECT sample_id, {FEATURE_LIST}, n_filled FROM ({interpolate_sql("samples", "sample_id")})"""

VEHICLE_INTERPOLATION = f"""WITH {SAMPLES},
placed AS (SELECT * FROM samples WHERE vehicle_id IS NOT NULL AND taken_at IS NOT NULL)
SELECT sample_id, vehicle_id, {FEATURE_LIST}, n_filled
FROM ({interpolate_sql("placed", "taken_at, sample_id", "PARTITION BY vehicle_id")})
UNION ALL SELECT sample_id, vehicle_id, {FEATURE_LIST}, 0 FROM samples ANTI JOIN placed USING (sample_id)"""
