"""DuckDB SQL for the queries that profile the raw readings."""

from faultline.plans.inputs_sql import (
    CLEANING,
    NUMBER_PATTERN,
    format_each,
    unpivot_sql,
)
from faultline.vehicles import MEASURES, RAW_TEXT_COLUMNS

# One row per reading and measure, with the raw string and its parsed numeric value.
TEXTS_AND_NUMBERS = f"""{CLEANING},
texts AS ({unpivot_sql("obd_readings", "row_id, loaded_at, car_mark, car_model, vehicle_id", MEASURES, "measure")}),
numbers AS ({unpivot_sql("parsed", "row_id", MEASURES, "measure")}),
measured AS (SELECT texts.*, numbers.value AS number FROM texts JOIN numbers USING (row_id, measure))"""

FIRST_READINGS = "SELECT * FROM obd_readings ORDER BY row_id LIMIT 20"

CODE_DOMAIN = """
SELECT coalesce(raw.trouble_codes, 'NIL') AS trouble_codes, raw.trouble_codes IS NULL AS was_null,
    count(*) AS n_rows, count(DISTINCT vehicle_id) AS n_vehicles
FROM obd_readings raw GROUP BY raw.trouble_codes"""

COLUMN_DESCRIPTIONS = f"""
WITH labelled AS (SELECT * REPLACE (coalesce(trouble_codes, 'NIL') AS trouble_codes) FROM obd_readings),
texts AS ({unpivot_sql("labelled", "row_id", RAW_TEXT_COLUMNS, "column_name")}),
numbers AS (
    SELECT *, CASE WHEN regexp_full_match(trim(value, ' '), {NUMBER_PATTERN})
        AND abs(TRY_CAST(value AS DOUBLE)) < 1e15 THEN TRY_CAST(value AS DOUBLE) END AS number
    FROM texts)
SELECT column_name, 'string' AS data_type, count(value) AS n, count(number) AS n_numeric, avg(number) AS mean,
    stddev_samp(number) AS stddev, min(value) AS min_text, max(value) AS max_text
FROM (SELECT unnest({list(RAW_TEXT_COLUMNS)}) AS column_name) LEFT JOIN numbers USING (column_name)
GROUP BY column_name"""

RAW_MISSING_COUNTS = format_each(
    """SELECT '{0}' AS column_name, count(*) AS n_rows,
    count(*) FILTER ({0} IS NULL OR regexp_full_match({0}, ' *[nN][aA][nN] *')) AS n_missing FROM obd_readings""",
    RAW_TEXT_COLUMNS,
    " UNION ALL ",
)

UNPARSABLE_TEXTS = f"""WITH {TEXTS_AND_NUMBERS}
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY count(*) DESC, value)::INTEGER AS place,
    value AS raw_text, count(*) AS n_rows, sum(count(*)) OVER (PARTITION BY measure)::BIGINT AS n_unparsable
FROM measured WHERE value IS NOT NULL AND number IS NULL GROUP BY measure, value QUALIFY place <= 10"""

SENSOR_COVERAGE = f"""WITH {TEXTS_AND_NUMBERS}
SELECT car_mark, car_model, measure, count(*) AS n_rows, count(number) AS n_present,
    count(number) / count(*) AS coverage, count(DISTINCT vehicle_id) AS n_vehicles,
    count(DISTINCT vehicle_id) - count(DISTINCT vehicle_id) FILTER (number IS NOT NULL) AS n_silent_vehicles
FROM measured GROUP BY ALL"""

FAULT_EPISODES = """
WITH timed AS (
    SELECT vehicle_id, row_id, coalesce(trouble_codes, 'NIL') AS trouble_codes, TRY_CAST(epoch_ms AS BIGINT) AS ms
    FROM obd_readings WHERE vehicle_id IS NOT NULL AND regexp_full_match(epoch_ms, '[0-9]{1,18}') AND ms > 0),
placed AS (
    SELECT *, row_number() OVER history AS place, lead(ms) OVER history AS next_ms,
        row_number() OVER (PARTITION BY vehicle_id, trouble_codes ORDER BY ms, row_id) AS place_in_code
    FROM timed WINDOW history AS (PARTITION BY vehicle_id ORDER BY ms, row_id)),
runs AS (
    SELECT vehicle_id, trouble_codes, min(place) AS first_place, count(*) AS n_readings, min(ms) AS start_ms,
        max(ms) AS end_ms, last(next_ms ORDER BY place) AS cleared_ms
    FROM placed WHERE trouble_codes != 'NIL' GROUP BY vehicle_id, trouble_codes, place - place_in_code)
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY first_place) AS episode_no, trouble_codes,
    n_readings, start_ms, end_ms, cleared_ms,
    start_ms - lag(end_ms) OVER (PARTITION BY vehicle_id, trouble_codes ORDER BY first_place) AS since_last_ms
FROM runs"""
