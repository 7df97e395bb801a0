"""DuckDB common table expressions (CTEs) shared by multiple queries.

These reference implementations favour simplicity over scalability, so that they verify the Spark plans
independently instead of duplicating their logic.
"""

from __future__ import annotations

from collections.abc import Iterable

from faultline.functions.means import MeanPolicy
from faultline.vehicles import (
    CSV_HEADERS,
    FEATURES,
    FRACTION_FEATURES,
    KEYS,
    MEAN_POLICIES,
    MEASURES,
    PERCENT_MEASURES,
    INTEGER_FEATURES,
)

NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def format_each(
    template: str, names: Iterable[str] = FEATURES, joint: str = ", "
) -> str:
    """Format the template with each name (``{0}``) and its 1-based position (``{1}``), and join the results."""
    return joint.join(
        template.format(name, position) for position, name in enumerate(names, 1)
    )


def unpivot_sql(
    table: str,
    id_cols: str,
    columns: Iterable[str] = FEATURES,
    name_col: str = "feature",
) -> str:
    """Return a query that unpivots the columns to one row per input row and column, including nulls."""
    return format_each(
        f"SELECT {id_cols}, '{{0}}' AS {name_col}, {{0}} AS value FROM {table}",
        columns,
        " UNION ALL ",
    )


def hash_bucket_sql(value: str, num_buckets: int) -> str:
    """Return an expression that assigns a value to a bucket using a seeded MD5 hash."""
    return f"('0x' || substr(md5('20:' || {value}), 1, 8))::BIGINT % {num_buckets}"


FEATURE_LIST = format_each("{0}")
KEY_LIST = format_each("{0}", KEYS)
HAS_ALL_KEYS = format_each("{0} IS NOT NULL", KEYS, " AND ")
HAS_ALL_FEATURES = format_each("{0} IS NOT NULL", joint=" AND ")
HAS_REQUIRED = format_each(
    "{0} IS NOT NULL",
    ["engine_rpm", "engine_power", "short_term_fuel_trim_bank", "obs_year"],
    " AND ",
)
FEATURE_NAMES = f"feature_names AS (SELECT unnest([{format_each('{0!r}')}]) AS feature)"

EXPORTS = f"""
needed AS (SELECT unnest([{format_each("{0!r}", CSV_HEADERS.values())}]) AS name),
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        CASE WHEN regexp_full_match(line_text || ',', '(("[^"]*"|[^",]*),)*') THEN list_transform(
            regexp_extract_all(line_text || ',', '("[^"]*"|[^",]*),', 1), lambda field: replace(field, '"', ''))
        END AS fields
    FROM export_lines),
headers AS (
    SELECT file_id, line_text AS header, list_transform(coalesce(fields, []), lambda field:
        translate(field, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS names
    FROM split_lines WHERE is_header),
verdicts AS (
    SELECT file_id, bool_and(len(list_filter(names, lambda found: found = name)) = 1) AS header_ok,
        coalesce(string_agg(name, '|' ORDER BY name) FILTER (NOT list_contains(names, name)), '') AS missing_columns
    FROM headers, needed GROUP BY file_id),
export_rows AS (
    SELECT *, CASE WHEN is_header THEN 'header' WHEN trim(line_text, ' ') = '' OR line_text = header THEN 'skipped'
        WHEN fields IS NULL THEN 'bad_quotes' WHEN len(fields) < len(names) THEN 'short'
        WHEN len(fields) > len(names) THEN 'long' ELSE 'regular' END AS kind
    FROM split_lines JOIN headers USING (file_id) JOIN verdicts USING (file_id)),
ingested AS (
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS row_id, file_id,
        {", ".join(f"nullif(fields[list_position(names, {h!r})], '') AS {c}" for c, h in CSV_HEADERS.items())}
    FROM export_rows WHERE header_ok AND kind IN ('short', 'long', 'regular'))"""


def _parse_number_sql(column: str) -> str:
    text = (
        f"trim(replace({column}, '%', ''), ' ')"
        if column in PERCENT_MEASURES
        else f"trim({column}, ' ')"
    )
    return f"CASE WHEN regexp_full_match({text}, {NUMBER_PATTERN}) THEN TRY_CAST({text} AS DECIMAL(15, 6)) END"


def _mean_sql(column: str) -> str:
    total = f"(sum({column}) * 1000000)::HUGEINT"
    count = f"(count({column})::HUGEINT * 1000000)"
    tenths, hundredths = (
        f"(sign({total}) * (({2 * p} * abs({total}) + {count}) // (2 * {count})))"
        for p in (10, 100)
    )
    return {
        MeanPolicy.UNROUNDED: f"avg({column})",
        MeanPolicy.ONE_DECIMAL: f"{tenths}::DECIMAL(18, 0) * 0.1",
        MeanPolicy.TWO_DECIMALS: f"{hundredths}::DECIMAL(18, 0) * 0.01",
        MeanPolicy.TRUNCATED: f"({total} // {count})::INTEGER",
        MeanPolicy.TWO_DECIMALS_THEN_TRUNCATED: f"({hundredths} // 100)::INTEGER",
    }[MEAN_POLICIES[column]]


def cleaning_ctes(source: str) -> str:
    """Return the ``parsed``, ``means``, ``imputed``, ``filtered`` and ``clean`` CTEs for a table of raw readings."""
    return f"""
parsed AS (
    SELECT * REPLACE (coalesce(trouble_codes, 'NIL') AS trouble_codes,
        {", ".join(f"{_parse_number_sql(name)} AS {name}" for name in MEASURES)})
    FROM {source}),
means AS (
    SELECT {KEY_LIST}, count(*) AS n_rows, {", ".join(f"{_mean_sql(name)} AS mean_{name}" for name in MEASURES)}
    FROM parsed GROUP BY ALL),
filled AS (
    SELECT parsed.* REPLACE ({format_each("coalesce({0}, mean_{0}) AS {0}", MEASURES)})
    FROM parsed LEFT JOIN means USING ({KEY_LIST})),
imputed AS (
    SELECT *, coalesce((short_term_fuel_trim_bank_1 + short_term_fuel_trim_bank_2) * 0.5,
        short_term_fuel_trim_bank_1, short_term_fuel_trim_bank_2) AS short_term_fuel_trim_bank
    FROM filled),
filtered AS (SELECT * FROM imputed WHERE {HAS_REQUIRED}),
clean AS (SELECT min(row_id) AS row_id, {FEATURE_LIST}, trouble_codes FROM filtered GROUP BY ALL)"""


def model_units_sql(table: str) -> str:
    """Return a query that truncates the integer features and converts percentages to fractions."""
    integer_exprs = format_each("trunc({0})::DOUBLE AS {0}", INTEGER_FEATURES)
    fraction_exprs = format_each("{0}::DOUBLE / 100 AS {0}", FRACTION_FEATURES)
    return f"SELECT * REPLACE (engine_power::DOUBLE AS engine_power, {integer_exprs}, {fraction_exprs}) FROM {table}"


def interpolate_sql(table: str, order_by: str, partition_clause: str = "") -> str:
    """Return a query that linearly interpolates null features by row position and adds ``n_filled``."""
    neighbour_exprs = format_each(
        """last_value({0} IGNORE NULLS) OVER back AS a{1}, first_value({0} IGNORE NULLS) OVER ahead AS b{1},
        max(p) FILTER ({0} IS NOT NULL) OVER back AS i{1}, min(p) FILTER ({0} IS NOT NULL) OVER ahead AS j{1}"""
    )
    return f"""
    SELECT * REPLACE ({format_each("coalesce({0}, a{1} + (b{1} - a{1}) * (p - i{1}) / (j{1} - i{1}), a{1}) AS {0}")}),
        {format_each("({0} IS NULL AND a{1} IS NOT NULL)::INTEGER", joint=" + ")} AS n_filled
    FROM (
        SELECT *, {neighbour_exprs}
        FROM (SELECT *, row_number() OVER ({partition_clause} ORDER BY {order_by}) AS p FROM {table})
        WINDOW back AS ({partition_clause} ORDER BY p ROWS UNBOUNDED PRECEDING),
            ahead AS ({partition_clause} ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""


def scaling_ctes(table: str) -> str:
    """Return the ``scaler`` (one row, fitted where ``split`` is 'train') and ``scaled`` CTEs."""
    return f"""
scaler AS (
    SELECT {format_each("median({0}) AS median{1}")},
        {format_each("coalesce(nullif(quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25), 0), 1) AS scale{1}")}
    FROM {table} WHERE split = 'train'),
scaled AS ({scale_sql(table)})"""


def scale_sql(table: str) -> str:
    """Return a query that applies ``scaler`` to a table."""
    return f"SELECT {table}.* REPLACE ({format_each('({0} - median{1}) / scale{1} AS {0}')}) FROM {table}, scaler"


CLEANING = cleaning_ctes("obd_readings")

FEATURE_TABLE = f"""{CLEANING},
typed AS ({model_units_sql("clean")}),
features AS (SELECT row_id, {FEATURE_LIST}, trouble_codes FROM ({interpolate_sql("typed", "row_id")}))"""

SAMPLES = f"""
samples AS (
    SELECT * REPLACE ({format_each("CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END AS {0}")}),
        if({hash_bucket_sql("sample_id", 10000)} < 3000, 'validation', 'train') AS split
    FROM fault_samples),
complete AS (SELECT * FROM samples WHERE {HAS_ALL_FEATURES})"""

HOLD_OUT = f"""{SAMPLES}, {scaling_ctes("complete")},
train AS (SELECT * FROM scaled WHERE split = 'train'),
validation AS (SELECT * FROM scaled WHERE split = 'validation')"""

REQUESTS = f"""
unpacked AS (
    SELECT request_id, vehicle_id, taken_at, coalesce(len(features) = 9, false) AS fits, count(*) AS n_deliveries,
        {format_each("CASE WHEN len(features) = 9 AND isfinite(features[{1}]) THEN features[{1}] END AS {0}")}
    FROM score_requests GROUP BY ALL),
requests AS (
    SELECT *, CASE WHEN NOT fits THEN 'bad_length' WHEN {HAS_ALL_FEATURES} THEN 'ok' ELSE 'incomplete' END AS status
    FROM unpacked),
valid_requests AS (SELECT * FROM requests WHERE status = 'ok')"""
