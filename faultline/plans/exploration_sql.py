"""DuckDB SQL for the exploratory statistics used in plots."""

from faultline.plans.inputs_sql import (
    FEATURE_NAMES,
    FEATURE_TABLE,
    HOLD_OUT,
    REQUESTS,
    SAMPLES,
    unpivot_sql,
)

# These CTEs all read from ``points``: one row per id and non-null feature, with the row's trouble code.
_FEATURE_STATS = """
shapes AS (
    SELECT feature, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high,
        avg(value) AS mean, if(min(value) = max(value), 0, stddev_pop(value)) AS stddev
    FROM points GROUP BY feature)"""


def _histogram_ctes(total_bins: int, inner_bins: int, padding_bins: int) -> str:
    return f"""{_FEATURE_STATS},
counted AS (
    SELECT feature, least({padding_bins} + floor({inner_bins} * (value - low) / (high - low) + 1e-9), {total_bins - 1}) AS bin,
        count(*) AS n
    FROM points JOIN shapes USING (feature) GROUP BY ALL),
bins AS (
    SELECT feature, bin::INTEGER AS bin, low + (bin - {padding_bins}) * (high - low) / {inner_bins} AS lo,
        low + (bin + 1 - {padding_bins}) * (high - low) / {inner_bins} AS hi, coalesce(n, 0) AS n, mean, stddev
    FROM (SELECT *, unnest(range({total_bins})) AS bin FROM shapes) LEFT JOIN counted USING (feature, bin))"""


def _density_sql(x: str) -> str:
    density = f"exp(-pow(({x} - mean) / stddev, 2) / 2) / (stddev * sqrt(2 * pi()))"
    return f"CASE WHEN stddev = 0 THEN NULL WHEN {density} < 1e-300 THEN 0 ELSE {density} END"


_CORRELATIONS = f"""{FEATURE_NAMES},
measured AS (
    SELECT x.feature AS feature_x, y.feature AS feature_y, count(*) AS n,
        if(min(x.value) < max(x.value) AND min(y.value) < max(y.value), corr(x.value, y.value), NULL) AS r
    FROM points x JOIN points y USING (id) GROUP BY ALL),
correlations AS (
    SELECT feature_x, feature_y, coalesce(n, 0) AS n, r
    FROM (SELECT x.feature AS feature_x, y.feature AS feature_y FROM feature_names x, feature_names y)
    LEFT JOIN measured USING (feature_x, feature_y))"""

_OUTLIER_FLAGS = """
quartiles AS (
    SELECT trouble_codes, feature, quantile_cont(value, 0.25) AS q1, median(value) AS median,
        quantile_cont(value, 0.75) AS q3
    FROM points GROUP BY ALL),
fenced AS (
    SELECT *, CASE WHEN value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
        WHEN value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM points JOIN quartiles USING (trouble_codes, feature))"""

_SAMPLE_POINTS = f"""{SAMPLES},
points AS (FROM ({unpivot_sql("samples", "sample_id AS id, vehicle_id, trouble_codes")}) WHERE value IS NOT NULL)"""

FEATURE_SUMMARY = f"""WITH {FEATURE_TABLE},
points AS (FROM ({unpivot_sql("features", "row_id AS id, trouble_codes")}) WHERE value IS NOT NULL),
{_histogram_ctes(24, 24, 0)}, {_CORRELATIONS}, {_OUTLIER_FLAGS}
SELECT feature, count(value) AS n, min(value) AS min_value, max(value) AS max_value,
    (SELECT bin FROM bins WHERE bins.feature = names.feature ORDER BY n DESC, bin LIMIT 1) AS mode_bin,
    (SELECT max(n) FROM bins WHERE bins.feature = names.feature) AS mode_count,
    (SELECT max(abs(r)) FROM correlations WHERE feature_x = names.feature AND feature_y != feature_x) AS max_abs_r,
    count(side) AS n_outliers, coalesce(min(abs(value)) > 1e-9, true) AS all_nonzero
FROM feature_names names LEFT JOIN fenced USING (feature) GROUP BY names.feature"""

MELTED_FEATURES = f"WITH {SAMPLES} {unpivot_sql('samples', 'sample_id, trouble_codes')}"

CORRELATIONS = f"WITH {_SAMPLE_POINTS}, {_CORRELATIONS} SELECT * FROM correlations"

HISTOGRAMS = f"WITH {_SAMPLE_POINTS}, {_histogram_ctes(24, 24, 0)} SELECT feature, bin, lo, hi, n FROM bins"

PADDED_HISTOGRAMS = f"WITH {_SAMPLE_POINTS}, {_histogram_ctes(49, 35, 7)} SELECT feature, bin, lo, hi, n FROM bins"

NORMAL_CURVES = f"""WITH {_SAMPLE_POINTS}, {_FEATURE_STATS}
SELECT feature, edge::INTEGER AS edge, low + (edge - 7) * (high - low) / 35 AS x, mean, stddev,
    {_density_sql("x")} AS density
FROM (SELECT *, unnest(range(50)) AS edge FROM shapes)"""

SCALING_COMPARISON = f"""WITH {HOLD_OUT},
unscaled AS (SELECT * FROM complete WHERE split = 'train'),
points AS (
    SELECT [stage, feature] AS feature, value
    FROM ({unpivot_sql("unscaled", "'before' AS stage")} UNION ALL {unpivot_sql("train", "'after'")})),
{_histogram_ctes(49, 35, 7)}
SELECT bins.feature[1] AS stage, bins.feature[2] AS feature, bin, lo, hi, n,
    {_density_sql("lo")} AS density_lo, {_density_sql("hi")} AS density_hi
FROM bins"""

BOX_STATS = f"""WITH {_SAMPLE_POINTS}, {_OUTLIER_FLAGS}
SELECT trouble_codes, feature, count(*) AS n, q1, median, q3,
    least(q1, min(value) FILTER (side IS NULL)) AS whisker_low,
    greatest(q3, max(value) FILTER (side IS NULL)) AS whisker_high, count(side) AS n_outliers
FROM fenced GROUP BY trouble_codes, feature, q1, median, q3"""

OUTLIERS = f"""WITH {_SAMPLE_POINTS}, {_OUTLIER_FLAGS}
SELECT id AS sample_id, feature, trouble_codes, value, side FROM fenced WHERE side IS NOT NULL"""

OUTLIER_RATES = f"""WITH {_SAMPLE_POINTS}, {_OUTLIER_FLAGS},
flagged AS (SELECT * FROM fenced WHERE side IS NOT NULL),
worst AS (
    SELECT vehicle_id, feature FROM flagged GROUP BY vehicle_id, feature
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY count(*) DESC, feature) = 1)
SELECT samples.vehicle_id, count(*) AS n_samples, count(id) AS n_flagged,
    count(id) / count(*) AS outlier_rate, min(worst.feature) AS top_feature
FROM samples LEFT JOIN (SELECT DISTINCT id FROM flagged) ON id = sample_id
LEFT JOIN worst ON samples.vehicle_id IS NOT DISTINCT FROM worst.vehicle_id
GROUP BY samples.vehicle_id"""

ZERO_CHECK = f"""WITH {_SAMPLE_POINTS}, {FEATURE_NAMES}
SELECT *, n_zero = 0 AS all_nonzero FROM (
    SELECT feature AS column_name, count(value) AS n_present, count(*) FILTER (value = 0) AS n_zero
    FROM feature_names LEFT JOIN points USING (feature) GROUP BY feature
    UNION ALL SELECT 'trouble_codes', count(trouble_codes), count(*) FILTER (trouble_codes = '') FROM samples)"""

FEATURE_DRIFT = f"""WITH {SAMPLES}, {REQUESTS}, {FEATURE_NAMES},
sides AS ({unpivot_sql("complete", "true AS is_sample")} UNION ALL {unpivot_sql("valid_requests", "false")}),
shares AS (
    SELECT *,
        count(*) FILTER (is_sample) OVER upto / nullif(count(*) FILTER (is_sample) OVER whole, 0) AS sample_share,
        count(*) FILTER (NOT is_sample) OVER upto / nullif(count(*) FILTER (NOT is_sample) OVER whole, 0)
            AS request_share,
        min(value) FILTER (is_sample) OVER whole AS lowest, max(value) FILTER (is_sample) OVER whole AS highest
    FROM sides WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY value))
SELECT feature, count(*) FILTER (is_sample) AS n_samples, count(*) FILTER (NOT is_sample) AS n_requests,
    median(value) FILTER (is_sample) AS sample_median, median(value) FILTER (NOT is_sample) AS request_median,
    (request_median - sample_median) / coalesce(nullif(
        quantile_cont(value, 0.75) FILTER (is_sample) - quantile_cont(value, 0.25) FILTER (is_sample), 0), 1)
        AS median_shift,
    avg((value < lowest OR value > highest)::INTEGER) FILTER (NOT is_sample) AS outside_share,
    max(abs(sample_share - request_share)) AS max_cdf_gap
FROM feature_names LEFT JOIN shares USING (feature) GROUP BY feature"""
