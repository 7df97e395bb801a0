"""DuckDB SQL for the queries over the CSV exports."""

from faultline.plans.inputs_sql import EXPORTS, cleaning_ctes, format_each

FILE_VALIDATION = f"""WITH {EXPORTS}
SELECT file_id, header_ok, missing_columns,
    {format_each("count(*) FILTER (kind = '{0}') AS n_{0}", ["skipped", "bad_quotes", "short", "long", "regular"])}
FROM export_rows GROUP BY ALL"""

INGESTED_READINGS = f"WITH {EXPORTS} SELECT * EXCLUDE (row_id) FROM ingested"

QUARANTINED_LINES = f"""WITH {EXPORTS}
SELECT file_id,
    CASE WHEN header_ok THEN 'bad_quotes' WHEN names = [] THEN 'header_has_bad_quotes'
        WHEN missing_columns = '' THEN 'header_repeats_columns' ELSE 'header_lacks_columns' END AS reason,
    missing_columns, line_text
FROM export_rows WHERE kind = 'bad_quotes' OR NOT header_ok AND kind != 'skipped'
"""

CLEAN_EXPORT = f"""WITH {EXPORTS}, {cleaning_ctes("ingested")}
SELECT {format_each("{0}::DOUBLE AS {0}")}, trouble_codes FROM clean"""
