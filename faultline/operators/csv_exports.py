"""Parse CSV files with headers and varying column order from a DataFrame of raw lines.

``headers`` always maps each required column to its uppercase header name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.csv_text import ascii_upper, split_fields, is_well_quoted
from faultline.functions.quoting import quote_identifier, string_array_literal
from faultline.operators.joins import attach_group_stats
from faultline.operators.ordering import with_running_totals
from faultline.sources.storage import materialize

READING, QUARANTINED = "reading", "quarantined"
PARSED_SCHEMA = (
    "outcome string, file_id bigint, source_file string, split_start bigint, line_order bigint, "
    "reason string, missing_columns string, line_text string"
)
_REJECTION_REASON_SQL = """CASE WHEN header_ok THEN 'bad_quotes'
    WHEN header_width = 0 THEN 'header_has_bad_quotes'
    WHEN missing_columns != '' THEN 'header_lacks_columns'
    ELSE 'header_repeats_columns' END"""
_SPLIT_KEYS = ["file_id", "source_file", "split_start"]


def infer_file_layouts(
    lines: DataFrame,
    file_cols: list[str],
    position_col: str,
    headers: Mapping[str, str],
) -> DataFrame:
    """Return each file's first line, whether it is a valid header, and the position of each required column."""
    header = F.col("header")
    fields = F.when(
        is_well_quoted(header), split_fields(ascii_upper(header))
    ).otherwise(string_array_literal([]))
    first_lines = lines.groupBy(file_cols).agg(
        F.min_by("line_text", position_col).alias("header")
    )
    return first_lines.withColumns(
        {"names": fields, "needed": string_array_literal(headers.values())}
    ).selectExpr(
        *file_cols,
        "header",
        "size(names) AS header_width",
        "forall(needed, wanted -> size(filter(names, name -> name = wanted)) = 1) AS header_ok",
        "array_join(sort_array(array_except(needed, names)), '|') AS missing_columns",
        "transform(needed, wanted -> int(array_position(names, wanted)) - 1) AS positions",
    )


def _classify_lines(lines: DataFrame, layouts: DataFrame, file_col: str) -> DataFrame:
    """Join each line to its file's layout and add a ``kind`` column: skipped, bad_quotes or data."""
    text = F.col("line_text")
    kind = (
        F.when((F.trim(text) == "") | (text == F.col("header")), "skipped")
        .when(is_well_quoted(text), "data")
        .otherwise("bad_quotes")
    )
    return attach_group_stats(
        lines, layouts, [file_col], salt_by=["line_text"]
    ).withColumn("kind", kind)


def validate_files(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Report header validity and line counts by category for each ``file_id`` in an archive of numbered lines."""
    lines = _classify_lines(
        lines, infer_file_layouts(lines, ["file_id"], "line_no", headers), "file_id"
    )
    field_count_diff = F.when(
        F.col("kind") == "data",
        F.size(split_fields(F.col("line_text"))) - F.col("header_width"),
    )
    return (
        lines.withColumn("surplus", field_count_diff)
        .groupBy("file_id", "header_ok", "missing_columns")
        .agg(
            F.expr("count_if(kind = 'skipped') - 1 AS n_skipped"),
            F.expr("count_if(kind = 'bad_quotes') AS n_bad_quotes"),
            F.expr("count_if(surplus < 0) AS n_short"),
            F.expr("count_if(surplus > 0) AS n_long"),
            F.expr("count_if(surplus = 0) AS n_regular"),
        )
    )


def parse_exports(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse `read_lines` output into `PARSED_SCHEMA` followed by the required columns, with an ``outcome`` per line.

    The lines are scanned once for the headers and once for the result, and are not shuffled. Readings hold the required
    columns as untrimmed strings, null where empty or missing. Lines with malformed quotes and data lines from files
    with an invalid header are quarantined with a ``reason``. The invalid header itself is reported once, even if
    several files with the same ``file_id`` start with it. Blank lines and repeated headers are dropped.
    """
    ordered = lines.withColumn("line_order", F.monotonically_increasing_id())
    first_splits = ordered.filter("split_start = 0")
    layouts = materialize(
        infer_file_layouts(
            first_splits, ["file_id", "source_file"], "line_order", headers
        )
    )
    quarantine_exprs = {
        "reason": _REJECTION_REASON_SQL,
        "missing_columns": "missing_columns",
        "line_text": "line_text",
    }
    parsed = (
        _classify_lines(ordered, layouts.drop("file_id"), "source_file")
        .filter("kind != 'skipped'")
        .withColumn("usable", F.expr("header_ok AND kind = 'data'"))
        .withColumn("fields", F.when(F.col("usable"), split_fields(F.col("line_text"))))
        .selectExpr(
            f"if(usable, '{READING}', '{QUARANTINED}') AS outcome",
            *_SPLIT_KEYS,
            "line_order",
            *(
                f"if(usable, NULL, {value}) AS {name}"
                for name, value in quarantine_exprs.items()
            ),
            *(
                f"nullif(get(fields, positions[{index}]), '') AS {quote_identifier(name)}"
                for index, name in enumerate(headers)
            ),
        )
    )
    invalid_headers = (
        layouts.filter("NOT header_ok")
        .withColumns(
            {
                "export": F.expr("if(file_id IS NULL, source_file, '')"),
                "reason": F.expr(_REJECTION_REASON_SQL),
            }
        )
        .groupBy(
            "file_id",
            "export",
            "reason",
            "missing_columns",
            F.col("header").alias("line_text"),
        )
        .agg(
            F.min("source_file").alias("source_file"),
            F.lit(QUARANTINED).alias("outcome"),
        )
    )
    return parsed.unionByName(invalid_headers.drop("export"), allowMissingColumns=True)


def select_readings(parsed: DataFrame) -> DataFrame:
    """Return the readings from `parse_exports` output, with their source file, split and line order."""
    return parsed.filter(F.col("outcome") == READING).drop(
        "outcome", "reason", "missing_columns", "line_text"
    )


def select_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the quarantined lines from `parse_exports` output."""
    quarantined = parsed.filter(F.col("outcome") == QUARANTINED)
    return quarantined.select(
        "file_id", "source_file", "reason", "missing_columns", "line_text"
    )


def assign_reading_ids(readings: DataFrame, id_col: str) -> DataFrame:
    """Assign stored readings unique ids that increase in file and line order, using one offset per file split."""
    splits = readings.groupBy(_SPLIT_KEYS).agg(
        F.expr("min(line_order) AS first_line"),
        F.expr("max(line_order) - min(line_order) + 1 AS span"),
    )
    offsets = with_running_totals(
        materialize(splits), ["span"], _SPLIT_KEYS
    ).selectExpr("source_file", "split_start", "span_before - first_line AS _offset")
    with_offsets = attach_group_stats(
        readings, offsets, ["source_file", "split_start"], salt_by=["line_order"]
    )
    return with_offsets.withColumn(id_col, F.col("line_order") + F.col("_offset")).drop(
        "_offset"
    )
