"""Integration tests for the file-based jobs and their CLI commands."""

from pathlib import Path

import pytest

from faultline.cli import main
from faultline.jobs.diagnose import add_sample_ids
from faultline.jobs.ingest import ingest_exports
from faultline.operators.cleaning import clean_table
from faultline.operators.csv_exports import (
    assign_reading_ids,
    parse_exports,
    select_quarantined_lines,
)
from faultline.operators.splitting import train_val_split
from faultline.plans import ingestion, ingestion_sql, inputs
from faultline.plans.inputs_sql import EXPORTS
from faultline.session import clone_session
from faultline.sources.csv_files import read_csv, read_lines, write_csv
from faultline.sources.replay import restore_exports
from faultline.sources.storage import materialize
from faultline.sources.tables import EXPORT_LINES
from faultline.vehicles import CSV_HEADERS, VEHICLE_SPEC
from tests.comparison import assert_matches_sql, assert_rows, query_duckdb, make_df

HEADER = ",".join(CSV_HEADERS.values())


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rows = [
        (" padded ", "1"),
        ("a,b", None),
        ('say "x"', "2"),
        ("back\\slash\\", "é"),
        ("#hash", "3"),
    ]
    write_csv(
        make_df(spark, "`first (x)` string, b string", [("stale", "0")]), str(tmp_path)
    )
    write_csv(make_df(spark, "`first (x)` string, b string", rows), str(tmp_path))
    actual = read_csv(spark, str(tmp_path))
    assert actual.dtypes == [("first (x)", "string"), ("b", "string")]
    assert_rows(actual, rows)


def test_malformed_files_and_lines_are_quarantined_with_reasons(spark, tmp_path):
    # Synthetic exports with deliberately malformed headers and lines.
    files = {
        "good.csv": f'\ufeff{HEADER.lower()}\r\nAcme,"Road,ster"\r\n\r\nAc"me\r\n',
        "short.csv": HEADER.replace(",MAF,", ",") + "\nAcme",
        "twice.csv": HEADER + ",MAF",
        "quote.csv": '"' + HEADER,
        "empty.csv": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    readings = ingest_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_rows(
        readings.select("file_id", "car_mark", "car_model", "speed"),
        [(None, "Acme", "Road,ster", None)],
    )
    expected = [
        ("bad_quotes", ""),
        ("header_repeats_columns", ""),
        *[("header_lacks_columns", "MAF")] * 2,
    ]
    expected.append(("header_has_bad_quotes", "|".join(sorted(CSV_HEADERS.values()))))
    quarantine = spark.read.parquet(str(tmp_path / "out/ingested/outcome=quarantined"))
    assert_rows(quarantine.select("reason", "missing_columns"), expected)


@pytest.mark.parametrize("lines_per_volume", [2, 1000])
def test_quarantine_is_independent_of_volume_size(
    spark, awkward_dir, tmp_path, lines_per_volume
):
    small_files = EXPORT_LINES.load(spark, awkward_dir).filter(
        "file_id BETWEEN 3 AND 9"
    )
    restore_exports(small_files, str(tmp_path), lines_per_volume)
    quarantine = select_quarantined_lines(
        parse_exports(read_lines(spark, str(tmp_path)), CSV_HEADERS)
    )
    expected = query_duckdb(
        f"FROM ({ingestion_sql.QUARANTINED_LINES}) WHERE file_id BETWEEN 3 AND 9",
        awkward_dir,
    )
    assert_rows(quarantine.drop("source_file"), expected.fetchall())


def test_split_is_exact_and_deterministic_for_rows_differing_only_in_null_position(
    spark, tmp_path
):
    def make_csv_line(value, column):
        defaults = {
            "obs_year": 2024,
            "engine_power": 1,
            "engine_rpm": 900,
            "short_term_fuel_trim_bank_1": 0,
        }
        return ",".join(
            str((defaults | {column: value}).get(name, "")) for name in CSV_HEADERS
        )

    lines = [
        make_csv_line(value, column)
        for value in range(25)
        for column in ("air_intake_temp", "speed")
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/export.csv").write_text("\n\n".join([HEADER, *lines]))
    validation_sets = []
    for split_bytes in (700, 1 << 20):
        session = clone_session(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        )
        raw = assign_reading_ids(
            ingest_exports(session, str(tmp_path / "in"), str(tmp_path / "out")),
            "row_id",
        )
        samples = train_val_split(
            add_sample_ids(materialize(clean_table(raw, VEHICLE_SPEC))),
            "sample_id",
            exact=True,
        )
        validation_sets.append(
            set(
                samples.filter("split = 'validation'")
                .select("air_intake_temp", "speed")
                .collect()
            )
        )
    assert validation_sets[0] == validation_sets[1] and len(validation_sets[0]) == 15


def test_reading_order_is_preserved_across_volumes_and_input_splits(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    restore_exports(
        EXPORT_LINES.load(spark, awkward_dir), str(tmp_path / "in"), lines_per_volume=50
    )
    readings = assign_reading_ids(
        ingest_exports(session, str(tmp_path / "in"), str(tmp_path / "out")), "row_id"
    )
    assert readings.filter("split_start > 0").count() > 0
    expected = query_duckdb(
        f"WITH {EXPORTS} SELECT * EXCLUDE (row_id) FROM ingested ORDER BY row_id",
        awkward_dir,
    ).fetchall()
    assert (
        readings.orderBy("row_id").select("file_id", *CSV_HEADERS).collect() == expected
    )
    assert readings.select("row_id").distinct().count() == len(expected)


def test_end_to_end_pipeline_returns_no_scores_for_empty_input(spark, empty_dir):
    assert ingestion.diagnose_faults_end_to_end(spark, empty_dir).collect() == []


def test_cli_jobs_consume_upstream_outputs(spark, awkward_dir, tmp_path):
    exports = inputs.create_export_folder(spark, awkward_dir)
    out_dir = str(tmp_path / "out")
    requests_path = Path(awkward_dir, "score_requests.parquet")
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / requests_path.name).write_bytes(requests_path.read_bytes())
    main(["ingest", exports, out_dir], spark)
    main(["clean", f"{out_dir}/ingested", out_dir], spark)
    main(["prepare", f"{out_dir}/features", out_dir], spark)
    main(["train", f"{out_dir}/features", out_dir, "--models", "dt"], spark)
    main(
        ["score", str(requests_path), out_dir, "--model", f"{out_dir}/models/dt"], spark
    )
    main(
        ["serve", str(tmp_path / "inbox"), out_dir, "--model", f"{out_dir}/models/dt"],
        spark,
    )

    def read_table(name):
        return spark.read.parquet(f"{out_dir}/{name}")

    assert_matches_sql(
        read_table("clean").drop("row_id"), ingestion_sql.CLEAN_EXPORT, awkward_dir
    )
    n_readings = read_table("ingested/outcome=reading").count()
    assert_rows(
        read_table("row_counts"),
        [(n_readings, "raw"), (read_table("clean").count(), "clean")],
    )
    assert (
        sum(row.n_rows for row in read_table("split_sizes").collect())
        == read_table("features").count()
    )
    assert_rows(
        read_table("diagnoses/batch-0").select(read_table("predictions").columns),
        read_table("predictions").collect(),
    )
