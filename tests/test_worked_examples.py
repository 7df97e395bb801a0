"""Test queries on small synthetic datasets against hand-computed results."""

import hashlib
import math
from datetime import timedelta
from itertools import count

import pytest

from faultline.plans import cleaning, evaluation, exploration, ingestion, modelling
from faultline.sources.tables import (
    EXPORT_LINES,
    PREDICTION_LOG,
    READINGS,
    REQUESTS,
    SAMPLES,
)
from faultline.vehicles import CSV_HEADERS, FEATURES, KEYS
from tests.awkward_tables import START, write_tables
from tests.comparison import assert_rows

HEADER = ",".join(CSV_HEADERS.values())


def seeded_hash(value):
    return int(hashlib.md5(f"20:{value}".encode()).hexdigest()[:8], 16)


def make_reading(row_id, vehicle_id, minute, rpm, **overrides):
    keys = dict.fromkeys(KEYS, "1") | {"vehicle_id": vehicle_id, "obs_min": minute}
    sensors = {
        "engine_power": "1.4",
        "short_term_fuel_trim_bank_1": "2%",
        "engine_rpm": rpm,
    }
    return {"row_id": row_id, "loaded_at": START} | keys | sensors | overrides


def make_samples():
    """Build training rows for three vehicles, in folds 0, 1 and 2, with speed as the only varying feature."""
    training_ids = (key for key in count() if seeded_hash(key) % 10_000 >= 3000)
    vehicle_ids = [
        next(f"v{key}" for key in count() if seeded_hash(f"v{key}") % 5 == fold)
        for fold in range(3)
    ]
    sample_specs = [
        (0, 0, "NIL"),
        (0, 100, "P1"),
        (1, 2, "NIL"),
        (1, 102, "P1"),
        (2, 4, "NIL"),
        (2, 104, "P1"),
    ]
    return [
        dict.fromkeys(FEATURES, 1)
        | {
            "sample_id": next(training_ids),
            "vehicle_id": vehicle_ids[fold],
            "speed": speed,
            "trouble_codes": code,
        }
        for fold, speed, code in [
            *sample_specs,
            (2, 200, "P0"),
            (2, 202, "P0"),
            (2, 204, "P0"),
        ]
    ]


def make_request(request_id, vehicle_id, speed):
    features = [speed if name == "speed" else 1.0 for name in FEATURES]
    return {
        "request_id": request_id,
        "vehicle_id": vehicle_id,
        "received_at": START,
        "features": features,
    }


def verdict(case_id, model_name, true_class, predicted_class, hour=None):
    columns = (
        "case_id",
        "model_name",
        "true_class",
        "predicted_class",
        "logged_at",
        "run_id",
    )
    return dict(
        zip(
            columns,
            (
                case_id,
                model_name,
                true_class,
                predicted_class,
                hour and START + timedelta(hours=hour),
                1,
            ),
        )
    )


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    # Some of these lines are deliberately malformed.
    files = {
        1: [
            HEADER.lower(),
            "," * 28,
            '"a,b"' + "," * 28,
            "",
            "  ",
            HEADER.lower(),
            'a"b',
            "a,b",
            "," * 29,
        ],
        2: [HEADER.replace("SPEED", "PACE").replace(",MAF", ", MAF"), "," * 28],
    }
    tables = {
        EXPORT_LINES: [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for file_id in files
            for line_no, text in enumerate(files[file_id])
        ],
        READINGS: [
            make_reading(1, "a", "0", "1000"),
            make_reading(2, "a", "0", "2001"),
            make_reading(3, "a", "0", "n/a"),
            make_reading(4, "a", "1", None),
            make_reading(5, "a", "2", "2999"),
            make_reading(6, "b", "0", "1000.0"),
            make_reading(7, None, "0", None, engine_power=None, trouble_codes="P1"),
            make_reading(
                8,
                "c",
                "0",
                None,
                car_model="2",
                obs_year=None,
                short_term_fuel_trim_bank_1=None,
            ),
            make_reading(9, "a", "0", ""),
            make_reading(10, "d", "0", "3000", car_model="3"),
        ],
        SAMPLES: make_samples(),
        REQUESTS: [
            *[make_request(1, "a", 101.0)] * 3,
            make_request(2, "a", 300.0),
            make_request(3, "a", 0.0),
            make_request(4, "b", 103.0),
            make_request(5, "b", 99.0),
            make_request(6, "c", 3.0),
            make_request(7, "d", None),
            make_request(8, None, -5.0),
        ],
        PREDICTION_LOG: [
            *[
                verdict(1, "dt", 0, 0),
                verdict(1, "rf", 0, 0),
                verdict(1, "rf", 0, None, 9),
            ]
            * 2,
            *[
                verdict(2, "dt", 1, 0, 1),
                verdict(2, "dt", 1, 1, 2),
                verdict(2, "rf", 1, 1),
                verdict(2, "rf", 1, 2, 1),
            ],
            *[
                verdict(3, "dt", 2, 2, 1),
                verdict(3, "dt", 2, 1, 1),
                verdict(3, "rf", 2, 1),
                verdict(3, "nb", 2, 2),
            ],
            verdict(4, "svm", 0, 0),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_file_validation(spark, worked_dir):
    expected = [(1, True, "", 3, 1, 1, 1, 2), (2, False, "MAF|SPEED", 0, 0, 0, 0, 1)]
    assert_rows(ingestion.validate_csv_files(spark, worked_dir), expected)


def test_imputation_falls_back_to_coarser_group_means(spark, worked_dir):
    imputed_df = cleaning.impute_with_fallback(spark, worked_dir)
    actual_df = imputed_df.filter(
        "measure = 'engine_rpm' OR measure = 'speed' AND row_id = 1"
    ).drop("measure")
    expected = [
        (3, "minute", 1500.5),
        (9, "minute", 1500.5),
        (4, "vehicle", 2000),
        (7, "car_model", 1750),
    ]
    assert_rows(actual_df, [*expected, (8, "fleet", 2000), (1, "none", None)])


def test_imputation_shift_reports_distribution_change_and_remaining_nulls_by_reason(
    spark, worked_dir
):
    sum_of_squares = 2 * 1000**2 + 2001**2 + 2999**2 + 3000**2
    before = (5, 2000, math.sqrt(sum_of_squares / 5 - 2000**2))
    after = (
        7,
        13_000 / 7,
        math.sqrt((sum_of_squares + 2 * 1500**2) / 7 - (13_000 / 7) ** 2),
    )
    shift_df = cleaning.imputation_shift(spark, worked_dir).filter(
        "measure IN ('engine_rpm', 'maf')"
    )
    assert_rows(
        shift_df,
        [
            ("engine_rpm", *before, *after, 2, 1),
            ("maf", 0, None, None, 0, None, None, 2, 8),
        ],
    )


def test_rejected_readings_flag_all_rejection_reasons(spark, worked_dir):
    expected = [
        (4, "a", "NIL", True, False, False, False),
        (7, None, "P1", True, True, False, False),
        (8, "c", "NIL", True, False, True, True),
    ]
    assert_rows(cleaning.rejected_readings(spark, worked_dir), expected)


def test_audit_report_counts_missing_values_per_stage(spark, worked_dir):
    audit_df = (
        cleaning.cleaning_audit_report(spark, worked_dir)
        .filter("column_name = 'engine_rpm'")
        .drop("column_name")
    )
    assert_rows(
        audit_df,
        [("parsed", 10, 5), ("imputed", 10, 3), ("filtered", 7, 0), ("distinct", 5, 0)],
    )


def test_cleaning_yield_distinguishes_same_vehicle_and_cross_vehicle_duplicates(
    spark, worked_dir
):
    expected = [
        ("a", 6, 1, 1, 0, 4),
        ("b", 1, 0, 1, 1, 0),
        ("c", 1, 1, 0, 0, 0),
        ("d", 1, 0, 0, 0, 1),
    ]
    assert_rows(
        cleaning.cleaning_yield_by_vehicle(spark, worked_dir),
        [*expected, (None, 1, 1, 0, 0, 0)],
    )


def test_drift_for_shifted_and_constant_features(spark, worked_dir):
    drift_df = exploration.request_feature_drift(spark, worked_dir).filter(
        "feature IN ('speed', 'engine_rpm')"
    )
    expected_speed_drift = (
        "speed",
        9,
        7,
        102,
        99,
        -3 / (200 - 4),
        2 / 7,
        6 / 7 - 5 / 9,
    )
    assert_rows(drift_df, [expected_speed_drift, ("engine_rpm", 9, 7, 1, 1, 0, 0, 0)])


def test_model_comparison_uses_latest_predictions(spark, worked_dir):
    expected = [
        (1, "dt", "rf", 3, 2, 1, 1, 0, 1),
        (1, "dt", "nb", 1, 0, 0, 0, 1, 0),
        (1, "nb", "rf", 1, 0, 0, 1, 0, 0),
    ]
    assert_rows(evaluation.pairwise_model_comparison(spark, worked_dir), expected)


def test_cross_validation_always_misclassifies_code_unique_to_one_vehicle(
    spark, worked_dir
):
    nonempty_folds = [(0, 7, 2, 1, 2, 1), (1, 7, 2, 1, 2, 1), (2, 4, 5, 1, 2, 0.4)]
    empty_folds = [(fold, 9, 0, 0, 0, None) for fold in (3, 4)]
    assert_rows(
        modelling.vehicle_cross_validation(spark, worked_dir),
        nonempty_folds + empty_folds,
    )


def test_vehicles_with_equal_fault_counts_have_same_rank(spark, worked_dir):
    expected = [
        ("a", 3, 2, 2 / 3, "P0", 1),
        ("b", 2, 2, 1, "P1", 1),
        ("c", 1, 0, 0, None, 3),
    ]
    assert_rows(modelling.vehicle_fault_ranking(spark, worked_dir), expected)
