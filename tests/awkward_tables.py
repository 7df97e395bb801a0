"""Small edge-case tables with ties, missing values, hot keys and malformed text. All data is synthetic."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from faultline.sources.tables import (
    EXPORT_LINES,
    PREDICTION_LOG,
    READINGS,
    REQUESTS,
    SAMPLES,
)
from faultline.vehicles import CSV_HEADERS, FEATURES, KEYS, MEASURES, INTEGER_FEATURES

START = datetime(2024, 3, 30, 22, 0)
CODES = [
    "NIL",
    "NIL",
    "NIL",
    "P0171",
    "p0171",
    " P0171 ",
    "",
    "Zé,ß",
    "\U0001f697",
    "Ａ",
    "a\rb\r",
]
NUMBER_TEXTS = [
    "20",
    "20.0",
    "2e1",
    " 20 ",
    "+21",
    "10.1",
    "10.2",
    "-1",
    "-2.7",
    "-0",
    ".5",
    "7.",
    "2.996",
]
EXTREME_TEXTS = [
    "0.0000005",
    "999999999.9999994",
    "999999999.9999995",
    "-1e9",
    "1e-30",
    "33.3%",
    "%3%3",
    "4 %",
]
# Deliberately corrupted sensor text.
MALFORMED_TEXTS = ["", " ", "NaN", "Infinity", "48,6%", "88°C", "４２", "00:03:28"]
MALFORMED_TEXTS += ["1d", "0x10", "5\t", "1e", "-", "a\\"]
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(table, rows):
    """Build an Arrow table with the schema of ``table`` from row dictionaries. Missing columns become null."""
    fields = (field.split() for field in table.schema.split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((name, ARROW_TYPES[sql_type]) for name, sql_type in fields)
    )


def write_tables(data_dir, rows_by_table):
    """Write all five tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in (READINGS, EXPORT_LINES, SAMPLES, REQUESTS, PREDICTION_LOG):
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            table.location(data_dir),
        )
    return str(data_dir)


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    tables = {
        READINGS: generate_readings(rng),
        EXPORT_LINES: export_lines(rng),
        SAMPLES: generate_samples(rng),
        REQUESTS: generate_requests(rng),
        PREDICTION_LOG: generate_prediction_log(rng),
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}


def _ids(rng, count):
    """Generate unique IDs, including negative values, consecutive values and values beyond 32 bits."""
    return [
        *range(-5, count // 2 - 5),
        *sorted(rng.sample(range(10**3, 10**13), count - count // 2)),
    ]


def _maybe_null(rng, value, null_rate=0.05):
    return None if rng.random() < null_rate else value


def _generate_reading(rng):
    minute = 0 if rng.random() < 0.33 else rng.randrange(90)
    keys = dict.fromkeys(KEYS, "1") | {
        "vehicle_id": ["v1", "V1", "v1 ", "", "v2", "v3"][minute % 6],
        "car_model": f"m{minute % 2}",
        "obs_min": str(minute),
        "obs_month": ["1", "01", "12"][minute % 3],
        "obs_year": ["2024", "", "2023"][minute % 7 % 3],
    }
    value_pools = (
        [NUMBER_TEXTS] * 12 + [EXTREME_TEXTS] + [MALFORMED_TEXTS] * 2 + [[None]] * 5
    )
    measures = {name: rng.choice(rng.choice(value_pools)) for name in MEASURES}
    if rng.random() < 0.3:
        measures = {name: rng.choice(NUMBER_TEXTS[:4]) for name in MEASURES}
    null_measures = {"maf": None} | (
        {"speed": None} if keys["vehicle_id"] == "v2" else {}
    )
    keys = {name: _maybe_null(rng, value, 0.015) for name, value in keys.items()}
    return (
        keys
        | measures
        | null_measures
        | {"trouble_codes": _maybe_null(rng, rng.choice(CODES), 0.5)}
    )


def generate_readings(rng):
    epochs = [
        *map(str, range(1, 30)),
        "007",
        "9" * 18,
        "9" * 19,
        "0",
        "-1",
        " 5",
        "5\n",
        "5.0",
        "５",
        "",
        None,
    ]
    return [
        _generate_reading(rng)
        | {"row_id": row_id, "loaded_at": START + timedelta(hours=rng.randrange(60))}
        | {"epoch_ms": epochs[row_id % len(epochs)]}
        for row_id in _ids(rng, 400)
    ]


def export_lines(rng):
    def format_field(text):
        return (
            f'"{text or ""}"'
            if "," in (text or "") or rng.random() < 0.05
            else text or ""
        )

    header_mutators = {
        3: lambda header: header.replace("SPEED", "ſPEED"),
        4: lambda header: header + ",speed",
        5: lambda header: header + ',"open',
        6: lambda header: "",
        7: lambda header: header.replace("MAF", " MAF"),
        9: lambda header: "\ufeffMAF," + header.replace("MAF", "other"),
        -2: str.lower,
    }
    rows = []
    for file_id, n_lines in {
        1: 150,
        -2: 60,
        3: 5,
        4: 5,
        5: 5,
        6: 5,
        7: 5,
        8: 0,
        9: 5,
        2**40: 80,
    }.items():
        columns = rng.sample([*CSV_HEADERS, "extra"], len(CSV_HEADERS) + 1)
        header = header_mutators.get(file_id, str)(
            ",".join(format_field(CSV_HEADERS.get(col, col)) for col in columns)
        )
        lines = [header]
        for _ in range(n_lines):
            reading = _generate_reading(rng)
            line = ",".join(format_field(reading.get(col)) for col in columns)
            bad_lines = [
                "",
                "   ",
                header,
                lines[-1],
                line[:60],
                line + ",x,y",
                line + '"',
                '"a""b",' + line,
                ",",
                "\t",
            ]
            lines.append(rng.choice(bad_lines) if rng.random() < 0.25 else line)
        rows += [
            {"file_id": file_id, "line_no": 3 * i - 4, "line_text": text}
            for i, text in enumerate(lines)
        ]
    return rows


def _generate_features(rng, shift):
    """Generate low-cardinality features to force ties in distances and quartiles. A third of vectors are identical."""
    if rng.random() < 0.33:
        return [1.5, 1, 0.25, 1, 1, 0, 0.5, 0.25, 1]
    values = [rng.randrange(4) + shift * (index == 1) for index in range(len(FEATURES))]
    values = [
        value if name in INTEGER_FEATURES else value / 4 or -0.0
        for name, value in zip(FEATURES, values)
    ]
    values[0], values[5] = 1.5, rng.choice([0] * 9 + [255])
    return values


def _generate_vehicle_and_time(rng):
    vehicle_id = rng.choice(["hot"] * 6 + ["Hot", "hot ", "", "é", *"abcdefgh"])
    taken_at = START + timedelta(
        minutes=20 * rng.randrange(25), microseconds=rng.randrange(2)
    )
    return {
        "vehicle_id": _maybe_null(rng, vehicle_id),
        "taken_at": _maybe_null(rng, taken_at),
    }


def generate_samples(rng):
    rows = []
    for index, sample_id in enumerate(_ids(rng, 500)):
        code = "lone" if index == 100 else rng.choice(CODES)
        row = dict(
            zip(FEATURES, _generate_features(rng, len(code)))
        ) | _generate_vehicle_and_time(rng)
        for name in FEATURES:
            if rng.random() < 0.02:
                row[name] = (
                    None
                    if name in INTEGER_FEATURES
                    else rng.choice([None, math.nan, math.inf, -math.inf])
                )
        if index < 6 or 300 < index < 360 or index > 492 or row["vehicle_id"] == "a":
            row["air_intake_temp"] = None
        rows.append(row | {"sample_id": sample_id, "trouble_codes": code})
    return rows


def generate_requests(rng):
    rows = []
    for request_id in _ids(rng, 150):
        vector = [float(value) for value in _generate_features(rng, rng.randrange(8))]
        bad_vectors = [
            None,
            [],
            vector[1:],
            vector * 3,
            *([*vector[1:], x] for x in (None, math.nan, -math.inf, 1e5)),
        ]
        row = _generate_vehicle_and_time(rng) | {
            "request_id": request_id,
            "received_at": START + timedelta(hours=rng.randrange(200)),
            "features": rng.choice(bad_vectors) if rng.random() < 0.25 else vector,
        }
        rows += [row] * (70 if request_id == 3 else rng.choice([1, 1, 1, 2]))
    return rows


def generate_prediction_log(rng):
    rows = [
        {
            "case_id": rng.randrange(25),
            "run_id": rng.choice([1, 1, 2**40]),
            "model_name": rng.choice(["dt", "DT", "rf", "", "nb"]),
            "true_class": _maybe_null(rng, rng.choice([0, 0, 0, 1, -3, 7])),
            "predicted_class": _maybe_null(rng, rng.choice([0, 0, 1, -3, 9])),
            "logged_at": _maybe_null(
                rng, START + timedelta(hours=rng.randrange(2)), 0.3
            ),
        }
        for _ in range(600)
    ]
    return [*rows, *rows[:50], {"case_id": 1, "run_id": 3, "model_name": "unscored"}]
