"""Test streaming jobs with late data, duplicate deliveries, restarts and replayed batches."""

import os
import random
import re
import time
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from faultline.plans import cleaning_sql, inputs, modelling, streams, streams_sql
from faultline.session import clone_session
from faultline.sources.csv_files import stream_lines
from faultline.sources.tables import READINGS, REQUESTS, SAMPLES
from faultline.streaming.cleaning import CleanTableRefresher, VehicleInterpolator
from faultline.streaming.ingestion import ExportLoader
from faultline.streaming.learning import (
    NaiveBayesUpdater,
    SwappingScorer,
    TreeRetrainer,
)
from faultline.streaming.monitors import MinuteMeans, MissingRates
from faultline.streaming.serving import (
    PRE_DEDUPE_SETTING,
    HourlyFaultCounts,
    RequestScorer,
    VehicleStatus,
    score_stream,
)
from faultline.streaming.sinks import BatchTable, BucketSpec, KeyedTable
from faultline.vehicles import CSV_HEADERS, FEATURES, KEYS
from tests.awkward_tables import START, make_arrow_table, generate_edge_case_tables
from tests.comparison import assert_matches_sql, assert_rows, make_df
from tests.llm.corpora import get_physical_plan


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


@contextmanager
def crash_before_the_commit(job):
    apply_batch = job.apply_batch

    def apply_and_crash(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        monkeypatch.setattr(job, "apply_batch", apply_and_crash)
        yield


def make_samples(ids, **overrides):
    return [
        {
            "sample_id": sample_id,
            "trouble_codes": "NIL",
            **dict.fromkeys(FEATURES, 1),
            **overrides,
        }
        for sample_id in ids
    ]


def make_requests(ids, **overrides):
    return [
        {"request_id": request_id, "features": [1.0] * len(FEATURES), **overrides}
        for request_id in ids
    ]


class Inbox:
    """Test harness that writes batches to a streaming source directory and runs a job after each one."""

    def __init__(self, folder, table, job):
        self.folder = folder / "inbox"
        self.table = table
        self.job = job
        self.folder.mkdir()

    def put(self, rows, days_old=0):
        path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.table, rows), path)
        backdate(path, days_old)

    def start(self, trigger_interval=None):
        return self.job.start(
            self.table.stream(self.job.spark, str(self.folder)), trigger_interval
        )

    def deliver(self, rows, days_old=0):
        self.put(rows, days_old)
        self.start().awaitTermination()
        return self.job.result()


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        (CleanTableRefresher, READINGS, cleaning_sql.CLEAN_READINGS),
        (MinuteMeans, READINGS, cleaning_sql.MINUTE_MEANS),
        (MissingRates, READINGS, streams_sql.DAILY_MISSING_RATES),
        (VehicleInterpolator, SAMPLES, cleaning_sql.VEHICLE_INTERPOLATION),
        (NaiveBayesUpdater, SAMPLES, streams_sql.UNSCALED_BAYES_PARAMETERS),
        (VehicleStatus, REQUESTS, streams_sql.VEHICLE_STATUS),
        (HourlyFaultCounts, REQUESTS, streams_sql.HOURLY_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_is_unaffected_by_out_of_order_rows_old_files_and_crash_before_commit(
    spark, awkward_dir, tmp_path, job_type, table, sql
):
    model_args = (
        [inputs.fit_and_publish_model(spark, awkward_dir, "nb")]
        if table is REQUESTS
        else []
    )
    job = job_type(spark, str(tmp_path / "out"), *model_args)
    rows = generate_edge_case_tables()[table]
    inbox = Inbox(tmp_path, table, job)
    random.Random(1).shuffle(rows)
    inbox.deliver(rows[0::3])
    with crash_before_the_commit(job):
        inbox.deliver(rows[1::3], days_old=30)
    assert_matches_sql(inbox.deliver(rows[2::3], days_old=400), sql, awkward_dir)
    if table is REQUESTS:
        diagnoses_df = job.diagnoses.read().drop("taken_at")
        assert_matches_sql(diagnoses_df, streams_sql.BAYES_DIAGNOSES, awkward_dir)


def test_late_readings_update_imputation_and_deduplication(spark, tmp_path):
    def make_reading(row_id, minute, rpm):
        defaults = {
            "engine_power": "1",
            "short_term_fuel_trim_bank_1": "0",
            **dict.fromkeys(KEYS, "1"),
        }
        return defaults | {"row_id": row_id, "obs_min": minute, "engine_rpm": rpm}

    inbox = Inbox(tmp_path, READINGS, CleanTableRefresher(spark, str(tmp_path / "out")))
    steps = [
        ([make_reading(1, "a", None), make_reading(2, "b", "1000")], [(2, 1000)]),
        ([make_reading(3, "a", "1000")], [(1, 1000)]),
        ([make_reading(4, "a", "3000")], [(1, 2000), (2, 1000), (4, 3000)]),
        ([make_reading(5, "a", "5000")], [(1, 3000), (2, 1000), (5, 5000)]),
    ]
    for rows, expected in steps:
        assert_rows(inbox.deliver(rows).select("row_id", "engine_rpm"), expected)


def test_late_sample_reinterpolates_only_affected_gap(spark, tmp_path):
    def make_sample(minute, speed):
        return {
            "sample_id": minute,
            "vehicle_id": "v",
            "taken_at": datetime(2024, 1, 1, 0, minute),
            "speed": speed,
        }

    inbox = Inbox(tmp_path, SAMPLES, VehicleInterpolator(spark, str(tmp_path / "out")))
    inbox.deliver(
        [
            make_sample(1, 0),
            make_sample(2, None),
            make_sample(3, 10),
            make_sample(4, None),
            make_sample(6, 40),
            make_sample(7, None),
        ]
    )
    result_df = inbox.deliver([make_sample(5, None)])
    assert_rows(
        result_df.select("sample_id", "speed"), enumerate([0, 5, 10, 20, 30, 40, 40], 1)
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/filled/changes/batch-1")).select(
            "sample_id"
        ),
        [(4,), (5,)],
    )


def test_keyed_table_is_consistent_across_snapshots_and_ignores_partial_writes(
    spark, tmp_path
):
    table, expected = (
        KeyedTable(spark, str(tmp_path), "k string, v int", ["k"], snapshot_every=2),
        {},
    )
    batches = [
        {"a": 1, None: 2},
        {"a": None, "b": 3},
        {None: 4},
        {"a": 5, "b": None},
        {"c": 6},
    ]
    for batch_id, changes in enumerate(batches):
        partial_batch_dir = tmp_path / "changes" / f"batch-{batch_id}"
        partial_batch_dir.mkdir(parents=True)
        (partial_batch_dir / "part-0.parquet").write_text("torn")
        assert_rows(table.read(), expected.items())
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.upsert(
            make_df(spark, "k string, v int, _deleted boolean", rows), batch_id
        )
        assert_rows(table.read(before=batch_id), expected.items())
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
    assert_rows(table.read(), expected.items())


@pytest.mark.parametrize("thinned", ["false", "true"])
def test_running_scorer_deduplicates_requests_across_batches(
    spark, awkward_dir, tmp_path, thinned
):
    spark = clone_session(spark, {PRE_DEDUPE_SETTING: thinned})
    input_dir = tmp_path / "inbox"
    model_uri = inputs.fit_and_publish_model(spark, awkward_dir, "svm")
    input_dir.mkdir()
    for name, ids in {"a": [1, 1, 2], "b": [3], "c": [1, 4]}.items():
        rows = [
            {
                "request_id": request_id,
                "features": [1.0] * (len(FEATURES) if request_id < 4 else 2),
            }
            for request_id in ids
        ]
        pq.write_table(make_arrow_table(REQUESTS, rows), input_dir / f"{name}.parquet")
    query = score_stream(
        REQUESTS.stream(spark, str(input_dir), max_files=1),
        model_uri,
        str(tmp_path / "out"),
        "1 second",
    )
    query.processAllAvailable()
    query.stop()
    predictions_df = RequestScorer(spark, str(tmp_path / "out"), model_uri).result()
    expected = [
        (1, "ok", True),
        (2, "ok", True),
        (3, "ok", True),
        (4, "bad_length", False),
    ]
    assert_rows(
        predictions_df.selectExpr("request_id", "status", "predicted_code IS NOT NULL"),
        expected,
    )


def test_streaming_tree_predictions_match_batch_predictions(spark, fleet_dir):
    assert_rows(
        streams.serve_tree_stream(spark, fleet_dir),
        modelling.score_requests_batch(spark, fleet_dir).collect(),
    )


def test_model_swap_drops_no_requests_and_final_version_matches_batch(
    spark, awkward_dir
):
    stream_rows = streams.stream_retrain_and_swap(spark, awkward_dir).collect()
    batch_rows_by_id = {
        row.request_id: row
        for row in modelling.score_requests_batch(spark, awkward_dir).collect()
    }
    assert sorted(row.request_id for row in stream_rows) == sorted(batch_rows_by_id)
    assert {row.model_version for row in stream_rows} == {0, 1, 2}
    assert all(
        (row.predicted_code is not None) == (row.status == "ok") for row in stream_rows
    )
    assert all(
        row[:4] == batch_rows_by_id[row.request_id]
        for row in stream_rows
        if row.model_version == 2
    )


def test_retrainer_skips_empty_training_set_and_fits_latest_tree_on_all_rows(
    spark, tmp_path
):
    trainer = TreeRetrainer(spark, str(tmp_path / "out"))
    inbox = Inbox(tmp_path, SAMPLES, trainer)
    inbox.deliver(make_samples(range(-10, 0), speed=None))
    assert trainer.versions.latest() is None
    with crash_before_the_commit(trainer):
        inbox.deliver(make_samples(range(200)))
    train_df = inbox.deliver(make_samples(range(200, 205)))
    assert (
        trainer.versions.latest() == 2
        and train_df.count() == train_df.distinct().count()
    )
    assert_rows(
        trainer.versions.load(2).leaves().select("weight"), [(train_df.count(),)]
    )


def test_pending_requests_are_scored_exactly_once_after_first_model_is_published(
    spark, tmp_path
):
    trainer = TreeRetrainer(spark, str(tmp_path / "trainer"))
    scorer = SwappingScorer(spark, str(tmp_path / "scorer"), trainer.versions.uri)
    inbox = Inbox(tmp_path, REQUESTS, scorer)
    with crash_before_the_commit(scorer):
        inbox.deliver(make_requests([1, 2]))
    inbox.put(make_requests([2, 3]))
    query = inbox.start("100 milliseconds")
    query.processAllAvailable()
    assert (scorer.waiting().count(), scorer.result().count()) == (3, 0)

    (tmp_path / "samples").mkdir()
    Inbox(tmp_path / "samples", SAMPLES, trainer).deliver(make_samples(range(20)))
    query.processAllAvailable()
    query.processAllAvailable()
    query.stop()
    assert (scorer.waiting().count(), scorer.result().count()) == (0, 3)

    with crash_before_the_commit(scorer):
        inbox.deliver(make_requests([1, 4]))
    predictions_df = inbox.deliver(make_requests([4, 5])).select(
        "request_id", "predicted_code", "model_version"
    )
    assert_rows(predictions_df, [(request_id, "NIL", 0) for request_id in range(1, 6)])


def test_csv_files_load_exactly_once_despite_file_age_and_crash(spark, tmp_path):
    loader = ExportLoader(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_ingest(name, days_old):
        # The last line deliberately has an unbalanced quote.
        (input_dir / name).write_text(
            f'{",".join(CSV_HEADERS.values())}\n{name}\n{name}"'
        )
        backdate(input_dir / name, days_old)
        loader.start(stream_lines(spark, str(input_dir))).awaitTermination()

    write_and_ingest("new", 0)
    with crash_before_the_commit(loader):
        write_and_ingest("old", 30)
    write_and_ingest("older", 400)
    assert_rows(loader.result().select("car_mark"), [("new",), ("old",), ("older",)])
    assert_rows(
        loader.quarantine().select("line_text"), [('new"',), ('old"',), ('older"',)]
    )


def make_partition_row(table, row_id, key):
    """Build a row whose vehicle, month, day and feature combination are all derived from ``key``."""
    key_fields = {"vehicle_id": f"v{key}", "taken_at": START + timedelta(days=key)}
    sensors = {
        "engine_power": "1",
        "short_term_fuel_trim_bank_1": "0",
        "engine_rpm": str(key),
    }
    reading = dict.fromkeys(KEYS, str(key)) | sensors | {"row_id": row_id}
    return {
        READINGS: reading,
        SAMPLES: make_samples([row_id], **key_fields)[0],
        REQUESTS: make_requests([row_id], **key_fields)[0],
    }[table]


@pytest.mark.parametrize(
    ("job_type", "table", "history"),
    [
        (CleanTableRefresher, READINGS, ["parsed", "members/changes"]),
        (VehicleInterpolator, SAMPLES, ["samples"]),
        (VehicleStatus, REQUESTS, ["status/changes"]),
        (HourlyFaultCounts, REQUESTS, ["hourly_vehicles/changes"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_single_row_batch_reads_only_affected_partitions(
    spark, awkward_dir, tmp_path, job_type, table, history
):
    model_args = (
        [inputs.fit_and_publish_model(spark, awkward_dir, "nb")]
        if table is REQUESTS
        else []
    )
    inbox = Inbox(tmp_path, table, job_type(spark, str(tmp_path / "out"), *model_args))
    inbox.deliver([make_partition_row(table, row_id, 0) for row_id in range(10)])
    inbox.deliver(
        [make_partition_row(table, row_id, row_id // 10) for row_id in range(10, 110)]
    )
    for state_dir in (tmp_path / "out" / name for name in history):
        (target_bucket,) = state_dir.glob("batch-0/bucket*")
        unrelated_files = [
            path
            for path in state_dir.glob("batch-1/bucket*/*.parquet")
            if path.parent.name != target_bucket.name
        ]
        assert len(unrelated_files) >= 5
        for path in unrelated_files:
            path.write_text("deliberately corrupted, so that reading it would fail")
    inbox.put([make_partition_row(table, 200, 0)])
    query = inbox.start()
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2


def test_compaction_preserves_rows_in_fewer_directories(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "k int, v int", BucketSpec("k", 64), merge_every=2
    )
    for batch_id in (0, 1, 1, 3, 4):
        table.append(
            make_df(spark, "k int, v int", [(1, batch_id), (2, batch_id)]), batch_id
        )
    assert_rows(
        table.read(), [(key, batch_id) for key in (1, 2) for batch_id in (0, 1, 3, 4)]
    )
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "batches-0-3",
        "batch-4",
    }
    assert_rows(
        table.read(before=3, near=make_df(spark, "k int", [2])), [(2, 0), (2, 1)]
    )
    with pytest.raises(ValueError, match="not written with 8 buckets"):
        BatchTable(spark, str(tmp_path), "k int, v int", BucketSpec("k", 8)).read(
            near=make_df(spark, "k int", [2])
        )


def test_compaction_includes_all_earlier_directories(spark, tmp_path):
    for name, values in {"batches-0-3": [0, 1, 2, 3], "batches-4-5": [4, 5]}.items():
        make_df(spark, "v int", values).write.parquet(str(tmp_path / name))
    table = BatchTable(spark, str(tmp_path), "v int", merge_every=2)
    for batch_id in (6, 7, 8, 9, 9):
        table.append(make_df(spark, "v int", [batch_id]), batch_id)
    assert_rows(table.read(), [(value,) for value in range(10)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batches-0-9"
    }


def test_partition_pruning_applies_when_table_has_empty_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "k int, v int", BucketSpec("k", 64))
    for batch_id, rows in enumerate([[(1, 0), (2, 0)], [], [(2, 2), (None, 2)]]):
        table.append(make_df(spark, "k int, v int", rows), batch_id)
    pruned_df = table.read(near=make_df(spark, "k int", [2]))
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[[^\]]*bucket_of_64", get_physical_plan(pruned_df)
            )
        )
        == 2
    )
    assert_rows(pruned_df, [(2, 0), (2, 2)])
    assert table.read(near=make_df(spark, "k int", [])).isEmpty()
