"""Tests for the physical plan properties that determine job scalability."""

import re
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from faultline.functions.means import MeanPolicy
from faultline.jobs import ingest
from faultline.operators import neighbours
from faultline.operators.imputation import impute_group_mean
from faultline.operators.joins import attach_group_stats, cogroup_in_blocks
from faultline.operators.ordering import (
    MAX_RANGES,
    partition_by_range,
    with_running_totals,
)
from faultline.operators.summaries import describe_columns
from faultline.plans import (
    cleaning,
    evaluation,
    exploration,
    inputs,
    inspection,
    modelling,
    preparation,
)
from faultline.sources.csv_files import read_lines
from faultline.sources.storage import (
    CHECKPOINT_SETTING,
    scratch_folder,
    get_shared_root,
)
from faultline.sources.tables import READINGS
from faultline.vehicles import RAW_TEXT_COLUMNS
from tests.comparison import session_with_limits

N_ROWS = 150_000


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def create_skewed_df(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(N_ROWS).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id div 9)) AS k", "double(id % 7) AS x"
    )


def get_largest_group_fraction(df, group_col):
    return df.groupBy(group_col).count().agg(F.max("count") / F.sum("count")).first()[0]


@pytest.fixture
def without_adaptation(spark):
    session = session_with_limits(spark, broadcast_bytes=0)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.mark.parametrize(
    "query",
    [
        cleaning.fault_code_summary,
        cleaning.impute_with_fallback,
        cleaning.interpolate_per_vehicle,
        exploration.box_stats_by_code,
        exploration.correlation_matrix,
        exploration.feature_histograms,
        evaluation.confusion_matrix,
        evaluation.pairwise_model_comparison,
        modelling.naive_bayes_predictions,
        modelling.linear_svm_predictions,
    ],
)
def test_statistics_avoid_python_udfs_and_cross_joins(
    cramped_spark, awkward_dir, capsys, query
):
    plan = capture_plan(query(cramped_spark, awkward_dir), capsys)
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoop", plan
    )


@pytest.mark.parametrize(
    "query", [preparation.split_exact_share, preparation.robust_scale_features]
)
def test_splitting_and_scaling_do_not_shuffle(spark, awkward_dir, capsys, query):
    assert "Exchange" not in capture_plan(query(spark, awkward_dir), capsys)


def test_cleaning_prunes_unused_columns(spark, awkward_dir, capsys):
    schemas = re.findall(
        "ReadSchema: .*",
        capture_plan(cleaning.fault_code_summary(spark, awkward_dir), capsys),
    )
    assert schemas
    assert not any(
        "fuel_pressure" in schema or "epoch_ms" in schema for schema in schemas
    )


def test_describe_columns_does_not_shuffle_text(spark, awkward_dir, capsys):
    plan = capture_plan(
        describe_columns(READINGS.load(spark, awkward_dir), RAW_TEXT_COLUMNS), capsys
    )
    assert "Scan parquet" in plan and "hashpartitioning" not in plan


def test_ingestion_scans_input_twice(spark, awkward_dir, tmp_path, monkeypatch):
    exports = inputs.create_export_folder(spark, awkward_dir)
    lines_read = spark.sparkContext.accumulator(0)
    lines = read_lines(spark, exports)

    def count_lines(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        ingest, "read_lines", lambda *_: lines.mapInArrow(count_lines, lines.schema)
    )
    assert ingest.ingest_exports(spark, exports, str(tmp_path)).count() > 0
    assert lines_read.value == 2 * lines.count()


def test_preview_pushes_down_row_id_filter(spark, awkward_dir, capsys):
    assert "LessThanOrEqual(row_id,14)" in capture_plan(
        inspection.preview_readings(spark, awkward_dir), capsys
    )


def test_neighbour_search_udf_is_evaluated_once(spark, awkward_dir, capsys):
    plan = capture_plan(modelling.nearest_samples(spark, awkward_dir), capsys)
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1


def test_partitioned_search_prunes_distant_cells(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "scratch_folder", lambda *_: str(tmp_path))
    session = session_with_limits(spark, task_rows=500)
    search = neighbours.NeighbourSearch(
        session.range(2000).selectExpr("id", "0 label", "array(double(id)) point"), 2
    )

    def find_nearest_to_zero():
        return (
            search.attach(session.range(1), F.array(F.lit(0.0)))
            .select("neighbours.id")
            .first()[0]
        )

    assert find_nearest_to_zero() == [0, 1]
    distant_files = [
        path
        for path in tmp_path.glob("*/*.parquet")
        if 0 not in pq.read_table(path)["id"].to_pylist()
    ]
    assert len(distant_files) >= 8
    for path in distant_files:
        path.write_text("deliberately corrupted, so that reading it would fail")
    assert find_nearest_to_zero() == [0, 1]


def test_imputation_distributes_hot_key_across_partitions(without_adaptation):
    imputed = impute_group_mean(
        create_skewed_df(without_adaptation), ["k"], {"x": MeanPolicy.UNROUNDED}, "id"
    )
    assert (
        get_largest_group_fraction(
            imputed.withColumn("task", F.spark_partition_id()), "task"
        )
        < 0.2
    )


def test_imputation_pushes_down_not_null_key_filter(spark, awkward_dir, capsys):
    readings = READINGS.load(spark, awkward_dir).selectExpr(
        "row_id", "vehicle_id", "try_cast(speed AS double) AS x"
    )
    imputed = impute_group_mean(
        readings, ["vehicle_id"], {"x": MeanPolicy.UNROUNDED}, "row_id"
    )
    assert "PushedFilters: [IsNotNull(vehicle_id)]" in capture_plan(imputed, capsys)


def test_non_broadcast_join_distributes_hot_key_across_partitions(
    without_adaptation, capsys
):
    df = create_skewed_df(without_adaptation)
    joined = attach_group_stats(
        df, df.groupBy("k").agg(F.max("x").alias("highest")), ["k"]
    )
    assert "Broadcast" not in capture_plan(joined, capsys)
    assert (
        get_largest_group_fraction(
            joined.withColumn("task", F.spark_partition_id()), "task"
        )
        < 0.2
    )


def test_range_partitioning_splits_hot_key(spark):
    assert (
        get_largest_group_fraction(
            partition_by_range(create_skewed_df(spark), ["id"], ["k"]).rows, "_range"
        )
        < 0.05
    )


def test_running_totals_are_correct_at_max_ranges(spark):
    df = (
        session_with_limits(spark, window_rows=1)
        .range(MAX_RANGES + 100)
        .withColumn("n", F.lit(1))
    )
    assert (
        with_running_totals(df, ["n"], ["id"])
        .agg(F.expr("bool_and(n_before = id)"))
        .first()[0]
    )


def test_cogroup_splits_hot_key_into_bounded_blocks(spark):
    def get_block_sizes(probes, targets):
        return pa.table({"probes": [len(probes)], "targets": [len(targets)]})

    session = session_with_limits(spark, task_rows=100)
    probes, targets = (
        session.range(count).withColumn("k", F.lit(1)) for count in (1000, 300)
    )
    blocks = cogroup_in_blocks(
        probes, targets, ["k"], get_block_sizes, "probes bigint, targets bigint"
    ).collect()
    assert sum(block.probes * block.targets for block in blocks) == 1000 * 300
    assert max(map(max, blocks)) < 150


def test_scratch_folder_is_under_shared_root(spark):
    assert scratch_folder(spark, "test").startswith(get_shared_root(spark) + "/test-")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
