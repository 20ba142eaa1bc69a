"""Tests for query plan properties that only matter at scale, such as shuffles and skew."""

from __future__ import annotations

import re
import subprocess
import sys
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    greatest,
    least,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tests.comparing import assert_same_rows
from tests.samples import make_vendor_csv
from wickline import cluster
from wickline.operators import candles, crowding, quality, slices
from wickline.operators.indicators import with_indicators
from wickline.operators.nearby import build_time_range_filter
from wickline.operators.peak_criteria import FramePeakFilter, PeakCriteria
from wickline.operators.peaks import with_support_resistance
from wickline.operators.ranking import number_rows
from wickline.operators.trailing import with_trailing_closes
from wickline.queries import catalog
from wickline.schema import DELIVERED, HOURLY, MINUTELY, VALUES
from wickline.sources import price_csv, tables
from wickline.sources.xlsx import first_tab_rows


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(rows: DataFrame) -> float:
    sizes = [row[1] for row in rows.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_single_pair_bars(
    spark, rows: int, step_seconds: int, copies: int = 0
) -> DataFrame:
    """Generate bars for one pair, of which ``copies`` duplicate the first bar's time and values."""
    bar_index = greatest(col("id") - copies, lit(0))
    return spark.range(rows, numPartitions=24).select(
        col("id").alias("bar_id"),
        when(col("id") >= 0, "EURUSD").alias("currency_pair"),
        timestamp_seconds(bar_index * step_seconds).alias("bar_time"),
        *[(bar_index % 7).cast("float").alias(name) for name in VALUES],
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("exploration_features", 1),
        ("minute_indicators", 1),
        ("lookback_units", 1),
        ("rolling_ohlcv", 1),
        ("support_resistance", 1),
        ("trailing_closes", 1),
        ("nearest_levels", 2),
    ],
)
def test_trailing_reports_run_in_jvm_and_partition_windows_by_slice(
    spark, typical, name, shuffles
):
    plan = get_executed_plan(catalog()[name](spark, typical))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    windows = re.findall(r"windowspecdefinition\(.*?specifiedwindowframe", plan)
    assert windows and all(slices.SLICE in window for window in windows)
    assert plan.count("Exchange") == shuffles


def test_resample_uses_hash_aggregate_before_first_shuffle(spark):
    plan = get_executed_plan(candles.resample(make_single_pair_bars(spark, 10, 60), 60))
    before_first_shuffle = plan.rpartition("Exchange")[2]
    assert "Window" not in plan
    assert (
        "HashAggregate" in before_first_shuffle and "Sort" not in before_first_shuffle
    )


def test_deduplicated_bars_are_not_sorted_before_first_shuffle(spark):
    plan = get_executed_plan(
        candles.resample(
            make_single_pair_bars(spark, 10, 60), 60, MINUTELY.deduplicated()
        )
    )
    before_first_shuffle = plan.rpartition("Exchange")[2]
    assert (
        "HashAggregate" in before_first_shuffle and "Sort" not in before_first_shuffle
    )


def test_short_windows_on_deduplicated_bars_sort_once_and_match_default(spark, awkward):
    bars = tables.load(spark, awkward, "hourly_bars").dropDuplicates(HOURLY.instant)
    indicators_df = with_indicators(bars, series=HOURLY.deduplicated())
    assert get_executed_plan(indicators_df).count("Sort [") == 1
    assert_same_rows(indicators_df, with_indicators(bars), relative=1e-10)


@pytest.mark.parametrize("rows, tasks", [(50_000, 10), (200_000, 40)])
def test_deduplication_partitions_scale_with_row_count(spark, monkeypatch, rows, tasks):
    monkeypatch.setattr(crowding, "ROWS_PER_TASK", 5_000)
    deduped_df = quality.deduplicate(make_single_pair_bars(spark, rows, 60))
    assert "Aggregate" not in get_executed_plan(deduped_df).partition("Exchange")[2]
    assert deduped_df.rdd.getNumPartitions() == tasks
    assert deduped_df.count() == rows


def test_skewed_duplicates_are_preaggregated_before_shuffle(spark):
    deduped_df = quality.deduplicate(
        make_single_pair_bars(spark, 60_000, 60, copies=50_000)
    )
    assert "partial_max_by" in get_executed_plan(deduped_df).rpartition("Exchange")[2]
    duplicates_df = deduped_df.where("copies > 1").select(
        "bar_id", "copies", "conflicting"
    )
    assert_same_rows(duplicates_df, [(50_000, 50_001, False)])
    assert deduped_df.count() == 10_000


def test_deduplication_and_write_share_one_shuffle(spark):
    deduped_df = crowding.deduplicate_range_partitioned(
        make_single_pair_bars(spark, 1_000, 60, copies=10), DELIVERED, *VALUES
    )
    assert (
        get_executed_plan(tables.clustered(deduped_df, in_ranges=True)).count(
            "Exchange"
        )
        == 1
    )


def test_skewed_duplicates_are_preaggregated_before_range_partitioning(spark):
    deduped_df = crowding.deduplicate_range_partitioned(
        make_single_pair_bars(spark, 60_000, 60, copies=50_000), DELIVERED, *VALUES
    )
    assert (
        "partial_max_by"
        in get_executed_plan(deduped_df).partition("Exchange rangepartitioning")[2]
    )
    assert deduped_df.count() == 10_000


def test_precomputed_counts_drive_partition_count_and_skew_detection(spark):
    def aggregate_with_counts(*counts: int) -> DataFrame:
        counts_df = bars.where("bar_id = 0").withColumn(
            crowding.ROW_COUNT, explode(lit(list(counts)))
        )
        return crowding.aggregate_by_time_bucket(
            bars,
            MINUTELY,
            lambda rows, series: rows.groupBy(*series.instant).count(),
            counts=counts_df,
        )

    bars = make_single_pair_bars(spark, 5_000, 60)
    uniform_df = aggregate_with_counts(1)
    skewed_df = aggregate_with_counts(*[crowding.ROWS_PER_TASK] * 20)
    assert "Union" not in get_executed_plan(
        uniform_df
    ) and ", 8), REPARTITION_BY_NUM" in get_executed_plan(uniform_df)
    assert "Union" in get_executed_plan(
        skewed_df
    ) and ", 20), REPARTITION_BY_NUM" in get_executed_plan(skewed_df)
    assert_same_rows(skewed_df, uniform_df)


@pytest.mark.parametrize("rows, tasks", [(50_000, 10), (200_000, 40)])
def test_tumbling_candle_partitions_scale_with_row_count(
    spark, monkeypatch, rows, tasks
):
    monkeypatch.setattr(crowding, "ROWS_PER_TASK", 5_000)
    candles_df = candles.tumbling_candles(make_single_pair_bars(spark, rows, 60))
    assert not re.search(
        "Aggregate|Exchange", get_executed_plan(candles_df).partition("Exchange")[2]
    )
    assert candles_df.rdd.getNumPartitions() == tasks


@pytest.mark.parametrize(
    "resolutions", [(17, 60), (17, 19, 23, 29, 31, 37, 41, 43, 47)]
)
def test_tumbling_candles_are_not_split_for_unaligned_resolutions(spark, resolutions):
    candles_df = candles.tumbling_candles(
        make_single_pair_bars(spark, 40_000, 60), resolutions
    )
    totals_df = candles_df.groupBy("resolution_minutes").agg(
        F.count("*"), F.sum("row_count")
    )
    assert_same_rows(
        totals_df, [(minutes, -(-40_000 // minutes), 40_000) for minutes in resolutions]
    )


def test_time_range_filter_skips_gaps_between_late_rows(spark, tmp_path):
    make_single_pair_bars(spark, 50_000, 3_600).write.parquet(str(tmp_path / "bars"))
    stored_df = spark.read.parquet(str(tmp_path / "bars"))
    hours = [10, 20_000, *range(45_000, 49_000, 200)]
    new_df = stored_df.where(col("bar_id").isin(hours))
    filtered_df = stored_df.where(
        build_time_range_filter(new_df, lookback=7_200, lookahead=3_600)
    )
    matched_ids = {row.bar_id for row in filtered_df.collect()}
    assert matched_ids >= {hour + offset for hour in hours for offset in (-2, -1, 0, 1)}
    assert len(matched_ids) < 4_000 and "PushedFilters: [Or(" in get_executed_plan(
        filtered_df
    )


def test_long_single_pair_history_is_distributed_across_partitions(spark):
    assert (
        max_partition_fraction(
            slices.cut(make_single_pair_bars(spark, 200_000, 3_600), HOURLY, 86_400)
        )
        < 0.25
    )


def test_duplicates_of_one_bar_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(crowding, "CROWD", 500)
    bars = make_single_pair_bars(spark, 30_100, 3_600, copies=30_000).drop("bar_id")
    assert max_partition_fraction(with_support_resistance(bars)) < 0.3


def test_trailing_closes_are_balanced_and_complete_under_skew(spark, monkeypatch):
    monkeypatch.setattr(crowding, "CROWD", 1_000)
    trailing_df = with_trailing_closes(
        make_single_pair_bars(spark, 2_010, 3_600, copies=1_999).drop("bar_id")
    )
    assert max_partition_fraction(trailing_df) < 0.3
    assert (
        trailing_df.where(col("closes") == array_repeat(lit(0.0), 2_000)).count()
        == 2_000
    )


def test_feature_table_shuffles_prices_once_without_checkpointing_them(spark, typical):
    plan = get_executed_plan(catalog()["forecast_feature_table"](spark, typical))
    plan_above_scan = plan.partition("Union")[0]
    assert plan_above_scan.count("Exchange") == 1 and "Join" not in plan_above_scan
    assert not re.search(r"ExistingRDD\[.*price", plan)


def test_small_files_shuffle_once_and_large_files_are_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(price_csv, "LINES_PER_BLOCK", 200)
    files = [
        (f"{count}.csv", make_vendor_csv("2021-01-04", count))
        for count in (1, 2, 500, 10_000)
    ]
    files_df = spark.createDataFrame(
        files, "file_path string, file_text string"
    ).coalesce(1)
    parsed_df = price_csv.parse_numbered_rows(files_df).withColumn(
        "task", spark_partition_id()
    )
    parsed_rows = parsed_df.collect()
    assert {row.task for row in parsed_rows if row.file_path != "10000.csv"} == {0}
    large_file_rows = [row for row in parsed_rows if row.file_path == "10000.csv"]
    assert len({row.task for row in large_file_rows}) > 4
    assert sorted(row.row_in_file for row in large_file_rows) == list(range(1, 10_001))
    bars = parsed_df.select(
        col("file_path").alias("currency_pair"), *price_csv.typed_columns()
    )
    assert (
        get_executed_plan(tables.clustered(bars))
        .partition("Scan ")[0]
        .count("Exchange")
        == 1
    )


def test_identical_rows_are_numbered_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    bars = make_single_pair_bars(spark, 30_000, 3_600, copies=29_000).drop("bar_id")
    numbered_df = number_rows(bars, ["bar_time"], "number")
    assert max_partition_fraction(numbered_df) < 0.25
    assert [row.number for row in numbered_df.collect()] == list(range(1, 30_001))


def test_rows_of_skewed_timestamp_are_distributed_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    candles_df = candles.rolling_candles(
        make_single_pair_bars(spark, 51_000, 60, copies=50_000), 15
    )
    assert candles_df.where("volume = 0").count() == 50_001
    assert max_partition_fraction(candles_df) < 0.4


def test_salted_join_distributes_identical_rows_deterministically(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(50_000, numPartitions=1).select(
        least("id", lit(9)).alias("key")
    )
    joined_df = crowding.salted_join(skewed_df, spark.range(5, 10).toDF("key"), ["key"])
    assert joined_df.count() == 49_995 and max_partition_fraction(joined_df) < 0.4
    assert re.search(r"Sort \[CASE WHEN", get_executed_plan(joined_df))


def test_results_are_unchanged_after_losing_shuffle_files_and_cached_blocks(spark):
    bars = make_single_pair_bars(spark, 40_000, 60, copies=35_000)
    numbered_df = number_rows(
        candles.rolling_candles(bars, 15), ["volume", "bar_id"], "number"
    )
    expected = numbered_df.toArrow()
    context = spark.sparkContext._jsc
    context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        context.sc().env().executorId()
    )
    for cached_rdd in context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert numbered_df.toArrow().equals(expected)


def test_task_code_unpickles_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        [FramePeakFilter, PeakCriteria(width=3), first_tab_rows]
    )
    script = "import pickle, sys; sys.modules['wickline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_path_is_under_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/run"
    )
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    session = SimpleNamespace(sparkContext=context, conf=conf)
    assert cluster.new_scratch_path(session, "tables").startswith(
        "hdfs:///shared/tables-"
    )
