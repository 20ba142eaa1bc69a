"""Tests for rolling and resampled candles, per-resolution tables and ML pipeline stages."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from tests.comparing import assert_same_rows
from tests.samples import MINUTE, at, write_files, write_tables
from wickline.functions import windows
from wickline.models.stages import CandleBuilder, IndicatorBuilder
from wickline.operators import candles
from wickline.plans.exploration import explore
from wickline.plans.resolutions import store_resolutions
from wickline.queries.profiles import exploration_run
from wickline.schema import BAR_COLUMNS, CLEANED_SCHEMA, MINUTELY
from wickline.sources import tables

# Input bar and expected trailing 15-minute candle, keyed by time.
# Volumes are powers of two, so each sum identifies the rows that contributed to it.
WORKED_EXAMPLE = {
    "00:00": ((10, 12, 9, 11, 1), (10, 12, 9, 11, 1)),
    "00:05": ((11, 15, 10, 14, 2), (10, 15, 9, 14, 3)),
    "00:15": ((14, 14, 8, 9, 4), (10, 15, 8, 9, 7)),
    "00:20": ((9, 10, 7, 8, 8), (11, 15, 7, 8, 14)),
    "00:30": ((8, 13, 8, 12, 16), (14, 14, 7, 12, 28)),
    "00:44": ((12, 20, 11, 19, 32), (8, 20, 8, 19, 48)),
    "00:46": ((19, 19, 17, 18, 64), (12, 20, 11, 18, 96)),
    "01:00": ((18, 21, 16, 20, 128), (19, 21, 16, 20, 192)),
}


def worked_example_rows(index: int, times=WORKED_EXAMPLE) -> list[tuple]:
    return [
        ("EURUSD", at(f"2024-01-01 {t}"), *map(float, WORKED_EXAMPLE[t][index]))
        for t in times
    ]


@pytest.fixture
def worked(spark):
    return spark.createDataFrame(worked_example_rows(0), CLEANED_SCHEMA)


def test_rolling_candles_include_both_window_bounds(worked):
    assert_same_rows(
        candles.rolling_candles(worked, 15, MINUTELY), worked_example_rows(1)
    )


def test_window_expressions_match_rolling_candles(worked):
    window_spec = windows.lookback_window(15, "minutes")
    assert_same_rows(
        worked.withColumns(windows.aggregate_candle(window_spec)),
        worked_example_rows(1),
    )


def test_read_bars_accepts_short_column_names(spark, worked, tmp_path):
    renamed_df = worked.toDF(
        "currency_pair", "time", "open", "high", "low", "close", "volume"
    )
    renamed_df.write.partitionBy("currency_pair").parquet(str(tmp_path / "cleaned"))
    assert_same_rows(tables.read_bars(spark, str(tmp_path), "cleaned"), worked)


def test_resample_skips_boundaries_without_input_rows(worked):
    expected = worked_example_rows(1, ["00:00", "00:15", "00:30", "01:00"])
    assert_same_rows(candles.resample(worked, 15, MINUTELY), expected)


@pytest.mark.parametrize("minutes", [15, 17, 1440])
@pytest.mark.parametrize("series", [candles.DELIVERED, MINUTELY])
def test_resample_matches_rolling_candles_on_boundaries(
    spark, awkward, minutes, series
):
    bars = tables.load(spark, awkward, "minute_bars")
    rolling_df = candles.filter_to_boundaries(
        candles.rolling_candles(bars, minutes, series), minutes
    )
    expected = rolling_df.select(*BAR_COLUMNS).distinct()
    assert_same_rows(candles.resample(bars.repartition(5), minutes, series), expected)


@pytest.mark.parametrize("minutes", [14, 0, -15, 15.5])
def test_invalid_resolutions_are_rejected_before_writing(worked, tmp_path, minutes):
    with pytest.raises(ValueError):
        candles.rolling_candles(worked, minutes, MINUTELY)
    with pytest.raises(ValueError):
        store_resolutions(worked, str(tmp_path), [60, minutes], MINUTELY)
    assert list(tmp_path.iterdir()) == []


def test_rerun_overwrites_only_resolution_tables(worked, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    store_resolutions(
        worked.replace("EURUSD", "USDJPY"), str(tmp_path), [15, 60], MINUTELY
    )
    stored = store_resolutions(worked, str(tmp_path), [15, 60], MINUTELY)
    assert {minutes: bars.count() for minutes, bars in stored.items()} == {15: 4, 60: 2}
    partition_dirs = {
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/currency_pair=*")
    }
    assert partition_dirs == {
        f"resolution_{minutes}min/currency_pair=EURUSD" for minutes in (15, 60)
    }
    assert (tmp_path / "notes.txt").exists()


def test_store_resolutions_avoids_per_resolution_shuffles(
    worked, tmp_path, monkeypatch
):
    def capture_plan(*args):
        df = original_clustered(*args)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    plans, original_clustered = [], tables.clustered
    monkeypatch.setattr(tables, "clustered", capture_plan)
    store_resolutions(worked, str(tmp_path), series=MINUTELY)
    assert [plan.count("Exchange") for plan in plans] == [0] * 4
    partials_df = candles.build_partial_bars(worked, candles.RESOLUTIONS, MINUTELY)
    merged_df = candles.merge_partials_by_resolution(
        partials_df, candles.RESOLUTIONS, MINUTELY
    )
    assert (
        merged_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )


@pytest.mark.parametrize("resolutions", [(15, 60), (17, 45)])
def test_store_resolutions_matches_individual_resampling(spark, tmp_path, resolutions):
    epoch = at("1970-01-01")
    values = [1.0, None, 3.0, float("nan"), 2.0, float("inf"), -1.0]
    times = [
        None,
        *(epoch + step * MINUTE for step in range(-2_000, 2_000) if step % 11 != 3),
    ]
    rows = [
        (n if n % 13 else None, pair, time, *[values[n % 7]] * 5, epoch)
        for pair in ("EURUSD", "", None)
        for n, time in enumerate(times + times[::5])
    ]
    data_dir = write_tables(tmp_path, {"minute_bars": rows + rows[::9]})
    bars = tables.load(spark, data_dir, "minute_bars")
    for minutes, stored_df in store_resolutions(
        bars, str(tmp_path), resolutions
    ).items():
        assert_same_rows(stored_df, candles.resample(bars, minutes))


def test_non_table_directory_is_not_overwritten(worked, tmp_path):
    write_files(tmp_path, {"resolution_60min/notes.txt": "keep"})
    with pytest.raises(FileExistsError):
        store_resolutions(worked, str(tmp_path), [60], MINUTELY)
    assert (tmp_path / "resolution_60min/notes.txt").exists()


def test_explore_reads_currency_pair_from_partition_directories(
    spark, awkward, tmp_path
):
    tables.write_bars(
        tables.load(spark, awkward, "minute_bars"), str(tmp_path), tables.CLEANED_TABLE
    )
    reports = explore(spark, str(tmp_path / tables.CLEANED_TABLE), str(tmp_path))
    assert_same_rows(reports, exploration_run(spark, awkward))
    assert len(list(tmp_path.glob("resolution_*min"))) == 4


def test_stage_param_getters_setters_and_validation(spark):
    stage = CandleBuilder(resolutionMinutes=30)
    assert stage.setResolutionMinutes(45).getResolutionMinutes() == 45
    assert stage.copy({stage.resolutionMinutes: 60}).getResolutionMinutes() == 60
    assert IndicatorBuilder().setDays([7]).getDays() == [7]
    with pytest.raises(ValueError):
        stage.setResolutionMinutes(14)
    with pytest.raises(TypeError):
        CandleBuilder(resolutionMinutes=20.5)


def test_pipeline_output_is_unchanged_after_save_and_load(worked, tmp_path):
    assembler = VectorAssembler(inputCols=["sma_1_day", "volume"], outputCol="features")
    stages = [
        CandleBuilder(30, resample=True),
        IndicatorBuilder([1], barMinutes=30),
        assembler,
    ]
    pipeline_model = Pipeline(stages=stages).fit(worked)
    pipeline_model.save(str(tmp_path / "chain"))
    rows = sorted(
        PipelineModel.load(str(tmp_path / "chain")).transform(worked).collect()
    )
    assert rows == sorted(pipeline_model.transform(worked).collect())
    assert [list(row.features) for row in rows] == [[11, 1], [11.5, 31], [43 / 3, 240]]
