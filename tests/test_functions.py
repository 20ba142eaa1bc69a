"""Test column expressions with ANSI mode enabled and disabled."""

from __future__ import annotations

import math
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests import models
from tests.comparing import as_tuples, assert_same_rows
from tests.samples import at
from wickline.functions import arrays, numbers, paths, times


@pytest.fixture(params=["true", "false"])
def check(request, spark, setting):
    """Check a single-column function against a mapping of inputs to expected outputs."""
    setting("spark.sql.ansi.enabled", request.param)

    def assert_cases(func, cases: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            list(enumerate(cases)), f"number int, value {data_type}"
        )
        assert_same_rows(
            input_df.select("number", func("value")), enumerate(cases.values())
        )

    return assert_cases


def test_lookback_units():
    seconds = [
        times.to_seconds(2, unit) for unit in ("minutes", "hours", "days", "weeks")
    ]
    assert seconds == [120, 7_200, 172_800, 1_209_600]
    assert times.to_seconds(0, "days") == 0


@pytest.mark.parametrize(
    "size, unit",
    [(-1, "days"), (1.5, "days"), (1, "seconds"), (1, "months"), (1, "Days")],
)
def test_rejects_invalid_lookbacks(size, unit):
    with pytest.raises(ValueError):
        times.to_seconds(size, unit)


def test_parses_numeric_strings(check):
    valid = {
        "1.5": 1.5,
        " -2.5e1 ": -25.0,
        "+.5": 0.5,
        "5.": 5.0,
        "16777217": 16777216.0,
    }
    invalid = dict.fromkeys(
        [None, "", "1,5", "1.2.3", "1.5f", "0x1p3", "-NaN", "1\n", "e5", "."]
    )
    non_finite = {
        "nan": math.nan,
        "NAN": math.nan,
        "-Inf": -math.inf,
        " +INFINITY": math.inf,
    }
    check(numbers.parse_number, valid | invalid | non_finite)
    check(numbers.parse_decimal, valid | invalid | dict.fromkeys(non_finite))


def test_parses_timestamp_strings(check):
    valid = {
        "2020.02.29 23:59": at("2020-02-29 23:59"),
        "2021.03.14 02:30": at("2021-03-14 02:30"),
        "1582.10.10 00:00": at("1582-10-10"),
    }
    invalid = [
        "2021.02.29 00:00",
        "2021.01.01 24:00",
        "2021.01.01 10:60",
        "0000.01.01 00:00",
    ]
    invalid += [
        "2021-01-01 10:00",
        "2021.1.1 10:00",
        "2021.01.01 10:00:00",
        "2021.01.01 10:00 ",
    ]
    check(times.parse_time, valid | dict.fromkeys(invalid))
    check(
        lambda text: times.format_time(times.parse_time(text)),
        {text: text for text in valid},
    )


def test_converts_excel_serial_dates(check):
    valid = {"44200.375": at("2021-01-04 09:00"), "44200.99999": at("2021-01-05")}
    check(
        times.from_day_count, valid | dict.fromkeys(["1e30", "-1e9", "NaN", "x", None])
    )


def test_trading_date_rolls_over_at_5pm_new_york(check):
    dates = {
        at("2021-01-04 21:59"): date(2021, 1, 4),
        at("2021-01-04 22:00"): date(2021, 1, 5),
        at("2021-07-05 20:59"): date(2021, 7, 5),
        at("2021-07-05 21:00"): date(2021, 7, 6),
    }
    check(times.trading_date, dates, "timestamp")


def test_timestamp_ntz_is_interpreted_as_utc(check):
    naive_times = [
        datetime(2021, 3, 14, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    naive_to_utc = {naive: at(naive.isoformat()) for naive in naive_times}
    check(times.from_utc_clock, naive_to_utc, "timestamp_ntz")
    check(
        times.to_utc_clock,
        {utc: naive for naive, utc in naive_to_utc.items()},
        "timestamp",
    )


def test_path_parts(check):
    check(paths.file_stem, {"a.b/c.d.csv": "c", "plain": "plain", "a/.hidden": ""})
    check(paths.file_extension, {"a.b/c.d.CSV": "CSV", "a.b/plain": "plain"})
    check(paths.parent_folder, {"a/b/c.csv": "b", "c.csv": None})
    cases = {
        "x/gbpusd_EURusd.csv": "EURUSD",
        "GBPUSD.txt": "GBPUSD",
        "EURUSD/rates.csv": None,
    }
    check(lambda path: paths.currency_pair_from_path(path, ["EURUSD", "GBPUSD"]), cases)


def test_peak_positions_match_reference_for_all_short_arrays(spark):
    price_lists = [
        list(seq) for size in range(8) for seq in product([1.0, 2.0, 3.0], repeat=size)
    ]
    df = spark.createDataFrame(
        [(prices,) for prices in price_lists], "prices array<float>"
    )
    actual = as_tuples(df.select("prices", arrays.peak_positions(col("prices"))))
    assert len(actual) == len(price_lists)
    assert all(positions == models.find_peaks(prices) for prices, positions in actual)
