"""End-to-end CLI tests that run commands in sequence, as a user would."""

from __future__ import annotations

import pytest

from tests.samples import make_vendor_csv, write_files
from wickline.cli import main
from wickline.sources.tables import load


def test_pipeline_runs_from_landing_files_to_features(spark, tmp_path, capsys):
    files = {"v/eurusd.csv": make_vendor_csv("2021-01-04", 181), "usdjpy.txt": "?"}
    landing = write_files(tmp_path / "landing", files)
    staging = f"{tmp_path}/staging"
    root = f"{tmp_path}/tables"

    def run_cli(*args: str) -> str:
        main(args, spark)
        return capsys.readouterr().out

    assert "landing/v/eurusd.csv" in run_cli("inventory", landing)
    assert "unknown_extension" in run_cli("stage", landing, staging)
    run_cli("clean", f"{staging}/pairs", root)
    run_cli("validate", f"{root}/cleaned", root)
    assert (
        run_cli("resample", f"{root}/sound", root, "--minutes", "90").count("EURUSD")
        == 3
    )
    assert run_cli("explore", f"{root}/cleaned", root).count("hourly_swing") == 4
    assert (
        run_cli("features", f"{root}/resolution_60min", "--rows", "2").count("EURUSD")
        == 2
    )
    run_cli("chain", landing, staging, root, "--output", f"{tmp_path}/features")
    assert spark.read.parquet(f"{tmp_path}/features").count() == 4


def test_report_and_stream_commands_print_results(spark, awkward, tmp_path, capsys):
    main(["report", "top_swings", awkward], spark)
    assert "maximum_swing_per_day" in capsys.readouterr().out
    load(spark, awkward, "hourly_bars").write.parquet(f"{tmp_path}/inbox")
    main(["stream", "levels", f"{tmp_path}/inbox", f"{tmp_path}/board"], spark)
    assert "EURUSD" in capsys.readouterr().out


def test_invalid_argument_exits_with_error_message(spark, awkward, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "resample",
                f"{awkward}/minute_bars.parquet",
                str(tmp_path),
                "--minutes",
                "5",
            ],
            spark,
        )
    assert "at least 15 minutes" in capsys.readouterr().err
