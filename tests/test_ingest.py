"""Test ingestion of raw files into typed bars."""

from __future__ import annotations

import bz2
import csv
import gzip
import html
import io
import re
import zipfile
from collections import defaultdict
from datetime import UTC, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import models, samples
from tests.comparing import as_tuples, assert_same_rows
from tests.samples import DAY, HEADER, HOUR, MINUTE, at, make_vendor_csv, write_files
from wickline.plans import features, ingest
from wickline.queries import ingest as reports
from wickline.schema import MAJOR_PAIRS
from wickline.sources import tables, xlsx
from wickline.sources.files import FileArchive, FileTree


def parse_workbook_rows(content: bytes) -> list[list]:
    """Parse the first worksheet's XML with regexes, independently of the library's decoder."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        parts = {
            name.split("/")[-1]: package.read(name).decode()
            for name in package.namelist()
        }

    def extract_text(markup: str) -> str:
        return html.unescape("".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)<", markup)))

    rel_id = re.search(r'<sheet [^>]*:id="(\w+)"', parts["workbook.xml"])[1]
    relationship = re.search(f'<[^>]* Id="{rel_id}"[^>]*>', parts["workbook.xml.rels"])[
        0
    ]
    sheet = parts[re.search(r'(\w+\.xml)"', relationship)[1]]
    shared_strings = list(
        map(extract_text, parts.get("sharedStrings.xml", "").split("<si>")[1:])
    )
    rows = defaultdict(lambda: [None] * 26)
    for column, row, attrs, body in re.findall(
        r'(?s)<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', sheet
    ):
        value = (
            shared_strings[int(extract_text(body))]
            if 't="s"' in attrs
            else extract_text(body)
        )
        if value and column == "A" and not re.search(' t="[^n]', attrs):
            value = f"{at('1899-12-30') + round(float(value) * 1440) * MINUTE:%Y.%m.%d %H:%M}"
        if value:
            rows[row][ord(column) - ord("A")] = value
    return list(rows.values())


def parse_file_rows(path: str, content: bytes) -> list[list]:
    """Return a file's rows as text, header first, or an empty list if it is unreadable."""
    try:
        if path.endswith(".csv"):
            return list(
                csv.reader(filter(str.strip, content.decode("utf-8-sig").splitlines()))
            )
        return parse_workbook_rows(content) if path.endswith(".xlsx") else []
    except (UnicodeDecodeError, zipfile.BadZipFile):
        return []


def staged_rows(folder: str) -> list[tuple]:
    staged = []
    for file in models.table(folder, "landing_files"):
        path = file["file_path"]
        pairs = [
            pair for pair in MAJOR_PAIRS if pair.lower() in path.split("/")[-1].lower()
        ]
        header, *rows = parse_file_rows(path, file["file_bytes"]) or [[]]
        header_matches = [
            str(cell).lower() for cell in header[:6]
        ] == HEADER.lower().split(",")
        if pairs and header_matches and path.startswith("BRONZE/"):
            staged += [
                (pairs[0], *[cell or None for cell in (row + [""] * 6)[:6]])
                for row in rows
            ]
    return staged


def nearest_float32(text: str) -> float:
    """Return the float32 nearest the exact decimal; converting via a double would round twice."""
    approx = np.float32(text)
    candidates = [
        float(approx),
        *[float(np.nextafter(approx, limit)) for limit in (-np.inf, np.inf)],
    ]
    return min(candidates, key=lambda value: abs(Fraction(value) - Fraction(text)))


def parse_typed_row(time: str | None, *numbers: str | None) -> tuple | None:
    try:
        parsed = datetime.strptime(time or "", "%Y.%m.%d %H:%M").replace(tzinfo=UTC)
    except ValueError:
        return None
    decimal_re = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    values = [
        nearest_float32(text) if decimal_re.fullmatch(text or "") else None
        for text in numbers
    ]
    return (parsed, *values) if f"{parsed:%Y.%m.%d %H:%M}" == time else None


def hourly_bars(rows: list[tuple]) -> list[dict]:
    rows = sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in (0, 1, 4)]
    )
    bars = []
    for end in sorted({row[0] for row in rows if row[0].minute == 0}):
        _, opens, *ranges, closes, volumes = zip(
            *[r for r in rows if end - HOUR <= r[0] <= end]
        )
        highs, lows, volumes = (
            [v for v in x if v is not None] for x in (*ranges, volumes)
        )
        high = max(highs, default=None)
        low = min(lows, default=None)
        ohlcv = opens[0], high, low, closes[-1], sum(volumes) if volumes else None
        bars.append({"bar_time": end, "close": closes[-1], "values": ohlcv})
    return bars


def test_staging_preserves_raw_values(spark, folder):
    assert_same_rows(reports.stage_landing_files(spark, folder), staged_rows(folder))


def test_pipeline_end_to_end(spark, folder):
    by_pair, expected = defaultdict(list), []
    for pair, *cells in staged_rows(folder):
        by_pair[pair] += filter(None, [parse_typed_row(*cells)])
    for pair, rows in by_pair.items():
        bars = hourly_bars(rows)
        for (bar, short), (_, long) in zip(
            models.iter_lookback_windows(bars, DAY),
            models.iter_lookback_windows(bars, 3 * DAY),
        ):
            closes = [
                [b["close"] for b in f if b["close"] is not None] for f in (short, long)
            ]
            indicators = [
                value for prices in closes for value in models.indicators(prices)
            ]
            expected.append((pair, bar["bar_time"], *bar["values"], *indicators))
    assert_same_rows(reports.landing_to_features(spark, folder), expected)


def test_rejected_downloads_report_rejection_reason(spark, awkward):
    rejected = as_tuples(reports.rejected_downloads(spark, awkward))
    files_by_reason = defaultdict(set)
    for path, reason in rejected:
        files_by_reason[reason].add(path.split("/")[-1].removeprefix("EurUsd "))
    invalid_headers = {
        "headless",
        "semicolons",
        "reordered",
        "padded_header",
        "longer_name",
    }
    assert files_by_reason == {
        "unknown_extension": {"EURUSD.CSV", "eurusd.csv.bak", "eurusd"},
        "unreadable": {"usdjpy_cut_off.xlsx", "usdjpy_latin.csv"},
        "empty": {"empty.csv", "blank.csv", "usdcad_blank.xlsx"},
        "mismatch": {f"{name}.csv" for name in invalid_headers}
        | {"audusd_shuffled.xlsx"},
    }


def test_workbooks_are_read_by_column_name(spark, awkward, tmp_path):
    serial_dates, text_dates, reordered, _, _, legacy = samples.sample_worksheets()
    nulls = (None,) * 5
    expected = [
        (serial_dates, 3, at("2021-01-04 09:00"), 103.1, 103.25, 103.0, 103.2, 12.0),
        (serial_dates, 4, at("2021-01-04 10:00"), 103.2, None, None, None, None),
        (serial_dates, 9, at("2021-03-14 02:00"), None, 150.0, 1e-5, None, 3.0),
        (serial_dates, 10, None, *nulls),
        (serial_dates, 11, None, 1.0, 1.0, 1.0, 1.0, 1.0),
        (text_dates, 2, at("2021-01-04 09:00"), 1.36, 1.37, 1.35, 1.365, 40.0),
        (text_dates, 3, None, 1.36, 1.37, 1.35, 1.365, 40.0),
        (reordered, 2, at("2021-01-04 12:00"), 0.76, None, None, 0.77, None),
        (legacy, 2, at("2021-01-04"), 1.0, 2.0, 1.0, 2.0, 3.0),
    ]
    assert_same_rows(
        reports.workbook_rows(spark, awkward), expected, relative=1e-7, absolute=1e-12
    )
    result = ingest.read_workbooks(
        spark, tables.table_path(awkward, "landing_files"), str(tmp_path)
    )
    assert [row.file_path for row in result.rejected.collect()] == [
        "BRONZE/v/usdjpy_cut_off.xlsx"
    ]


def test_reads_all_rows_of_large_workbook(spark, tmp_path):
    rows = {1: HEADER.split(",")} | {
        n: [44200, 1, 1, 1, 1, n] for n in range(2, 10_003)
    }
    landing = write_files(tmp_path / "landing", {"eurusd.xlsx": samples.workbook(rows)})
    bars = ingest.read_workbooks(spark, landing, str(tmp_path)).rows
    assert_same_rows(
        bars.select("sheet_row", "volume"), [(n, float(n)) for n in list(rows)[1:]]
    )


@pytest.mark.parametrize("number", [99_999_999_999, 0])
def test_rejects_workbook_with_out_of_range_row_number(spark, tmp_path, number):
    valid, invalid = (
        {1: HEADER.split(","), row: [44200, 1, 1, 1, 1, 1]} for row in (2, number)
    )
    files = {
        "eurusd.xlsx": samples.workbook(valid),
        "usdjpy.xlsx": samples.workbook(invalid),
    }
    result = ingest.read_workbooks(
        spark, write_files(tmp_path / "in", files), str(tmp_path)
    )
    assert [row.file_path for row in result.rows.collect()] == ["in/eurusd.xlsx"]
    assert [row.file_path for row in result.rejected.collect()] == ["in/usdjpy.xlsx"]


def test_corrupt_workbook_decodes_correctly_or_raises_decoding_error():
    # Simulate corruption by inverting each byte of a valid workbook in turn.
    valid = samples.workbook({1: HEADER.split(","), 2: [44200, 1, 2, 1, 2, 3]})
    for offset in range(len(valid)):
        corrupt = valid[:offset] + bytes([valid[offset] ^ 0xFF]) + valid[offset + 1 :]
        try:
            assert xlsx.first_tab_rows(corrupt) == xlsx.first_tab_rows(valid)
        except xlsx.DECODING_ERRORS:
            continue


def as_archive(spark, files: dict[str, bytes], root: str | None = None) -> FileArchive:
    files_df = spark.createDataFrame(
        list(files.items()), "file_path string, file_bytes binary"
    )
    return FileArchive(files_df, root)


@pytest.mark.parametrize("part_bytes", [10**6, 600])
def test_file_tree_matches_file_archive(spark, tmp_path, part_bytes):
    hidden = ["_eurusd.csv", ".eurusd.csv", "_old/eurusd.csv", "a/b/c/.d/e/eurusd.csv"]
    files = samples.landing_files() | {"BRONZE/eurusd nothing.csv": b""}
    files |= {
        f"BRONZE/{name}": make_vendor_csv("2021-01-04", 3).encode() for name in hidden
    }
    spark_artifacts = {
        f"BRONZE/{name}": "" for name in ("_SUCCESS", ".a.crc", "a/b/c/_temporary/d")
    }
    root = write_files(tmp_path / "a b", files | spark_artifacts)
    tree = FileTree(spark, f"{root}/BRONZE", part_bytes)
    archive = as_archive(spark, files, "BRONZE")
    assert_same_rows(ingest.inventory(tree), ingest.inventory(archive))
    assert_same_rows(tree.digests(lit(True)), archive.digests(lit(True)))
    for from_tree, from_archive in zip(ingest.route(tree), ingest.route(archive)):
        assert_same_rows(from_tree, from_archive)


@pytest.mark.parametrize("part_bytes", [10**6, 7])
def test_compressed_file_parsing_is_independent_of_split_size(
    spark, tmp_path, part_bytes
):
    content = ("\n" * 20 + make_vendor_csv("2021-01-04", 30, end="\r\n")).encode()
    files = {"in/a.csv": content, "in/b.csv.gz": gzip.compress(content)}
    files["in/c.csv.bz2"] = bz2.compress(content)
    # Simulate corruption: one file is truncated, and one is uncompressed despite its extension.
    corrupt = {"in/d.csv.gz": gzip.compress(content)[:-20], "in/e.csv.gz": content}
    tree = FileTree(spark, f"{write_files(tmp_path, files | corrupt)}/in", part_bytes)
    statuses = dict.fromkeys(files, "accepted") | dict.fromkeys(corrupt, "unreadable")
    for source in (tree, as_archive(spark, files | corrupt)):
        parsed = source.parse_csv(lit(True))
        assert_same_rows(parsed.files, statuses.items())
        assert_same_rows(
            parsed.rows.groupBy("file_path").count(), [(path, 30) for path in files]
        )


def test_whole_file_reads_are_limited_to_small_routed_files(spark, tmp_path):
    small = make_vendor_csv("2021-01-04", 3)
    large = make_vendor_csv("2021-01-04", 100)
    files = {"a eurusd.csv": small, "b eurusd.csv": large + large, "other.xlsx": large}
    tree = FileTree(spark, write_files(tmp_path, files), part_bytes=1000)
    (tmp_path / "other.xlsx").unlink()
    assert len(ingest.route(tree).rows.collect()) == 3 + 100 + 1 + 100
    texts = tree.texts(col("file_path").endswith(".csv")).collect()
    assert max(len(row.file_text) for row in texts) < 1100


def test_routing_uses_configured_pairs(spark, tmp_path):
    landing = write_files(tmp_path, {"nzdusd_eurusd.csv": HEADER, "gbpusd.csv": HEADER})
    actual = ingest.inventory(FileTree(spark, landing), ["NZDUSD", "EURUSD"])
    expected = [("nzdusd_eurusd", "NZDUSD", "csv"), ("gbpusd", None, "skipped")]
    assert_same_rows(actual.select("stem", "currency_pair", "outcome"), expected)


def test_strict_staging_raises_on_unknown_extension(spark, tmp_path):
    files = {"eurusd.csv": make_vendor_csv("2021-01-04", 3), "notes.txt": "not routed"}
    landing = write_files(tmp_path / "landing", files)
    assert (
        ingest.stage(spark, landing, str(tmp_path / "first"), strict=True).rows.count()
        == 3
    )
    write_files(tmp_path / "landing", {"eurusd.txt": "routed"})
    with pytest.raises(ingest.UnknownExtensionError, match="eurusd.txt"):
        ingest.stage(spark, landing, str(tmp_path / "second"), strict=True)
    assert not (tmp_path / "second").exists()


def test_rerun_overwrites_staged_folders_and_cleaned_table(spark, tmp_path):
    staging = tmp_path / "staging"
    root = tmp_path / "tables"
    for pair, count in (("USDJPY", 5), ("EURUSD", 3)):
        landing = write_files(
            tmp_path / pair, {f"{pair}.csv": make_vendor_csv("2021-01-04", count)}
        )
        ingest.stage(spark, landing, str(staging))
        cleaned = ingest.clean(spark, str(staging / tables.STAGED_TABLE), str(root))
    (file,) = staging.glob("pairs/*/*.csv")
    assert file.parent.name.endswith("EURUSD") and file.read_text().startswith(
        HEADER + "\n"
    )
    assert [row.currency_pair for row in cleaned.rows.collect()] == ["EURUSD"] * 3
    assert [path.name for path in root.glob("cleaned/*=*")] == ["currency_pair=EURUSD"]


def test_cleaning_rejects_reordered_header(spark, tmp_path):
    valid = make_vendor_csv("1021-01-04", 2)
    files = {
        "EURUSD/a.csv": valid,
        "EURUSD/b.csv": valid.replace("Open,High", "High,Open"),
    }
    cleaned = ingest.clean(
        spark, write_files(tmp_path / "SILVER", files), str(tmp_path)
    )
    assert as_tuples(cleaned.rejected) == [("SILVER/EURUSD/b.csv", "mismatch")]
    expected = [("EURUSD", at("1021-01-04 00:00")), ("EURUSD", at("1021-01-04 00:01"))]
    assert_same_rows(cleaned.rows.select("currency_pair", "bar_time"), expected)


def test_pipeline_resumes_from_first_incomplete_step(spark, tmp_path, monkeypatch):
    landing = write_files(
        tmp_path / "landing", {"eurusd.csv": make_vendor_csv("2021-01-04", 121)}
    )

    def run_pipeline():
        folders = str(tmp_path / "staging"), str(tmp_path / "tables")
        return features.features_from_landing(spark, landing, *folders).toArrow()

    def raise_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(features, "store_resolutions", raise_error)
        run_pipeline()
    with monkeypatch.context() as resume_patch:
        resume_patch.setattr(ingest, "stage", raise_error)
        resume_patch.setattr(ingest, "clean_staging", raise_error)
        resumed = run_pipeline()
    assert resumed.num_rows == 3
    assert_same_rows(resumed, run_pipeline())
    write_files(tmp_path / "landing", {"usdjpy.csv": make_vendor_csv("2021-01-04", 1)})
    assert run_pipeline().num_rows == 4
