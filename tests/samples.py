"""Test data generators. All prices, files and corrupt data are synthetic."""

from __future__ import annotations

import io
import math
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = "Time,Open,High,Low,Close,Volume"
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_KEY_FIELDS = [("currency_pair", pa.string()), ("bar_time", _UTC_TIMESTAMP)]
_PRICE_FIELDS = [
    (f"{name}_price", pa.float32()) for name in ("open", "high", "low", "close")
]
_BAR, _STORED_BAR = (
    [*_KEY_FIELDS, *_PRICE_FIELDS, ("volume", dtype)]
    for dtype in (pa.float32(), pa.float64())
)
_FILE_FIELDS = [("file_path", pa.string()), ("modified_at", _UTC_TIMESTAMP)]
_TABLE_SCHEMAS = {
    "minute_bars": [("bar_id", pa.int64()), *_BAR, ("received_at", _UTC_TIMESTAMP)],
    "hourly_bars": _STORED_BAR,
    "daily_bars": _STORED_BAR,
    "bar_revisions": [
        ("revision_id", pa.int64()),
        *_BAR,
        ("withdrawn", pa.bool_()),
        ("sent_at", _UTC_TIMESTAMP),
    ],
    "staged_files": [*_FILE_FIELDS, ("file_text", pa.string())],
    "landing_files": [*_FILE_FIELDS, ("file_bytes", pa.binary())],
    "events": [
        ("event_id", pa.int64()),
        ("ts", pa.timestamp("us")),
        ("event_type", pa.string()),
        ("value", pa.float64()),
    ],
}

_EDGE_CASE_NUMBERS = (None, None, math.nan, math.inf, -math.inf, 0.0, -1.5)
_EDGE_CASE_CSV_LINES = [
    '"2021.01.04 09:00","1.5","1,5"," 2 ","","7"',
    "2021.01.04 09:01, 1.25 ,1e-3,+.5,5.,-0,a seventh cell",
    "2021.01.04 09:02,NaN,-inf,Infinity,-NaN,null",
    "2021.01.04 09:03,1.5f,0x1p3,1.2.3,n/a,—",
    '2021.01.04 09:04,"say ""hi""",back\\slash,#VALUE!',
    "2021.02.30 09:00,1,1,1,1,1",
    "2021.01.04 24:00,1,1,1,1,1",
    "2021-01-04 09:05:00,1,1,1,1,1",
    " 2021.01.04 09:06,1,1,1,1,1",
    "2021.1.4 09:07,1,1,1,1,1",
    "2021.03.14 02:00,1.0000000596046447754,16777217,1,1,1",
    "1969.12.31 23:00,1,2,1,2,3",
    ",,,,,",
    "",
    " \t ",
    HEADER,
    "2021.01.04 10:00",
]


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def workbook(
    rows: dict[int, list], shared: bool = True, decoy_first: bool = False
) -> bytes:
    """Build an XLSX file whose first worksheet contains ``rows``, keyed by row number.

    Strings starting with # become error cells. With ``decoy_first``, the second worksheet is
    stored before the first in the ZIP archive.
    """
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if value.startswith("#"):
            return f'<c r="{address}" t="e"><v>{value}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        runs = "".join(
            f"<r><t>{escape(part)}</t></r>" for part in (value[:1], value[1:])
        )
        shared_strings.append(f"<si>{runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_sheet(sheet_rows: dict[int, list]) -> str:
        body = ""
        for row_number, values in sheet_rows.items():
            cells = [
                render_cell(f"{chr(65 + index)}{row_number}", v)
                for index, v in enumerate(values)
            ]
            body += f'<row r="{row_number}">{"".join(cells)}</row>'
        return f'<worksheet xmlns="{main_ns}"><sheetData>{body}</sheetData></worksheet>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{office_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, start=1)
        )
        return f'<Relationships xmlns="{base_uri}/package/2006/relationships">{items}</Relationships>'

    base_uri = "http://schemas.openxmlformats.org"
    main_ns = f"{base_uri}/spreadsheetml/2006/main"
    office_ns = f"{base_uri}/officeDocument/2006/relationships"
    first_sheet, second_sheet = (
        ("sheet2", "sheet1") if decoy_first else ("sheet1", "sheet2")
    )
    sheets_xml = '<sheet name="Rates" r:id="rId1"/><sheet name="Draft" r:id="rId2"/>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{main_ns}" xmlns:r="{office_ns}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", f"worksheets/{first_sheet}.xml"),
            ("worksheet", f"/xl/worksheets/{second_sheet}.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        f"xl/worksheets/{first_sheet}.xml": render_sheet(rows),
        f"xl/worksheets/{second_sheet}.xml": render_sheet(
            {1: HEADER.split(","), 2: [1, 9, 9, 9, 9, 9]}
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name in sorted(parts):
            package.writestr(name, parts[name])
    return buffer.getvalue()


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    """Write ``files`` under ``root``, creating parent directories as needed."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, fields in _TABLE_SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write small tables spanning many time slices, with ties, flat runs, duplicates and invalid values."""
    rng = random.Random(7)
    minute_bars = _make_minute_bars(rng)
    staged, landing = staged_files(), landing_files()
    tables = {
        "minute_bars": minute_bars,
        "bar_revisions": _make_revisions(rng, minute_bars),
        "hourly_bars": _make_stored_bars(rng, HOUR, at("2020-02-03")),
        "daily_bars": _make_stored_bars(rng, DAY, at("2005-01-03")),
        "staged_files": [
            (path, at("2021-02-01") + i * DAY, text)
            for i, (path, text) in enumerate(staged.items())
        ],
        "landing_files": [
            (path, at("2021-02-01"), content) for path, content in landing.items()
        ],
        "events": _make_events(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(data_dir, tables)


def make_vendor_csv(
    start: str, count: int, step_minutes: int = 1, header: str = HEADER, end: str = "\n"
) -> str:
    """Return the text of a well-formed vendor CSV file."""
    times = [at(start) + i * step_minutes * MINUTE for i in range(count)]
    lines = [
        f"{time:%Y.%m.%d %H:%M},1.1{i % 7},1.2,1.0,1.1{i % 5},{i % 11}"
        for i, time in enumerate(times)
    ]
    return end.join([header, *lines]) + end


def staged_files() -> dict[str, str]:
    """Return the text of each staged CSV file, keyed by path."""
    valid_csv = make_vendor_csv("2021-01-04 08:00", 150)
    return {
        "SILVER/EURUSD/a.csv": valid_csv,
        "SILVER/EURUSD/a copy+1%.csv": "\N{ZERO WIDTH NO-BREAK SPACE}" + valid_csv,
        "SILVER/EURUSD/even.csv": make_vendor_csv(
            "2021-01-04 10:00", 90, 2, HEADER.lower(), "\r\n"
        ),
        "SILVER/EURUSD/Ödd.csv": "\n  \n"
        + make_vendor_csv("2021-01-04 10:01", 90, 2, HEADER + ",Note"),
        "SILVER/EURUSD/dirty.csv": "\n".join(
            ['"Time","Open",High,Low,Close,Volume', *_EDGE_CASE_CSV_LINES]
        ),
        "SILVER/eurusd/twin.csv": valid_csv,
        "SILVER/007/long.csv": make_vendor_csv("2020-12-28 00:00", 10_001),
        "SILVER/東京 a=b/named.csv": valid_csv,
        "SILVER//nameless.csv": make_vendor_csv("2021-01-04 08:00", 2),
        "SILVER/USDJPY/empty.csv": "",
        "SILVER/USDJPY/blank.csv": " \r\n\r\n",
        "SILVER/USDJPY/header_only.csv": HEADER,
        "SILVER/USDJPY/headless.csv": valid_csv.partition("\n")[2],
        "SILVER/USDJPY/semicolons.csv": valid_csv.replace(",", ";"),
        "SILVER/USDJPY/reordered.csv": valid_csv.replace("Open,High", "High,Open"),
        "SILVER/USDJPY/padded_header.csv": " " + valid_csv,
        "SILVER/USDJPY/longer_name.csv": valid_csv.replace("Volume", "Volumes"),
        "homeless.csv": make_vendor_csv("2021-01-04 08:00", 3),
    }


def sample_worksheets() -> dict[str, dict[int, list]]:
    """Return the first worksheet of each readable workbook, keyed by path."""
    header = HEADER.split(",")
    return {
        "BRONZE/v/2021/usdjpy_days.xlsx": {
            2: header,
            3: [44200.375, 103.1, 103.25, 103, 103.2, 12],
            4: [44200.41666, " 103.2 ", "#N/A", None, "1,5", True],
            5: [None, ""],
            9: [44269.083334, "NaN", "1.5E+2", 1e-5, "two\nlines", 3, "a comment"],
            10: [None, None, None, None, None, None, "only a comment"],
            11: ["44200.5", 1, 1, 1, 1, 1],
        },
        "BRONZE/gbpusd.text.xlsx": {
            1: [name.upper() for name in header],
            2: ["2021.01.04 09:00", 1.36, 1.37, 1.35, 1.365, 40],
            3: ["2021.01.04 09:00:00", 1.36, 1.37, 1.35, 1.365, 40],
        },
        "BRONZE/v/audusd_shuffled.xlsx": {
            1: ["Close", None, "time", "Open", "Close"],
            2: [0.77, 5, 44200.5, 0.76, 9],
        },
        "BRONZE/v/usdcad_blank.xlsx": {},
        "BRONZE/v/usdcad_header_only.xlsx": {1: header},
        "BRONZE_old/eurusd.xlsx": {1: header, 2: [44200, 1, 2, 1, 2, 3]},
    }


def landing_files() -> dict[str, bytes]:
    """Return the raw bytes of each landing file, keyed by path."""
    texts = {
        f"BRONZE/v/{i}/EurUsd {path.rpartition('/')[2]}": text
        for i, (path, text) in enumerate(staged_files().items())
    }
    valid_csv = make_vendor_csv("2021-01-04 08:30", 200)
    for name in (
        "BRONZE/gbpusd_audusd.2021.csv",
        "BRONZE/a/b/c/d/usdcad.csv",
        "BRONZE/EURUSD/nzdusd.csv",
        "BRONZE/v/EURUSD.CSV",
        "BRONZE/v/eurusd.csv.bak",
        "BRONZE/v/eurusd",
        "BRONZE/v/notes.txt",
        "BRONZE_old/usdcad.csv",
    ):
        texts[name] = valid_csv
    files = {path: text.encode() for path, text in texts.items()}
    for i, (path, rows) in enumerate(sample_worksheets().items()):
        files[path] = workbook(rows, shared=i % 2 == 0, decoy_first=i % 3 == 0)
    files["BRONZE/v/usdjpy_cut_off.xlsx"] = workbook({1: HEADER.split(",")})[:300]
    files["BRONZE/v/usdjpy_latin.csv"] = (valid_csv + "Zürich\n").encode("latin-1")
    return files


def _make_random_walk_bars(
    rng: random.Random,
    pair: str,
    start: datetime,
    step: timedelta,
    count: int,
    **options: float,
) -> list[tuple]:
    """Generate a random walk with a coarse tick size, flat runs and gaps of up to several time slices."""
    price = options.get("price", 1.25)
    tick = options.get("tick", 2**-9)
    drift = options.get("drift", 0)
    bars, time, flat_bars_left = [], start, 0
    for _ in range(count):
        flat_bars_left = (
            flat_bars_left - 1 if flat_bars_left else rng.choice([0] * 60 + [3, 20])
        )
        open_price = price
        price += 0 if flat_bars_left else tick * (rng.randint(-3, 3) + drift)
        wick = tick * rng.choice([0, 1, 1, 2, 2, 3, 5] * 8 + [12, 30, 90])
        high = max(open_price, price) + wick
        low = min(open_price, price) - wick
        values = [open_price, high, low, price, rng.randint(0, 50)]
        if rng.random() < 0.08:
            values[rng.randrange(5)] = rng.choice([*_EDGE_CASE_NUMBERS, price * 10])
        if rng.random() < 0.02:
            values[0] = values[3] = None
        bars.append((pair, time, *values))
        gaps = [1] * 200 + [2, 3, 15, 16, 30] * 3 + [int(options.get("gap", 700))] * 2
        time += step * rng.choice(gaps)
    return bars


def _make_flat_bars(
    pair: str, start: datetime, step: timedelta, prices: list[float]
) -> list[tuple]:
    return [
        (pair, start + i * step, *[price] * 4, 1.0) for i, price in enumerate(prices)
    ]


def _make_stored_bars(
    rng: random.Random, step: timedelta, start: datetime
) -> list[tuple]:
    bars = [
        *_make_random_walk_bars(rng, "EURUSD", start, step, 1_500),
        *_make_random_walk_bars(
            rng,
            "USDJPY",
            start + 4_000 * step,
            step,
            2_600,
            price=110,
            tick=0.25,
            gap=60,
        ),
        *_make_random_walk_bars(
            rng, "eurusd", start + 5_000 * step, step, 600, drift=2
        ),
        *_make_random_walk_bars(
            rng, "PEGGED", start, step, 700, price=7.75, tick=2**-16, gap=2_500
        ),
        *_make_random_walk_bars(rng, "OLD", at("1970-01-01") - 90 * step, step, 160),
        *_make_flat_bars(
            "PLATEAU", start, 400 * step, [1, 2, 1] + [3] * 30 + [0.5] * 12 + [2, 2, 4]
        ),
        *_make_flat_bars("STILL", at("2020-12-29"), step, [1.1] * 120),
        *_make_flat_bars("007", at("2021-01-01"), step, [2, 3]),
        *_make_flat_bars("", at("2021-02-01"), step, [5]),
    ]
    return bars + rng.choices(bars, k=200) + [bars[40]] * 60


def _make_minute_bars(rng: random.Random) -> list[tuple]:
    bars = [
        *_make_random_walk_bars(rng, "EURUSD", at("2020-12-27 21:00"), MINUTE, 2_500),
        *_make_random_walk_bars(
            rng, "eurusd", at("2021-03-12 20:00"), MINUTE, 900, gap=450
        ),
        *_make_random_walk_bars(
            rng, "PEGGED", at("2020-10-25"), MINUTE, 700, tick=2**-16, gap=20_000
        ),
        *_make_random_walk_bars(rng, "OLD", at("1969-12-31 22:30"), MINUTE, 200),
        *_make_flat_bars(
            "PLATEAU",
            at("2020-12-25"),
            720 * MINUTE,
            [1] + [3] * 30 + [2] * 14 + [4] * 15,
        ),
        *_make_flat_bars("", at("2021-02-01"), 15 * MINUTE, [5, 6]),
        *_make_flat_bars("007", at("2021-01-02"), MINUTE, [5]),
    ]
    restated_bars = [
        (*bar[:2], *rng.choice(bars)[2:]) for bar in rng.choices(bars, k=150)
    ]
    hot_key_bars = [(*bars[60][:2], *bar[2:]) for bar in bars[:70]]
    null_time_bars = [(bar[0], None, *bar[2:]) for bar in rng.choices(bars, k=20)]
    bars += rng.choices(bars, k=150) + restated_bars + hot_key_bars + null_time_bars
    ids = rng.sample(range(-len(bars), len(bars)), len(bars))
    delays = [1] * 80 + [60, 61, 120, 121, 5_000, 90_000, -3, -20_000]
    return [
        (
            base_id * rng.choice([1, 1, 1, 2**40]),
            *bar,
            (bar[1] or at("2021-01-05")) + rng.choice(delays) * MINUTE,
        )
        for base_id, bar in zip(ids, bars)
    ]


def _make_revisions(rng: random.Random, minute_bars: list[tuple]) -> list[tuple]:
    target_keys = [bar[1:3] for bar in rng.sample(minute_bars, 60)]
    target_keys += [("NEW", at("2021-01-04 08:00")), ("EURUSD", None)]
    revisions = [
        (
            revision_id,
            *rng.choice(target_keys),
            *rng.choice(minute_bars)[3:8],
            rng.choice([True, False, False, None]),
            at("2021-02-01") + rng.randrange(1_000) * HOUR,
        )
        for revision_id in range(240)
    ]
    return revisions + rng.choices(revisions, k=30)


def _make_events(rng: random.Random) -> list[tuple]:
    start = datetime(2024, 3, 9)
    events = [
        (
            rng.randrange(300),
            start + rng.randrange(96) * HOUR + timedelta(seconds=seconds),
            rng.choice(["click", "Click", "view", None]),
            rng.choice(
                [round(rng.uniform(-5, 90), 3)] * 9
                + [0.125, -0.125, *_EDGE_CASE_NUMBERS]
            ),
        )
        for seconds in rng.choices(
            [0, 0, 0.25, 30, 59.999999, 60, 1_800, 3_599.5], k=1_500
        )
    ]
    return [*events, *events[:40], (1, None, "click", 1.0)]
