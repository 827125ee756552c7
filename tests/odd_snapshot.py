"""Generate a small synthetic snapshot with ties, gaps, duplicates and invalid values."""

import csv
import datetime as dt
import io
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import SNAPSHOT_TABLES, make_arrow_table

BRANDS = ["Orvanta", "orvanta", "Zed", "Caf\u00e9", "Cafe\u0301"]
BRANDS += ['A, "B"\\', "\U0001f697", "\uff21"]
YEARS = [
    -(2**63),
    -1,
    23,
    2006,
    2014,
    2015,
    2016,
    2021,
    2022,
    2023,
    2023,
    2027,
    2028,
    2**63 - 1,
]
MONTHS = [-1, 0, 1, 1, 2, 3, 12, 12, 13, 123]
SHARES = [None, 0.0, -1.5, 0.25, 12.5, 130.0]
TIMES = [
    dt.datetime.fromisoformat(text)
    for text in (
        "2023-12-31 23:59:59.999999",
        "2024-01-30 19:00:00",
        "2024-01-30 19:00:00.000001",
        "2024-01-30 19:20:00",
        "2024-01-31 00:00:00",
        "2024-02-29 08:00:00",
        "2024-03-10 01:59:59",
        "2024-03-10 02:30:00",
        "2024-03-10 23:00:00",
    )
]
VALID_CELLS = (
    ["2023", "2016", " 2022\t", "2023.00", "+2006"],
    ["1", "02", "12", "13", "123"],
    [*BRANDS, "\u3000Zed\u00a0", " NA", "Two\nLines", "Two\r\nLines"],
    ["0", "-0", "7", "007", "12.0", "4294967296"],
    ["", "NA", None, "1.5", ".5", "5.", "-1E+1", "100", "100.01"],
)
INVALID_CELLS = [None, "", " ", "\u2003", "N/A"]
INVALID_CELLS += ["-3", "1.5", "1.", "12,5", "5 %", "1d", "1e999", "\u0663"]
ERROR_REASONS = [
    "Pct: Input should be a valid number, unable to parse string as a number",
    "Pct: Input should be a valid number, unable to parse string as a number",
    "Make: Input should be a valid string",
    "Year: a: b",
    "Quantity: Month",
    "Row: Too many fields",
    "quantity: lower case",
    "no field",
    ": no field",
    "",
]


def write_empty_snapshot(folder: Path) -> str:
    return _write_snapshot(folder, {})


def write_edge_case_snapshot(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    tables = {
        "landed_files": _generate_landed_files(rng),
        "feed_rows": _generate_feed_rows(rng),
        "bronze_rows": _generate_bronze_rows(rng),
        "quarantine_rows": _generate_quarantine_rows(rng),
        "serving_rows": _generate_serving_rows(rng),
        "lookup_requests": _generate_lookup_requests(rng),
        "publish_runs": _generate_publish_runs(rng),
        "featured_brands": [("Orvanta",), ("Zed",), ("Caf\u00e9",), ("Unheard Of",)],
        "audited_loads": _generate_audited_loads(rng),
    }
    return _write_snapshot(folder, tables)


def _write_snapshot(folder: Path, tables: dict) -> str:
    for name, schema in SNAPSHOT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_cells(rng) -> list:
    return [
        rng.choice(INVALID_CELLS if rng.random() < 0.12 else valid_values)
        for valid_values in VALID_CELLS
    ]


def _generate_bronze_rows(rng) -> list:
    sales = [
        (
            rng.choice(YEARS),
            rng.choice(MONTHS),
            rng.choice(BRANDS),
            rng.choice([0, 1, 2, 3, 40]),
        )
        for _ in range(300)
    ]
    sales += [(2023, 1, "Orvanta", rng.randrange(2)) for _ in range(30)]
    sales += [(1900, 1, "Zed", 0), (9999, 1, "Zed", 2**40)]
    sales += [
        (year, 1, f"New {n}", n % 3) for n in range(25) for year in (2021 + n % 2, 2023)
    ]
    sales += [
        (year, month, make, units)
        for year in range(2019, 2024)
        for month in range(1, 13)
        for make, units in [
            ("Flat", 5),
            ("Idle", 0),
            ("Wavy", rng.randrange(20) + month),
        ]
        if rng.random() < 0.97
    ]
    timestamped_rows = [
        (*sale, rng.choice(SHARES), rng.choice(TIMES)) for sale in sales
    ]
    return [
        (*row, f"{row[-1]:%Y%m%d}")
        for row in timestamped_rows + rng.sample(timestamped_rows, 40)
    ]


def _generate_feed_rows(rng) -> list:
    loads = [
        [_generate_cells(rng) for _ in range(rng.randrange(1, 12))] for _ in range(40)
    ]
    loads += [rng.sample(lines, len(lines)) for lines in rng.choices(loads[:5], k=8)]
    loads += [
        loads[0] + loads[0][:1],
        [[None] * 5],
        [[""] * 5],
        [["null"] * 5],
        [[None] * 5],
    ]
    return [
        (load_id, line_no, load_time, *cells)
        for load_id, (lines, load_time) in enumerate(
            (lines, rng.choice(TIMES)) for lines in loads
        )
        for line_no, cells in enumerate(lines, 1)
    ]


def _generate_audited_loads(rng) -> list:
    def generate_lines():
        return [
            rng.choice([tuple(_generate_cells(rng))] * 9 + [None])
            for _ in range(rng.randrange(9))
        ]

    labels = ["wrong", "wrong", "sound", "Wrong", None]
    loads = [
        (n, rng.choice(TIMES), generate_lines(), rng.choice(labels)) for n in range(60)
    ]
    return loads + [
        (100 + n, load_time, lines, "sound") for n, load_time, lines, _ in loads[:10]
    ]


def _generate_landed_files(rng) -> list:
    contents = ["", "\ufeff", "\n\r\n", "Year,Month,Make,Quantity,Pct"]
    for _ in range(30):
        column_names = [
            "Year",
            "Month",
            "Make",
            "Quantity",
            rng.choice(["Pct"] * 5 + ["pct"]),
        ]
        column_order = rng.sample(range(5), 5)
        extra_columns = rng.choice([[], [], ["Note"], ["Make"]])
        buffer = io.StringIO(newline="")
        buffer.write(rng.choice(["", "", "\ufeff", "\n"]))
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow([column_names[index] for index in column_order] + extra_columns)
        for _ in range(rng.randrange(15)):
            cells = _generate_cells(rng)
            record = [cells[index] for index in column_order] + ['a "b",\nc'] * len(
                extra_columns
            )
            writer.writerow(rng.choice([record] * 8 + [record[:3], record + [""], []]))
        contents.append(buffer.getvalue())
    return [
        (
            file_id,
            "sales.csv",
            rng.choice(["history", "hourly"]),
            rng.choice(TIMES),
            content,
        )
        for file_id, content in enumerate(contents + contents[-2:], -2)
    ]


def _generate_quarantine_rows(rng) -> list:
    rejected_rows = [
        (
            *_generate_cells(rng)[:4],
            rng.choice(["12,5", "5 %", "%", "N%A", "1,2,3", "low", None]),
            "; ".join(rng.choices(ERROR_REASONS, k=rng.randrange(1, 4))),
            f"{rng.choice(TIMES[:6]):%Y%m%d}",
        )
        for _ in range(150)
    ]
    return (
        rejected_rows
        + rejected_rows[:10]
        + [(None, None, None, None, None, "Make: x", "20200229")]
    )


def _generate_serving_rows(rng) -> list:
    months = ["2015-01", "2016-12", "2019--1", "19-12", "2023-01", "2023-02"]
    months += ["20231-01", "2", "all"]
    return [
        (brand, month, rng.randrange(4), None if brand == "Zed" else rng.choice(SHARES))
        for brand in [*BRANDS, "Only Served"]
        for month in rng.sample(months, 7)
    ]


def _generate_lookup_requests(rng) -> list:
    manufacturers = [*BRANDS[:4], "Orvanta", " Orvanta", "Orv%", "", None]
    prefixes = [
        "2023",
        "201",
        "2",
        "2023-01",
        "2023-011",
        "2_23",
        "20%",
        " 2023",
        "",
        None,
    ]
    requests = [
        (
            request_id,
            rng.choice(TIMES),
            rng.choice(["GET /sales"] + ["GET /sales/{manufacturer}"] * 5),
            rng.choice([None] + [{"manufacturer": name} for name in manufacturers]),
            rng.choice([None] + [{"year": prefix} for prefix in prefixes]),
        )
        for request_id in range(250)
    ]
    return requests + rng.choices(requests, k=40)


def _generate_publish_runs(rng) -> list:
    runs = []
    for run_id, start in enumerate(
        rng.choices(TIMES[1:-1], k=12) + [dt.datetime(2020, 1, 1)]
    ):
        stop = start + dt.timedelta(seconds=rng.choice([0.5, 7200, 86400]))
        status = rng.choice(["SUCCEEDED"] * 3 + ["FAILED", "succeeded"])
        runs.append((run_id, "daily", status, start, rng.choice([stop] * 5 + [None])))
    return runs
