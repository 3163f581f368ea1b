"""Small test tables covering edge cases.

All data is synthetic, including the corrupted lines and the download errors.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import UNITS_LINE, make_record, write_table

MISSING_VALUES = (None, -99999.0, -100000.0, math.nan, math.inf, -math.inf)
MISSING_COUNTS = (None, -99999, -100000)
STATION_NAMES = (
    "ash",
    "Ash",
    "ash ",
    "",
    "åsen",
    "ｚne",
    "\U0001d4cfed",
    "birch",
    "cedar",
    "pool",
)

EDGE_CASE_LINES = (
    "2000 1 5.0 1.0 3 40.0",
    "2000 2 5.0* 1.0 3* ---* 50.0#",
    "2000 3 5.0 1.0 3 4#0.0* 50.0 any note*",
    "2000,4,5.0,1.0,3,40.0,50.0",
    "2000 5 5.0 1.0 3 40.0 *",
    "2000 13 5.0 9.0 3 -4.0 50.0",
    "\t 2001 5 +.5 5. +03 4.25e1 -99999 \t",
    "2001 6 -99999.0 --- -99999 --- ---",
    "2001 7 5.0 1.0 3 40.0 Provisional",
    "2001 8 5.0 1.0 3.0 40.0 50.0",
    "2001 9 5.0 * 1.0 3 40.0 50.0",
    "2001 9, 5.0 1.0 3 40.0 50.0",
    "2001 10 5.0 1.0 3 40.0 * note",
    "2001 11 5.0 1.0 2147483648 40.0",
    "2001 12 1e999 1.0 3 40.0",
    "2002 1 5.0 1.0 3 NaN 50.0",
    "2002 2 5.0 1.0 3 40.0 -Infinity",
    "2002 3 5.0 1.0 3 30.0$ 50.0",
    "2002 4 5.0 1.0 3 40.0 50.0",
    "٢٠٠٢ 5 5.0 1.0 3 40.0",
    "2002 6 5.0 1.0 3 40.0 50.0   \u0085 \x0c \x0b still the same line",
    "--- 1 5.0 1.0 3 40.0 50.0",
    "2003 -99999 5.0 1.0 3 40.0",
    "2003\t1\t5.0\t1.0\t3\t40.0",
    "2003 2 5.0 1.0",
    UNITS_LINE,
    "SITE CLOSED",
    " \tSite Closed ",
    "Site  Closed",
    "Closed",
    "*",
    ",,x",
    "",
    " \t ",
)


def _values(rng: random.Random, missing_share: float) -> tuple:
    def sample_measurement(*choices: float) -> float | None:
        return (
            rng.choice(MISSING_VALUES)
            if rng.random() < missing_share
            else rng.choice(choices)
        )

    return (
        (
            sample_measurement(0.2, 0.3, 12.0, 12.5, 13.0, 14.0)
            if rng.random() < 0.97
            else rng.expovariate(0.01)
        ),
        sample_measurement(-0.0, 0.0, 0.1, 4.0, 13.0),
        (
            rng.choice(MISSING_COUNTS)
            if rng.random() < missing_share
            else rng.randint(-1, 33)
        ),
        sample_measurement(-0.0, 0.0, 5.0, 12.5, 29.9, 30.0, 64.0, 80.0, 80.1, 120.5),
        sample_measurement(-3.0, 0.0, 50.0, 200.0),
    )


def observations(rng: random.Random) -> list[tuple]:
    rows = [
        (name, year, month, *_values(rng, missing_share=0.02 * index))
        for index, name in enumerate(STATION_NAMES)
        for year in range(1988, 2012 if index % 2 else 2023)
        for month in range(14)
        for _ in range(6 if name == "pool" else rng.choices((0, 1, 2), (2, 90, 8))[0])
    ]
    # A chain of stations, each sharing one year of records with the next. The years cross zero.
    for link in range(9):
        for name in (f"chain{link * 7 % 10}", f"chain{(link + 1) * 7 % 10}"):
            rows += [
                make_record(name, link - 4, m, rain=m + link, air_frost=m)
                for m in range(1, 13)
            ]
    rows += [
        make_record("ash", 2000, month, 5.0, 1.0, 3, 40.0, 50.0) for month in (3, 4)
    ]
    rows += [
        make_record("ash", 2000, month, 5.0, 1.0, 3, 40.0, -99999.0) for month in (1, 5)
    ]
    rows += [make_record("blank", 1999, month) for month in (1, 1, 5)]
    rows += [
        make_record("far", 2**31 - 1, month, 1.0, 0.0, 2**31 - 1, 1.0, 1.0)
        for month in (1, 2, 12)
    ]
    rows += [
        make_record("far", 2**31 - 2, month, air_frost=2**31 - 1)
        for month in (12, -(2**31))
    ]
    rows += [make_record("pool", 2005, 5, 14.0, 13.0, 0, 0.0, 200.0)] * 2000
    rng.shuffle(rows)
    return rows


def updates(rng: random.Random) -> list[tuple]:
    start = datetime(2024, 3, 31, 1, 30)
    interval = timedelta(days=45)
    timestamps = [
        start + n * interval + timedelta(microseconds=t)
        for n in range(9)
        for t in (0, 1)
    ]
    rows = []
    for update_id in rng.sample(range(10_000), 600):
        name = rng.choices((*STATION_NAMES, "blank", "newcomer"), (*[1] * 9, 90, 1, 1))[
            0
        ]
        year = rng.choice((2005, 2024, 2**31 - 1))
        month = rng.choice((0, 2, 5, 5, 5, 13))
        unchanged_values = (
            1.0,
            0.0,
            rng.choice((None, -99999)),
            999.9,
            rng.choice(MISSING_VALUES),
        )
        values = (
            unchanged_values if rng.random() < 0.6 else _values(rng, missing_share=0.3)
        )
        rows.append((update_id, rng.choice(timestamps), name, year, month, *values))
    rows += [
        (10_000 + m, start, *make_record("chain0", -4, m, rain=6.0)) for m in (1, 12)
    ]
    rows += rng.choices(rows, k=100) + [rows[0]] * 300
    rng.shuffle(rows)
    return rows


def generate_downloads(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def generate_content(line_ending: str, units_line: str = UNITS_LINE) -> str:
        preamble = ["﻿Åsen", "Site Closed", "degC figures", "1900 1 1.0 1.0 1 1.0 1.0"]
        return line_ending.join(
            [*preamble, units_line, *rng.choices(EDGE_CASE_LINES, k=80)]
        )

    unchanged_content = generate_content("\n") + "\n"
    downloads = [
        ("ash", unchanged_content, None),
        ("birch", generate_content("\r\n", "x,D*EGC#\t") + "\r\n\r\n", None),
        ("cedar", generate_content("\r", "* degc"), None),
        ("datadata", "\n".join([UNITS_LINE, *EDGE_CASE_LINES]), None),
        ("empty", "", None),
        ("nounits", generate_content("\n", "x, degC"), None),
        ("shut", f"{UNITS_LINE}\nsite closed", None),
        ("cutoff", generate_content("\n"), "connection reset"),
        ("silent", None, None),
        ("stranger", generate_content("\n\r"), None),
    ]
    refetches = [
        ("ash", unchanged_content, None),
        ("birch", generate_content("\n"), None),
        ("cedar", "", None),
        ("datadata", generate_content("\n"), "timed out"),
        ("cutoff", generate_content("\n"), None),
        ("silent", "", None),
        ("absent", generate_content("\n"), None),
        ("empty", generate_content("\n"), None),
    ]
    return downloads, refetches


def generate_station_lines(rng: random.Random) -> list[tuple]:
    rows = [
        (name, line_no * 2**30, rng.choice(EDGE_CASE_LINES))
        for name, count in (("ash", 60), ("Ash", 5), ("pool", 400))
        for line_no in rng.sample(range(1, 1000), count)
    ]
    return rows + rng.choices(rows, k=50)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    downloads, refetches = generate_downloads(rng)
    catalog = {row[0] for row in downloads + refetches} - {"stranger"}
    write_table(data_dir, "observations", observations(rng))
    write_table(data_dir, "observation_updates", updates(rng))
    write_table(data_dir, "station_catalog", [(name,) for name in sorted(catalog)])
    write_table(data_dir, "station_files", downloads)
    write_table(data_dir, "station_refetches", refetches)
    write_table(data_dir, "station_lines", generate_station_lines(rng))
