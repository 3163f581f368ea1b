"""Test parsing of the station text format. The malformed lines are synthetic test data."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gaugebook.functions import station_text as text_format
from gaugebook.plans.ingest.parsing import (
    extract_data_lines,
    extract_delivered_data_lines,
    extract_download_records,
    parse_downloads,
    select_rejects,
)
from gaugebook.plans.ingest.status import compute_load_status
from gaugebook.schemas import DOWNLOADS_SCHEMA, NUMBERED_LINES_SCHEMA
from tests.support import (
    UNITS_LINE,
    assert_same_rows,
    collect_rows,
    make_station_text,
    table,
)

ACCEPTED_LINES = {
    "2000 1 5.0 1.0 3 40.0": (2000, 1, 5.0, 1.0, 3, 40.0, None),
    "2000 1 5.0* 1.0 3* ---* 50.0#": (2000, 1, 5.0, 1.0, 3, None, 50.0),
    "2000 1 5.0 1.0 3 40.0 50.0 any note": (2000, 1, 5.0, 1.0, 3, 40.0, 50.0),
    "2000,1,5.0,1.0,3,40.0,50.0": (2000, 1, 5.0, 1.0, 3, 40.0, 50.0),
    "2000 1 5.0 1.0 3 40.0 *": (2000, 1, 5.0, 1.0, 3, 40.0, None),
    "2000 13 5.0 9.0 3 -4.0 50.0": (2000, 13, 5.0, 9.0, 3, -4.0, 50.0),
    "\t+2000 01 .5 -1. -99999 4.25e1 ---\t": (2000, 1, 0.5, -1.0, None, 42.5, None),
}
REJECTED_LINES = {
    "2000 1 5.0 1.0 3 40.0 Provisional": ("2000", "1", "bad_number"),
    "2000 1 5.0 1.0 3.0 40.0 50.0": ("2000", "1", "bad_number"),
    "2000 1 5.0 * 1.0 3 40.0 50.0": ("2000", "1", "bad_number"),
    "2000 1 5.0 1.0 3 NaN 50.0": ("2000", "1", "bad_number"),
    "2000 1 5.0 1.0 3 40.0 1e999": ("2000", "1", "bad_number"),
    "2147483648 1 5.0 1.0 3 40.0": ("2147483648", "1", "bad_number"),
    "--- 1# 5.0 1.0 3 40.0 50.0": ("---", "1", "bad_number"),
    "degC degC days mm hours": ("degC", "degC", "too_few_fields"),
    "2000 1 5.0 1.0": ("2000", "1", "too_few_fields"),
    "2000\t1\t5.0\t1.0\t3\t40.0": (
        "2000\t1\t5.0\t1.0\t3\t40.0",
        None,
        "too_few_fields",
    ),
    "Closed": ("Closed", None, "too_few_fields"),
    " # ": (None, None, "too_few_fields"),
}
IGNORED_LINES = ("SITE CLOSED", " Site Closed", "", " \t")

LINE_FRAGMENTS = (
    " ",
    "  ",
    ",",
    "\t",
    "\x00",
    "#",
    "*",
    "degC",
    "DEG",
    "c",
    "7",
    "1.5",
    "---",
    "é",
    " ",
)
lines = st.lists(st.sampled_from(LINE_FRAGMENTS), max_size=8).map("".join)
text_strategy = st.text("a \r\n\x0b\x85 ", max_size=8)
hypothesis_settings = settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_downloads_df(spark, texts):
    return table(
        spark, [(f"s{n}", text, None) for n, text in enumerate(texts)], DOWNLOADS_SCHEMA
    )


def reference_lines(texts):
    return [
        (f"s{n}", line_no, line.decode())
        for n, text in enumerate(texts)
        for line_no, line in enumerate(text.encode().splitlines(), 1)
    ]


def reference_tokens(line):
    trimmed = line.strip("".join(map(chr, range(0x21))))
    tokens = [
        token.replace("#", "").replace("*", "") for token in re.split(" +|,", trimmed)
    ]
    while tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def test_each_line_is_accepted_rejected_or_ignored(spark):
    downloads_df = make_downloads_df(
        spark, [make_station_text(*IGNORED_LINES, *REJECTED_LINES, *ACCEPTED_LINES)]
    )
    parsed_df = parse_downloads(downloads_df)

    assert_same_rows(
        extract_download_records(downloads_df),
        [("s0", *row) for row in ACCEPTED_LINES.values()],
    )
    assert_same_rows(
        select_rejects(parsed_df),
        [
            ("s0", n, *REJECTED_LINES[line], line)
            for n, line in enumerate(REJECTED_LINES, 3 + len(IGNORED_LINES))
        ],
    )
    assert_same_rows(
        compute_load_status(parsed_df),
        [("s0", True, len(ACCEPTED_LINES), len(REJECTED_LINES), None)],
    )


@pytest.mark.parametrize(
    "text", ["", "2000 1 5.0 1.0 3 40.0", UNITS_LINE, "degC\n2000 1 5 1 3 4"]
)
def test_file_without_data_loads_no_rows(spark, text):
    status_df = compute_load_status(parse_downloads(make_downloads_df(spark, [text])))
    assert_same_rows(status_df, [("s0", True, 0, 0, None)])


def test_partial_text_from_failed_download_is_not_parsed(spark):
    downloads_df = table(
        spark,
        [("ash", make_station_text(*ACCEPTED_LINES), "cut off")],
        DOWNLOADS_SCHEMA,
    )
    assert_same_rows(
        compute_load_status(parse_downloads(downloads_df)),
        [("ash", False, 0, 0, "cut off")],
    )


def test_duplicated_out_of_order_lines_match_whole_file_extraction(spark, either_size):
    texts = [
        make_station_text(*ACCEPTED_LINES, *IGNORED_LINES, *REJECTED_LINES) * 5,
        "no units",
    ]
    reversed_duplicates_df = table(
        spark, reference_lines(texts)[::-1] * 2, NUMBERED_LINES_SCHEMA
    )
    expected = collect_rows(extract_data_lines(make_downloads_df(spark, texts)))
    assert_same_rows(extract_delivered_data_lines(reversed_duplicates_df), expected)


@hypothesis_settings
@given(st.lists(lines, min_size=200, max_size=300))
def test_tokenization_and_units_line_detection_match_reference(spark, samples):
    line_col = col("line")
    actual_df = table(spark, [(sample,) for sample in samples], "line string").select(
        line_col, text_format.tokens("line"), text_format.is_units_line(line_col)
    )
    for sample, tokens, is_units in collect_rows(actual_df):
        expected = reference_tokens(sample)
        assert (tokens or []) == expected
        assert is_units == (len(expected) > 1 and expected[1].lower() == "degc")


@hypothesis_settings
@given(st.lists(text_strategy, min_size=100, max_size=200))
def test_lines_are_split_only_on_cr_and_lf(spark, samples):
    actual_df = make_downloads_df(spark, samples).select(
        "text", text_format.split_lines(col("text"))
    )
    for text, actual_lines in collect_rows(actual_df):
        assert actual_lines == [line for _, _, line in reference_lines([text])]
