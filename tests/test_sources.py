"""Test station folder I/O and downloads. The URLs and HTTP responses are synthetic test data."""

import io
import random
import urllib.error
import urllib.request
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from gaugebook.plans.ingest.loads import load_downloads
from gaugebook.plans.ingest.status import catalog_downloads, require_all_loaded
from gaugebook.schemas import CATALOG_SCHEMA
from gaugebook.sources.fetch import StationSite, fetch_downloads
from gaugebook.sources.folder import (
    read_station_folder,
    read_station_lines,
    write_station_folder,
)
from tests.support import assert_same_rows, settings, table

TEXTS = {
    "ash": "﻿Åsen ☃\r\n  padded \t\rlast",
    "datadata.txt": "one\n\n",
    "two words+%41": "x",
    "empty": "",
}
SITE = StationSite("https://stations.example/{station}data.txt", first_pause_seconds=0)


@pytest.fixture
def folder(spark, tmp_path):
    path = tmp_path / "station [files]"
    texts_df = table(spark, TEXTS.items(), "station string, text string")
    assert write_station_folder(texts_df, str(path)) == len(TEXTS)
    return path


def mock_http_responses(monkeypatch, *responses):
    mock_urlopen = Mock(side_effect=responses)
    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    return mock_urlopen


def make_http_error(status_code):
    return urllib.error.HTTPError(SITE.template, status_code, "refused", {}, None)


def test_station_folder_round_trip(spark, folder):
    (folder / "notes.md").write_text("not a station")
    expected = [(station, text, None) for station, text in TEXTS.items()]
    assert_same_rows(read_station_folder(spark, str(folder)), expected)


def test_empty_file_loads_without_records(spark, folder, tmp_path):
    catalog_df = table(spark, [("empty",)], CATALOG_SCHEMA)
    downloads_df = catalog_downloads(
        catalog_df, read_station_folder(spark, str(folder))
    )
    status_df = load_downloads(downloads_df, f"{tmp_path}/load").read("status")
    require_all_loaded(status_df)
    assert_same_rows(status_df, [("empty", True, 0, 0, None)])


@pytest.mark.parametrize("max_whole_file_bytes", [0, 100, 10**6])
def test_lines_are_numbered_across_input_splits(
    spark, folder, either_size, max_whole_file_bytes
):
    fragments = random.Random(8).choices(
        ["\r", "\n", "\r\n", "å", "1", "2", " "], k=5000
    )
    (folder / "pooldata.txt").write_bytes("".join(fragments).encode())
    expected = [
        (station, line_no, line.decode())
        for station in [*TEXTS, "pool"]
        for line_no, line in enumerate(
            (folder / f"{station}data.txt").read_bytes().splitlines(), 1
        )
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        assert_same_rows(
            read_station_lines(spark, str(folder), max_whole_file_bytes), expected
        )


def test_empty_folder_returns_no_lines(spark, tmp_path):
    assert_same_rows(read_station_lines(spark, str(tmp_path)), [])


def test_existing_station_files_are_not_overwritten(spark, folder):
    texts_df = table(spark, [("ash", "")], "station string, text string")
    with pytest.raises(FileExistsError):
        write_station_folder(texts_df, str(folder))


def test_rejects_path_traversal_in_station_name(spark, tmp_path):
    texts_df = table(spark, [("../up", "")], "station string, text string")
    with pytest.raises(PySparkException, match="Not usable as a file name"):
        write_station_folder(texts_df, f"{tmp_path}/files")


def test_fetch_failure_does_not_affect_other_stations(spark, folder):
    catalog_df = table(
        spark, [(station,) for station in [*TEXTS, "absent"]], CATALOG_SCHEMA
    )
    downloads_df = fetch_downloads(
        catalog_df, StationSite(folder.as_uri() + "/{station}data.txt")
    )
    (folder / "ashdata.txt").write_text("changed after the download")

    expected = [(station, True, text, None) for station, text in TEXTS.items()]
    assert_same_rows(downloads_df.filter("fetched"), expected)
    (failed,) = downloads_df.filter("NOT fetched").collect()
    assert (failed.station, failed.text) == (
        "absent",
        None,
    ) and "No such file" in failed.error


def test_download_retries_transient_failures(monkeypatch):
    mock_urlopen = mock_http_responses(
        monkeypatch,
        make_http_error(503),
        TimeoutError(),
        io.BytesIO(b"caf\xc3\xa9 \xb0"),
    )
    assert SITE.download("a/b") == ("café �", None)
    mock_urlopen.assert_called_with(
        "https://stations.example/a%2Fbdata.txt", timeout=30.0
    )


@pytest.mark.parametrize(("code", "attempts"), [(404, 1), (503, 3)])
def test_download_attempts_are_limited(monkeypatch, code, attempts):
    mock_urlopen = mock_http_responses(monkeypatch, *[make_http_error(code)] * 5)
    assert SITE.download("ash") == (None, f"HTTPError: HTTP Error {code}: refused")
    assert mock_urlopen.call_count == attempts


def test_url_template_requires_station_placeholder():
    with pytest.raises(ValueError, match="must contain"):
        StationSite("https://stations.example/data.txt")
