"""Tests for the CLI, run in-process with the test Spark session."""

import pytest

from gaugebook.cli import main
from gaugebook.plans.reports.report_set import REPORTS
from gaugebook.registry import get_all_jobs
from tests.support import make_station_text


@pytest.fixture
def report_command(spark, tmp_path):
    (tmp_path / "ashdata.txt").write_text(
        make_station_text("2000 5 16.0 8.0 0 10.5 200.0")
    )
    template = tmp_path.as_uri() + "/{station}data.txt"
    return ["report", "--template", template, "--store", f"{tmp_path}/store"]


def test_list_prints_one_line_per_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())


def test_run_writes_result(spark, data_root, tmp_path):
    command = ["run", "load_gate", "--data", str(data_root / "sf0.001")]
    assert (
        main([*command, "--store", f"{tmp_path}/gate", "--result", f"{tmp_path}/out"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2
    assert list(tmp_path.glob("gate/commit-*/*/table=failed"))


def test_run_rejects_store_option_for_job_without_store(tmp_path):
    assert (
        main(["run", "max_rain_overall", "--data", str(tmp_path), "--store", "x"]) == 2
    )


def test_report_prints_all_reports(report_command, tmp_path, capsys):
    (tmp_path / "catalog.txt").write_text("ash\n\n ash \n")
    assert main([*report_command, "--catalog", f"{tmp_path}/catalog.txt"]) == 0
    stdout = capsys.readouterr().out
    assert (
        all(name in stdout for name in REPORTS)
        and "Maximum Rain" in stdout
        and "10.5" in stdout
    )


def test_report_logs_failed_stations(report_command, capsys, caplog):
    assert main([*report_command, "--stations", "ash", "birch"]) == 1
    assert "birch" in caplog.text and capsys.readouterr().out == ""


def test_report_rejects_template_without_station_placeholder(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "report",
                "--template",
                "file:///data.txt",
                "--store",
                "x",
                "--stations",
                "ash",
            ]
        )
    assert "must contain {station}" in capsys.readouterr().err


def test_fetch_and_scan_write_input_tables(spark, report_command, tmp_path):
    source_args = report_command[1:3] + ["--stations", "ash", "birch"]
    files_path, lines_path = (
        f"{tmp_path}/station_{kind}.parquet" for kind in ("files", "lines")
    )

    assert (
        main(
            [
                "fetch",
                *source_args,
                "--result",
                files_path,
                "--mirror",
                f"{tmp_path}/mirror",
            ]
        )
        == 0
    )
    assert main(["scan", "--folder", f"{tmp_path}/mirror", "--result", lines_path]) == 0

    assert spark.read.parquet(files_path).count() == 2
    for name in ("ingest_station_files", "ingest_numbered_lines"):
        assert [
            row.rain for row in get_all_jobs()[name](spark, str(tmp_path)).collect()
        ] == [10.5]
