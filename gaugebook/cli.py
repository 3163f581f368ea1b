"""The command line: get station files, report on them, and list or run the jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from gaugebook.plans.ingest.status import IncompleteLoadError
from gaugebook.plans.reports.report_set import REPORTS
from gaugebook.plans.reports.runs import load_and_report
from gaugebook.registry import Job, get_all_jobs
from gaugebook.schemas import CATALOG_SCHEMA, DOWNLOADS_SCHEMA
from gaugebook.sources.fetch import StationSite, fetch_downloads
from gaugebook.sources.folder import read_station_lines, write_station_folder

logger = logging.getLogger(__name__)

EXIT_INCOMPLETE_LOAD = 1
EXIT_USAGE = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("gaugebook").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable[..., int]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    report = add_command("report", _run_report)
    _add_site_arguments(report)
    report.add_argument(
        "--store", required=True, help="folder for the load and the reports"
    )

    fetch = add_command("fetch", _run_fetch)
    _add_site_arguments(fetch)
    fetch.add_argument("--result", required=True, help="new folder for the table")
    fetch.add_argument("--mirror", help="new folder for the texts as files")

    scan = add_command("scan", _run_scan)
    scan.add_argument(
        "--folder", required=True, help="folder of <station>data.txt files"
    )
    scan.add_argument("--result", required=True, help="new folder for the table")

    add_command("list", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument(
        "--store", help="where a job that stores tables keeps them between runs"
    )
    run.add_argument(
        "--result", help="new folder for the result as Parquet, instead of showing it"
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def _add_site_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--template",
        required=True,
        type=_parse_site,
        dest="site",
        metavar="ADDRESS",
        help="address of a station's file, with {station} in place of its name",
    )
    station_group = parser.add_mutually_exclusive_group(required=True)
    station_group.add_argument("--stations", nargs="+", help="the station names")
    station_group.add_argument(
        "--catalog", help="text file with one station name on each line"
    )


def _run_report(options: argparse.Namespace) -> int:
    """Download and load the stations' files, then write and show the thirteen reports."""
    catalog = _load_catalog(options)
    try:
        store = load_and_report(
            catalog, fetch_downloads(catalog, options.site), path=options.store
        )
    except IncompleteLoadError as exc:
        logger.error("No reports were written: %s", exc)
        return EXIT_INCOMPLETE_LOAD
    for name, report_df in store.read_all().items():
        print(name)
        REPORTS[name].preview(report_df).show(
            REPORTS[name].preview_rows, truncate=False
        )
    logger.info("The whole reports are in %s", store.commits()[-1].folder)
    return 0


def _run_fetch(options: argparse.Namespace) -> int:
    """Download the stations' files into a table, with failures recorded in it."""
    downloads = fetch_downloads(_load_catalog(options), options.site)
    downloads.select(*DOWNLOADS_SCHEMA.names).write.parquet(options.result)
    if options.mirror:
        write_station_folder(downloads.filter("fetched"), options.mirror)
    if n_failed := downloads.filter("NOT fetched").count():
        logger.warning("%d download(s) failed; see the table's error column", n_failed)
    return 0


def _run_scan(options: argparse.Namespace) -> int:
    """Read a folder of station files into a table of numbered lines."""
    read_station_lines(_get_spark_session(), options.folder).write.parquet(
        options.result
    )
    return 0


def _list_jobs(_: argparse.Namespace) -> int:
    """List the jobs."""
    for name, job in get_all_jobs().items():
        print(
            f"{name:32} {inspect.getdoc(job)}{' [--store]' if _accepts_output_dir(job) else ''}"
        )
    return 0


def _run_job(options: argparse.Namespace) -> int:
    """Run one job on a folder of tables."""
    job = get_all_jobs()[options.job]
    if options.store and not _accepts_output_dir(job):
        logger.error("%s stores no tables; use --result to keep its rows", options.job)
        return EXIT_USAGE
    result = job(
        _get_spark_session(), options.data, *([options.store] if options.store else [])
    )
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(options.rows, truncate=False)
    return 0


def _parse_site(template: str) -> StationSite:
    try:
        return StationSite(template)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _load_catalog(options: argparse.Namespace) -> DataFrame:
    if options.stations:
        catalog = _get_spark_session().createDataFrame(
            [(name,) for name in options.stations], CATALOG_SCHEMA
        )
    else:
        catalog = (
            _get_spark_session()
            .read.text(options.catalog)
            .select(trim("value").alias("station"))
        )
    return catalog.filter(col("station") != "").distinct()


def _get_spark_session() -> SparkSession:
    """Get or create a session with ``spark-submit`` or default settings and the UI disabled."""
    return (
        SparkSession.builder.appName("gaugebook")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )


def _accepts_output_dir(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters
