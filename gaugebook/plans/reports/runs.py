"""End-to-end pipelines that write the thirteen standard reports as tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugebook.operators.reshape import create_empty_table
from gaugebook.plans.ingest.loads import load_downloads
from gaugebook.plans.ingest.status import (
    IncompleteLoadError,
    catalog_downloads,
    require_all_loaded,
)
from gaugebook.plans.reports.ordering import sort_by_station
from gaugebook.plans.reports.report_set import (
    REPORTS,
    stack_reports,
    build_stacked_previews,
    build_standard_reports,
)
from gaugebook.registry import job
from gaugebook.sources.tables import read_checked_table, read_observations, read_table
from gaugebook.storage.stores import TableStore
from gaugebook.workspace import make_run_path

logger = logging.getLogger(__name__)

REPORT_SCHEMAS = {name: spec.schema for name, spec in REPORTS.items()}


def publish_reports(observations: DataFrame, path: str) -> TableStore:
    """Write each report to its own table, overwriting all thirteen atomically."""
    reports = {
        name: sort_by_station(df) if REPORTS[name].stored_sorted else df
        for name, df in build_standard_reports(observations).items()
    }
    store = TableStore(observations.sparkSession, path, REPORT_SCHEMAS)
    store.overwrite(reports)
    return store


def load_and_report(catalog: DataFrame, *downloads: DataFrame, path: str) -> TableStore:
    """Load every catalog station from its first readable download, then publish the reports.

    Records, rejected lines and load status are always written to ``<path>/load``. Reports are
    written to ``<path>/reports`` only if every station loaded; otherwise
    :class:`IncompleteLoadError` is raised and existing reports are left unchanged.
    """
    selected_downloads = catalog_downloads(catalog, *downloads, spread=True)
    load_tables = load_downloads(selected_downloads, f"{path}/load").read_all()
    require_all_loaded(load_tables["status"])
    return publish_reports(load_tables["records"], f"{path}/reports")


@job
def station_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the catalog's station files and write the reports; return no rows if any station fails."""
    try:
        reports = load_and_report(
            read_table(spark, data_dir, "station_catalog"),
            read_table(spark, data_dir, "station_files"),
            read_table(spark, data_dir, "station_refetches"),
            path=output_dir or make_run_path(spark, "report-run"),
        ).read_all()
    except IncompleteLoadError as exc:
        logger.error("No reports were written: %s", exc)
        reports = {
            name: create_empty_table(spark, schema)
            for name, schema in REPORT_SCHEMAS.items()
        }
    return stack_reports(reports)


@job
def archive_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all thirteen reports from the stored observations, and return their union."""
    observations = read_checked_table(spark, data_dir, "observations")
    store = publish_reports(observations, output_dir or make_run_path(spark, "reports"))
    return stack_reports(store.read_all())


@job
def report_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 or 40 rows of each of the thirteen reports as a preview."""
    return build_stacked_previews(
        build_standard_reports(read_observations(spark, data_dir))
    )
