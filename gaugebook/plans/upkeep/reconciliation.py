"""Reconcile a new load against the archive before merging them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if

from gaugebook.operators.joins import lookup_join
from gaugebook.plans.ingest.loads import union_loads
from gaugebook.plans.ingest.parsing import extract_download_records, is_readable
from gaugebook.registry import job
from gaugebook.schemas import RECORD_COLUMNS, STATION_MONTH
from gaugebook.sources.tables import read_for_parsing, read_observations
from gaugebook.workspace import materialize


def compute_archive_overlap(downloads: DataFrame, archive: DataFrame) -> DataFrame:
    """Count new, confirmed and contradicted months for each station with downloaded records.

    A month is *new* if it is missing from the archive, *confirmed* if the archive contains all of
    its downloaded records, and *contradicted* otherwise.
    """
    stations = materialize(downloads.filter(is_readable()).select("station"))
    loads = {
        "archive": lookup_join(archive, stations, ["station"], "left_semi"),
        "download": extract_download_records(downloads),
    }
    in_archive = col("archive")
    has_unmatched_records = col("differs")
    return (
        union_loads(loads)
        .groupBy(*RECORD_COLUMNS)
        .agg(*[bool_or(col("source") == source).alias(source) for source in loads])
        .groupBy(*STATION_MONTH)
        .agg(
            *[bool_or(source).alias(source) for source in loads],
            bool_or(~in_archive).alias("differs"),
        )
        .filter("download")
        .groupBy("station")
        .agg(
            count_if(~in_archive).alias("new_months"),
            count_if(~has_unmatched_records).alias("confirmed_months"),
            count_if(in_archive & has_unmatched_records).alias("contradicted_months"),
        )
    )


@job
def load_archive_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months in each station file that are new to, confirm or contradict the archive."""
    downloads = read_for_parsing(spark, data_dir, "station_files")
    return compute_archive_overlap(downloads, read_observations(spark, data_dir))
