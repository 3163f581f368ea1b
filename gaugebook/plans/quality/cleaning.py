"""Clean stored observations by converting missing values to null and removing duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gaugebook.functions.readings import has_valid_readings, readings
from gaugebook.registry import job
from gaugebook.schemas import RAIN_AND_SUN, RECORD_COLUMNS, STATION_MONTH
from gaugebook.sizing import session_sized_for
from gaugebook.sources.tables import read_observations


def replace_missing_with_null(observations: DataFrame) -> DataFrame:
    """Replace each measure that is not a valid reading with null, keeping all rows."""
    return observations.withColumns(readings())


def unpivot_readings(
    observations: DataFrame, measures: Sequence[str] = RAIN_AND_SUN
) -> DataFrame:
    """Unpivot ``measures`` to one row per valid reading: ``station, year, month, measure, value``."""
    unpivoted = observations.unpivot(
        list(STATION_MONTH), list(measures), "measure", "value"
    )
    return unpivoted.filter(has_valid_readings("value"))


def deduplicate_with_counts(observations: DataFrame) -> DataFrame:
    """Deduplicate records and count their ``copies``, treating all missing values as equal."""
    return (
        replace_missing_with_null(observations)
        .groupBy(*RECORD_COLUMNS)
        .agg(count("*").alias("copies"))
    )


def find_duplicate_months(observations: DataFrame) -> DataFrame:
    """Find station-months with multiple rows, and flag those whose rows conflict.

    Deduplicating on the full record first distributes a skewed station-month across all tasks.
    """
    return (
        deduplicate_with_counts(observations)
        .groupBy(*STATION_MONTH)
        .agg(F.sum("copies").alias("n_rows"), count("*").alias("n_versions"))
        .filter(col("n_rows") > 1)
        .withColumn("conflicting", col("n_versions") > 1)
    )


def _read_for_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive with enough partitions for each task's distinct records to fit in memory."""
    return read_observations(
        session_sized_for(read_observations(spark, data_dir)), data_dir
    )


@job
def missing_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the missing-value sentinel with null so that it cannot distort statistics."""
    return replace_missing_with_null(read_observations(spark, data_dir))


@job
def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid rainfall and sunshine readings, one per row."""
    return unpivot_readings(read_observations(spark, data_dir))


@job
def distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated archive with an occurrence count for each record."""
    return deduplicate_with_counts(_read_for_deduplication(spark, data_dir))


@job
def conflicting_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List station-months recorded more than once, distinguishing exact duplicates from conflicts."""
    return find_duplicate_months(_read_for_deduplication(spark, data_dir))
