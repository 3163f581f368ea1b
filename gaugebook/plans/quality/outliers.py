"""Detect temperatures that are physically plausible but statistical outliers for their station."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions.months import is_calendar_month
from gaugebook.functions.readings import has_valid_readings
from gaugebook.operators.clipping import SigmaClipper
from gaugebook.registry import job
from gaugebook.schemas import STATION_MONTH
from gaugebook.sources.tables import read_observations


def find_seasonal_outliers(
    observations: DataFrame, measure: str = "max_temp"
) -> DataFrame:
    """Return the readings removed by three-sigma clipping per station and calendar month.

    Clipping is iterative because a gross error inflates the standard deviation enough to mask
    smaller ones. ``removed_in`` is the iteration that removed the reading, from 1 to at most 10.
    """
    valid_df = observations.filter(is_calendar_month() & has_valid_readings(measure))
    clipper = SigmaClipper(measure, by=["station", "month"])
    return clipper.removed_rows(valid_df.select(*STATION_MONTH, measure))


@job
def clipped_temp_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find maximum temperatures that are outliers for their station and calendar month."""
    return find_seasonal_outliers(read_observations(spark, data_dir))
