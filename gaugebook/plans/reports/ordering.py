"""Sort order for report rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from gaugebook.schemas import STATION_MONTH


def sort_by_station(report: DataFrame) -> DataFrame:
    """Sort by station in code-point order, then by year and month if those columns are present.

    The input partition ID is the last sort key, so that skewed keys can be split across partitions.
    """
    sort_keys = [column for column in STATION_MONTH if column in report.columns]
    return report.orderBy(*sort_keys, spark_partition_id())
