"""Network-wide distributions and distinct counts, estimated from small mergeable sketches.

Exact results would require shuffling every reading or key into a small number of groups.
Sketches have a fixed size, so each task shuffles only a few of them instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from gaugebook.functions.months import is_calendar_month
from gaugebook.functions.readings import readings
from gaugebook.registry import job
from gaugebook.schemas import STATION_MONTH, required_fields
from gaugebook.sources.tables import read_observations
from gaugebook.storage.stores import TableStore
from gaugebook.workspace import make_run_path

QUANTILE_MEASURES = ("max_temp", "min_temp", "rain", "sun")
PERCENTILES = (1, 10, 50, 90, 99)

# A KLL sketch of this size has a normalized rank error below 0.0004 at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# Merge sketches in two stages so that no task receives one from every input partition.
MERGE_FAN_IN = 256
# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

YEARLY_SUMMARY_SCHEMA = StructType(
    required_fields(
        year=IntegerType(),
        n_rows=LongType(),
        stations=BinaryType(),
        station_months=BinaryType(),
    )
)


def compute_monthly_percentiles(
    observations: DataFrame,
    measures: Sequence[str] = QUANTILE_MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles per measure and calendar month across all stations and years.

    Each ``value`` is an observed reading, and ``readings`` is the exact count of readings.
    """
    sketches = (
        observations.filter(is_calendar_month())
        .withColumns(readings(*measures))
        .withColumn("merge_group", floor(spark_partition_id() / MERGE_FAN_IN))
        .groupBy("month", "merge_group")
        .agg(
            *[kll_sketch_agg_double(m, QUANTILE_SKETCH_SIZE).alias(m) for m in measures]
        )
        .unpivot("month", list(measures), "measure", "sketch")
        .groupBy("month", "measure")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in percentiles])
    )
    return (
        sketches.withColumn("readings", kll_sketch_get_n_double("sketch"))
        .filter(col("readings") > 0)
        .select(
            "month",
            "measure",
            "readings",
            posexplode(quantiles).alias("index", "value"),
        )
        .withColumn("percentile", get(lit(list(percentiles)), "index"))
        .select("month", "measure", "percentile", "readings", "value")
    )


def yearly_summaries(observations: DataFrame) -> DataFrame:
    """Compute the exact row count and HLL sketches of stations and station-months per year."""
    return observations.groupBy("year").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("station"), DISTINCT_SKETCH_BITS).alias("stations"),
        hll_sketch_agg(xxhash64(*STATION_MONTH), DISTINCT_SKETCH_BITS).alias(
            "station_months"
        ),
    )


def estimate_decade_counts(summaries: DataFrame) -> DataFrame:
    """Merge :func:`yearly_summaries` from one or more loads into per-decade count estimates."""
    decade = col("year") - pmod("year", lit(10))
    return summaries.groupBy(decade.alias("decade")).agg(
        F.sum("n_rows").alias("n_rows"),
        *[
            hll_sketch_estimate(hll_union_agg(sketch_column)).alias(sketch_column)
            for sketch_column in ("stations", "station_months")
        ],
    )


@job
def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentile thresholds for unusual readings in each calendar month."""
    return compute_monthly_percentiles(read_observations(spark, data_dir))


@job
def approx_station_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write yearly summaries and use them to estimate distinct station counts per decade."""
    path = output_dir or make_run_path(spark, "yearly-summaries")
    store = TableStore(spark, path, {"years": YEARLY_SUMMARY_SCHEMA})
    store.overwrite({"years": yearly_summaries(read_observations(spark, data_dir))})
    return estimate_decade_counts(store.read("years"))
