"""Extreme events per station: record highs, severe winters, dry spells and extreme rainfall."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    stddev,
    when,
)

from gaugebook.functions.months import ALL_MONTHS_MASK, is_calendar_month, month_mask
from gaugebook.functions.readings import has_valid_readings, readings
from gaugebook.operators.extremes import Direction, extremes_of_small_groups
from gaugebook.operators.reshape import explode_variants
from gaugebook.operators.spans import build_span_columns, find_month_runs
from gaugebook.operators.year_grid import build_year_grid
from gaugebook.registry import job
from gaugebook.sources.tables import read_observations

RECORD_MEASURES = ("max_temp", "rain", "sun")
DECEMBER = 12
WINTER_MONTHS = (DECEMBER, 1, 2)
DRY_MONTH_MM = 30.0
RETURN_PERIODS = (10, 50, 100)
MIN_YEARS_FOR_RETURN_LEVELS = 10
EULER_MASCHERONI = 0.5772156649


def find_record_breaking_months(
    observations: DataFrame, measures: Sequence[str] = RECORD_MEASURES
) -> DataFrame:
    """Return the months whose maximum reading set a station record, with the previous record.

    Ties and a station's first value do not count as new records. Only years whose maximum exceeds
    that of all prior years are exploded into months.
    """
    prior_years_window = (
        Window.partitionBy("station", "measure")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_months = F.slice("monthly", 1, col("index"))
    return (
        build_year_grid(observations, "max", **readings(*measures))
        .unpivot(["station", "year"], list(measures), "measure", "monthly")
        .withColumn("peak", array_max("monthly"))
        .filter(isnotnull("peak"))
        .withColumn("standing", F.max("peak").over(prior_years_window))
        .filter(isnull("standing") | (col("peak") > col("standing")))
        .select("*", posexplode("monthly").alias("index", "value"))
        .select(
            "station",
            "measure",
            "year",
            (col("index") + 1).alias("month"),
            "value",
            greatest("standing", array_max(prior_months)).alias("previous_record"),
        )
        .filter(col("value") > col("previous_record"))
    )


def compute_winter_frost_days(observations: DataFrame) -> DataFrame:
    """Compute total ``frost_days`` for each winter with December, January and February readings.

    ``winter_year`` is the year of the winter's January. Each month contributes its maximum reading.
    """
    month = col("month")
    winter_year = col("year").cast("bigint") + (month == DECEMBER).cast("int")
    frost_days = col("air_frost").cast("bigint")
    december, january, february = (
        F.max(when(month == m, frost_days)) for m in WINTER_MONTHS
    )
    return (
        observations.filter(
            month.isin(*WINTER_MONTHS) & has_valid_readings("air_frost")
        )
        .groupBy("station", winter_year.alias("winter_year"))
        .agg((december + january + february).alias("frost_days"))
        .filter(isnotnull("frost_days"))
        .withColumn("winter_year", col("winter_year").cast("int"))
    )


def find_dry_spells(
    observations: DataFrame, threshold_mm: float = DRY_MONTH_MM
) -> DataFrame:
    """Find every maximal run of months whose rain readings are all below ``threshold_mm``.

    A month without a rain reading ends a spell.
    """
    wet_mask = month_mask(col("rain") >= threshold_mm)
    station_years = (
        observations.filter(is_calendar_month() & has_valid_readings("rain"))
        .groupBy("station", "year")
        .agg((month_mask() - wet_mask).alias("dry"))
    )
    return find_month_runs(station_years, "dry").select(
        "station", *build_span_columns(col("first"), col("last"))
    )


def compute_return_levels(
    observations: DataFrame,
    return_periods: Sequence[int] = RETURN_PERIODS,
    min_years: int = MIN_YEARS_FOR_RETURN_LEVELS,
) -> DataFrame:
    """Estimate each station's monthly rainfall return levels for ``return_periods``, in years.

    Fits a Gumbel distribution to the wettest month of each complete year by the method of moments.
    """

    def compute_frequency_factor(period: int) -> float:
        return (
            -math.sqrt(6)
            / math.pi
            * (EULER_MASCHERONI + math.log(-math.log(1 - 1 / period)))
        )

    annual_max_stats = (
        observations.filter(is_calendar_month() & has_valid_readings("rain"))
        .groupBy("station", "year")
        .agg(month_mask().alias("present"), F.max("rain").alias("peak"))
        .filter(col("present") == ALL_MONTHS_MASK)
        .groupBy("station")
        .agg(
            count("*").alias("n"),
            avg("peak").alias("mean"),
            stddev("peak").alias("sigma"),
        )
        .filter(col("n") >= min_years)
    )
    return_levels = (
        {
            "return_period": lit(period),
            "years": col("n").cast("int"),
            "level": col("mean") + col("sigma") * compute_frequency_factor(period),
        }
        for period in return_periods
    )
    return explode_variants(annual_max_stats, ["station"], return_levels)


@job
def record_breaking_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months that broke each station's maximum temperature, rain and sunshine records."""
    return find_record_breaking_months(read_observations(spark, data_dir))


@job
def frostiest_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's winter with the most days of air frost, including ties."""
    winters = compute_winter_frost_days(read_observations(spark, data_dir))
    return extremes_of_small_groups(
        winters, "frost_days", Direction.MAX, by=["station"]
    )


@job
def longest_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's longest run of months with under 30 mm of rain, including ties."""
    spells = find_dry_spells(read_observations(spark, data_dir))
    return extremes_of_small_groups(spells, "months", Direction.MAX, by=["station"])


@job
def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's 10-, 50- and 100-year return levels for monthly rainfall."""
    return compute_return_levels(read_observations(spark, data_dir))
