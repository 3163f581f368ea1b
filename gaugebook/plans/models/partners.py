"""Anomaly series and partner (reference station) selection for month-by-month comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    flatten,
    forall,
    get,
    isnotnull,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from gaugebook.functions.months import MONTHS_PER_YEAR
from gaugebook.functions.vectors import elementwise
from gaugebook.operators.joins import Join
from gaugebook.operators.neighbors import BOX_SIZE, find_nearest_neighbors
from gaugebook.operators.reshape import with_columns_evaluated_once
from gaugebook.plans.models.similar_stations import to_harmonics
from gaugebook.workspace import materialize, materialize_as_parquet

NUM_PARTNERS = 7
MIN_YEARS = 4
# An anomaly of more than this many degrees is treated as a data entry error.
MAX_PLAUSIBLE_ANOMALY = 8.0
# Partners must overlap in time: starting or ending this many months apart counts as one degree.
_MONTHS_PER_DEGREE = 24


def is_plausible(temp: Column, climatology: Column) -> Column:
    """Check that ``temp`` is within ``MAX_PLAUSIBLE_ANOMALY`` degrees of ``climatology``."""
    return F.abs(temp - climatology) <= MAX_PLAUSIBLE_ANOMALY


def build_anomaly_series(grid: DataFrame) -> DataFrame:
    """Build one anomaly series per station from the output of ``build_temp_grid``.

    Only stations with at least ``MIN_YEARS`` years and data for every calendar month are included.
    ``cycle`` is the climatology: the median temperature for each calendar month. ``series`` holds
    the month index of each year's January as ``starts``, and twelve anomalies per year as
    ``values``. Array sizes are bounded by the years covered, regardless of the station's row count.
    """
    year_start = col("year").cast("bigint") * MONTHS_PER_YEAR
    stations = (
        grid.repartition("station")
        .groupBy("station")
        .agg(collect_list(struct(year_start.alias("start"), "temp")).alias("years"))
        .filter(size("years") >= MIN_YEARS)
    )
    temps_by_month = elementwise(
        "array_compact(transform(years, y -> y.temp[{i}]))", MONTHS_PER_YEAR
    )
    cycle = transform(
        transform(temps_by_month, lambda temps: sort_array(temps)), _sorted_array_median
    )

    def compute_anomaly(temp: Column, climatology: Column) -> Column:
        return when(is_plausible(temp, climatology), temp - climatology).cast("float")

    anomalies = transform(
        "years.temp", lambda temps: zip_with(temps, "cycle", compute_anomaly)
    )
    series = struct(
        col("years.start").alias("starts"), flatten(anomalies).alias("values")
    )
    return materialize_as_parquet(
        with_columns_evaluated_once(
            stations.withColumn("years", sort_array("years")), cycle=cycle
        )
        .filter(forall("cycle", isnotnull))
        .select("station", "cycle", series.alias("series"))
    )


def find_partner_pairs(
    series: DataFrame, n_partners: int = NUM_PARTNERS, box_size: int = BOX_SIZE
) -> DataFrame:
    """Return ``station, partner`` pairs of nearest neighbors by yearly cycle and operating period.

    The search is exact, so the result does not depend on ``box_size``.
    """
    first_month = array_min("series.starts")
    last_month = array_max("series.starts") + MONTHS_PER_YEAR - 1
    period_features = [
        first_month / _MONTHS_PER_DEGREE,
        last_month / _MONTHS_PER_DEGREE,
    ]
    vector = concat(to_harmonics(col("cycle")), array(*period_features))
    points = materialize(
        series.select(col("station").alias("id"), vector.alias("vector"))
    )
    dimensions = MONTHS_PER_YEAR + len(period_features)
    neighbors = find_nearest_neighbors(
        points, dimensions, n_partners, slack=1, box_size=box_size
    )
    return materialize(neighbors.selectExpr("id AS station", "neighbor AS partner"))


def with_partner_series(
    stations: DataFrame, pairs: DataFrame, series: DataFrame, join_fn: Join
) -> DataFrame:
    """Return the ``stations`` present in ``pairs``, with their partners' series in ``partner_series``.

    One station can be the partner of many others, so ``join_fn`` must handle key skew.
    """
    return (
        join_fn(
            pairs,
            series.selectExpr("station AS partner", "series"),
            ["partner"],
            "inner",
        )
        .repartition("station")
        .groupBy("station")
        .agg(collect_list("series").alias("partner_series"))
        .join(stations, "station")
    )


def _sorted_array_median(ordered: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    lower_idx = shiftright(size(ordered) - 1, 1)
    upper_idx = shiftright(size(ordered), 1)
    return (get(ordered, lower_idx) + get(ordered, upper_idx)) / 2
