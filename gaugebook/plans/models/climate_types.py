"""Cluster stations into climate types by their yearly temperature and rainfall cycles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    percentile_approx,
    size,
    when,
    zip_with,
)

from gaugebook.functions.months import MONTHS_PER_YEAR
from gaugebook.functions.readings import midpoint_temp, reading_or_null
from gaugebook.functions.vectors import array_sum, elementwise, matrix_literal
from gaugebook.operators.kmeans import refine_clusters
from gaugebook.plans.models.similar_stations import compute_yearly_cycles
from gaugebook.registry import job
from gaugebook.sources.tables import read_observations
from gaugebook.storage.stores import publish_tables
from gaugebook.workspace import materialize, make_run_path

NUM_CLIMATE_TYPES = 6
_NUM_FEATURES = 2 * MONTHS_PER_YEAR
# A standard deviation this small is floating-point error in the means of a constant feature.
_SPREAD_TOLERANCE = 1e-10


def climate_types(observations: DataFrame, k: int = NUM_CLIMATE_TYPES) -> DataFrame:
    """Return ``station, cluster, temp, rain`` for stations with all twelve monthly means of both.

    The 24 means are standardized so that temperature and rainfall have equal weight. K-means is
    initialized with ``k`` quantile buckets of temperature, ordered from cold to warm.
    """
    cycles = materialize(
        compute_yearly_cycles(
            observations, temp=midpoint_temp(), rain=reading_or_null("rain")
        )
    )
    features = concat("temp", "rain")
    temp_sum = array_sum(col("temp"))
    stats = (
        cycles.select(features.alias("features"), temp_sum.alias("warmth"))
        .agg(
            elementwise("avg(features[{i}])", _NUM_FEATURES).alias("means"),
            elementwise("stddev_pop(features[{i}])", _NUM_FEATURES).alias("sigmas"),
            percentile_approx(
                "warmth", [bucket / k for bucket in range(1, k + 1)]
            ).alias("limits"),
        )
        .first()
    )

    def standardize(value: Column, params: Column) -> Column:
        mean, stddev = params[0], params[1]
        return when(stddev > _SPREAD_TOLERANCE, (value - mean) / stddev).otherwise(0.0)

    scaling_params = matrix_literal(list(zip(stats.means, stats.sigmas)))
    bucket_bounds = matrix_literal([stats.limits or []])[0]
    points = cycles.withColumns(
        {
            "vector": zip_with(features, scaling_params, standardize),
            "band": size(F.filter(bucket_bounds, lambda bound: bound < temp_sum)),
        }
    )
    clustered = refine_clusters(materialize(points), col("band"), k, _NUM_FEATURES)
    return clustered.select("station", "cluster", "temp", "rain")


def compute_cluster_profiles(assignments: DataFrame) -> DataFrame:
    """Compute the station count and mean yearly cycles of each :func:`climate_types` cluster."""
    return assignments.groupBy("cluster").agg(
        count("*").alias("stations"),
        elementwise("avg(temp[{i}])", MONTHS_PER_YEAR).alias("temp"),
        elementwise("avg(rain[{i}])", MONTHS_PER_YEAR).alias("rain"),
    )


@job
def station_climate_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each station one of six climate types, and store each type's size and mean profile."""
    assignments = climate_types(read_observations(spark, data_dir))
    tables = {
        "stations": assignments.select("station", "cluster"),
        "profiles": compute_cluster_profiles(assignments),
    }
    return publish_tables(
        tables, output_dir or make_run_path(spark, "climate-types")
    ).read("stations")
