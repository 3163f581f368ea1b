"""Find stations with a similar yearly temperature cycle."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, forall, isnotnull, rint, transform

from gaugebook.functions.months import (
    MONTHS_PER_YEAR,
    aggregate_by_month,
    is_calendar_month,
)
from gaugebook.functions.readings import has_both_temps, midpoint_temp
from gaugebook.functions.vectors import dot, matrix_literal
from gaugebook.operators.neighbors import BOX_SIZE, find_nearest_neighbors
from gaugebook.operators.reshape import with_columns_evaluated_once
from gaugebook.registry import job
from gaugebook.sources.tables import read_observations
from gaugebook.workspace import materialize

SEARCH_SLACK = 1.5
# Identical cycles can differ by floating-point error, depending on summation order.
# Quantizing the coordinates makes them compare equal.
_STEPS_PER_DEGREE = 1e9


def compute_yearly_cycles(observations: DataFrame, **measures: Column) -> DataFrame:
    """Compute the twelve calendar-month means of ``measures`` for each station that has them all."""
    return (
        observations.filter(is_calendar_month())
        .withColumns(measures)
        .groupBy("station")
        .agg(*[aggregate_by_month("avg", name) for name in measures])
        .filter(forall(concat(*measures), isnotnull))
    )


def to_harmonics(cycle: Column) -> Column:
    """Project twelve monthly values onto a Fourier basis: the mean and the annual harmonics.

    The basis is orthonormal, so distances are preserved. Most of the variance between stations
    is concentrated in a few coordinates, which the box-based neighbor search relies on.
    """
    angles = 2 * np.pi * np.arange(MONTHS_PER_YEAR) / MONTHS_PER_YEAR
    harmonics = [np.cos(n * angles) for n in range(7)] + [
        np.sin(n * angles) for n in range(1, 6)
    ]
    basis = matrix_literal(
        [harmonic / np.linalg.norm(harmonic) for harmonic in harmonics]
    )
    return transform(
        basis,
        lambda basis_vector: rint(dot(cycle, basis_vector) * _STEPS_PER_DEGREE)
        / _STEPS_PER_DEGREE,
    )


def find_similar_stations(
    observations: DataFrame,
    k: int = 5,
    slack: float = SEARCH_SLACK,
    box_size: int = BOX_SIZE,
) -> DataFrame:
    """Find each station's ``k`` nearest neighbors by yearly cycle of mean midpoint temperature.

    ``distance`` is Euclidean over the twelve months. A ``slack`` of 1 makes the search exact.
    """
    cycles = compute_yearly_cycles(
        observations.filter(has_both_temps()), temp=midpoint_temp()
    )
    points = with_columns_evaluated_once(cycles, vector=to_harmonics(col("temp")))
    points = points.selectExpr("station AS id", "vector")
    neighbors = find_nearest_neighbors(
        materialize(points), MONTHS_PER_YEAR, k, slack, box_size
    )
    return neighbors.withColumnRenamed("id", "station")


@job
def approx_similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five approximate nearest neighbors, for comparison and gap filling."""
    return find_similar_stations(read_observations(spark, data_dir))
