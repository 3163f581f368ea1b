"""Check records for impossible values that are not rejected during ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    explode,
    greatest,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from gaugebook.functions.months import is_calendar_month
from gaugebook.functions.readings import readings
from gaugebook.registry import job
from gaugebook.schemas import OBSERVATIONS_SCHEMA, STATION_MONTH, extend_schema
from gaugebook.sources.tables import read_observations
from gaugebook.storage.stores import TableStore
from gaugebook.workspace import make_run_path

MAX_DAYS_IN_MONTH = 31
VALIDATION_SCHEMAS = {
    "clean": OBSERVATIONS_SCHEMA,
    "quarantine": extend_schema(OBSERVATIONS_SCHEMA, rules=ArrayType(StringType())),
}


def rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. Missing values never fail a comparison rule."""
    reading_cols = readings()
    return {
        "bad_month": ~is_calendar_month(),
        "temps_swapped": reading_cols["max_temp"] < reading_cols["min_temp"],
        "bad_frost": ~reading_cols["air_frost"].between(0, MAX_DAYS_IN_MONTH),
        "negative_rain": reading_cols["rain"] < 0,
        "negative_sun": reading_cols["sun"] < 0,
        "no_readings": coalesce(*reading_cols.values()).isNull(),
    }


def split_by_rules(observations: DataFrame) -> dict[str, DataFrame]:
    """Split rows, unchanged, into ``clean`` and ``quarantine``, which adds the failed ``rules``."""
    checks = rules()
    is_invalid = greatest(lit(False), *checks.values())
    violations = array_compact(
        array(*[when(failed, rule) for rule, failed in checks.items()])
    )
    return {
        "clean": observations.filter(~is_invalid),
        "quarantine": observations.filter(is_invalid)
        .withColumn("rules", violations)
        .hint("rebalance"),
    }


def validate(observations: DataFrame, path: str) -> TableStore:
    """Validate the observations and overwrite the clean and quarantine tables together."""
    store = TableStore(observations.sparkSession, path, VALIDATION_SCHEMAS)
    store.overwrite(split_by_rules(observations))
    return store


@job
def validate_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the archive into clean and quarantine tables, and return one row per rule violation."""
    path = output_dir or make_run_path(spark, "validation")
    quarantine = validate(read_observations(spark, data_dir), path).read("quarantine")
    return quarantine.select(*STATION_MONTH, explode("rules").alias("rule"))
