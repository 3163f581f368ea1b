"""The thirteen standard reports, computed together.

Run one by one they would scan the records some twenty times. Together they scan them twice: for
each station's coverage and six extremes, and for the rows that hold one of those.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, map_from_arrays, row_number
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from gaugebook.operators.extremes import (
    Direction,
    max_and_min_extremes,
    match_extreme_rows,
    extreme_rows,
)
from gaugebook.operators.reshape import union_all
from gaugebook.plans.reports.coverage import (
    find_stations_with_most_records,
    compute_station_coverage,
)
from gaugebook.plans.reports.ordering import sort_by_station
from gaugebook.plans.reports.ranges import REPORTED_MEASURES, select_reported_values
from gaugebook.schemas import (
    OBSERVATIONS_SCHEMA,
    RAIN_AND_SUN,
    STATION_MONTH,
    conform_to_schema,
    required_fields,
)
from gaugebook.workspace import materialize, materialize_as_parquet


@dataclass(frozen=True)
class ReportSpec:
    """How a report is stored and shown. ``columns`` are those that follow ``station``."""

    columns: Mapping[str, DataType]
    preview_rows: int
    headings: Mapping[str, str] = field(default_factory=dict)
    stored_sorted: bool = False

    @property
    def schema(self) -> StructType:
        return StructType(required_fields(station=StringType(), **self.columns))

    def preview(self, rows: DataFrame) -> DataFrame:
        """The first rows of the report, under the column headings meant for reading."""
        return (
            sort_by_station(rows)
            .limit(self.preview_rows)
            .withColumnsRenamed(self.headings)
        )


_COUNT_COLUMNS = {"measures": LongType()}
_ONLINE_SINCE_COLUMNS = {"online_since": IntegerType(), "measures": LongType()}
_MAY_COLUMNS = {"year": IntegerType(), "average_temp": DoubleType()}
_RAIN_COLUMNS = {"year": IntegerType(), "month": IntegerType(), "rain": DoubleType()}
_SUN_COLUMNS = {"year": IntegerType(), "month": IntegerType(), "sun": DoubleType()}

# The reports in display order, with their display limits and column headings.
REPORTS = {
    "station_measure_counts": ReportSpec(_COUNT_COLUMNS, 20),
    "longest_running_stations": ReportSpec(
        _COUNT_COLUMNS, 20, {"measures": "No of Measures"}
    ),
    "station_online_since": ReportSpec(
        _ONLINE_SINCE_COLUMNS,
        40,
        {"online_since": "Online Since", "measures": "No Of Measures"},
        stored_sorted=True,
    ),
    "may_warmest_years": ReportSpec(
        _MAY_COLUMNS, 40, {"average_temp": "Average Temp"}, stored_sorted=True
    ),
    "may_coldest_years": ReportSpec(
        _MAY_COLUMNS, 40, {"average_temp": "Average Temp"}, stored_sorted=True
    ),
    "max_rain_overall": ReportSpec(_RAIN_COLUMNS, 20, {"rain": "Maximum Rain"}),
    "min_rain_overall": ReportSpec(_RAIN_COLUMNS, 20, {"rain": "Minimum Rain"}),
    "max_rain_per_station": ReportSpec(_RAIN_COLUMNS, 40, {"rain": "Maximum Rain"}),
    "min_rain_per_station": ReportSpec(_RAIN_COLUMNS, 40, {"rain": "Minimum Rain"}),
    "max_sun_overall": ReportSpec(_SUN_COLUMNS, 20, {"sun": "Best Sunshine"}),
    "min_sun_overall": ReportSpec(_SUN_COLUMNS, 20, {"sun": "Worst Sunshine"}),
    "max_sun_per_station": ReportSpec(
        _SUN_COLUMNS, 40, {"sun": "Best Sunshine"}, stored_sorted=True
    ),
    "min_sun_per_station": ReportSpec(
        _SUN_COLUMNS, 40, {"sun": "Worst Sunshine"}, stored_sorted=True
    ),
}

# Where the reports' own columns go when all of them are stacked into one table.
_STACKED_NAMES = {
    "online_since": "year",
    "average_temp": "value",
    "rain": "value",
    "sun": "value",
}
_STACKED_TYPES = {
    "year": "int",
    "month": "int",
    "value": "double",
    "measures": "bigint",
}


def build_standard_reports(observations: DataFrame) -> dict[str, DataFrame]:
    """All thirteen reports by name, unsorted.

    The records are read before this returns, so the reports agree with each other whenever they
    are used.
    """
    values = select_reported_values(
        conform_to_schema(observations, OBSERVATIONS_SCHEMA)
    )
    extremes = max_and_min_extremes(*REPORTED_MEASURES)
    stations = materialize(
        compute_station_coverage(values, *[each.aggregate() for each in extremes])
    )
    coverage = stations.select("station", "online_since", "measures")
    holders = materialize_as_parquet(
        match_extreme_rows(values, stations, extremes, by=["station"]).hint("rebalance")
    )

    def holding(measure: str, direction: Direction) -> DataFrame:
        wanted = holders.filter(
            f"measure = '{measure}' AND direction = '{direction.value}'"
        )
        return wanted.selectExpr(*STATION_MONTH, f"value AS {measure}")

    def may_years(direction: Direction) -> DataFrame:
        years = holding("may_temp", direction).drop("month").distinct()
        return years.withColumnRenamed("may_temp", "average_temp")

    reports = {
        "station_measure_counts": coverage.select("station", "measures"),
        "longest_running_stations": find_stations_with_most_records(coverage),
        "station_online_since": coverage,
        "may_warmest_years": may_years(Direction.MAX),
        "may_coldest_years": may_years(Direction.MIN),
    }
    for measure in RAIN_AND_SUN:
        for direction in Direction:
            per_station = holding(measure, direction)
            # An extreme over all stations is also an extreme of its own station.
            overall = extreme_rows(per_station, measure, direction)
            reports[f"{direction.value}_{measure}_per_station"] = per_station
            reports[f"{direction.value}_{measure}_overall"] = overall
    return {name: reports[name] for name in REPORTS}


def stack_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Several reports as one table: ``report, station, year, month, value, measures``."""

    def stacked(name: str, rows: DataFrame) -> DataFrame:
        source = {_STACKED_NAMES.get(column, column): column for column in rows.columns}
        values = [
            f"CAST({source.get(column, 'NULL')} AS {kind}) AS {column}"
            for column, kind in _STACKED_TYPES.items()
        ]
        return rows.selectExpr(f"'{name}' AS report", "station", *values)

    return union_all(stacked(name, rows) for name, rows in reports.items())


def build_stacked_previews(reports: Mapping[str, DataFrame]) -> DataFrame:
    """The stacked reports, cut to their display limits, with each row's ``position`` from 1."""
    limits = {name: REPORTS[name].preview_rows for name in reports}
    own_limit = map_from_arrays(lit(list(limits)), lit(list(limits.values())))
    in_order = Window.partitionBy("report").orderBy(*STATION_MONTH)
    position = col("position")
    return (
        stack_reports(reports)
        .withColumn("position", row_number().over(in_order))
        # The constant bound lets each task keep just its first rows before the shuffle.
        .filter(position <= max(limits.values()))
        .filter(position <= own_limit[col("report")])
        .select("report", "position", "station", *_STACKED_TYPES)
    )
