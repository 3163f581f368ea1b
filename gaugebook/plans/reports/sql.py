"""DuckDB reference queries that reproduce the report jobs' results from the same tables."""

from gaugebook.functions.sql import (
    CALENDAR_RECORDS,
    DIRECTIONS,
    RECORDS,
    SPAN_COLUMNS,
    unpivot_measures,
)
from gaugebook.plans.ingest.sql import LOAD_GATE, RESUME_FAILED_LOAD

_MAY_TEMP = "CASE WHEN month = 5 THEN (max_temp + min_temp) / 2 END"
_WITH_MAY_TEMP = f"(SELECT *, {_MAY_TEMP} AS may_temp FROM {RECORDS})"


def _coverage_sql(records: str = RECORDS) -> str:
    return f"""
        SELECT station, min(year) AS online_since, count(*) AS measures
        FROM {records} GROUP BY station"""


def _longest_running_sql(records: str = RECORDS) -> str:
    return f"""
        SELECT station, measures FROM ({_coverage_sql(records)})
        QUALIFY measures = max(measures) OVER ()"""


def _extreme_may_years_sql(agg_func: str, records: str = RECORDS) -> str:
    return f"""
        SELECT DISTINCT station, year, {_MAY_TEMP} AS average_temp FROM {records}
        QUALIFY average_temp = {agg_func}(average_temp) OVER (PARTITION BY station)"""


def _extreme_months_sql(
    agg_func: str, measure: str, scope: str, records: str = RECORDS
) -> str:
    window = "PARTITION BY station" if scope == "per_station" else ""
    return f"""
        SELECT station, year, month, {measure} FROM {records}
        QUALIFY {measure} = {agg_func}({measure}) OVER ({window})"""


def _all_reports_sql(records: str) -> str:
    month_reports_sql = " UNION ALL ".join(
        f"SELECT '{agg_func}_{measure}_{scope}', *, NULL"
        f" FROM ({_extreme_months_sql(agg_func, measure, scope, 'records')})"
        for agg_func in ("max", "min")
        for measure in ("rain", "sun")
        for scope in ("overall", "per_station")
    )
    return f"""
        WITH records AS MATERIALIZED {records}
        SELECT 'station_measure_counts' AS report, station, NULL::INT AS year, NULL::INT AS month,
               NULL::DOUBLE AS value, measures
        FROM ({_coverage_sql("records")})
        UNION ALL
        SELECT 'longest_running_stations', station, NULL, NULL, NULL, measures
        FROM ({_longest_running_sql("records")})
        UNION ALL
        SELECT 'station_online_since', station, online_since, NULL, NULL, measures
        FROM ({_coverage_sql("records")})
        UNION ALL
        SELECT 'may_warmest_years', station, year, NULL, average_temp, NULL
        FROM ({_extreme_may_years_sql("max", "records")})
        UNION ALL
        SELECT 'may_coldest_years', station, year, NULL, average_temp, NULL
        FROM ({_extreme_may_years_sql("min", "records")})
        UNION ALL {month_reports_sql}"""


def _extreme_with_year_sql(alias: str, agg_func: str, measure: str) -> str:
    order = "DESC" if agg_func == "max" else "ASC"
    return f"""
        {agg_func}({measure}) AS {alias},
        first(year ORDER BY {measure} {order}, year DESC) FILTER ({measure} IS NOT NULL)
          AS {alias}_year"""


STATION_MEASURE_COUNTS = f"SELECT station, measures FROM ({_coverage_sql()})"
LONGEST_RUNNING_STATIONS = _longest_running_sql()
STATION_ONLINE_SINCE = _coverage_sql()
MAY_WARMEST_YEARS = _extreme_may_years_sql("max")
MAY_COLDEST_YEARS = _extreme_may_years_sql("min")
MAX_RAIN_OVERALL = _extreme_months_sql("max", "rain", "overall")
MIN_RAIN_OVERALL = _extreme_months_sql("min", "rain", "overall")
MAX_RAIN_PER_STATION = _extreme_months_sql("max", "rain", "per_station")
MIN_RAIN_PER_STATION = _extreme_months_sql("min", "rain", "per_station")
MAX_SUN_OVERALL = _extreme_months_sql("max", "sun", "overall")
MIN_SUN_OVERALL = _extreme_months_sql("min", "sun", "overall")
MAX_SUN_PER_STATION = _extreme_months_sql("max", "sun", "per_station")
MIN_SUN_PER_STATION = _extreme_months_sql("min", "sun", "per_station")

ARCHIVE_REPORT_RUN = _all_reports_sql(RECORDS)

STATION_REPORT_RUN = _all_reports_sql(f"""(SELECT * FROM ({RESUME_FAILED_LOAD})
         WHERE (SELECT ok FROM ({LOAD_GATE}) WHERE stage = 'retried'))""")

REPORT_PREVIEWS = f"""
    SELECT report,
           (row_number() OVER (PARTITION BY report ORDER BY station, year, month))::INT AS position,
           station, year, month, value, measures
    FROM ({ARCHIVE_REPORT_RUN})
    QUALIFY position <= CASE WHEN report IN ('station_measure_counts', 'longest_running_stations')
                               OR report LIKE '%overall' THEN 20 ELSE 40 END"""

OBSERVATIONS_WITH_STATION_COUNT = """
    SELECT *, count(*) OVER (PARTITION BY station) AS measures FROM observations"""

NETWORK_SIZE_BY_YEAR = """
    WITH lives AS (
        SELECT min(year) AS opened, max(year) AS closed FROM observations GROUP BY station)
    SELECT year, reporting,
           (SELECT count(*) FROM lives WHERE opened = year) AS started,
           (SELECT count(*) FROM lives WHERE closed = year) AS ended,
           (SELECT count(*) FROM lives WHERE opened <= year) AS started_so_far
    FROM (SELECT year, count(DISTINCT station) AS reporting FROM observations GROUP BY year)"""

STATION_COMPLETENESS = f"""
    WITH months AS (
        SELECT *, month_index - dense_rank() OVER (PARTITION BY station ORDER BY month_index) AS run
        FROM {CALENDAR_RECORDS}),
    runs AS (SELECT station, run, count(DISTINCT month_index) AS length FROM months GROUP BY ALL)
    SELECT station, max(month_index) - min(month_index) + 1 AS span_months,
           count(DISTINCT month_index) AS months_present,
           count(DISTINCT month_index) FILTER (midpoint IS NOT NULL) AS temp_months,
           count(DISTINCT month_index) FILTER (rain IS NOT NULL) AS rain_months,
           count(DISTINCT month_index) FILTER (sun IS NOT NULL) AS sun_months,
           max(length) AS longest_run
    FROM months JOIN runs USING (station, run) GROUP BY station"""

STATION_COVERAGE_GAPS = f"""
    SELECT station, {SPAN_COLUMNS}
    FROM (SELECT station, month_index + 1 AS first_index,
                 lead(month_index) OVER (PARTITION BY station ORDER BY month_index) - 1
                   AS last_index
          FROM {CALENDAR_RECORDS})
    WHERE last_index >= first_index"""

MAY_MIDPOINT_TEMPS = f"""
    SELECT station, year, may_temp AS temp FROM {_WITH_MAY_TEMP} WHERE may_temp IS NOT NULL"""

MAY_RECORD_YEARS_TALLY = f"""
    SELECT year, stations,
           (SELECT count(*) FROM ({MAY_WARMEST_YEARS}) w WHERE w.year = years.year) AS warmest,
           (SELECT count(*) FROM ({MAY_COLDEST_YEARS}) c WHERE c.year = years.year) AS coldest
    FROM (SELECT year, count(DISTINCT station) AS stations
          FROM ({MAY_MIDPOINT_TEMPS}) GROUP BY year) years"""

CALENDAR_MONTH_TEMP_RECORDS = f"""
    SELECT DISTINCT station, month, if(sign = 1, 'warmest', 'coldest') AS kind, year,
           midpoint AS average_temp
    FROM {CALENDAR_RECORDS}, {DIRECTIONS}
    QUALIFY sign * midpoint = max(sign * midpoint) OVER (PARTITION BY station, month, sign)"""

STATION_MAXIMA_KEEP_MISSING = f"""
    SELECT measure, station, year, month, value FROM {unpivot_measures(RECORDS, "rain", "sun")}
    QUALIFY value IS NOT DISTINCT FROM max(value) OVER (PARTITION BY station, measure)"""

YEARLY_EXTREME_MONTHS = f"""
    SELECT year, measure, direction, station, month, value
    FROM {unpivot_measures(RECORDS, "rain", "sun")}, {DIRECTIONS}
    QUALIFY sign * value = max(sign * value) OVER (PARTITION BY year, measure, direction)"""

TOP_WETTEST_MONTHS = f"""
    SELECT station, year, month, rain,
           (rank() OVER (PARTITION BY station ORDER BY rain DESC))::INT AS rain_rank
    FROM {RECORDS} WHERE rain IS NOT NULL QUALIFY rain_rank <= 10"""

MEASURE_RANGES_OVERALL = f"""
    SELECT 'rain' AS measure, count(rain) AS readings, min(rain) AS lowest, max(rain) AS highest
    FROM {RECORDS}
    UNION ALL
    SELECT 'sun', count(sun), min(sun), max(sun) FROM {RECORDS}"""

MEASURE_RANGES_PER_STATION = f"""
    SELECT station, measure, count(value) AS readings, min(value) AS lowest, max(value) AS highest
    FROM {unpivot_measures(_WITH_MAY_TEMP, "rain", "sun", "may_temp")} GROUP BY station, measure"""

STATION_FACT_SHEET = f"""
    SELECT station, count(*) AS measures, min(year) AS first_year, max(year) AS last_year,
           {_extreme_with_year_sql("max_rain", "max", "rain")},
           {_extreme_with_year_sql("min_rain", "min", "rain")},
           {_extreme_with_year_sql("max_sun", "max", "sun")},
           {_extreme_with_year_sql("min_sun", "min", "sun")},
           {_extreme_with_year_sql("warmest_may", "max", "may_temp")},
           {_extreme_with_year_sql("coldest_may", "min", "may_temp")}
    FROM {_WITH_MAY_TEMP} GROUP BY station"""
