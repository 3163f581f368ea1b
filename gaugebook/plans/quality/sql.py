"""DuckDB reference queries that reproduce the quality jobs' results from the same tables."""

from gaugebook.functions.sql import (
    CALENDAR_RECORDS,
    MEASURE_LIST,
    RECORDS,
    SPAN_COLUMNS,
    unpivot_measures,
)

MISSING_TO_NULL = f"SELECT * FROM {RECORDS}"

VALID_READINGS = f"""
    SELECT station, year, month, measure, value
    FROM {unpivot_measures(RECORDS, "rain", "sun")} WHERE value IS NOT NULL"""

DISTINCT_OBSERVATIONS = f"SELECT *, count(*) AS copies FROM {RECORDS} GROUP BY ALL"

CONFLICTING_STATION_MONTHS = f"""
    SELECT station, year, month, count(*) AS n_rows,
           count(DISTINCT ({MEASURE_LIST})) AS n_versions, n_versions > 1 AS conflicting
    FROM {RECORDS} GROUP BY station, year, month HAVING n_rows > 1"""

VALIDATE_OBSERVATIONS = f"""
    SELECT * FROM (
        SELECT station, year, month,
               unnest([CASE WHEN month < 1 OR month > 12 THEN 'bad_month' END,
                       CASE WHEN max_temp < min_temp THEN 'temps_swapped' END,
                       CASE WHEN air_frost < 0 OR air_frost > 31 THEN 'bad_frost' END,
                       CASE WHEN rain < 0 THEN 'negative_rain' END,
                       CASE WHEN sun < 0 THEN 'negative_sun' END,
                       CASE WHEN list_count([{MEASURE_LIST}]) = 0 THEN 'no_readings' END]) AS rule
        FROM {RECORDS})
    WHERE rule IS NOT NULL"""

_CLIPPING_PASSES = ",".join(
    f"""
    pass_{iteration} AS (
        SELECT station, year, month, max_temp, coalesce(removed_in, CASE
            WHEN abs(max_temp - avg(max_temp) FILTER (removed_in IS NULL) OVER same)
                 > 3 * stddev_samp(max_temp) FILTER (removed_in IS NULL) OVER same + 1e-9
            THEN {iteration} END) AS removed_in
        FROM pass_{iteration - 1} WINDOW same AS (PARTITION BY station, month))"""
    for iteration in range(1, 11)
)
CLIPPED_TEMP_OUTLIERS = f"""
    WITH pass_0 AS (
        SELECT *, NULL::INT AS removed_in FROM {CALENDAR_RECORDS} WHERE max_temp IS NOT NULL),
    {_CLIPPING_PASSES}
    SELECT * FROM pass_10 WHERE removed_in IS NOT NULL"""

STUCK_VALUE_RUNS = f"""
    WITH months AS (
        SELECT station, measure, month_index, max(value) AS value
        FROM {unpivot_measures(CALENDAR_RECORDS, "max_temp", "min_temp", "rain", "sun")} GROUP BY ALL),
    runs AS (
        SELECT station, measure, value,
               min(month_index) AS first_index, max(month_index) AS last_index
        FROM (SELECT *, row_number() OVER (PARTITION BY station, measure, value
                                           ORDER BY month_index) AS place
              FROM months WHERE value <> 0)
        GROUP BY station, measure, value, month_index - place HAVING count(*) >= 3),
    habits AS (
        SELECT a.station, a.measure, count(b.value) AS pairs,
               count(*) FILTER (a.value = b.value) AS repeats
        FROM months a JOIN months b
             ON (b.station, b.measure, b.month_index) = (a.station, a.measure, a.month_index - 1)
        WHERE a.value <> 0 GROUP BY ALL)
    SELECT station, measure, value, {SPAN_COLUMNS},
           pairs * pow((repeats - months + 2) / (pairs - months + 3), months - 1)
             AS expected_by_chance
    FROM runs JOIN habits USING (station, measure)"""

_RAIN_YEARS = f"""
    SELECT station, year, list(rain ORDER BY month) AS rains
    FROM (SELECT station, year, month, max(rain) AS rain FROM {CALENDAR_RECORDS} GROUP BY ALL)
    GROUP BY station, year HAVING count(rain) = 12 AND count(DISTINCT rain) >= 6"""

COPIED_STATION_YEARS = f"""
    SELECT station, year, min(station) OVER alike AS first_station FROM ({_RAIN_YEARS})
    WINDOW alike AS (PARTITION BY year, rains) QUALIFY count(*) OVER alike > 1"""

COPIED_SERIES_GROUPS = f"""
    WITH RECURSIVE years AS ({_RAIN_YEARS}),
    links AS MATERIALIZED (
        SELECT DISTINCT a.station, b.station AS other
        FROM years a JOIN years b USING (year, rains) WHERE a.station <> b.station),
    reached AS (
        SELECT station, other FROM links
        UNION
        SELECT reached.station, links.other
        FROM reached JOIN links ON links.station = reached.other)
    SELECT station, min(other) AS group_station, count(*) AS group_size
    FROM reached GROUP BY station"""
