"""DuckDB SQL equivalents of the upkeep jobs, using the same input tables."""

from gaugebook.functions.sql import (
    DIRECTIONS,
    MEASURE_LIST,
    RECORD_LIST,
    RECORDS,
    UPDATES,
    accepted_lines,
    unpivot_measures,
    numbered_lines,
    successful_downloads,
    parsed_records,
    missing_as_null,
)


def station_extremes_sql(relation: str) -> str:
    """Build a subquery for each station's max and min rain and sunshine, as ``extreme``."""
    return f"""(
        SELECT station, measure, direction, if(sign = 1, max(value), min(value)) AS extreme
        FROM {unpivot_measures(relation, "rain", "sun")}, {DIRECTIONS}
        GROUP BY station, measure, direction, sign)"""


LATEST_UPDATES = f"""
    SELECT station, year, month, update_id, issued_at, {MEASURE_LIST} FROM {UPDATES}
    QUALIFY row_number() OVER (PARTITION BY station, year, month
                               ORDER BY issued_at DESC, update_id DESC) = 1"""

REFRESH_STATION_FILES = f"""
    SELECT *, false AS refreshed FROM {parsed_records("station_files")}
    WHERE station NOT IN (SELECT station FROM {successful_downloads("station_refetches")})
    UNION ALL
    SELECT *, true FROM {parsed_records("station_refetches")}"""

REFETCH_DIFFERENCES = f"""
    SELECT {RECORD_LIST}, count(*) FILTER (NOT later) AS copies_before,
           count(*) FILTER (later) AS copies_after
    FROM (SELECT *, false AS later FROM {parsed_records("station_files")}
          UNION ALL
          SELECT *, true FROM {parsed_records("station_refetches")})
    WHERE station IN (SELECT station FROM {successful_downloads("station_files")})
      AND station IN (SELECT station FROM {successful_downloads("station_refetches")})
    GROUP BY {RECORD_LIST} HAVING copies_before <> copies_after"""

LOAD_ARCHIVE_OVERLAP = f"""
    WITH loaded AS MATERIALIZED {missing_as_null(parsed_records("station_files"))},
    unmatched AS (SELECT * FROM loaded EXCEPT SELECT * FROM {RECORDS}),
    months AS (
        SELECT DISTINCT station, year, month,
               (station, year, month) IN (SELECT (station, year, month) FROM observations) AS known,
               (station, year, month) IN (SELECT (station, year, month) FROM unmatched) AS differs
        FROM loaded)
    SELECT station, count(*) FILTER (NOT known) AS new_months,
           count(*) FILTER (known AND NOT differs) AS confirmed_months,
           count(*) FILTER (known AND differs) AS contradicted_months
    FROM months GROUP BY station"""

UPSERT_OBSERVATION_UPDATES = f"""
    SELECT {RECORD_LIST}, update_id FROM ({LATEST_UPDATES})
    UNION ALL
    SELECT {RECORD_LIST}, NULL
    FROM {RECORDS} archived ANTI JOIN observation_updates USING (station, year, month)"""

OBSERVATION_REVISION_HISTORY = f"""
    WITH changes AS (
        SELECT * FROM {UPDATES}
        QUALIFY ({MEASURE_LIST}) IS DISTINCT FROM lag(({MEASURE_LIST}))
                OVER (PARTITION BY station, year, month ORDER BY issued_at, update_id))
    SELECT station, year, month, (row_number() OVER issues)::INT AS version, update_id,
           issued_at AS valid_from, lead(issued_at) OVER issues AS valid_to, {MEASURE_LIST}
    FROM changes
    WINDOW issues AS (PARTITION BY station, year, month ORDER BY issued_at, update_id)"""

REFRESH_STATION_RECORDS = f"""
    WITH merged AS ({UPSERT_OBSERVATION_UPDATES})
    SELECT station, measure, direction, earlier.extreme AS old_value, later.extreme AS new_value
    FROM {station_extremes_sql(RECORDS)} earlier
         FULL JOIN {station_extremes_sql("merged")} later USING (station, measure, direction)
    WHERE old_value IS DISTINCT FROM new_value"""

_LATEST_FILES = f"""(
    SELECT * FROM {successful_downloads("station_refetches")}
    UNION ALL
    SELECT * FROM station_files ANTI JOIN {successful_downloads("station_refetches")} USING (station))"""

CONSOLIDATE_STATION_ARCHIVE = f"""
    WITH offers AS (
        SELECT *, 'update' AS source, 1 AS preference FROM {UPDATES}
        UNION ALL BY NAME
        SELECT {RECORD_LIST}, line_no, 'file' AS source, 2 AS preference
        FROM {accepted_lines(numbered_lines(_LATEST_FILES))}
        UNION ALL BY NAME
        SELECT {RECORD_LIST}, line_no, 'lines' AS source, 3 AS preference
        FROM {accepted_lines("station_lines")}
        UNION ALL BY NAME
        SELECT *, 'archive' AS source, 4 AS preference FROM {RECORDS})
    SELECT {RECORD_LIST}, source, count(*) OVER rivals AS candidates,
           count(DISTINCT ({MEASURE_LIST})) OVER rivals > 1 AS disputed
    FROM offers WHERE month BETWEEN 1 AND 12
    WINDOW rivals AS (PARTITION BY station, year, month)
    QUALIFY row_number() OVER (
        rivals ORDER BY preference, issued_at DESC, update_id DESC, line_no DESC,
                        list_count([{MEASURE_LIST}]) DESC,
                        max_temp DESC NULLS LAST, min_temp DESC NULLS LAST,
                        air_frost DESC NULLS LAST, rain DESC NULLS LAST, sun DESC NULLS LAST) = 1"""
