"""DuckDB SQL equivalents of the ingest jobs, using the same input tables."""

from gaugebook.functions.sql import (
    RECORD_LIST,
    RECORDS,
    accepted_lines,
    lines_after_units,
    unpivot_measures,
    numbered_lines,
    parsed_lines,
    successful_downloads,
    parsed_records,
    tokenized_lines,
    missing_as_null,
)
from gaugebook.plans.ingest.parsing import NO_TEXT_ERROR
from gaugebook.schemas import MEASURES

_FILE_LINES = numbered_lines("station_files")
_NUMBERED_RECORD_LIST = RECORD_LIST.replace("station", "station, line_no")

STATION_DATA_LINES = f"SELECT station, line_no, line FROM {parsed_lines(_FILE_LINES)}"

STATION_LINE_TOKENS = f"""
    SELECT station, line_no, generate_subscripts(tokens, 1)::INT AS position,
           unnest(tokens) AS token
    FROM {tokenized_lines("station_lines")}"""

REJECTED_LINES = f"""
    SELECT station, line_no, tokens[1] AS year_token, tokens[2] AS month_token, reason, line
    FROM {parsed_lines(_FILE_LINES)} WHERE reason IS NOT NULL"""

INGEST_STATION_FILES = f"SELECT * FROM {parsed_records('station_files')}"

INGEST_NUMBERED_LINES = (
    f"SELECT {_NUMBERED_RECORD_LIST} FROM {accepted_lines('station_lines')}"
)

NUMBERED_FILE_RECORDS = (
    f"SELECT {_NUMBERED_RECORD_LIST} FROM {accepted_lines(_FILE_LINES)}"
)

STATION_LOAD_STATUS = f"""
    WITH counts AS (
        SELECT station, count(*) - count(reason) AS good, count(reason) AS bad
        FROM {parsed_lines(_FILE_LINES)} GROUP BY station)
    SELECT station, f.text IS NOT NULL AND f.error IS NULL AS ok,
           coalesce(good, 0) AS n_rows, coalesce(bad, 0) AS n_rejected,
           CASE WHEN NOT ok THEN coalesce(f.error, '{NO_TEXT_ERROR}') END AS error
    FROM station_catalog LEFT JOIN station_files f USING (station)
         LEFT JOIN counts USING (station)"""

LOAD_GATE = f"""
    WITH loaded AS (
        SELECT station IN (SELECT station FROM {successful_downloads("station_files")}) AS at_once,
               station IN (SELECT station FROM {successful_downloads("station_refetches")}) AS on_retry
        FROM station_catalog)
    SELECT *, n_failed = 0 AS ok
    FROM (SELECT 'first' AS stage, count(*) AS n_stations,
                 count(*) FILTER (NOT at_once) AS n_failed FROM loaded
          UNION ALL
          SELECT 'retried', count(*), count(*) FILTER (NOT at_once AND NOT on_retry) FROM loaded)"""

RESUME_FAILED_LOAD = f"""
    SELECT * FROM (
        SELECT *, 1 AS load_run FROM {parsed_records("station_files")}
        UNION ALL
        SELECT *, 2 FROM {parsed_records("station_refetches")}
        WHERE station NOT IN (SELECT station FROM {successful_downloads("station_files")}))
    WHERE station IN (SELECT station FROM station_catalog)"""

UNION_STATION_LOADS = f"""
    SELECT 'observations' AS source, {RECORD_LIST} FROM {RECORDS}
    UNION ALL
    SELECT 'station_files', {RECORD_LIST} FROM {missing_as_null(parsed_records("station_files"))}
    UNION ALL
    SELECT 'station_lines', {RECORD_LIST} FROM {missing_as_null(accepted_lines("station_lines"))}"""

FLAGGED_VALUE_COUNTS = f"""
    WITH loaded AS {accepted_lines(_FILE_LINES)}
    SELECT station, measure, count(*) AS n_values,
           count(*) FILTER (contains(raw_token, '*')) AS n_star,
           count(*) FILTER (contains(raw_token, '#')) AS n_hash
    FROM (SELECT *, raw_tokens[2 + list_position({list(MEASURES)}, measure)] AS raw_token
          FROM {unpivot_measures("loaded", *MEASURES)} WHERE value IS NOT NULL)
    GROUP BY station, measure"""

CLOSED_STATION_AUDIT = f"""
    WITH closed AS (
        SELECT station, min(line_no) AS closure_line_no
        FROM {lines_after_units(_FILE_LINES)} WHERE lower(trimmed) = 'site closed' GROUP BY station)
    SELECT station, closure_line_no,
           max(year) FILTER (line_no < closure_line_no) AS last_year_before,
           count(*) FILTER (line_no > closure_line_no) AS records_after
    FROM closed LEFT JOIN {accepted_lines(_FILE_LINES)} USING (station)
    GROUP BY station, closure_line_no"""
