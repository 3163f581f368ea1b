"""DuckDB reference queries for each stream's expected result once all input is processed."""

from gaugebook.functions.sql import DIRECTIONS, RECORDS, UPDATES, unpivot_measures
from gaugebook.plans.ingest.sql import NUMBERED_FILE_RECORDS
from gaugebook.plans.upkeep.sql import LATEST_UPDATES, station_extremes_sql

STREAM_INGEST_STATION_FILES = NUMBERED_FILE_RECORDS

STREAM_LATEST_OBSERVATIONS = LATEST_UPDATES

STREAM_STATION_COVERAGE = f"""
    SELECT station, count(*) AS measures, min(year) AS online_since,
           max(issued_at) AS last_issued_at
    FROM {UPDATES} GROUP BY station"""

STREAM_DAILY_VOLUME = f"""
    SELECT issued_at::DATE AS issue_date, count(*) AS updates, count(DISTINCT station) AS stations,
           count(*) FILTER (12 * year(issued_at) + month(issued_at)
                            >= 12 * year::BIGINT + month + 2) AS backdated
    FROM {UPDATES} GROUP BY issue_date"""

STREAM_STATION_EXTREMES = f"""
    SELECT station, measure, direction, update_id, year, month, value
    FROM {unpivot_measures(UPDATES, "rain", "sun")}, {DIRECTIONS}
    QUALIFY sign * value = max(sign * value) OVER (PARTITION BY station, measure, direction)"""

STREAM_RECORD_ALERTS = f"""
    SELECT update_id, measure, direction, station, year, month, value, extreme AS stored_record
    FROM {unpivot_measures(UPDATES, "rain", "sun")} JOIN {station_extremes_sql(RECORDS)} USING (station, measure)
    WHERE if(direction = 'max', value > extreme, value < extreme)"""

STREAM_STATION_SILENCES = """
    SELECT * FROM (
        SELECT station, issued_at AS silent_from,
               lead(issued_at) OVER (PARTITION BY station ORDER BY issued_at) AS silent_until
        FROM observation_updates)
    WHERE coalesce(silent_until, (SELECT max(issued_at) FROM observation_updates))
          > silent_from + INTERVAL 45 DAY"""
