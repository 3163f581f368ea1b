"""DuckDB SQL equivalents of the exact climate jobs, using the same input tables."""

from gaugebook.functions.sql import CALENDAR_RECORDS, SPAN_COLUMNS, unpivot_measures
from gaugebook.plans.upkeep.sql import UPSERT_OBSERVATION_UPDATES
from gaugebook.schemas import MEASURES


def _monthly_agg_sql(agg_func: str) -> str:
    agg_exprs = ", ".join(
        f"{agg_func}({name}) AS {name}" for name in (*MEASURES, "midpoint")
    )
    return f"""(
        SELECT station, year, month, month_index, {agg_exprs} FROM {CALENDAR_RECORDS} GROUP BY ALL)"""


_MAY_TEMPS = f"(SELECT * FROM {_monthly_agg_sql('avg')} WHERE month = 5 AND midpoint IS NOT NULL)"

ANNUAL_STATION_SUMMARY = f"""
    SELECT station, year, count(*)::INT AS months,
           CASE WHEN count(max_temp) = 12 THEN avg(max_temp) END AS mean_max_temp,
           CASE WHEN count(min_temp) = 12 THEN avg(min_temp) END AS mean_min_temp,
           CASE WHEN count(air_frost) = 12 THEN sum(air_frost) END AS frost_days,
           CASE WHEN count(rain) = 12 THEN sum(rain) END AS total_rain,
           CASE WHEN count(sun) = 12 THEN sum(sun) END AS total_sun
    FROM {_monthly_agg_sql("avg")} GROUP BY station, year"""

SEASONAL_STATION_SUMMARY = f"""
    SELECT station, max(year) AS year, ['DJF', 'MAM', 'JJA', 'SON'][min(month) // 3 + 1] AS season,
           CASE WHEN count(midpoint) = 3 THEN avg(midpoint) END AS mean_temp,
           CASE WHEN count(rain) = 3 THEN sum(rain) END AS total_rain,
           CASE WHEN count(sun) = 3 THEN sum(sun) END AS total_sun
    FROM {_monthly_agg_sql("avg")} GROUP BY station, floor((month_index + 1) / 3)
    HAVING 3 IN (count(midpoint), count(rain), count(sun))"""

ROLLING_YEAR_RAIN = f"""
    SELECT station, year, month, sum(rain) OVER past_year AS rain_12m FROM {_monthly_agg_sql("avg")}
    WINDOW past_year AS (PARTITION BY station ORDER BY month_index RANGE 11 PRECEDING)
    QUALIFY count(rain) OVER past_year = 12"""

STANDARDIZED_RAIN_INDEX = f"""
    WITH totals AS ({ROLLING_YEAR_RAIN}),
    fits AS (
        SELECT station, month, avg(rain_12m) AS mean, mean * mean / var_samp(rain_12m) AS shape
        FROM totals GROUP BY station, month
        HAVING count(*) >= 20 AND mean > 0 AND stddev_samp(rain_12m) > 1e-6 * mean)
    SELECT station, year, month, rain_12m,
           (cbrt(rain_12m / mean) - 1 + 1 / (9 * shape)) * sqrt(9 * shape) AS rain_index
    FROM totals JOIN fits USING (station, month)"""

MONTHLY_NORMALS = f"""
    WITH base AS (SELECT * FROM {_monthly_agg_sql("avg")} WHERE year BETWEEN 1991 AND 2020)
    SELECT station, month, measure, count(*)::INT AS years, avg(value) AS normal
    FROM {unpivot_measures("base", *MEASURES)} WHERE value IS NOT NULL GROUP BY station, month, measure"""

NETWORK_TEMP_ANOMALY = f"""
    WITH temps AS (SELECT * FROM {_monthly_agg_sql("avg")} WHERE midpoint IS NOT NULL),
    normals AS (
        SELECT station, month, avg(midpoint) AS normal FROM temps
        WHERE year BETWEEN 1991 AND 2020 GROUP BY station, month HAVING count(*) >= 10)
    SELECT year, month, count(*) AS stations, avg(midpoint - normal) AS anomaly
    FROM temps JOIN normals USING (station, month) GROUP BY year, month"""

MAY_TEMP_TREND = f"""
    SELECT station, count(*)::INT AS years, avg(midpoint) AS mean_temp,
           10 * covar_pop(midpoint, year) / var_pop(year) AS trend_per_decade
    FROM {_MAY_TEMPS} GROUP BY station HAVING count(*) >= 10"""

_LEVEL_ITERATIONS = ",".join(
    f"""
    offsets_{iteration} AS MATERIALIZED (
        SELECT station, avg(midpoint - level) AS bias
        FROM temps JOIN levels_{iteration} USING (year) GROUP BY station),
    levels_{iteration + 1} AS MATERIALIZED (
        SELECT year, avg(midpoint - bias) AS level
        FROM temps JOIN offsets_{iteration} USING (station) GROUP BY year)"""
    for iteration in range(1, 10)
)
NETWORK_MAY_SERIES = f"""
    WITH temps AS MATERIALIZED {_MAY_TEMPS},
    levels_1 AS (
        SELECT year, count(*) AS stations, avg(midpoint) AS level FROM temps GROUP BY year),
    {_LEVEL_ITERATIONS}
    SELECT year, stations, levels_1.level AS raw_mean, levels_10.level
    FROM levels_1 JOIN levels_10 USING (year)"""

RECORD_BREAKING_MONTHS = f"""
    WITH months AS {_monthly_agg_sql("max")}
    SELECT station, measure, year, month, value,
           max(value) OVER (PARTITION BY station, measure ORDER BY month_index
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
    FROM {unpivot_measures("months", "max_temp", "rain", "sun")} QUALIFY value > previous_record"""

FROSTIEST_WINTERS = f"""
    SELECT station, max(year) AS winter_year, sum(air_frost)::BIGINT AS frost_days
    FROM {_monthly_agg_sql("max")} WHERE month IN (12, 1, 2)
    GROUP BY station, floor((month_index + 1) / 12) HAVING count(air_frost) = 3
    QUALIFY frost_days = max(frost_days) OVER (PARTITION BY station)"""

LONGEST_DRY_SPELLS = f"""
    SELECT station, {SPAN_COLUMNS}
    FROM (SELECT station, min(month_index) AS first_index, max(month_index) AS last_index
          FROM (SELECT *, month_index
                          - row_number() OVER (PARTITION BY station ORDER BY month_index) AS run
                FROM {_monthly_agg_sql("max")} WHERE rain < 30)
          GROUP BY station, run)
    QUALIFY months = max(months) OVER (PARTITION BY station)"""

RAIN_RETURN_LEVELS = f"""
    SELECT station, return_period, count(*)::INT AS years,
           avg(peak) - stddev_samp(peak) * sqrt(6) / pi()
                       * (0.5772156649 + ln(-ln(1 - 1 / return_period))) AS level
    FROM (SELECT station, max(rain) AS peak FROM {_monthly_agg_sql("max")}
          GROUP BY station, year HAVING count(rain) = 12),
         (VALUES (10), (50), (100)) periods(return_period)
    GROUP BY station, return_period HAVING count(*) >= 10"""

MONTHLY_CLIMATE_BULLETIN = f"""
    WITH merged AS (
        SELECT *, (max_temp + min_temp) / 2 AS temp FROM ({UPSERT_OBSERVATION_UPDATES})
        WHERE month BETWEEN 1 AND 12),
    months AS MATERIALIZED (
        SELECT station, year, month, measure, avg(value) AS value, count(update_id) > 0 AS updated
        FROM {unpivot_measures("merged", "rain", "sun", "temp")} WHERE value IS NOT NULL GROUP BY ALL)
    SELECT station, own.year, month, measure, own.value,
           if(count(*) FILTER (other.year BETWEEN 1991 AND 2020) >= 10,
              avg(other.value) FILTER (other.year BETWEEN 1991 AND 2020), NULL) AS normal,
           own.value - normal AS departure,
           (count(*) FILTER (other.year < own.year))::INT AS earlier_years,
           (1 + count(*) FILTER (other.year < own.year AND other.value - own.value > 1e-9))::INT
             AS high_rank,
           (1 + count(*) FILTER (other.year < own.year AND own.value - other.value > 1e-9))::INT
             AS low_rank
    FROM months own JOIN months other USING (station, month, measure)
    WHERE own.updated GROUP BY station, own.year, month, measure, own.value"""
