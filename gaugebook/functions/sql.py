"""DuckDB SQL fragments for readings and station text parsing, shared by the ``sql`` modules.

They implement the definitions directly and share no patterns with the Spark expressions, so the
two implementations cross-check each other.
"""

from gaugebook.schemas import MEASURES, RECORD_COLUMNS

MEASURE_LIST = ", ".join(MEASURES)
RECORD_LIST = ", ".join(RECORD_COLUMNS)


def missing_as_null(table: str) -> str:
    """Build a subquery that replaces missing measures in ``table`` with null."""
    exprs = (
        f"CASE WHEN isfinite({m}) AND {m} > -99999 THEN {m} END AS {m}"
        for m in MEASURES
    )
    return f"(SELECT * REPLACE ({', '.join(exprs)}) FROM {table})"


def unpivot_measures(records: str, *measures: str) -> str:
    """Build a subquery that unpivots ``measures`` into ``measure`` and ``value`` columns."""
    selects = (
        f"SELECT *, '{m}' AS measure, {m}::DOUBLE AS value FROM {records}"
        for m in measures
    )
    return f"({' UNION ALL '.join(selects)})"


def successful_downloads(downloads: str) -> str:
    """Build a subquery that selects the successful downloads."""
    return f"(SELECT * FROM {downloads} WHERE text IS NOT NULL AND error IS NULL)"


def numbered_lines(downloads: str) -> str:
    """Build a subquery that splits successful downloads into numbered lines."""
    return rf"""(
        SELECT station, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
        FROM (SELECT station,
                     regexp_split_to_array(regexp_replace(text, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r')
                       AS lines
              FROM {successful_downloads(downloads)} WHERE text <> ''))"""


def tokenized_lines(lines: str) -> str:
    """Build a subquery of deduplicated lines with ``trimmed``, ``raw_tokens`` and ``tokens``."""
    return rf"""(
        SELECT *,
               regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
               regexp_replace(trimmed, ' +', ',', 'g') AS separated,
               string_split(separated, ',') AS raw_tokens,
               string_split(nullif(rtrim(translate(separated, '#*', ''), ','), ''), ',') AS tokens
        FROM (SELECT DISTINCT station, line_no, line FROM {lines}))"""


def lines_after_units(lines: str) -> str:
    """Build a subquery that selects the tokenized lines after each file's units line."""
    return f"""(
        SELECT * FROM {tokenized_lines(lines)}
        QUALIFY line_no > min(line_no) FILTER (lower(tokens[2]) = 'degc')
                          OVER (PARTITION BY station))"""


def _parse_number(position: int, sql_type: str) -> str:
    token = f"tokens[{position}]"
    pattern = (
        r"[+-]?\d+" if sql_type == "INT" else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    )
    return f"""CASE WHEN {token} = '---' THEN -99999
                    WHEN regexp_full_match({token}, '{pattern}')
                     AND isfinite(TRY_CAST({token} AS {sql_type}))
                    THEN TRY_CAST({token} AS {sql_type}) END"""


def parsed_lines(lines: str) -> str:
    """Build a subquery that parses data lines and sets ``reason`` on rejected ones."""
    return f"""(
        SELECT * REPLACE ({", ".join(f"nullif({m}, -99999) AS {m}" for m in MEASURES)})
        FROM (SELECT *,
                     CASE WHEN coalesce(len(tokens), 0) < 6 THEN 'too_few_fields'
                          WHEN list_count([year, month, {MEASURE_LIST}]) < least(len(tokens), 7)
                            OR -99999 IN (year, month) THEN 'bad_number' END AS reason
              FROM (SELECT *,
                           {_parse_number(1, "INT")} AS year, {_parse_number(2, "INT")} AS month,
                           {_parse_number(3, "DOUBLE")} AS max_temp, {_parse_number(4, "DOUBLE")} AS min_temp,
                           {_parse_number(5, "INT")} AS air_frost,
                           {_parse_number(6, "DOUBLE")} AS rain, {_parse_number(7, "DOUBLE")} AS sun
                    FROM {lines_after_units(lines)} WHERE lower(trimmed) NOT IN ('', 'site closed'))))"""


def accepted_lines(lines: str) -> str:
    """Build a subquery that selects the successfully parsed data lines."""
    return f"(SELECT * FROM {parsed_lines(lines)} WHERE reason IS NULL)"


def parsed_records(downloads: str) -> str:
    """Build a subquery that parses successful downloads into records."""
    return f"(SELECT {RECORD_LIST} FROM {accepted_lines(numbered_lines(downloads))})"


RECORDS = missing_as_null("observations")
UPDATES = missing_as_null("(SELECT DISTINCT * FROM observation_updates)")
CALENDAR_RECORDS = f"""(
    SELECT *, 12 * year::BIGINT + month - 1 AS month_index, (max_temp + min_temp) / 2 AS midpoint
    FROM {RECORDS} WHERE month BETWEEN 1 AND 12)"""
DIRECTIONS = "(VALUES ('max', 1), ('min', -1)) directions(direction, sign)"
SPAN_COLUMNS = """
    floor(first_index / 12)::INT AS from_year,
    ((first_index % 12 + 12) % 12 + 1)::INT AS from_month,
    floor(last_index / 12)::INT AS to_year,
    ((last_index % 12 + 12) % 12 + 1)::INT AS to_month,
    last_index - first_index + 1 AS months"""
