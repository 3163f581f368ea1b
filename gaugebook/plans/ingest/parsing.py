"""Parsing station text into typed records and rejected lines.

Whole files are parsed within their input partition, with no shuffle. Each file's text is a single
value, so it cannot be much larger than a typical input partition. Larger files arrive as numbered
lines instead and are parsed without being reassembled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
)
from pyspark.sql.types import DoubleType

from gaugebook.functions import station_text
from gaugebook.operators.joins import lookup_join
from gaugebook.operators.reshape import with_columns_evaluated_once
from gaugebook.registry import job
from gaugebook.schemas import (
    MISSING_CODE,
    OBSERVATIONS_SCHEMA,
    RECORD_COLUMNS,
    REJECTED_LINES_SCHEMA,
)
from gaugebook.sources.tables import read_for_parsing, read_table
from gaugebook.workspace import materialize

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
NO_TEXT_ERROR = "no text was downloaded"

# The fields of a data line, in order. Only the last one is optional.
LINE_FIELDS = OBSERVATIONS_SCHEMA.fields[1:]
LINE_VALUES = tuple(field.name for field in LINE_FIELDS)


def is_readable() -> Column:
    """Return a predicate for successful downloads. Partial text from a failure is never used."""
    return col("text").isNotNull() & col("error").isNull()


def split_downloads(downloads: DataFrame) -> DataFrame:
    """Split text into lines, returning ``station, error, lines, units_line_no`` per download.

    A failed download has an error and null ``lines``. If a file has no units line,
    ``units_line_no`` points just past the last line, so the file yields no data lines.
    """
    units_line_mask = array_append(transform("lines", station_text.is_units_line), True)
    return downloads.select(
        "station",
        when(~is_readable(), coalesce("error", lit(NO_TEXT_ERROR))).alias("error"),
        when(is_readable(), station_text.split_lines(col("text"))).alias("lines"),
    ).withColumn(
        "units_line_no", coalesce(array_position(units_line_mask, True), lit(0))
    )


def explode_data_lines(files: DataFrame, mark_files: bool = False) -> DataFrame:
    """Explode the ``lines`` array from :func:`split_downloads` into one row per data line.

    Data lines are those after the units line that are neither blank nor a closure note. With
    ``mark_files``, each file also gets one marker row with a null ``line_no`` and ``line``, so
    files without data still appear in the output.
    """
    passthrough_columns = [
        column for column in files.columns if column not in ("lines", "units_line_no")
    ]
    index, line = col("index"), col("line")
    lines = files.select(
        *passthrough_columns,
        "units_line_no",
        posexplode_outer("lines").alias("index", "line"),
    )
    is_data = (index >= col("units_line_no")) & station_text.is_data_line(line)
    # A file's first line is never data, so it can be reused as the marker row.
    is_marker = coalesce(index, lit(0)) == 0
    return lines.filter(is_marker | is_data if mark_files else is_data).select(
        *passthrough_columns,
        when(~is_marker, index + 1).alias("line_no"),
        when(~is_marker, line).alias("line"),
    )


def extract_data_lines(downloads: DataFrame) -> DataFrame:
    """Extract untrimmed data lines from successful downloads as ``station, line_no, line``."""
    return explode_data_lines(split_downloads(downloads.filter(is_readable()))).drop(
        "error"
    )


def extract_delivered_data_lines(lines: DataFrame) -> DataFrame:
    """Extract data lines from files delivered as unordered ``station, line_no, line`` rows.

    Redelivered lines are deduplicated. Only the units line number is aggregated per file, so the
    input can be arbitrarily skewed towards one file.
    """
    line = col("line")
    units_lines = (
        lines.filter(station_text.is_units_line(line))
        .groupBy("station")
        .agg(F.min("line_no").alias("units_line_no"))
    )
    return (
        lookup_join(lines, materialize(units_lines), ["station"])
        .filter(
            (col("line_no") > col("units_line_no")) & station_text.is_data_line(line)
        )
        .select("station", "line_no", "line")
        .distinct()
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into seven typed columns, setting ``reason`` on rejected lines.

    Any token that is not a finite number rejects the whole line. Value ranges are not validated.
    ``line``, ``year_token`` and ``month_token`` are populated only for rejected lines, which keeps
    the output much smaller than the raw text.
    """
    tokenized = with_columns_evaluated_once(lines, tokens=station_text.tokens("line"))
    token_exprs = {
        name: f"get(tokens, {position})" for position, name in enumerate(LINE_VALUES)
    }
    typed = with_columns_evaluated_once(
        tokenized,
        **{
            f.name: station_text.parse_numeric_token(token_exprs[f.name], f.dataType)
            for f in LINE_FIELDS
        },
    )

    bad_number_conditions = [f"year = {MISSING_CODE}", f"month = {MISSING_CODE}"]
    for field in LINE_FIELDS:
        bad_number_conditions.append(
            f"{field.name} IS NULL AND {token_exprs[field.name]} IS NOT NULL"
        )
        if field.dataType == DoubleType():
            bad_number_conditions.append(f"abs({field.name}) >= double('infinity')")
    reason_expr = f"""CASE
        WHEN line IS NULL THEN NULL
        WHEN {token_exprs["rain"]} IS NULL THEN '{TOO_FEW_FIELDS}'
        WHEN {" OR ".join(bad_number_conditions)} THEN '{BAD_NUMBER}'
    END"""
    diagnostic_exprs = {
        "line": "line",
        "year_token": token_exprs["year"],
        "month_token": token_exprs["month"],
    }
    output_exprs = {name: f"nullif({name}, {MISSING_CODE})" for name in LINE_VALUES}
    output_exprs |= {
        name: f"if(reason IS NULL, NULL, {expr})"
        for name, expr in diagnostic_exprs.items()
    }
    return (
        typed.withColumn("reason", F.expr(reason_expr))
        .withColumns({name: F.expr(expr) for name, expr in output_exprs.items()})
        .drop("tokens")
    )


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse downloads into a single DataFrame used to derive records, rejects and status."""
    return parse_lines(explode_data_lines(split_downloads(downloads), mark_files=True))


def is_accepted() -> Column:
    """Return a predicate for successfully parsed data lines."""
    return isnotnull("line_no") & isnull("reason")


def select_rejects(parsed: DataFrame) -> DataFrame:
    """Select rejected lines with their station, line number, first two tokens and reason."""
    return (
        parsed.filter(isnotnull("reason"))
        .withColumn("line_no", col("line_no").cast("bigint"))
        .select(*REJECTED_LINES_SCHEMA.names)
    )


def extract_download_records(downloads: DataFrame) -> DataFrame:
    """Parse successful downloads into observation records, keeping duplicates."""
    return (
        parse_lines(extract_data_lines(downloads))
        .filter(is_accepted())
        .select(*RECORD_COLUMNS)
    )


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Explode each distinct line into one row per token, with a 1-based ``position``."""
    tokens = posexplode(station_text.tokens("line")).alias("index", "token")
    return (
        lines.distinct()
        .select("station", "line_no", tokens)
        .select("station", "line_no", (col("index") + 1).alias("position"), "token")
    )


@job
def station_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numbered lines from station files, excluding preambles, blanks and closure notes."""
    return extract_data_lines(read_table(spark, data_dir, "station_files"))


@job
def station_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delivered lines into the tokens used by the parser, with flags removed."""
    return tokenize_lines(read_table(spark, data_dir, "station_lines"))


@job
def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data lines a load would reject, with reasons, so they can be fixed at the source."""
    lines = extract_data_lines(read_for_parsing(spark, data_dir, "station_files"))
    return select_rejects(parse_lines(lines)).withColumn(
        "line_no", col("line_no").cast("int")
    )
