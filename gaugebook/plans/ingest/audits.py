"""Audits of the value flags and closure notes that are discarded during ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lower,
    struct,
    transform,
    when,
)

from gaugebook.functions import station_text
from gaugebook.operators.reshape import with_columns_evaluated_once
from gaugebook.plans.ingest.parsing import (
    LINE_VALUES,
    extract_data_lines,
    explode_data_lines,
    is_accepted,
    is_readable,
    parse_lines,
    split_downloads,
)
from gaugebook.registry import job
from gaugebook.schemas import MEASURES
from gaugebook.sources.tables import read_for_parsing

_FLAG_COUNT_COLUMNS = {
    "n_star": station_text.STAR_FLAG,
    "n_hash": station_text.HASH_FLAG,
}


def count_flags(downloads: DataFrame) -> DataFrame:
    """Count loaded values per station and measure, in total and by flag."""
    line = col("line")
    has_flag = line.contains(station_text.STAR_FLAG) | line.contains(
        station_text.HASH_FLAG
    )
    lines = extract_data_lines(downloads).withColumn(
        "flagged_tokens", when(has_flag, station_text.flagged_tokens("line"))
    )

    def build_counts_struct(measure: str) -> Column:
        token = when(
            isnotnull(measure), get("flagged_tokens", LINE_VALUES.index(measure))
        )
        flag_counts = [
            count_if(token.contains(flag)).alias(name)
            for name, flag in _FLAG_COUNT_COLUMNS.items()
        ]
        return struct(count(measure).alias("n_values"), *flag_counts).alias(measure)

    return (
        parse_lines(lines)
        .filter(is_accepted())
        .groupBy("station")
        .agg(*map(build_counts_struct, MEASURES))
        .unpivot("station", list(MEASURES), "measure", "counts")
        .select("station", "measure", "counts.*")
        .filter(col("n_values") > 0)
    )


def audit_closures(downloads: DataFrame) -> DataFrame:
    """Report the latest year before each file's closure note and the record count after it.

    Uses the first closure note after the units line. Only files that mention a closure are split
    into lines and parsed.
    """
    mentions_closure = lower("text").contains(station_text.CLOSURE_NOTE.lower())
    closure_mask = transform(
        "lines",
        lambda line, index: (index >= col("units_line_no"))
        & station_text.is_closure_line(line),
    )
    files_with_closure = with_columns_evaluated_once(
        split_downloads(downloads.filter(is_readable() & mentions_closure)),
        closure_line_no=array_position(closure_mask, True).cast("int"),
    ).filter(col("closure_line_no") > 0)

    is_before_closure = col("line_no") < col("closure_line_no")
    return (
        parse_lines(explode_data_lines(files_with_closure, mark_files=True))
        .groupBy("station", "closure_line_no")
        .agg(
            F.max(when(is_accepted() & is_before_closure, col("year"))).alias(
                "last_year_before"
            ),
            count_if(is_accepted() & ~is_before_closure).alias("records_after"),
        )
    )


@job
def flagged_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's flagged values from the source text, since ingestion strips flags."""
    return count_flags(read_for_parsing(spark, data_dir, "station_files"))


@job
def closed_station_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations whose file has a closure note and count the records that follow it."""
    return audit_closures(read_for_parsing(spark, data_dir, "station_files"))
