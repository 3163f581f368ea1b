"""Calendar arithmetic on the integer ``year`` and ``month`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    when,
)

MAY = 5
MONTHS_PER_YEAR = 12
ALL_MONTHS_MASK = 2**MONTHS_PER_YEAR - 1


def is_calendar_month() -> Column:
    """True for months 1 to 12. Ingestion does not validate ranges, so other values do occur."""
    return expr(f"month >= 1 AND month <= {MONTHS_PER_YEAR}")


def explode_months() -> Column:
    """Generate one row for each month number from 1 to 12."""
    return explode(sequence(lit(1), lit(MONTHS_PER_YEAR)))


def month_index() -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return expr(f"bigint(year) * {MONTHS_PER_YEAR} + month - 1")


def year_from_index(index: Column) -> Column:
    """Extract the year from a :func:`month_index`."""
    return floor(index / MONTHS_PER_YEAR).cast("int")


def month_from_index(index: Column) -> Column:
    """Extract the calendar month from a :func:`month_index`."""
    return (pmod(index, lit(MONTHS_PER_YEAR)) + 1).cast("int")


def month_mask(condition: Column | None = None) -> Column:
    """Aggregate the calendar months of rows matching ``condition`` into a bitmask.

    January is the least significant bit. Duplicate rows set the same bit, so distinct months can
    be counted without the shuffle that ``distinct`` requires.
    """
    bit = expr("shiftleft(1, month - 1)")
    return bit_or(bit if condition is None else when(condition, bit).otherwise(0))


def aggregate_by_month(
    agg_func: str, column: str, months: int = MONTHS_PER_YEAR
) -> Column:
    """Aggregate ``column`` with the SQL function ``agg_func`` into one array element per month.

    If ``months`` is less than 12, such as 6, each group must fall within one such part of the year.
    """
    agg_exprs = (
        f"{agg_func}({column}) FILTER (WHERE month IN ({', '.join(map(str, month_numbers))}))"
        for month_numbers in (
            range(start, MONTHS_PER_YEAR + 1, months) for start in range(1, months + 1)
        )
    )
    return expr(f"array({', '.join(agg_exprs)}) AS {column}")
