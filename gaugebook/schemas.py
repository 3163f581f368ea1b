"""Explicit schemas for the station tables. Schemas are never inferred from data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Sentinel for missing values in older loads and the update feed.
MISSING_CODE = -99999

STATION_MONTH = ("station", "year", "month")
MEASURES = ("max_temp", "min_temp", "air_frost", "rain", "sun")
RECORD_COLUMNS = (*STATION_MONTH, *MEASURES)
RAIN_AND_SUN = ("rain", "sun")


def required_fields(**columns: DataType) -> list[StructField]:
    """Build non-nullable fields from column names and types."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def nullable_fields(**columns: DataType) -> list[StructField]:
    """Build nullable fields from column names and types."""
    return [StructField(name, data_type) for name, data_type in columns.items()]


OBSERVATIONS_SCHEMA = StructType(
    required_fields(station=StringType(), year=IntegerType(), month=IntegerType())
    + nullable_fields(
        max_temp=DoubleType(),
        min_temp=DoubleType(),
        air_frost=IntegerType(),
        rain=DoubleType(),
        sun=DoubleType(),
    )
)
UPDATES_SCHEMA = StructType(
    required_fields(update_id=LongType(), issued_at=TimestampNTZType())
    + OBSERVATIONS_SCHEMA.fields
)
CATALOG_SCHEMA = StructType(required_fields(station=StringType()))
DOWNLOADS_SCHEMA = StructType(
    CATALOG_SCHEMA.fields + nullable_fields(text=StringType(), error=StringType())
)
NUMBERED_LINES_SCHEMA = StructType(
    CATALOG_SCHEMA.fields + required_fields(line_no=LongType(), line=StringType())
)
REJECTED_LINES_SCHEMA = StructType(
    required_fields(station=StringType(), line_no=LongType())
    + nullable_fields(year_token=StringType(), month_token=StringType())
    + required_fields(reason=StringType(), line=StringType())
)
LOAD_STATUS_SCHEMA = StructType(
    required_fields(
        station=StringType(), ok=BooleanType(), n_rows=LongType(), n_rejected=LongType()
    )
    + nullable_fields(error=StringType())
)


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended as nullable fields."""
    return StructType(schema.fields + nullable_fields(**columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, raising if any is missing or of the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} must be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df if df.columns == schema.names else df.select(*schema.names)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply :func:`conform_to_schema` and add null checks for the non-nullable columns.

    The checks are lazy: a null value fails the job that evaluates the result.
    """

    def build_null_check_expr(field: StructField) -> str:
        error_expr = f"raise_error('{field.name} must not be null')"
        return (
            field.name
            if field.nullable
            else f"coalesce({field.name}, {error_expr}) {field.name}"
        )

    return conform_to_schema(df, schema).selectExpr(*map(build_null_check_expr, schema))
