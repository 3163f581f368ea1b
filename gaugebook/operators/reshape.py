"""Helpers for unioning DataFrames and unpivoting columns into rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def explode_variants(
    df: DataFrame, id_cols: Sequence[str], variants: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Explode each row into one row per variant, without a shuffle or a second scan.

    Each variant maps new column names to expressions. ``id_cols`` are repeated on every output row.
    """
    structs = [
        struct(*[value.alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return df.select(*id_cols, inline(array(*structs)))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    With ``withColumns``, the optimizer inlines a column's expression into every downstream filter
    that references it. A generator blocks this predicate pushdown, even if it yields a single row.
    """
    return explode_variants(df, df.columns, [columns])
