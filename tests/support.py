"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugebook.operators.joins import ROWS_PER_SLICE_SETTING
from gaugebook.sources.tables import TABLE_SCHEMAS

UNITS_LINE = "              degC    degC    days      mm   hours"

# Force the large-data code paths on small tables: disable broadcast joins and split hot keys.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    ROWS_PER_SLICE_SETTING: 40,
}


def make_record(
    station,
    year,
    month,
    max_temp=None,
    min_temp=None,
    air_frost=None,
    rain=None,
    sun=None,
):
    return (station, year, month, max_temp, min_temp, air_frost, rain, sun)


def make_station_text(*data_lines: str) -> str:
    """Return the contents of a station file whose data starts at line 3."""
    return "\n".join(["Test site", UNITS_LINE, *data_lines]) + "\n"


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema.toNullable()))


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema.toNullable())


def write_table(data_dir: Path, name: str, rows: Iterable[Sequence]) -> None:
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[name]), data_dir / f"{name}.parquet"
    )


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _nearly_equal(a, b)
    ]
    assert not mismatches, f"first difference (found, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: Path, sql: str) -> None:
    """Assert that column names, types and rows match the output of ``sql`` in DuckDB."""
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    actual = _as_arrow(result)
    schemas = [
        [(field.name, field.type) for field in tbl.schema] for tbl in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"found {schemas[0]}, wanted {schemas[1]}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""

    def iter_executions() -> Any:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    plans, executions_before = [], iter_executions()
    last_seen_id = (
        executions_before.next().executionId() if executions_before.hasNext() else -1
    )
    yield plans
    executions = iter_executions()
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > last_seen_id
    ):
        plans.append(execution.physicalPlanDescription())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _nearly_equal(left: tuple, right: tuple) -> bool:
    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-9)
        return a == b

    return all(values_match(a, b) for a, b in zip(left, right, strict=True))
