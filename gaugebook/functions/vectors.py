"""Arithmetic on ``array<double>`` columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, from_json, lit, zip_with


def matrix_literal(rows: Sequence[Sequence[float]]) -> Column:
    """Build a constant matrix from a single JSON literal instead of one literal per element."""
    return from_json(
        lit(json.dumps([list(row) for row in rows])), "array<array<double>>"
    )


def array_sum(values: Column) -> Column:
    """Sum the array's elements, returning null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance between two vectors."""
    return array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def elementwise(template: str, length: int) -> Column:
    """Build an array by expanding a SQL template, such as ``avg(vector[{i}])``, for each index.

    Unlike ``transform``, this supports aggregates, window functions and code generation.
    """
    return expr(f"array({', '.join(template.format(i=i) for i in range(length))})")


def sum_over(template: str, length: int) -> Column:
    """Sum a SQL template over the indices ``{i}``, returning null if any term is null."""
    return expr(" + ".join(template.format(i=i) for i in range(length)))
