"""Guards for floating-point columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, var_pop, when


def all_finite(*columns: str) -> Column:
    """Return whether no column is null, NaN or infinite. Spark orders NaN above infinity."""
    finite_checks = (F.abs(col(name).cast("double")) < float("inf") for name in columns)
    return coalesce(reduce(and_, finite_checks), lit(False))


def mean(column: str) -> Column:
    """Return the mean, with no rounding error when all values are equal."""
    return when(F.min(column) == F.max(column), F.min(column)).otherwise(avg(column))


def population_variance(column: str) -> Column:
    """Return the population variance, which is exactly 0 when all values are equal."""
    return when(F.min(column) == F.max(column), 0.0).otherwise(var_pop(column))
