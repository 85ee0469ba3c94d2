"""Predefined queries, each taking a Spark session and a directory of input tables.

If a result can be expressed exactly in SQL, the query has a DuckDB reference statement defined next
to it, named ``<QUERY_NAME>_SQL``. The statement is the simplest specification of the result, and
the tests compare the query's output against it.

Queries that write data use a new directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    baskets,
    customers,
    quality,
    revenue,
    segments,
    spend,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    quality,
    warehouse,
    revenue,
    customers,
    segments,
    spend,
    baskets,
    streams,
)


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
