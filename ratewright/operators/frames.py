"""Helpers for applying named SQL expressions to a DataFrame."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def summarize(rows: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the given columns and compute the named aggregates."""
    return rows.groupBy(*by).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def make_summarize_transform(by: Sequence[str], /, **aggregates: str) -> Transform:
    """Return a transform that calls ``summarize`` with the given arguments."""
    return lambda rows: summarize(rows, by, **aggregates)


def cast_to_double(rows: DataFrame, *amount_cols: str) -> DataFrame:
    """Cast the given decimal amount columns to double."""
    return derive(rows, **{name: f"DOUBLE({name})" for name in amount_cols})


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
