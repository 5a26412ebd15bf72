"""Row-generating helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, array: Column, alias: str, *keep: str) -> DataFrame:
    """One row per element of ``array``, keeping the columns ``keep``.

    A plain ``explode`` lets the optimizer infer a ``size(array) > 0`` filter
    and push it below the projections that compute the array, where it is
    rewritten into the array's full defining expression: for an array derived
    from the parsed body that evaluates the whole analysis again.  An outer
    explode followed by a filter on the generated column keeps the filter
    above the generator, so the array is computed once.  Elements of the
    arrays used here are never NULL, so no element is lost.
    """
    return df.select(*keep, F.explode_outer(array).alias(alias)).where(F.col(alias).isNotNull())


def once_per_message(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``message_id`` and ``columns`` of every message, copies dropped.

    Copies of a message are equal in every column, so they are dropped after
    the projection: the shuffle carries what a report needs, not the bodies.
    Filter the result rather than ``df``: a filter on a column derived from the
    body would be pushed below the parse and evaluate it again.
    """
    return df.select("message_id", *columns).dropDuplicates(["message_id"])


def once_per_named_message(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``message_id``, ``table_name`` and ``columns`` of every message with a valid destination, copies dropped."""
    return once_per_message(df, "table_name", *columns).where(F.col("table_name").isNotNull())


def message_rows(df: DataFrame, array: Column, alias: str, *keep: str) -> DataFrame:
    """One row per element of ``array`` of every message, copies dropped while it is still one row."""
    return explode_rows(once_per_message(df, array.alias("_rows"), *keep), F.col("_rows"), alias, "message_id", *keep)


def when_named(array: Column) -> Column:
    """``array`` for messages with a valid destination, NULL otherwise."""
    return F.when(F.col("table_name").isNotNull(), array)
