"""Row cleaning: exact-value filters, blank removal and array explosion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_active_users(df: DataFrame, status_col: str = "status", value: str = "active") -> DataFrame:
    """Rows whose status equals ``value`` exactly (case-sensitive, untrimmed); NULL is dropped."""
    return df.where(F.col(status_col) == F.lit(value))


def filter_even_numbers(df: DataFrame, col: str = "value") -> DataFrame:
    """Rows whose integer ``col`` is divisible by 2; zero and negatives are kept, NULL dropped."""
    return df.where(F.col(col) % 2 == 0)


def remove_null_or_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is NULL, empty or only U+0020 spaces; kept values are unchanged.

    ``trim`` removes spaces only, so a lone tab survives; a NULL makes the predicate NULL.
    """
    return df.where(F.trim(F.col(col)) != F.lit(""))


def explode_to_rows(
    df: DataFrame, array_col: str, id_col: str = "user_id", out_col: str | None = None
) -> DataFrame:
    """One ``(id, element)`` row per array element; NULL and empty arrays give no rows."""
    return df.select(F.col(id_col), F.explode(F.col(array_col)).alias(out_col or array_col))
