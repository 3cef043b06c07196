"""Normalisation of customer ids and product codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_upper(c: str | Column) -> Column:
    """Upper-case ASCII letters only; other characters are left as they are."""
    return F.translate(_col(c), _LOWER, _UPPER)


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only; other characters are left as they are."""
    return F.translate(_col(c), _UPPER, _LOWER)


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces (other blanks stay)."""
    return F.trim(_col(c))


def normalise_user_id(c: str | Column) -> Column:
    """Trim spaces and lowercase; NULL when nothing is left."""
    v = ascii_lower(strip_spaces(c))
    return F.when(v != "", v)


def normalise_product_codes(arr: str | Column) -> Column:
    """Trim and upper-case every element, dropping NULL and empty elements."""
    codes = F.transform(_col(arr), lambda x: ascii_upper(F.trim(x)))
    return F.filter(codes, lambda x: x.isNotNull() & (x != ""))
