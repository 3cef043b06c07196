"""JSON checks and shape helpers over Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_complete_json(body: str | Column) -> Column:
    """VARIANT of ``body`` when it is exactly one complete JSON value, else NULL.

    ``try_parse_json`` stops after the first value and ignores what follows, so the body is
    also checked inside an array and inside an object: text that closes the first value early
    and continues can be valid in at most one of the two wrappings. The wrapped checks use
    streaming JSON functions that only validate and count, which is cheaper than building two
    more VARIANT values.

    JSON text may repeat a key in one object; the last value counts. Spark refuses such text unless
    the session allows it, so this function turns ``spark.sql.variant.allowDuplicateKeys`` on.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    b = _col(body)
    whole = F.try_parse_json(b)
    in_array = F.json_array_length(F.concat(F.lit("["), b, F.lit("]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), b, F.lit("}")))
    ok = whole.isNotNull() & in_array.isNotNull() & in_object.isNotNull()
    return F.when(ok, whole)


def as_record_array(doc: str | Column) -> Column:
    """A JSON array as its elements, any other value as a one-element array."""
    d = _col(doc)
    return F.coalesce(F.try_variant_get(d, "$", "array<variant>"), F.array(d))
