"""CSV files with any header as typed rows, through a table function that declares its own columns.

Deliveries of one feed may name, order and fill their columns differently. ``read_any_csv`` looks at
all files twice: first to see which columns there are and what their values read as, then to return
every line with those columns. Values that do not fit their column's type are kept as text.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf
from pyspark.sql.types import (
    DataType, DateType, DoubleType, IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampNTZType,
)
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

OWN_COLUMNS = ("delivery_id", "line_no", "unread")


def _whole(text: str) -> int:
    if not re.fullmatch(r"[+-]?[0-9]{1,19}", text) or not -(1 << 63) <= int(text) < 1 << 63:
        raise ValueError(text)
    return int(text)


def _number(text: str) -> float:
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        raise ValueError(text)
    return float(text)


def _day(text: str) -> date:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        raise ValueError(text)
    return date.fromisoformat(text)


def _moment(text: str) -> datetime:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?", text):
        raise ValueError(text)
    return datetime.fromisoformat(text)


# What a value can read as, narrowest first.
KINDS: dict[str, tuple[DataType, Callable]] = {
    "whole": (LongType(), _whole), "number": (DoubleType(), _number),
    "day": (DateType(), _day), "moment": (TimestampNTZType(), _moment), "text": (StringType(), str),
}


def _reads_as(kind: str, text: str) -> bool:
    try:
        KINDS[kind][1](text)
    except ValueError:
        return False
    return True


def _lines(content: bytes) -> Iterator[tuple[int, list[str]]]:
    """The number of each line that is not empty, and its fields."""
    lines = csv.reader(io.StringIO(bytes(content or b"").decode("utf-8-sig", "replace"), newline=""))
    start = 1
    for fields in lines:
        if fields:
            yield start, fields
        start = lines.line_num + 1


def column_names(header: list[str]) -> list[str]:
    """Usable names in the header's order: lower case, none empty, repeated or taken by the result."""
    names = []
    for place, name in enumerate(header, 1):
        name = re.sub(r"[^\w]+", "_", name.strip().lower()).strip("_") or f"column_{place}"
        names.append(f"{name}_{place}" if name in names or name in OWN_COLUMNS else name)
    return names


@udtf(returnType="name string, place int, kind string, n long")
class CsvColumns:
    """For each column of a file, how many of its values read as each kind."""

    def eval(self, file: Row) -> Iterator[tuple]:
        lines = _lines(file["content"])
        names = column_names(next(lines, (0, []))[1])
        counts = Counter({(place, "text"): 0 for place in range(len(names))})
        for _, fields in lines:
            counts.update(
                (place, kind) for place, text in enumerate(fields[:len(names)]) if text.strip()
                for kind in KINDS if _reads_as(kind, text.strip())
            )
        for (place, kind), n in counts.items():
            yield names[place], place, kind, n


@udtf
class CsvRows:
    """The lines of each file with the columns that the second argument names: JSON of name to kind."""

    def __init__(self):
        self.kinds = None

    @staticmethod
    def analyze(file: AnalyzeArgument, columns: AnalyzeArgument) -> AnalyzeResult:
        fields = [StructField(name, KINDS[kind][0]) for name, kind in json.loads(columns.value).items()]
        return AnalyzeResult(StructType([
            StructField("delivery_id", LongType()), StructField("line_no", IntegerType()), *fields,
            StructField("unread", MapType(StringType(), StringType())),
        ]))

    def eval(self, file: Row, columns: str) -> Iterator[tuple]:
        self.kinds = self.kinds or json.loads(columns)
        lines = _lines(file["content"])
        names = column_names(next(lines, (0, []))[1])
        for number, fields in lines:
            values, unread = dict.fromkeys(self.kinds), {}
            for place, text in enumerate(fields):
                name = names[place] if place < len(names) else f"column_{place + 1}"
                kind = self.kinds.get(name) if place < len(names) else None
                if kind == "text":
                    values[name] = text
                elif kind and _reads_as(kind, text.strip()):
                    values[name] = KINDS[kind][1](text.strip())
                elif text.strip():
                    unread[name] = text
            yield file["delivery_id"], number, *values.values(), unread or None


def read_any_csv(files: DataFrame, share: float = 0.95) -> DataFrame:
    """Every line of the CSV ``files(delivery_id, content)`` with typed columns named by the headers.

    Files with different headers share one result: columns of the same name are one column, in order of
    their place, and null in files without them. A column takes the narrowest type (whole number,
    number, day, time, text) that at least ``share`` of its values in all files read as. Other values,
    and fields beyond the header, stand as text in the map ``unread``. Lines are numbered as in the
    file, the header being the first; empty files, and files with only a header, have no rows.
    """
    given = files.select("delivery_id", "content")
    counts = CsvColumns(given.asTable()).groupBy("name", "kind").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
    per_column = counts.groupBy("name").agg(F.min("place").alias("place"), F.map_from_entries(
        F.collect_list(F.struct("kind", "n"))).alias("counts")).orderBy("place", "name")
    kinds = {
        row["name"]: next(k for k in KINDS if k == "text" or row["counts"].get(k, 0) >= max(1, share * row["counts"]["text"]))
        for row in per_column.collect()
    }
    return CsvRows(given.asTable(), F.lit(json.dumps(kinds)))
