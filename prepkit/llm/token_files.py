"""Flat token files without an index: writing them, and counting tokens by a scan for separators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.llm.tokens import id_encoder, read_ranks
from prepkit.session import write_through
from prepkit.sources import storage


def write_token_files(docs: DataFrame, folder: str, separator: int, tokenizer_dir: str | None = None) -> list[str]:
    """Write the ids of ``docs(text)`` in ``folder`` as unsigned little-endian 16-bit numbers, with a
    ``separator`` after every document; return the names of the files.

    Each attempt of a task writes a file of its own, and only finished tasks report theirs. What a lost
    executor leaves behind is not among the names. A null text is an empty document.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, name = id_encoder(ranks.value), f"tokens-{uuid.uuid4().hex}.bin"
        system, path = storage.resolve(folder)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for text in batch["text"]:
                    ids = np.frombuffer(encode(text or "") + separator.to_bytes(4, "little"), dtype="<u4")
                    out.write(ids.astype("<u2").tobytes())
        yield pd.DataFrame({"file": [name]})

    return sorted(row["file"] for row in docs.select("text").mapInPandas(write, "file string").collect())


def list_blocks(spark: SparkSession, folder: str, names: list[str] | None, block_ids: int, width: int) -> DataFrame:
    """``file, block, begin, size`` for every block of ``block_ids`` ids in the folder's files."""
    system, path = storage.resolve(folder)
    if names is None:
        found = system.get_file_info(pafs.FileSelector(path, recursive=True))
    else:
        found = system.get_file_info([f"{path}/{name}" for name in names])
    files = [(f.path[len(path):].lstrip("/"), f.size // width) for f in found if f.type == pafs.FileType.File and f.size >= width]
    table = spark.createDataFrame(files, "file string, ids long")
    block = F.explode(F.expr(f"sequence(0L, (ids - 1) DIV {block_ids})")).alias("block")
    blocks = table.select("file", "ids", block).withColumn("begin", F.col("block") * block_ids)
    return blocks.select("file", "block", "begin", F.least(F.lit(block_ids), F.col("ids") - F.col("begin")).alias("size"))


def document_lengths(
    spark: SparkSession, folder: str, separator: int, block_ids: int = 1 << 24, width: int = 2,
    names: list[str] | None = None,
) -> DataFrame:
    """Tokens of every document in the flat files ``names`` of ``folder`` (by default all its files),
    which hold unsigned little-endian ids of ``width`` bytes.

    Tasks search blocks of a file for ``separator`` independently. A prefix scan over one row per
    block then tells each block how many documents ended before it and where the last one did, so
    a document may span any number of blocks. Columns: ``file``, ``document`` (its number in the
    file, from 0), ``start`` (ids before it) and ``n_tokens`` (without its separator). Two
    separators in a row enclose an empty document; ids after the last one are a document, too.
    An empty folder or file gives no rows.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = storage.resolve(folder)
        for batch in batches:
            for row in batch.itertuples():
                with system.open_input_file(f"{root}/{row.file}") as source:
                    ids = np.frombuffer(source.read_at(row.size * width, row.begin * width), dtype=f"<u{width}")
                ends = row.begin + np.flatnonzero(ids == separator)
                # The block's own last row, -1, tells where it stops.
                yield pd.DataFrame({
                    "file": row.file, "block": row.block, "nth": np.append(np.arange(len(ends)), -1),
                    "ended": np.append(ends, row.begin + row.size), "start": np.append(np.append(-1, ends + 1)[: len(ends)], -1),
                })

    blocks = list_blocks(spark, folder, names, block_ids, width)
    spread = blocks.repartition(F.col("file"), F.col("block"))
    found = write_through(
        spread.mapInPandas(scan, "file string, block long, nth long, ended long, start long"), "token-files"
    )
    summary = found.groupBy("file", "block").agg(
        F.count_if(F.col("nth") >= 0).alias("n"), F.max(F.expr("IF(nth >= 0, ended + 1, NULL)")).alias("after"),
        F.max("ended").alias("stop"),
    )
    order = Window.partitionBy("file").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        "file", "block", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"),
        F.coalesce(F.max("after").over(earlier), F.lit(0)).alias("open"),
        F.coalesce(F.max("after").over(order), F.lit(0)).alias("rest"), "stop",
        F.lead("block").over(order).isNull().alias("last"),
    )
    carried = write_through(carried, "token-files")
    closed = found.where("nth >= 0").join(carried, ["file", "block"]).select(
        "file", (F.col("documents") + F.col("nth")).alias("document"),
        F.when(F.col("start") < 0, F.col("open")).otherwise(F.col("start")).alias("start"), "ended",
    )
    tail = carried.where("last AND rest < stop").select(
        "file", (F.col("documents") + F.col("n")).alias("document"), F.col("rest").alias("start"), F.col("stop").alias("ended")
    )
    return closed.union(tail).select("file", "document", "start", (F.col("ended") - F.col("start")).alias("n_tokens"))
