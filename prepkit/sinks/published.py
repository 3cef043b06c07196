"""A table connector whose readers see whole loads only.

``df.write.format("prepkit_published").option("path", root).mode("overwrite").save()`` replaces the
table at ``root``; mode ``append`` adds to it. Each task writes one Parquet file under a name of its
own. Only when all tasks have finished does the job replace the small ``_current`` file, which lists
the table's files and schema, by an atomic rename. Rows of a failed, repeated or abandoned task are
never listed, and a job that fails leaves the previous load in place. One job at a time may write.

Files of earlier loads stay for readers that still use them; the storage's retention rule removes
them. Call ``register(spark)`` once per session.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from prepkit.sources import storage

FORMAT = "prepkit_published"
POINTER = "_current"


@dataclass
class WrittenFile(WriterCommitMessage):
    """What a finished task wrote; ``name`` is None when it had no rows."""

    name: str | None


@dataclass
class FilePart(InputPartition):
    uri: str


def _current(root: str) -> dict:
    return json.loads(storage.read_text(storage.join(root, POINTER)))


class PublishedWriter(DataSourceArrowWriter):
    def __init__(self, root: str, schema: StructType, overwrite: bool):
        self.root, self.schema, self.overwrite = root, schema.json(), overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        name, writer = f"part-{uuid.uuid4().hex}.parquet", None
        filesystem, path = storage.resolve(storage.join(self.root, name))
        for batch in iterator:
            if writer is None:
                filesystem.create_dir(storage.resolve(self.root)[1], recursive=True)
                writer = pq.ParquetWriter(path, batch.schema, filesystem=filesystem)
            writer.write_batch(batch)
        if writer is None:
            return WrittenFile(None)
        writer.close()
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        files = [m.name for m in messages if m and m.name]
        if not self.overwrite and storage.exists(storage.join(self.root, POINTER)):
            held = _current(self.root)
            if held["schema"] != self.schema:
                raise ValueError("the rows to append have other columns than the table")
            files = held["files"] + files
        storage.write_marker(storage.join(self.root, POINTER), json.dumps({"schema": self.schema, "files": files}))

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Nothing to undo: files without an entry in the pointer are not part of the table."""


class PublishedReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[FilePart]:
        return [FilePart(storage.join(self.root, name)) for name in _current(self.root)["files"]]

    def read(self, partition: FilePart | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            filesystem, path = storage.resolve(partition.uri)
            with filesystem.open_input_file(path) as source:
                yield from pq.ParquetFile(source).iter_batches()


class PublishedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(_current(self.options["path"])["schema"]))

    def reader(self, schema: StructType) -> PublishedReader:
        return PublishedReader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> PublishedWriter:
        return PublishedWriter(self.options["path"], schema, overwrite)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PublishedSource)


def save_through_connector(df: DataFrame, fmt: str, mode: str = "overwrite", **options) -> None:
    """Write ``df`` to the table that connector ``fmt`` finds by its ``options``.

    What a failed load leaves behind is up to the connector; ``prepkit_published`` leaves nothing."""
    df.write.format(fmt).options(**options).mode(mode).save()
