"""A streaming source over a drop folder that treats every delivery as a new file.

Spark's own file source remembers files by path, so a file delivered again under a name it
has already seen is skipped. This source instead claims the names that have arrived: planning a
batch only records them in ``<archive>/_claims/<n>.json``, and the offset is the batch number. The
task that reads a claimed file first moves it to ``<archive>/batch-<n>/``. A repeated task finds
the file there, so a restart reads the same files again, and a name can be reused freely because
every delivery gets its own batch folder. Names that were claimed but not yet moved when a query
stopped stay with their batch.

A name that waits in the folder holds up the next delivery under that name. With the option ``gather``
planning therefore goes on for up to that many seconds while files keep coming: it moves what it
claims at once, which frees the names, and the batch reads all claims made so far.

Register once per session with ``register(spark)``, then
``spark.readStream.format("prepkit_inbox").option("path", inbox).option("archive", archive)
.option("glob", "*.csv").load()``.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from prepkit.sources import storage

READ = "_read"
SCHEMA = "file_name string, length bigint, content binary"
# Gathering ends once no file has come for QUIET seconds; it looks again after each PAUSE.
QUIET, PAUSE = 0.2, 0.01
GATHER = 10


class FilePartition(InputPartition):
    def __init__(self, arrived: str, archived: str, name: str):
        self.arrived = arrived
        self.archived = archived
        self.name = name


class InboxStreamReader(DataSourceStreamReader):
    def __init__(self, options):
        self.inbox = options["path"]
        self.archive = options["archive"]
        self.glob = options.get("glob", "*")
        self.gather = float(options.get("gather", 0))
        self.claims = storage.join(self.archive, "_claims")

    def _claimed(self, batch: int) -> list[str]:
        return json.loads(storage.read_text(storage.join(self.claims, f"{batch}.json")))

    def _archived(self, batch: int, name: str) -> str:
        return storage.join(self.archive, f"batch-{batch}", name)

    def _read_up_to(self) -> int:
        marker = storage.join(self.claims, READ)
        return int(storage.read_text(marker)) if storage.exists(marker) else -1

    def initialOffset(self) -> dict:
        # The archive belongs to one stream (one checkpoint): a new stream reads every batch
        # that it finds there, including one claimed just before its first run.
        return {"batch": -1}

    def latestOffset(self) -> dict:
        last = max((int(n[:-len(".json")]) for n in storage.list_names(self.claims, "*.json")), default=-1)
        # Batches known to be read have left the inbox; names of later ones may still wait there.
        waiting = {
            n for batch in range(self._read_up_to() + 1, last + 1) for n in self._claimed(batch)
            if not storage.exists(self._archived(batch, n))
        }
        end = time.monotonic() + self.gather
        quiet = 0.0
        while True:
            arrived = [n for n in storage.list_names(self.inbox, self.glob) if n not in waiting]
            if arrived:
                last += 1
                storage.write_marker(storage.join(self.claims, f"{last}.json"), json.dumps(arrived))
                if not self.gather:
                    break
                for name in arrived:
                    storage.move(storage.join(self.inbox, name), self._archived(last, name))
                quiet = time.monotonic() + QUIET
            if time.monotonic() >= min(quiet, end):
                break
            time.sleep(PAUSE)
        return {"batch": last}

    def partitions(self, start: dict, end: dict):
        return [
            FilePartition(storage.join(self.inbox, name), self._archived(batch, name), name)
            for batch in range(int(start["batch"]) + 1, int(end["batch"]) + 1) for name in self._claimed(batch)
        ]

    def read(self, partition: FilePartition):
        if not storage.exists(partition.archived):
            storage.move(partition.arrived, partition.archived)
        data = storage.read_bytes(partition.archived)
        yield (partition.name, len(data), bytearray(data))

    def commit(self, end: dict) -> None:
        storage.write_marker(storage.join(self.claims, READ), str(end["batch"]))


class InboxSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "prepkit_inbox"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return InboxStreamReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(InboxSource)


def ingest_stream(
    spark: SparkSession, inbox: str, archive: str, sink: str, checkpoint: str, glob: str = "*.csv",
    available_now: bool = True, interval: str = "1 minute",
):
    """Append every newly delivered file matching ``glob`` (name, length, bytes) to a Parquet
    dataset exactly once; consumed files end up under the archive, one folder per claim. A stream that
    runs on gathers deliveries for up to ``GATHER`` seconds a batch while they keep coming."""
    register(spark)
    files = (
        spark.readStream.format("prepkit_inbox").option("path", inbox).option("archive", archive)
        .option("glob", glob).option("gather", 0 if available_now else GATHER).load()
    )
    out = files.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    out = out.trigger(availableNow=True) if available_now else out.trigger(processingTime=interval)
    return out.start()
