"""Writing keyed documents to a search index in bulk requests, as a Spark data source.

    spark.dataSource.register(SearchIndex)
    documents.write.format("search_index").option("client", "package.module:connect").mode("append").save()

Documents are ``(index, doc_id, doc)`` rows; writing an id again replaces its document.  Each task sends its documents
in bulk requests and repeats a request that fails.  When all tasks are done, the client is told to commit their
requests, and to abort them when the write fails.

``client`` names a function that gets the other options and returns an object with ``bulk(name, documents)``,
``commit(names)`` and ``abort(names)``.  A request keeps its name when it is repeated.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import import_module
from itertools import batched

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

BULK_SIZE, RETRIES, FIRST_PAUSE = 500, 3, 0.5


def latest_documents(docs: DataFrame) -> DataFrame:
    """One document per (index, doc_id); rows are assumed identical or the later write wins."""
    return docs.dropDuplicates(["index", "doc_id"])


class FolderIndex:
    """A stand-in for a search service: requests are JSON files in a folder that all executors share."""

    def __init__(self, options: dict[str, str]):
        self.folder = options["folder"]
        if "://" in self.folder:
            raise ValueError(f"{self.folder} is no folder that every executor has in its file system")

    def _pending(self, name: str) -> str:
        return os.path.join(self.folder, "_pending", name)

    def bulk(self, name: str, documents: list[dict]) -> None:
        os.makedirs(os.path.join(self.folder, "_pending"), exist_ok=True)
        with open(self._pending(name), "w", encoding="utf-8") as file:
            file.writelines(json.dumps(document, ensure_ascii=False) + "\n" for document in documents)

    def commit(self, names: list[str]) -> None:
        os.makedirs(self.folder, exist_ok=True)
        for name in names:
            os.replace(self._pending(name), os.path.join(self.folder, f"{name}.json"))

    def abort(self, names: list[str]) -> None:
        """Requests that were not committed are never read."""


@dataclass
class Sent(WriterCommitMessage):
    names: list[str]


class BulkWriter(DataSourceWriter):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        self.run = uuid.uuid4().hex[:12]

    def client(self):
        module, _, function = self.options["client"].partition(":")
        return getattr(import_module(module), function)(self.options)

    def write(self, iterator: Iterator[Row]) -> Sent:
        client, names = self.client(), []
        task = TaskContext.get()
        size = int(self.options.get("bulk_size", BULK_SIZE))
        for number, rows in enumerate(batched(iterator, size)):
            # An attempt's name is its own, so two attempts of one task never share a request.
            name = f"{self.run}-{task.partitionId():05d}-{task.taskAttemptId()}-{number:06d}"
            self._send(client, name, [{"index": r["index"], "doc_id": r["doc_id"], "doc": r["doc"] or {}} for r in rows])
            names.append(name)
        return Sent(names)

    def _send(self, client, name: str, documents: list[dict]) -> None:
        retries, pause = int(self.options.get("retries", RETRIES)), float(self.options.get("pause", FIRST_PAUSE))
        for attempt in range(retries + 1):
            try:
                return client.bulk(name, documents)
            except OSError:
                if attempt == retries:
                    raise
                time.sleep(pause * 2**attempt)

    def commit(self, messages: list[Sent | None]) -> None:
        self.client().commit([name for message in messages if message for name in message.names])

    def abort(self, messages: list[Sent | None]) -> None:
        self.client().abort([name for message in messages if message for name in message.names])


class SearchIndex(DataSource):
    @classmethod
    def name(cls) -> str:
        return "search_index"

    def writer(self, schema, overwrite: bool) -> BulkWriter:
        return BulkWriter(self.options)


def write_documents(docs: DataFrame, client: str = "tidepool.sinks.index:FolderIndex", **options: str) -> None:
    """Write ``index, doc_id, doc`` rows through a client; the options are passed on to it."""
    docs.sparkSession.dataSource.register(SearchIndex)
    docs.select("index", "doc_id", "doc").write.format("search_index").options(client=client, **options).mode("append").save()
