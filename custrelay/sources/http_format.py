"""HTTP delivery as a Spark data source: every row written is one POST.

    spark.dataSource.register(HttpPost)
    rows.write.format("http_post").mode("append").option("endpoint", url).option("summary", folder_uri).save()

Options:

* ``endpoint``: the address that gets the requests.
* ``timeout``: seconds to wait for an answer, 10 by default.
* ``payload``: the text column that holds the request bodies, ``payload`` by default.
* ``summary``: an existing or new shared folder. The write adds one JSON file with
  ``success_count``, ``failure_count`` and ``TotalCount`` to it.

A failed request counts as a failure and never fails the write. Tasks report
their counts when they commit, so a task that Spark runs again is counted once,
although its rows were sent again.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from custrelay.sources.http import RequestsTransport, TransportFactory, safe


@dataclass
class Sent(WriterCommitMessage):
    """What one task sent."""

    succeeded: int
    failed: int


class PostWriter(DataSourceArrowWriter):
    """Sends the rows of each task and adds up the tasks' counts."""

    def __init__(self, transport: TransportFactory, payload: str, summary: str | None):
        self.transport, self.payload, self.summary = transport, payload, summary

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Sent:
        send, sent = safe(self.transport()), Sent(0, 0)
        for batch in iterator:
            for body in batch.column(self.payload):
                status, error = send(body.as_py())
                if error is None and status is not None and status < 400:
                    sent.succeeded += 1
                else:
                    sent.failed += 1
        return sent

    def commit(self, messages: list[Sent | None]) -> None:
        done = [m for m in messages if m is not None]
        ok, failed = sum(m.succeeded for m in done), sum(m.failed for m in done)
        counts = {"success_count": ok, "failure_count": failed, "TotalCount": ok + failed}
        if self.summary is None:
            logging.getLogger("custrelay.delivery").warning("delivered: %s", counts)
            return
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(self.summary)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/summary-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps(counts).encode())

    def abort(self, messages: list[Sent | None]) -> None:
        done = [m for m in messages if m is not None]
        logging.getLogger("custrelay.delivery").error(
            "delivery stopped; finished tasks had sent %d rows", sum(m.succeeded + m.failed for m in done))


class HttpPost(DataSource):
    """The format ``http_post``; a subclass can send by another ``transport``."""

    @classmethod
    def name(cls) -> str:
        return "http_post"

    def transport(self) -> TransportFactory:
        if not self.options.get("endpoint"):
            raise ValueError("http_post needs the option endpoint")
        return RequestsTransport(self.options["endpoint"], timeout=float(self.options.get("timeout", 10)))

    def writer(self, schema: T.StructType, overwrite: bool) -> PostWriter:
        if overwrite:
            raise ValueError("requests cannot be overwritten; use mode append")
        payload = self.options.get("payload", "payload")
        if payload not in schema.names or not isinstance(schema[payload].dataType, T.StringType):
            raise ValueError(f"http_post needs a text column {payload!r}")
        return PostWriter(self.transport(), payload, self.options.get("summary"))


SUMMARY_SCHEMA = "success_count long, failure_count long, TotalCount long"
