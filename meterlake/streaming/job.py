"""Run a job's streaming queries concurrently."""

import time
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.session import session_setting
from meterlake.sources.catalog import Warehouse

_POLL_SECONDS = 1
_EMPTY_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


@dataclass(frozen=True)
class Sink:
    """A streaming DataFrame and its target table."""

    table: str
    rows: DataFrame
    write: Callable[[DataFrame, int], None] | None = None
    """foreachBatch callback taking new or updated rows and the batch ID. Batches may be replayed.

    If None, rows are appended using Spark's built-in exactly-once sink.
    """


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with a target warehouse, checkpoint location and trigger interval.

    Without an interval (e.g. "1 minute"), a run processes all available input and then stops.
    """

    warehouse: Warehouse
    checkpoint: str
    interval: str | None = None
    upkeep: Callable[[], object] | None = None
    """Maintenance callback invoked every `upkeep_seconds` while the queries are running."""

    upkeep_seconds: float = 60

    def journal_folder(self, table: str) -> str:
        """Return the path of the write-ahead journal for a table's sink."""
        return f"{self.checkpoint}/{table}/journal"

    def run(self, *sinks: Sink) -> None:
        """Run the streaming queries concurrently until all finish or one fails."""
        with ExitStack() as cleanup:
            running = []
            for sink in sinks:
                running.append(self._start(sink))
                cleanup.callback(self.warehouse.refresh, sink.table)
                cleanup.callback(running[-1].stop)
            last_upkeep = time.monotonic()
            while running:
                query = running.pop(0)
                if not query.awaitTermination(_POLL_SECONDS):
                    running.append(query)
                if (
                    self.upkeep
                    and running
                    and time.monotonic() > last_upkeep + self.upkeep_seconds
                ):
                    self.upkeep()
                    last_upkeep = time.monotonic()

    def _start(self, sink: Sink) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.checkpoint}/{sink.table}/progress"
        writer = sink.rows.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )
        if sink.write is None:
            self.warehouse.ensure_table(sink.table, sink.rows.schema)
            return writer.toTable(
                self.warehouse.qualified(sink.table), self.warehouse.provider
            )
        # Disable no-data micro-batches, since they would not update any rows.
        with session_setting(sink.rows.sparkSession, _EMPTY_BATCHES_SETTING, "false"):
            return writer.outputMode("update").foreachBatch(sink.write).start()
