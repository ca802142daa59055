"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bonusbook.sources.filesystem import scratch_released


class StreamingJob(ABC):
    """Incrementally updates results under ``folder``, alongside the stream's checkpoint.

    On restart, Spark replays the unfinished micro-batch with the same batch id. Results are written
    to batch logs keyed by that id, so no row is lost or counted twice. Staging tables are removed
    at the end of each batch.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder

    @abstractmethod
    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write the resulting changes."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If unset, drain the backlog and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self._process_and_release).trigger(
            **trigger
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """:meth:`start` the job, await termination and return the result."""
        self.start(stream, interval).awaitTermination()
        return self.result()

    def _process_and_release(self, rows: DataFrame, batch_id: int) -> None:
        with scratch_released(rows.sparkSession):
            self.process(rows, batch_id)
