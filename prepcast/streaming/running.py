"""Start streaming queries and await their termination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from prepcast.sources.folders import Folder

_POLL_SECONDS = 1


def start(
    writer: DataStreamWriter, checkpoint_dir: Folder, every: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"30 seconds"``; without one, process available data and stop.

    In both modes the query resumes from its checkpoint.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_dir.path).start()


def start_update_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: Folder,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and a 1-based version number."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id + 1)

    return start(
        stream.writeStream.outputMode("update").foreachBatch(apply_batch),
        output / "checkpoint",
        every,
    )


@dataclass(frozen=True)
class StreamingJob[T]:
    """A job's running queries and a ``read`` callback that returns its current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], T]

    def wait(self) -> T:
        """Block until all queries terminate and return the stored result. Raise if any query fails."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
