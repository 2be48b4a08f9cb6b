"""Running a stream to the end of its input and applying batches once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from depotline.plans.writes import TableStore


def exactly_once(store: TableStore, stream: str, apply: Callable[[DataFrame, int], None]):
    """Wrap a batch function so each batch id is applied at most once: the
    batch id is committed in the same step as the batch's data."""

    def run(batch: DataFrame, batch_id: int) -> None:
        done = int(store.cursor(f"stream:{stream}", "-1"))
        if batch_id <= done:
            return
        with store.step():
            apply(batch, batch_id)
            store.save_cursor(f"stream:{stream}", str(batch_id))

    return run


def drain(stream: DataFrame, store: TableStore, name: str, apply: Callable[[DataFrame, int], None],
          checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (stream.writeStream.outputMode(output_mode)
             .foreachBatch(exactly_once(store, name, apply))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
