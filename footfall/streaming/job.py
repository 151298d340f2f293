"""Write a stream to a warehouse with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.runtime.scratch import scratch_scope
from footfall.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch of `rows` to `table`. Each job needs its own warehouse.

    A batch's writes and its ID are committed atomically. On restart, Spark replays the unfinished
    batch from the checkpoint; it is skipped if already committed and applied otherwise.
    """

    table: str
    rows: DataFrame
    apply_batch: Callable[[Transaction, DataFrame], None]

    def start(self, warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval `every` (e.g. '1 minute'), or `availableNow` if unset."""
        checkpoint = f"{warehouse.root}/_checkpoints/{self.table}"
        if self._note in warehouse.snapshot().notes and not warehouse.files.exists(
            checkpoint
        ):
            raise RuntimeError(
                f"without the checkpoint {checkpoint}, what {self.table} has taken in is unknown"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.rows.writeStream.foreachBatch(
            partial(self._commit_once, warehouse)
        )
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )

    def run(self, warehouse: Warehouse, every: str | None = None) -> DataFrame:
        """Run the query until it finishes or is stopped, then return the target table."""
        self.start(warehouse, every).awaitTermination()
        return warehouse.read(self.table)

    @property
    def _note(self) -> str:
        return f"last_batch:{self.table}"

    def _commit_once(
        self, warehouse: Warehouse, batch: DataFrame, batch_id: int
    ) -> None:
        with scratch_scope(), warehouse.transaction() as transaction:
            last_batch_id = transaction.notes.get(self._note, -1)
            if batch_id == last_batch_id + 1:
                self.apply_batch(transaction, batch)
                transaction.notes[self._note] = batch_id
            elif batch_id != last_batch_id:
                raise RuntimeError(
                    f"the checkpoint offers batch {batch_id}, but {self.table} is at batch {last_batch_id}"
                )
