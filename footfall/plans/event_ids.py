"""A narrow index of a register's event ids, which lets a merge avoid scanning or shuffling the register."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame

from footfall.operators.probing import KEY_HASH, probe, with_key_hash
from footfall.runtime.session import run_concurrently
from footfall.schemas import DAY_COLUMNS
from footfall.sources.warehouse import Transaction


class EventIdIndex:
    """Writes an event `table` together with its index, which holds each event's id and the extra columns in `also`."""

    def __init__(self, transaction: Transaction, table: str, also: Sequence[str] = ()):
        self._transaction = transaction
        self._table = table
        self._index = index_table_name(table)
        self._columns = ["_id", *also]

    def replace(self, events: DataFrame) -> None:
        run_concurrently(
            self._transaction.spark,
            lambda: self._transaction.replace(
                self._table, events, DAY_COLUMNS.get(self._table), scanned=True
            ),
            lambda: self._transaction.replace(self._index, self._entries(events)),
        )
        self._note_in_step()

    def append(self, events: DataFrame) -> set[str]:
        """Append events already deduplicated against the result of `near`, and return the affected day partitions."""
        days, _ = run_concurrently(
            self._transaction.spark,
            lambda: self._transaction.append(self._table, events),
            lambda: self._transaction.append(self._index, self._entries(events)),
        )
        self._note_in_step()
        return days

    def near(self, events: DataFrame) -> DataFrame:
        """Look up the index entries for the ids in `events`, regardless of age. May include a few false positives.

        If the table was last written without updating its index, the index is rebuilt first.
        """
        if self._transaction.notes.get(self._index) != self._table_state():
            self._transaction.replace(
                self._index, self._entries(self._transaction.read(self._table))
            )
            self._note_in_step()
        return probe(self._transaction.read(self._index), events.select("_id")).drop(
            KEY_HASH
        )

    def _entries(self, events: DataFrame) -> DataFrame:
        return with_key_hash(events.select(*self._columns), ["_id"])

    def _note_in_step(self) -> None:
        self._transaction.notes[self._index] = self._table_state()

    def _table_state(self) -> str:
        return sha256(
            " ".join(sorted(self._transaction.table(self._table).writes)).encode()
        ).hexdigest()


def index_table_name(table: str) -> str:
    return f"{table}_ids"
