"""Warehouse tables whose committed data folders are listed in a commit log.

Parquet folders cannot be updated in place, so every write goes to a fresh
folder of its table. It becomes visible only once an entry naming the folder
is in the commit log (itself a one-row Spark write). A run stopped before that
leaves an unlisted folder that readers never see, and a restarted run simply
writes a new one. Nothing is ever deleted.

A table is read as its last ``replace`` folder plus every ``add`` folder
committed after it. A ``blocks`` folder replaces only the rows whose key lies in
some blocks of keys; earlier folders stay as they are, and a reader skips those
blocks in them. Each entry has its own numbered folder, so tables can be
written side by side. A ``replace`` is refused if somebody else has committed to
the table since it was read; on stores that cannot create a folder atomically,
two commits within the same moment may still both pass.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sinks.stored_types import MERGE_KEYS, STORED_SCHEMAS, to_stored
from salesmart.sinks.warehouse import ATOMIC_COMMIT_OPTIONS

LOG_SCHEMA = ("table_name string, folder string, kind string, high_water bigint, seq bigint, batch string, "
              "width bigint, blocks array<bigint>, marks array<struct<block: bigint, rows: bigint, low: bigint, high: bigint>>")

# Keys in one block. Stored invoice ids take 32 bits, so a table has at most 4,296 blocks.
BLOCK_KEYS = 1_000_000


class Blocks(NamedTuple):
    """Some blocks of ``width`` successive keys each."""

    width: int
    numbers: list[int]

    def hold(self, key: Column) -> Column:
        """Whether a key lies in one of the blocks; the outer bounds can be pushed down to a scan."""
        low, high = min(self.numbers) * self.width, (max(self.numbers) + 1) * self.width
        return (key >= low) & (key < high) & block_of(key, self.width).isin(self.numbers)


def block_of(key: Column, width: int) -> Column:
    """The number of the block that a key lies in."""
    return F.floor(key / width).cast("bigint")


class LoggedWarehouse:
    """Warehouse tables under ``root`` whose visible folders are recorded in ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._read_at: dict[str, int] = {}

    def _entries(self, table: str) -> list:
        """The commit log of ``table``, oldest first; one small row per committed write."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(self.log_path)
        except AnalysisException:
            return []
        return sorted(log.where(log["table_name"] == table).collect(), key=lambda r: r["seq"])

    def _table_entries(self, table: str) -> list:
        """The entries that make up the table now."""
        current = []
        for row in self._entries(table):
            current = [row] if row["kind"] == "replace" else [*current, row]
        return current

    def _publish(self, table: str, folder: str, kind: str, high_water: int | None, batch: str | None,
                 blocks: Blocks | None, marks: list[tuple] | None) -> bool:
        """Enter a written folder into the log; false if its batch has been entered before."""
        seq = 0
        while True:
            entries = self._entries(table)
            if batch is not None and any(r["batch"] == batch for r in entries):
                return False
            last = max((r["seq"] for r in entries), default=0)
            if kind != "add" and last > self._read_at.get(table, last):
                raise RuntimeError(f"{table} has changed since it was read; read it again and repeat the merge")
            seq = max(last, seq) + 1
            entry = self.spark.createDataFrame([(table, folder, kind, high_water, seq, batch, *(blocks or (None, None)), marks)], LOG_SCHEMA)
            try:
                entry.coalesce(1).write.mode("errorifexists").parquet(f"{self.log_path}/{table}/{seq:012d}")
            except AnalysisException as taken:
                if taken.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                continue
            if kind != "add":
                self._read_at[table] = seq
            return True

    def _write(self, stored: DataFrame, table: str, kind: str, high_water: int | None,
               batch: str | None = None, partition_by: tuple[str, ...] = (), batch_keys: DataFrame | None = None,
               blocks: Blocks | None = None, marks: list[tuple] | None = None) -> bool:
        folder = f"{self.root}/{table}/commit={kind}-{uuid.uuid4().hex}"
        if batch_keys is not None:
            batch_keys.write.mode("errorifexists").parquet(self._keys_folder(table, folder))
        writer = stored.write.mode("errorifexists").partitionBy(*partition_by)
        for key, value in ATOMIC_COMMIT_OPTIONS.items():
            writer = writer.option(key, value)
        writer.parquet(folder)
        return self._publish(table, folder, kind, high_water, batch, blocks, marks)

    def _keys_folder(self, table: str, folder: str) -> str:
        """Where the keys that a batch loaded are kept; they count once the batch is in the log."""
        return f"{self.root}/_batch_keys/{table}/{folder.rsplit('=', 1)[-1]}"

    def replace(self, built: DataFrame, table: str) -> None:
        """Make ``built`` (converted to stored types) the whole content of ``table``."""
        self._write(to_stored(built, table), table, "replace", None)

    def replace_stored(self, stored: DataFrame, table: str, high_water: int | None = None,
                       marks: list[tuple] | None = None) -> None:
        """As :meth:`replace` for rows already in stored types (a merge result).

        ``high_water`` records the progress that the new content covers, so
        that a later incremental load goes on from there. ``marks`` are kept for
        :meth:`marks`.
        """
        self._write(stored, table, "replace", high_water, marks=marks)

    def replace_blocks(self, stored: DataFrame, table: str, blocks: Blocks, high_water: int | None = None,
                       marks: list[tuple] | None = None) -> None:
        """Make ``stored`` the whole content of some blocks of keys; files of other blocks are not touched.

        Each such commit adds one filter to reads of the folders before it, until
        the next whole replacement.
        """
        self._write(stored, table, "blocks", high_water, blocks=blocks, marks=marks)

    def marks(self, table: str) -> list[tuple] | None:
        """What the latest commit to ``table`` noted about the data it was built from, if anything."""
        entries = self._table_entries(table)
        return [tuple(m) for m in entries[-1]["marks"]] if entries and entries[-1]["marks"] is not None else None

    def append(self, built: DataFrame, table: str) -> None:
        """Append ``built`` to ``table`` with its stored types, wholly or not at all."""
        self._write(to_stored(built, table), table, "add", None)

    def append_stored(self, stored: DataFrame, table: str, partition_by: tuple[str, ...]) -> None:
        """Append rows already in stored types, laid out in folders by ``partition_by``."""
        self._write(stored, table, "add", None, partition_by=partition_by)

    def add(self, built: DataFrame, table: str, high_water: int | None, batch: str | None = None,
            batch_keys: DataFrame | None = None) -> bool:
        """Add ``built`` to ``table`` and record the progress reached and the batch loaded.

        A batch name counts once: if another run has entered it meanwhile, nothing is
        added and the result is false. ``batch_keys`` are kept with the batch.
        """
        return self._write(to_stored(built, table), table, "add", high_water, batch=batch, batch_keys=batch_keys)

    def batch_keys(self, table: str, schema: str) -> DataFrame:
        """The keys that were kept with all batches of ``table``."""
        folders = [self._keys_folder(table, r["folder"]) for r in self._entries(table) if r["batch"] is not None]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def has_batch(self, table: str, batch: str) -> bool:
        """Whether a batch of this name was ever added to ``table``."""
        return any(r["batch"] == batch for r in self._entries(table))

    def read(self, table: str) -> DataFrame:
        """The visible rows of ``table``; empty with the stored schema if none."""
        entries = self._table_entries(table)
        self._read_at[table] = entries[-1]["seq"] if entries else 0
        empty = self.spark.createDataFrame([], STORED_SCHEMAS[table])
        if not entries:
            return empty
        key = F.col(MERGE_KEYS[table]) if table in MERGE_KEYS else None
        parts, folders, replaced = [], [], []

        def close() -> None:
            rows = (self.spark.read.schema(STORED_SCHEMAS[table]).option("basePath", f"{self.root}/{table}")
                    .parquet(*folders).select(empty.columns))
            parts.append(reduce(lambda left, gone: left.where(~gone.hold(key)), replaced, rows))

        for row in reversed(entries):
            folders.append(row["folder"])
            if row["kind"] == "blocks":
                close()
                folders, replaced = [], [*replaced, Blocks(row["width"], row["blocks"])]
        if folders:
            close()
        return reduce(DataFrame.unionByName, parts)

    def high_water(self, table: str) -> int | None:
        """The largest progress mark recorded for ``table``, or None."""
        marks = [r["high_water"] for r in self._table_entries(table) if r["high_water"] is not None]
        return max(marks) if marks else None
