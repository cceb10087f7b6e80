"""A Parquet table that can be replaced, appended to and upserted into without ever being half-written.

Every write is one release (see :mod:`revpulse.sources.releases`) that holds only the rows written. Its
notes list the versions that make up each partition, and a keyed table is read as the newest row per key.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from revpulse.sources import files
from revpulse.sources.releases import (
    VERSION,
    Release,
    get_current_release,
    find_release,
    new_commit,
    new_release,
    get_parent_folder,
)

# Once a partition consists of more versions than this, its newest ones are merged.
MAX_VERSIONS_PER_PARTITION = 12

# Per partition folder ("" in a table without partitions), versions that hold its rows, oldest first.
Contents = dict[str, list[int]]

# Marks the rows of a keyed table that remove their key. Readers never see the column.
DELETED = "_deleted"

_MERGE_RATIO = 2
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class StoredTable:
    """The table at ``path``. ``key`` allows upserts; ``partition`` names a date column to split it by."""

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition: str | None = None
    _last_seen: Release | None = field(
        default=None, init=False, repr=False, compare=False
    )
    _commit: str | None = field(default=None, init=False, repr=False, compare=False)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """An existing table, with the key and partition column it was written with."""
        notes = get_current_release(spark, path).notes
        return cls(spark, path, tuple(notes["key"]), notes["partition"])

    @staticmethod
    @contextmanager
    def together(*tables: "StoredTable") -> Iterator[None]:
        """Let all that the block writes to these tables, which lie in one folder, appear at once or not at all."""
        (folder,) = {get_parent_folder(table.path) for table in tables}
        try:
            with new_commit(tables[0].spark, folder) as commit:
                for table in tables:
                    table._commit = commit
                yield
        except BaseException:
            for table in tables:
                table._last_seen = None
            raise
        finally:
            for table in tables:
                table._commit = None

    def exists(self) -> bool:
        """Whether any write has completed."""
        return bool(self._notes())

    def has_batch(self, batch_id: int) -> bool:
        """Whether this micro-batch is already in the table, as it is when a restart replays it."""
        last_batch = self._notes().get("batch_id")
        return last_batch is not None and batch_id <= last_batch

    def missing_partitions(self, values: Iterable[date]) -> list[date]:
        """Those of the partition values for which the table holds nothing."""
        contents = self._contents()
        return [
            value for value in values if self._partition_folder(value) not in contents
        ]

    def unused_folders(self) -> list[str]:
        """Older version folders that the table no longer reads, for a retention policy to expire."""
        release = get_current_release(self.spark, self.path)
        used = {
            number
            for numbers in release.notes["contents"].values()
            for number in numbers
        }
        unused = {
            f"{VERSION}={number}"
            for number in range(release.number)
            if number not in used
        }
        return [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if name in unused
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """The rows as they are now, of all partitions or of the given ones. Later writes do not change the frame."""
        rows = self._read(self._contents(partitions))
        return rows.filter(~col(DELETED)).drop(DELETED) if self.key else rows

    def replace(self, rows: DataFrame) -> None:
        """Create the table, or replace all of it."""
        self._write(rows, superseded=self._contents())

    def replace_partitions(self, rows: DataFrame, partitions: Iterable[object]) -> None:
        """Replace the given partitions by ``rows`` and leave the others alone."""
        self._write(rows, superseded=self._contents(partitions))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Add rows, unless the micro-batch ``batch_id`` has added them before."""
        if batch_id is None or not self.has_batch(batch_id):
            self._write(rows, batch_id=batch_id)
            self._compact()

    def upsert(
        self,
        rows: DataFrame,
        delete_when: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Insert or replace one row per key; rows that meet ``delete_when`` remove their key instead."""
        self._write(rows, delete_when=delete_when, batch_id=batch_id)
        self._compact()

    def _compact(self) -> None:
        """Merge the newest versions of every partition that has too many."""
        crowded = {
            name: each
            for name, each in self._contents().items()
            if len(each) > MAX_VERSIONS_PER_PARTITION
        }
        if not crowded:
            return
        merged = {
            name: self._worth_merging(name, numbers)
            for name, numbers in crowded.items()
        }
        rows = self._read(merged)
        if self.key and merged == crowded:
            rows = rows.filter(~col(DELETED))
        rows = rows.hint("rebalance", *([self.partition] if self.partition else []))
        self._write(rows, superseded=merged, delete_when=col(DELETED))

    def _worth_merging(self, name: str, numbers: list[int]) -> list[int]:
        """The versions from the oldest that is not far larger than all after it, so a large one is seldom rewritten."""
        sizes = [
            files.get_total_bytes(self.spark, self._folder(name, number))
            for number in numbers
        ]
        outgrown = (
            at
            for at, size in enumerate(sizes)
            if size <= _MERGE_RATIO * sum(sizes[at + 1 :])
        )
        return numbers[next(outgrown, -2) :]

    def _write(
        self,
        rows: DataFrame,
        superseded: Contents | None = None,
        delete_when: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        if self.key:
            rows = rows.withColumn(
                DELETED,
                lit(False) if delete_when is None else delete_when.eqNullSafe(True),
            )
        previous, contents = self._notes(), {}
        for name, numbers in self._contents().items():
            if kept := [
                number
                for number in numbers
                if number not in (superseded or {}).get(name, ())
            ]:
                contents[name] = kept
        with new_release(
            self.spark, self.path, self._last_seen, self._commit
        ) as release:
            rows.write.parquet(release.folder, partitionBy=self.partition)
            for name in self._written_partitions(
                release, rows.schema, adding=bool(contents)
            ):
                contents.setdefault(name, []).append(release.number)
            release.notes.update(
                schema=rows.schema.jsonValue(),
                key=list(self.key),
                partition=self.partition,
                contents=contents,
                batch_id=previous.get("batch_id") if batch_id is None else batch_id,
            )
        self._last_seen = release

    def _read(self, contents: Contents) -> DataFrame:
        """The rows of those versions; for a keyed table the newest row per key, be it a deletion."""
        release = get_current_release(
            self.spark, self.path, self._last_seen, self._commit
        )
        schema = StructType.fromJson(release.notes["schema"])
        oldest = [self._folder(name, numbers[0]) for name, numbers in contents.items()]
        later = [
            self._folder(name, number)
            for name, numbers in contents.items()
            for number in numbers[1:]
        ]
        if self.key and later:
            return self._overlay(
                self._scan(oldest, schema), self._scan(later, schema)
            ).select(*schema.names)
        return self._scan(oldest + later, schema).select(*schema.names)

    def _folder(self, name: str, number: int) -> str:
        return f"{Release(self.path, number).folder}/{name}"

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """``base`` with each changed key's row swapped for its newest change."""
        values = [name for name in changes.columns if name not in self.key]
        newest = changes.groupBy(*self.key).agg(
            max_by(struct(*values), VERSION).alias("row")
        )
        newest = newest.select(*self.key, "row.*")
        same_key = [
            col(f"base.{name}").eqNullSafe(col(f"change.{name}")) for name in self.key
        ]
        return (
            base.alias("base")
            .join(changes.alias("change"), same_key, "left_anti")
            .unionByName(newest)
        )

    def _written_partitions(
        self, release: Release, schema: StructType, adding: bool
    ) -> list[str]:
        if self.partition is None:
            # Spark writes a file even for no rows, and adding such files would only slow the readers.
            return (
                []
                if adding and self._scan([release.folder], schema).isEmpty()
                else [""]
            )
        names = files.list_names(self.spark, release.folder)
        return [name for name in names if name.startswith(f"{self.partition}=")]

    def _partition_folder(self, value: object) -> str:
        return f"{self.partition}={_NULL_PARTITION if value is None else value}"

    def _contents(self, partitions: Iterable[object] | None = None) -> Contents:
        contents = self._notes().get("contents", {})
        wanted = (
            contents if partitions is None else map(self._partition_folder, partitions)
        )
        return {name: contents[name] for name in wanted if name in contents}

    def _notes(self) -> dict:
        self._last_seen = find_release(
            self.spark, self.path, self._last_seen, self._commit
        )
        return self._last_seen.notes if self._last_seen else {}


def write_stored(rows: DataFrame, path: str) -> DataFrame:
    """Create or replace the table at ``path`` and return it as stored."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table that one of the jobs has stored."""
    return StoredTable.open(spark, path).read()
