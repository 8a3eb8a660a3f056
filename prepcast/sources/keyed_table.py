"""A Parquet table for streaming upserts, with a write cost that scales with the number of changed rows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from prepcast.operators.ordering import first_per_key
from prepcast.sources.buckets import BUCKET, prune_buckets, write_bucketed
from prepcast.sources.folders import Folder
from prepcast.sources.journal import JournalEntry, Journal
from prepcast.sources.tables import read_parquet_dirs

# Tiered compaction: every 8th version merges the last 8, every 64th the last 64, and so on. After n versions,
# a row has been rewritten O(log n) times and a read opens O(log n) directories.
VERSIONS_PER_MERGE = 8

_VERSION = "_version"


def _first_covered_version(version: int) -> int:
    """Return the earliest version whose changes are included in ``version``."""
    span = 1
    while version and version % (span * VERSIONS_PER_MERGE) == 0:
        span *= VERSIONS_PER_MERGE
    return 0 if version == span > 1 else version - span + 1


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each version stores only its changed rows, and reads return the latest row per key.

    Writes are idempotent per version, so a micro-batch can be replayed. A key is treated as deleted if its latest
    row fails the SQL predicate ``exists``. Versions superseded by a compaction are archived at the next one,
    so a DataFrame from ``read`` stays valid for at least ``VERSIONS_PER_MERGE`` more versions.
    """

    folder: Folder
    keys: Sequence[str]
    schema: str
    exists: str = "true"

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just ``before`` a recent version.

        If ``keys_of`` is given, return only the rows matching its keys and scan only their buckets.
        """
        data_dirs = [self._part(entry) for entry in self._needed(before)]
        df = self._stored(*data_dirs)
        if data_dirs and keys_of is not None:
            lookup_df = keys_of.select(*self.keys)
            df = prune_buckets(df, lookup_df, self.keys).join(
                lookup_df, list(self.keys), "left_semi"
            )
        if len(data_dirs) > 1:
            df = self._newest(df)
        return df.filter(self.exists).select(*StructType.fromDDL(self.schema).names)

    def upsert(self, rows: DataFrame, version: int) -> DataFrame:
        """Upsert ``rows`` and return them as stored. The input must have at most one row per key."""
        journal = Journal(self.folder)
        entry = journal.latest()
        if entry and entry.number > version:
            raise ValueError(
                f"{self.folder.path} is ahead of its stream; was the stream's checkpoint lost?"
            )
        if entry and entry.number == version:
            # Evaluate the replayed batch anyway: a stateful stream only commits state when its output is consumed.
            rows.write.format("noop").mode("append").save()
        else:
            entry = journal.begin(version)
            self._write(rows, entry)
        return self._stored(entry.folder / "changed").drop(_VERSION, BUCKET)

    def upsert_and_diff(self, rows: DataFrame, version: int) -> DataFrame:
        """Upsert ``rows`` and return a changelog: new rows with ``sign`` 1 and replaced rows with ``sign`` -1."""
        upserted_df = self.upsert(rows, version)
        replaced_df = self.read(before=version, keys_of=upserted_df)
        return upserted_df.withColumn("sign", lit(1)).union(
            replaced_df.withColumn("sign", lit(-1))
        )

    def is_started(self) -> bool:
        return Journal(self.folder).latest() is not None

    def _needed(self, before: int | None) -> Iterator[JournalEntry]:
        """Yield the entries of the snapshot preceding ``before``, newest first, skipping those superseded by compaction."""
        for entry in Journal(self.folder).newest_first():
            if before is None or entry.number < before:
                yield entry
                before = _first_covered_version(entry.number)

    def _part(self, entry: JournalEntry) -> Folder:
        return entry.folder / (
            "merged"
            if _first_covered_version(entry.number) < entry.number
            else "changed"
        )

    def _stored(self, *data_dirs: Folder) -> DataFrame:
        schema = f"{self.schema}, {_VERSION} BIGINT, {BUCKET} INT"
        return read_parquet_dirs(
            self.folder.spark, [data_dir.path for data_dir in data_dirs], schema
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.keys, [desc(_VERSION)])

    def _write(self, rows: DataFrame, entry: JournalEntry) -> None:
        typed_df = rows.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )
        changes_dir = entry.folder / "changed"
        first_version = _first_covered_version(entry.number)
        write_bucketed(
            changes_dir,
            typed_df.withColumn(_VERSION, lit(entry.number).cast("long")),
            self.keys,
            regroup=False,
        )
        if first_version < entry.number:
            data_dirs = (
                self._part(prior_entry)
                for prior_entry in self._needed(entry.number)
                if prior_entry.number >= first_version
            )
            compacted_df = self._newest(self._stored(changes_dir, *data_dirs))
            # Keep tombstones until a full compaction, or older rows of deleted keys would reappear.
            write_bucketed(
                self._part(entry),
                compacted_df if first_version else compacted_df.filter(self.exists),
                self.keys,
            )
            self._retire_merged(up_to=entry.number - VERSIONS_PER_MERGE)
        entry.commit()

    def _retire_merged(self, up_to: int) -> None:
        journal = Journal(self.folder)
        active_entries = set(self._needed(up_to + 1))
        for entry in list(journal.newest_first()):
            if entry.number <= up_to and entry not in active_entries:
                journal.retire(entry)
