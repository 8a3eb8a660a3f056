"""Versioned output folders with atomic commits.

Splits, model versions, ingested orders and stream results each need several writes to be committed
atomically. Each run writes to its own folder and commits by adding a manifest. Readers only see
folders with a manifest, so an interrupted run exposes no partial results and no run has to
overwrite or delete anything. Assumes a single writer at a time.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from prepcast.sources.folders import Folder

MANIFEST = "manifest.json"

_ENTRY_NAME = re.compile(r"(\d+)-\d{8}T\d{6}Z-[0-9a-f]{8}")


@dataclass(frozen=True)
class JournalEntry:
    number: int
    folder: Folder

    def commit(self, **metadata: object) -> None:
        """Write a manifest with the given metadata, making the entry visible to readers."""
        self.folder.write_json(
            MANIFEST, {"saved_at": datetime.now(UTC).isoformat(), **metadata}
        )

    def manifest(self) -> dict:
        return self.folder.read_json(MANIFEST)


@dataclass(frozen=True)
class Journal:
    folder: Folder

    def newest_first(self) -> Iterator[JournalEntry]:
        """Yield the committed entries, newest first."""
        matches = filter(None, map(_ENTRY_NAME.fullmatch, self.folder.names()))
        for version, name in sorted(
            ((int(match[1]), match[0]) for match in matches), reverse=True
        ):
            if (self.folder / name / MANIFEST).exists():
                yield JournalEntry(version, self.folder / name)

    def latest(self) -> JournalEntry | None:
        return next(self.newest_first(), None)

    def retire(self, entry: JournalEntry) -> None:
        """Archive an unused entry under ``retired`` to keep directory listings short. No data is deleted."""
        (fs, archive_dir), (_, path) = (
            self.folder / "retired"
        ).hadoop(), entry.folder.hadoop()
        if not (
            fs.mkdirs(archive_dir)
            and fs.rename(path, archive_dir.suffix(f"/{path.getName()}"))
        ):
            raise OSError(f"cannot retire {entry.folder.path}")

    def begin(self, version: int | None = None) -> JournalEntry:
        """Return a new, uncommitted entry to write to. ``version`` defaults to the next version number."""
        if version is None:
            latest = self.latest()
            version = latest.number + 1 if latest else 1
        name = (
            f"{version:06d}-{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        )
        return JournalEntry(version, self.folder / name)
