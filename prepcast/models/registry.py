"""Model registry that stores model versions and tracks which one is being served."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame

from prepcast.concurrency import run_concurrently
from prepcast.errors import ModelError
from prepcast.models.model import PrepTimeModel
from prepcast.sources.folders import Folder
from prepcast.sources.journal import MANIFEST, JournalEntry, Journal

_INVENTORY_FILE = "inventory.json"


@dataclass(frozen=True)
class ModelRegistry:
    """A store of immutable, timestamped model versions, numbered from 1."""

    folder: Folder

    @property
    def _versions(self) -> Journal:
        return Journal(self.folder / "versions")

    @property
    def _promotions(self) -> Journal:
        return Journal(self.folder / "promotions")

    def save(
        self,
        model: PrepTimeModel,
        reports: Mapping[str, object] | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> JournalEntry:
        """Save a new model version, along with any ``reports`` (as JSON files) and ``tables``."""
        version = self._versions.begin()
        table_writers = (
            partial((version.folder / name).write_table, df)
            for name, df in (tables or {}).items()
        )
        run_concurrently(
            self.folder.spark, lambda: model.save_to(version.folder), *table_writers
        )
        for name, report in (reports or {}).items():
            version.folder.write_json(f"{name}.json", report)
        version.folder.write_json(_INVENTORY_FILE, version.folder.inventory())
        version.commit(
            version=version.number,
            model_type=model.model_type,
            settings=asdict(model.learner),
            n_train=model.features.scaler.n_rows,
        )
        return version

    def versions(self) -> list[dict]:
        """Return the manifests of all saved versions, oldest first."""
        return [version.manifest() for version in self._versions.newest_first()][::-1]

    def latest(self) -> JournalEntry | None:
        return self._versions.latest()

    def find(self, version: int | None = None) -> JournalEntry:
        """Return the journal entry for ``version``, defaulting to the latest."""
        for entry in self._versions.newest_first():
            if version in (None, entry.number):
                return entry
        raise ModelError(
            f"no complete model {f'of version {version} ' if version else ''}at {self.folder.path}"
        )

    def load(self, version: int | None = None) -> PrepTimeModel:
        return _load_version(self.find(version).folder)

    def _service_record(self) -> list[int]:
        latest = self._promotions.latest()
        return latest.manifest()["served"] if latest else []

    def in_service(self) -> int | None:
        return next(reversed(self._service_record()), None)

    def promote(self, version: int) -> None:
        """Promote a version to serving. The commit is a single write, so a run that fails before it changes nothing."""
        self._promotions.begin().commit(
            served=[*self._service_record(), self.find(version).number]
        )

    def roll_back(self) -> int:
        """Roll back to the previously served version and return its number."""
        previous_versions = self._service_record()[:-1]
        if not previous_versions:
            raise ModelError(
                f"no earlier version has been in service at {self.folder.path}"
            )
        self._promotions.begin().commit(served=previous_versions)
        return previous_versions[-1]


def _load_version(folder: Folder) -> PrepTimeModel:
    """Validate the file inventory, then load. A table missing a part file would load silently and predict wrongly."""
    actual_files = folder.inventory()
    expected_files = (
        folder.read_json(_INVENTORY_FILE)
        if _INVENTORY_FILE in actual_files
        else {_INVENTORY_FILE: None}
    )
    invalid_files = sorted(
        name for name, _ in expected_files.items() - actual_files.items()
    )
    if invalid_files:
        raise ModelError(
            f"the model at {folder.path} is incomplete: {invalid_files[0]} is missing or cut short"
        )
    return PrepTimeModel.load_from(folder)


def load_model(folder: Folder, version: int | None = None) -> PrepTimeModel:
    """Load a model from a version folder or a registry. A registry defaults to the serving version, then the latest."""
    if (folder / MANIFEST).exists():
        return _load_version(folder)
    registry = ModelRegistry(folder)
    return registry.load(version or registry.in_service())
