"""Publish multiple Parquet tables atomically as versioned snapshots.

Every write goes to a new folder. A small versioned JSON manifest, written last, lists the folders that make
up each table, and readers use the highest version. An interrupted job therefore leaves the previous snapshot
readable, a rerun supersedes it, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from molclaim.runtime.folders import Folder
from molclaim.runtime.session import run_concurrently

# A part is compacted with all later parts once it is at most this many times their combined size.
_MERGE_RATIO = 4


class Snapshot:
    """One version of a folder: its tables, non-table files, and ``notes`` (metadata saved for the job's next run)."""

    def __init__(self, folder: Folder, version: int = 0, manifest: dict | None = None):
        manifest = manifest or {}
        self.folder, self.version = folder, version
        self._tables: dict[str, dict] = dict(manifest.get("tables", {}))
        self._files: dict[str, str] = dict(manifest.get("files", {}))
        self.notes: dict = dict(manifest.get("notes", {}))

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in self._files

    @property
    def paths(self) -> dict[str, list[str]]:
        """The subfolders this version references, by name. Any others belong to older or unpublished versions."""
        table_paths = {
            name: [part["path"] for part in table["parts"]]
            for name, table in self._tables.items()
        }
        return table_paths | {name: [path] for name, path in self._files.items()}

    @property
    def rows_written(self) -> dict[str, int]:
        """The row count across each table's parts, including rows superseded by an upsert."""
        return {
            name: sum(part["rows"] for part in table["parts"])
            for name, table in self._tables.items()
        }

    def location(self, name: str) -> str:
        """Return the folder of a non-table artifact, such as JSON reports or a saved model."""
        return self.folder / self._files[name]

    def table(self, name: str) -> DataFrame:
        """Read a full table. In a keyed table, rows in later parts supersede earlier rows with the same key."""
        if name not in self:
            raise FileNotFoundError(
                f"no table '{name}' has been published in {self.folder.path}"
            )
        table = self._tables[name]
        return _merge_parts(
            [self._read(name, part) for part in table["parts"]], table["keys"]
        )

    def last_written(self, name: str) -> DataFrame:
        """Read the most recently written part of a table."""
        return self._read(name, self._tables[name]["parts"][-1])

    def draft(self, *, empty: bool = False) -> SnapshotDraft:
        """Start a draft of the next version, inheriting this version's contents unless ``empty`` is set."""
        return SnapshotDraft(
            self.folder, self.version + 1, None if empty else self._content()
        )

    def _content(self) -> dict:
        return {"tables": self._tables, "files": self._files, "notes": self.notes}

    def _read(self, name: str, part: dict) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self.folder.spark.read.schema(schema).parquet(self.folder / part["path"])


class SnapshotDraft(Snapshot):
    """An uncommitted version that is invisible to readers until ``publish`` is called."""

    def add_location(self, name: str) -> str:
        """Register a new path as this version's ``location(name)`` and return it for the caller to write to."""
        self._files[name] = self._new_path(name)
        return self.location(name)

    def drop(self, name: str) -> None:
        """Drop a table from this version. Its files are retained for readers of earlier versions."""
        del self._tables[name]

    def add(
        self,
        name: str,
        rows: DataFrame,
        *,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        """Append rows to a table, or upsert them if ``keys`` is given.

        Earlier parts are compacted only once later parts approach their size, so write cost
        scales with the batch rather than the table.
        """
        parts = self._tables[name]["parts"] if name in self else []
        sizes = [part["rows"] for part in parts]
        merge_start = next(
            (
                i
                for i, size in enumerate(sizes)
                if size <= _MERGE_RATIO * sum(sizes[i + 1 :])
            ),
            len(parts),
        )
        merged_df = _merge_parts(
            [*(self._read(name, part) for part in parts[merge_start:]), rows], keys
        )
        path = self._new_path(name)
        observation = Observation()
        merged_df = merged_df.observe(observation, expr("count(*) AS rows"))
        if sort_by:
            merged_df = merged_df.sortWithinPartitions(*partition_by, *sort_by)
        merged_df.write.partitionBy(*partition_by).parquet(self.folder / path)
        self._tables[name] = {
            "schema": merged_df.schema.jsonValue(),
            "keys": list(keys),
            "parts": [
                *parts[:merge_start],
                {"path": path, "rows": observation.get["rows"]},
            ],
        }

    def publish(self, **notes) -> Snapshot:
        """Commit this draft as the current version. Fails if another writer has published since it was started."""
        self.notes.update(notes)
        self.folder.create(
            f"version-{self.version:08}.json", json.dumps(self._content()).encode()
        )
        return Snapshot(self.folder, self.version, self._content())

    def _new_path(self, name: str) -> str:
        return f"{name}/{self.version:08}-{uuid.uuid4().hex[:12]}"


def _merge_parts(parts: list[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union all parts, dropping rows whose key also appears in a later part."""
    *earlier_parts, merged_df = parts
    later_keys = merged_df.select(*keys)
    for part in reversed(earlier_parts):
        merged_df = merged_df.unionByName(
            part.join(later_keys, list(keys), "left_anti") if keys else part
        )
        later_keys = later_keys.union(part.select(*keys))
    return merged_df


def open_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Return the latest snapshot in a folder, or an empty version 0 if nothing has been published."""
    folder = Folder(spark, path)
    manifest_names = folder.find(f"version-{'[0-9]' * 8}.json")
    if not manifest_names:
        return Snapshot(folder)
    version = int(manifest_names[-1].removeprefix("version-").removesuffix(".json"))
    return Snapshot(folder, version, json.loads(folder.read(manifest_names[-1])))


def publish_tables(spark: SparkSession, path: str, **tables: DataFrame) -> Snapshot:
    """Publish a new snapshot containing only the given tables, superseding the folder's current snapshot."""
    draft = open_snapshot(spark, path).draft(empty=True)
    run_concurrently(
        spark, *(partial(draft.add, name, df) for name, df in tables.items())
    )
    return draft.publish()
