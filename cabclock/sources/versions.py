"""Versioned outputs with atomic, non-destructive overwrites and appends.

Each write goes to a new subfolder and is committed once a numbered manifest references it::

    answers/v00000001-3f9c01aa/
    answers/v00000002-77b0e2d4/
    answers/_log/00000002.json        lists all parts in the current snapshot

An interrupted run therefore leaves the previous version available, readers never see partial
writes, and a mistyped output path destroys no data. Opening an output needs no directory listing,
so it stays cheap however many versions exist. Only one job may write to a folder at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from cabclock.sources import filesystem

_log = logging.getLogger(__name__)

LOG_FOLDER = "_log"


class Part(NamedTuple):
    """A data subfolder, or one of its partitions, with its size in bytes."""

    folder: str
    size: int

    @property
    def partition(self) -> str:
        return self.folder.partition("=")[2]


class Manifest(NamedTuple):
    """A snapshot's ``parts``, oldest first, and the ``batch_parts`` from the last micro-batch."""

    parts: Sequence[Part] = ()
    batch_id: int | None = None
    batch_parts: Sequence[Part] = ()
    layout: Mapping | None = None


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_seen: tuple[int, Manifest | None] = (0, None)

    def manifest(self) -> Manifest | None:
        """Return the latest manifest, or ``None`` if nothing has been published."""
        return self._newest()[1]

    def current(self) -> list[str]:
        """Return the paths in the current snapshot, oldest first."""
        return self.paths((self.manifest() or Manifest()).parts)

    def paths(self, parts: Sequence[Part]) -> list[str]:
        return [f"{self.path}/{part.folder}" for part in parts]

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path and replace the snapshot with its output."""
        self.publish(Manifest(self.stage(write_fn)))

    def stage(
        self, write_fn: Callable[[str], None], partitioned: bool = False
    ) -> list[Part]:
        """Write a new subfolder, which is not visible to readers until it is published."""
        subfolder = f"v{self._newest()[0] + 1:08d}-{uuid.uuid4().hex[:8]}"
        write_fn(f"{self.path}/{subfolder}")
        folders = [subfolder]
        if partitioned:
            partition_paths = filesystem.glob_paths(
                self.spark, f"{self.path}/{subfolder}/*=*"
            )
            folders = [
                f"{subfolder}/{path.rpartition('/')[2]}" for path in partition_paths
            ]
        return [
            Part(folder, filesystem.size(self.spark, f"{self.path}/{folder}"))
            for folder in folders
        ]

    def publish(self, manifest: Manifest) -> None:
        version = self._newest()[0] + 1
        filesystem.write_text(
            self.spark, self._entry(version), json.dumps(manifest._asdict())
        )
        self._last_seen = (version, manifest)
        _log.info("Published version %d of %s", version, self.path)

    def _entry(self, version: int) -> str:
        return f"{self.path}/{LOG_FOLDER}/{version:08d}.json"

    def _newest(self) -> tuple[int, Manifest | None]:
        """Return the latest version number and its manifest.

        Versions are contiguous, so this runs an exponential search from the cached version,
        followed by a binary search.
        """
        (cached_version, manifest), step = self._last_seen, 1
        version = cached_version
        while filesystem.exists(self.spark, self._entry(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * filesystem.exists(self.spark, self._entry(version + step))
        if version > cached_version:
            fields = json.loads(filesystem.read_text(self.spark, self._entry(version)))
            for name in ("parts", "batch_parts"):
                fields[name] = [Part(*part) for part in fields[name]]
            manifest = Manifest(**fields)
            self._last_seen = (version, manifest)
        return version, manifest


def list_versioned_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the versioned folders that match a path or glob."""
    log_paths = filesystem.glob_paths(spark, f"{pattern}/{LOG_FOLDER}")
    return sorted(log_path.rpartition("/")[0] for log_path in log_paths)


def resolve_current_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Resolve a path or glob, expanding each versioned folder to its current snapshot's paths."""
    versioned_paths = list_versioned_folders(spark, pattern)
    if not versioned_paths:
        return [pattern]
    unversioned_paths = [
        path
        for path in filesystem.glob_paths(spark, pattern)
        if path not in versioned_paths
    ]
    return unversioned_paths + [
        part
        for path in versioned_paths
        for part in VersionedFolder(spark, path).current()
    ]
