"""Atomic, versioned writes on plain Parquet folders.

Data is never overwritten or deleted. Each write goes to a new version folder and ends with a commit
marker, and readers see only committed versions. A job can therefore fail at any point without changing
the visible data. Each root supports a single writer job and any number of concurrent readers.
"""

from __future__ import annotations

import posixpath
import threading
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadprism.sources import files

# Marker creation isn't atomic on every file system, so serialize version allocation across a job's threads.
_CLAIM_LOCK = threading.Lock()

#: Markers are grouped into pages of this many versions, so that a new write never has to list the full history.
VERSIONS_PER_PAGE = 16


@dataclass(frozen=True)
class VersionLog:
    """A commit log for ``<root>/version=<n>/dataset=<name>`` folders, with markers in ``<root>/_markers/<page>``."""

    spark: SparkSession
    root: str

    def begin(self) -> int:
        """Allocate a version number that no earlier write attempt has used."""
        with _CLAIM_LOCK:
            page = self._last_page()
            version = (
                max(
                    (version for version, _, _ in self._markers(page)),
                    default=page * VERSIONS_PER_PAGE,
                )
                + 1
            )
            while not files.create_marker(self.spark, self._marker(version, "begun")):
                version += 1
        return version

    def folder(self, version: int, dataset: str | None = None) -> str:
        return f"{self.root}/version={version}" + (
            f"/dataset={dataset}" if dataset else ""
        )

    def commit(self, version: int, tag: str = "") -> None:
        """Make a version visible to readers. ``tag`` is a short label returned by ``committed`` and ``latest``."""
        files.create_marker(self.spark, self._marker(version, "committed", tag))

    def commit_delivery(self, version: int, delivery_id: str) -> None:
        """Commit a version and record that it contains the given delivery."""
        files.create_marker(
            self.spark, f"{self.root}/_deliveries/{delivery_id}/{version}"
        )
        self.commit(version)

    def has_delivery(self, delivery_id: str) -> bool:
        attempt_paths = files.glob(
            self.spark,
            files.literal(f"{self.root}/_deliveries/{delivery_id}") + "/[0-9]*",
        )
        commit_markers = (
            self._marker(int(posixpath.basename(path)), "committed")
            for path in attempt_paths
        )
        return any(files.exists(self.spark, marker) for marker in commit_markers)

    def committed(self) -> dict[int, str]:
        """Return a mapping of each committed version to its tag, oldest first."""
        return {
            version: tag
            for version, state, tag in self._markers("*")
            if state == "committed"
        }

    def latest(self, before: int | None = None) -> tuple[int, str] | None:
        """Return the latest committed version and its tag, optionally considering only versions below ``before``."""
        for page in range(
            self._last_page() if before is None else before // VERSIONS_PER_PAGE, -1, -1
        ):
            for version, state, tag in reversed(self._markers(page)):
                if state == "committed" and (before is None or version < before):
                    return version, tag
        return None

    def read(self, dataset: str, schema: str, versions: Iterable[int]) -> DataFrame:
        """Read a dataset from the given versions, adding a ``version`` column."""
        pattern = f"{files.literal(self.root)}/version={files.glob_any_of(versions)}/dataset={dataset}"
        folders = files.glob(self.spark, pattern)
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}, version int>>)) LIMIT 0"
            )
        return files.scan_partitions(
            self.spark, self.root, folders, f"{schema}, version int, dataset string"
        ).drop("dataset")

    def folders_except(self, retained_versions: Iterable[int]) -> list[str]:
        """List the folders of all versions not in ``retained_versions``, whether superseded or never committed."""
        unused_versions = {version for version, _, _ in self._markers("*")} - set(
            retained_versions
        )
        return [
            folder
            for folder in map(self.folder, sorted(unused_versions))
            if files.exists(self.spark, folder)
        ]

    def _marker(self, version: int, state: str, tag: str = "") -> str:
        return f"{self.root}/_markers/{version // VERSIONS_PER_PAGE}/{version}-{state}-{tag}"

    def _last_page(self) -> int:
        """Find the last page by exponential search, which relies on page numbers being contiguous."""

        def is_missing(page: int) -> bool:
            return not files.exists(self.spark, f"{self.root}/_markers/{page}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _markers(self, page: int | str) -> list[tuple[int, str, str]]:
        paths = files.glob(
            self.spark, f"{files.literal(self.root)}/_markers/{page}/[0-9]*"
        )
        name_parts = (posixpath.basename(path).split("-", 2) for path in paths)
        return sorted((int(version), state, tag) for version, state, tag in name_parts)
