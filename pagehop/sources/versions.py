"""Versioned output directories whose contents are replaced atomically.

Each write goes to a new numbered subdirectory and ends with a commit marker. Readers use the
latest committed version, so they never see a failed or interrupted write.
"""

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pagehop.sources import filesystem
from pagehop.sources.parts import get_partition_columns

COMMIT_MARKER = "_COMPLETE.json"
NUMBER_DIGITS = 9
VERSION_PATTERN = "v" + "[0-9]" * NUMBER_DIGITS + "-*"


@dataclass(frozen=True)
class Version:
    """A single write to a versioned directory, with the metadata from its commit marker."""

    folder: str
    name: str
    facts: dict[str, Any]

    @property
    def path(self) -> str:
        """The directory containing this version's files."""
        return f"{self.folder}/{self.name}"


class VersionedFolder:
    """A directory that exposes its latest committed version to readers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._published: list[Version] = []

    def names(self) -> list[str]:
        """List all version names, committed or not, oldest first."""
        return filesystem.list_names(self.spark, self.folder, VERSION_PATTERN)

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none or it was withdrawn."""
        for name in reversed(self.names()):
            if filesystem.exists(self.spark, f"{self.folder}/{name}/{COMMIT_MARKER}"):
                version = self.named(name)
                return None if version.facts.get("withdrawn") else version
        return None

    def named(self, name: str) -> Version:
        """Load a committed version by name, whether or not it is current."""
        metadata = json.loads(
            filesystem.read_text(self.spark, f"{self.folder}/{name}/{COMMIT_MARKER}")
        )
        return Version(self.folder, name, metadata)

    def current(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.folder} holds no current, complete version")
        return version

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without error."""
        numbers = [int(name[1 : 1 + NUMBER_DIGITS]) for name in self.names()]
        name = (
            f"v{max(numbers, default=0) + 1:0{NUMBER_DIGITS}d}-{uuid.uuid4().hex[:8]}"
        )
        version = Version(self.folder, name, metadata)
        yield version
        filesystem.write_text(
            self.spark, f"{version.path}/{COMMIT_MARKER}", json.dumps(version.facts)
        )
        self._published.append(version)

    def withdraw(self) -> None:
        """Hide the data from readers until the next version is published. No files are deleted."""
        if self.latest():
            with self.publish(withdrawn=True):
                pass

    def write_table(self, df: DataFrame, **metadata: Any) -> Version:
        """Publish a DataFrame as a Parquet table."""
        with self.publish(schema=df.schema.toDDL(), **metadata) as version:
            partition_columns = get_partition_columns(df) or None
            df.write.parquet(
                version.path, partitionBy=partition_columns, compression="zstd"
            )
        return version

    def read_table(self, version: Version | None = None) -> DataFrame:
        """Read a version published by :meth:`write_table`, defaulting to the current one."""
        version = version or self.current()
        return self.spark.read.schema(version.facts["schema"]).parquet(version.path)

    def discard_own_versions(self, keep: Collection[str]) -> None:
        """Delete the versions published by this instance, except those named in ``keep``.

        Versions from earlier runs are superseded but never deleted.
        """
        for version in self._published:
            if version.name not in keep:
                filesystem.remove_folder(self.spark, version.path)
        self._published = [
            version for version in self._published if version.name in keep
        ]


def resolve(spark: SparkSession, path: str) -> str:
    """Return the current version's path if ``path`` is a versioned directory, else ``path``."""
    folder = VersionedFolder(spark, path)
    return folder.current().path if folder.names() else path
