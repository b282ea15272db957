"""Versioned output with atomic commits on plain Parquet.

A run writes to a new subdirectory and then publishes it with a small numbered manifest. Readers
use the latest manifest. A rerun therefore supersedes the output, an interrupted run leaves the
previous version current, and nothing is ever overwritten or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from matchform.operators.latest import latest_per_key
from matchform.sources.filesystem import create_text, exists, read_text

# A table is compacted once it accumulates this many change sets.
MAX_CHANGE_SETS = 64


@dataclass
class Version:
    """One version of an output: its subdirectory and manifest metadata."""

    root: str
    number: int
    name: str
    details: dict = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}"


class VersionLog:
    """The published versions of one output directory, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def count(self) -> int:
        """Return the number of published versions.

        Uses binary search rather than a directory listing, since a stream adds one per batch.
        """

        def is_unpublished(number: int) -> bool:
            return not exists(self.spark, self._manifest(number))

        upper_bound = 0
        while not is_unpublished(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_unpublished
        )

    def get(self, number: int) -> Version:
        """Return the published version with the given number."""
        manifest = json.loads(read_text(self.spark, self._manifest(number)))
        return Version(self.path, number, manifest["name"], manifest["details"])

    def latest(self) -> Version | None:
        """Return the latest version, or ``None`` if nothing has been published."""
        count = self.count()
        return self.get(count - 1) if count else None

    def current(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return version

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield a new version to write to, and publish it if the ``with`` block succeeds.

        Raises ``FileExistsError`` if a concurrent run publishes first.
        """
        number = self.count()
        version = Version(self.path, number, f"{number:08d}-{uuid.uuid4().hex[:12]}")
        yield version
        manifest = {"name": version.name, "details": version.details}
        create_text(self.spark, self._manifest(number), json.dumps(manifest))

    def _manifest(self, number: int) -> str:
        return f"{self.path}/_versions/{number:08d}.json"


def build_date_filter(rows: DataFrame, date_column: str) -> Column:
    """Build a pushdown predicate matching the distinct dates in ``date_column``.

    Dates have low cardinality, so they are safe to collect to the driver.
    """
    return col(date_column).isin(
        [value for (value,) in rows.select(date_column).distinct().collect()]
    )


class VersionedTable:
    """A stored table that supports replace, append and, given a non-null ``key``, upsert.

    Only changed rows are written. Streams pass ``batch_id`` with each write for idempotency: a
    batch replayed after a failure is skipped if its changes were already published.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.key = list(key)
        self._versions = VersionLog(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty one."""
        return self._versions.count() > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. The manifest stores the key, so readers need only the path."""
        return self._rows(self._versions.current())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them as stored."""
        with self._versions.publish() as version:
            rows.write.parquet(version.folder)
            version.details.update(self._layout(rows), base=[version.name])
        return self._rows(version)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows`` and return them as stored."""
        return self._change(rows, lit(False), batch_id)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        delete_if: Column | None = None,
    ) -> DataFrame:
        """Insert, update or delete by key and return ``rows`` as stored. Keys must be unique."""
        if not self.key:
            raise ValueError("Only a table with a key can be upserted")
        return self._change(
            rows, lit(False) if delete_if is None else delete_if, batch_id
        )

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> DataFrame:
        """Union ``rows`` with the stored rows sharing their keys, apply ``combine`` and upsert.

        If the first key column is a date, the scan skips dates that don't appear in ``rows``.
        """
        if self.exists():
            stored = self.read()
            if dict(rows.dtypes)[self.key[0]] == "date":
                stored = stored.filter(build_date_filter(rows, self.key[0]))
            keys = rows.select(*self.key).distinct()
            rows = rows.unionByName(stored.join(keys, self.key, "left_semi"))
        return self.upsert(combine(rows), batch_id)

    def _layout(self, rows: DataFrame) -> dict:
        """Return an empty table's metadata. ``base`` and ``changes`` will list subdirectories."""
        schema = rows.schema.jsonValue()
        return {
            "schema": schema,
            "key": self.key,
            "base": [],
            "changes": [],
            "batch_id": -1,
        }

    def _change(
        self, rows: DataFrame, is_deleted: Column, batch_id: int | None
    ) -> DataFrame:
        version = self._versions.latest()
        details = version.details if version else self._layout(rows)
        if batch_id is None or batch_id > details["batch_id"]:
            with self._versions.publish() as version:
                metadata_columns = {
                    "_version": lit(version.number).cast("bigint"),
                    "_deleted": is_deleted,
                }
                rows.withColumns(metadata_columns).write.parquet(version.folder)
                version.details.update(
                    details, changes=[*details["changes"], version.name]
                )
                if batch_id is not None:
                    version.details["batch_id"] = batch_id
                if len(version.details["changes"]) >= MAX_CHANGE_SETS:
                    self._fold(version)
        elif batch_id < details["batch_id"]:
            raise ValueError(
                f"{version.root} is past batch {batch_id}: was saved progress lost?"
            )
        return self._scan(version, [version.name]).drop("_version", "_deleted")

    def _fold(self, version: Version) -> None:
        """Compact a whole keyed table in key order, or just the appends of an unkeyed table."""
        details = version.details
        name = f"{version.name}-folded"
        if self.key:
            rows = self._rows(version).orderBy(*self.key)
            retained_base = []
        else:
            rows = self._scan(version, details["changes"])
            retained_base = details["base"]
        rows.write.parquet(f"{version.root}/{name}")
        details.update(base=[*retained_base, name], changes=[])

    def _scan(self, version: Version, names: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.details["schema"])
        read_schema = schema.add("_version", "long").add("_deleted", "boolean")
        paths = [f"{version.root}/{name}" for name in names]
        return self.spark.read.schema(read_schema).parquet(*paths)

    def _rows(self, version: Version) -> DataFrame:
        key, base, change_sets = (
            version.details[name] for name in ("key", "base", "changes")
        )
        columns = [column["name"] for column in version.details["schema"]["fields"]]
        if not key or not change_sets:
            return self._scan(version, base + change_sets).select(*columns)
        changes = self._scan(version, change_sets)
        latest = (
            latest_per_key(changes, key, ["_version"])
            if len(change_sets) > 1
            else changes
        )
        rows = latest.filter("_deleted IS NOT TRUE")
        if base:
            rows = rows.unionByName(
                self._scan(version, base).join(changes, key, "left_anti")
            )
        return rows.select(*columns)
