"""Tables kept current in versions, each committed by a single marker.

A version holds what a batch changed and the delivery hours of that batch.  Both are
written first and the marker last, and only marked versions are read.  So a run that
stops in between leaves nothing behind: the next one writes the version again.

:class:`BucketTable` suits rows that a batch merges with; it touches only the buckets that hold
the batch's keys.  :class:`FallingTable` suits values that only fall; it adds changed rows.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace

_VERSION = re.compile(r"^version=(\d+)$")


class _Versions:
    """The versions below ``folder``, and the manifest that each one's marker holds."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark, self._folder, self._schema = spark, folder.rstrip("/"), schema

    def _path(self, version: int) -> str:
        return f"{self._folder}/version={version}"

    def versions(self) -> list[int]:
        """The committed versions, in order."""
        found = [int(m[1]) for n in workspace.list_dirs(self._spark, self._folder) if (m := _VERSION.match(n))]
        return sorted(v for v in found if workspace.path_exists(self._spark, f"{self._path(v)}/COMMITTED"))

    def _manifest(self) -> dict | None:
        done = self.versions()
        return json.loads(workspace.read_marker(self._spark, f"{self._path(done[-1])}/COMMITTED")) if done else None

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def without_applied(self, rows: DataFrame) -> DataFrame:
        """The rows whose ``loaded_at`` hour no committed version holds."""
        hours = [f"{self._path(v)}/hours" for v in self.versions()]
        return rows.join(self._spark.read.parquet(*hours), "loaded_at", "left_anti") if hours else rows

    def _commit(self, version: int, hours: DataFrame, manifest: dict) -> None:
        hours.select("loaded_at").distinct().write.mode("overwrite").parquet(f"{self._path(version)}/hours")
        workspace.write_marker(self._spark, f"{self._path(version)}/COMMITTED", json.dumps(manifest))


class BucketTable(_Versions):
    """A table in buckets by the hash of its key columns; rows of one key become one by ``aggregates``.

    The manifest names the versions that hold each bucket, so a small batch costs what the
    buckets that it touches hold.  A batch rewrites small buckets.  To others it adds its own
    rows, which are merged when the table is read, and every ``COMPACT_EVERY`` times the bucket
    is rewritten.  The first version fixes the number of buckets.  Of the buckets written by this
    object, those that neither of the last two versions uses are removed.
    """

    COMPACT_EVERY = 16
    #: a bucket of at most so many rows is small
    SMALL = 10_000

    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: list[str], aggregates: list[Column], n_buckets: int) -> None:
        super().__init__(spark, folder, schema)
        self._keys, self._aggregates, self._n_buckets = keys, aggregates, n_buckets
        self._written: set[str] = set()

    def _bucket_paths(self, manifest: dict | None) -> dict[int, list[str]]:
        places = manifest["places"] if manifest else {}
        # a manifest may name a single version
        return {int(b): [f"{self._path(v)}/table/bucket={b}" for v in (vs if isinstance(vs, list) else [vs])]
                for b, vs in places.items()}

    def current(self) -> DataFrame:
        """The table as of the last committed version."""
        parts = list(self._bucket_paths(self._manifest()).values())
        rows = self._read([p for ps in parts for p in ps])
        return rows.groupBy(*self._keys).agg(*self._aggregates) if any(len(ps) > 1 for ps in parts) else rows

    def merge(self, version: int, batch: DataFrame, hours: DataFrame) -> None:
        """Commit the table after ``batch``, whose delivered rows are ``hours``."""
        manifest = self._manifest() or {"n_buckets": self._n_buckets, "places": {}}
        before = self._bucket_paths(manifest)
        bucket = F.pmod(F.xxhash64(*self._keys), F.lit(manifest["n_buckets"])).cast("int").alias("bucket")
        new = {r["bucket"]: r["count"] for r in hours.groupBy(bucket).count().collect()}
        sizes = {int(b): n for b, n in manifest.get("sizes", {}).items()}
        sizes |= {b: sizes.get(b, 0) + n for b, n in new.items()}
        rewritten = {b for b in new if sizes[b] <= self.SMALL or len(before.get(b, [])) in (0, self.COMPACT_EVERY)}
        rows = self._read([p for b in rewritten for p in before.get(b, [])]).unionByName(batch)
        # one shuffle serves both the merge and the files
        merged = rows.select(bucket, "*").repartition("bucket").groupBy("bucket", *self._keys).agg(*self._aggregates)
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{self._path(version)}/table")
        earlier = {b: [] if b in rewritten else manifest["places"][str(b)] for b in new}
        places = {str(b): [*(vs if isinstance(vs, list) else [vs]), version] for b, vs in earlier.items()}
        manifest = {**manifest, "places": {**manifest["places"], **places}, "sizes": sizes}
        self._commit(version, hours, manifest)
        after = self._bucket_paths(manifest)
        self._written |= {after[b][-1] for b in new}
        spent = self._written - {p for paths in (before, after) for ps in paths.values() for p in ps}
        for path in spent:
            workspace.remove_dir(self._spark, path)
        self._written -= spent


class FallingTable(_Versions):
    """A table ``(id, value)`` whose values only fall.

    A version holds the ids that are new or have a smaller value, so the smallest value of an
    id is the current one.  Every ``COMPACT_EVERY`` versions, one holds the whole table, and
    earlier ones are no longer read.
    """

    COMPACT_EVERY = 16

    def __init__(self, spark: SparkSession, folder: str, value: str) -> None:
        super().__init__(spark, folder, f"id bigint, {value} bigint")
        self._value = value

    def current(self) -> DataFrame:
        """The table as of the last committed version."""
        manifest = self._manifest()
        return self._least(self._read([f"{self._path(v)}/table" for v in manifest["parts"]] if manifest else []))

    def _least(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.min(self._value).alias(self._value))

    def add(self, version: int, changes: DataFrame, hours: DataFrame) -> None:
        """Commit the new and fallen values of a batch."""
        parts = (self._manifest() or {"parts": []})["parts"]
        if len(parts) >= self.COMPACT_EVERY:
            parts, changes = [], self._least(self.current().unionByName(changes))
        changes.write.mode("overwrite").parquet(f"{self._path(version)}/table")
        self._commit(version, hours, {"parts": [*parts, version]})
