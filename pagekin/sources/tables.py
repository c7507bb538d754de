"""Versioned Parquet output tables with atomic commits.

Each write goes to a new versioned directory and is committed once Spark adds its ``_SUCCESS``
marker. An interrupted job therefore leaves the previous version readable, and micro-batch replays
are idempotent. ``superseded`` lists the directories a retention job may delete. Only ``StateTable``
deletes any, and only those it wrote itself. Each table expects a single writer at a time.
"""

import operator
import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pagekin.filesystem import (
    ManagedDirectory,
    exists,
    list_directory,
    get_directory_size,
)
from pagekin.limits import Limit
from pagekin.operators.skew import latest_per_key, lookup

_FOLDER_NAME_PATTERN = re.compile(
    r"(\d+)-(changes|snapshot)-[0-9a-f]+(?:-since(\d+)-buckets(\d+))?"
)
# Bucket count for directories from earlier releases, whose names do not include one.
_DEFAULT_BUCKET_COUNT = 16
# Compact a table early once its buckets exceed the target size by this factor.
_REBUCKET_FACTOR = 4
# Maximum number of workspace ranges to inline in a filter predicate.
_MAX_FILTER_RANGES = 64


class _Write(NamedTuple):
    """A directory holding the net result of versions ``since`` through ``version``."""

    version: int
    is_snapshot: bool
    folder: str
    since: int
    n_buckets: int

    @classmethod
    def at(cls, path: str, name: str) -> "_Write":
        version, kind, since, n_buckets = _FOLDER_NAME_PATTERN.fullmatch(name).groups()
        since = int(since or 0) if kind == "snapshot" else int(version)
        n_buckets = int(n_buckets or _DEFAULT_BUCKET_COUNT)
        return cls(int(version), kind == "snapshot", f"{path}/{name}", since, n_buckets)


class _VersionedTable:
    """Base class that tracks versions and commits for snapshot and keyed tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._known_complete = set()

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return next((write.version + 1 for write in self._complete_writes()), 0)

    def superseded(self) -> list[str]:
        """List the directories that neither the current nor the previous version needs."""
        retained_writes = self._writes_in_effect(before=self.next_version() - 1)
        return [
            write.folder
            for write in self._all_writes()
            if any(
                newer.since <= write.version < newer.version
                for newer in retained_writes
            )
        ]

    def _all_writes(self) -> list[_Write]:
        names = filter(
            _FOLDER_NAME_PATTERN.fullmatch, list_directory(self.spark, self.path)
        )
        return sorted((_Write.at(self.path, name) for name in names), reverse=True)

    def _complete_writes(self, before: int | None = None) -> Iterator[_Write]:
        """Yield the committed writes, newest first."""
        for write in self._all_writes():
            in_range = before is None or write.version < before
            if in_range and self._is_complete(write):
                yield write

    def _is_complete(self, write: _Write) -> bool:
        committed_dirs = self._known_complete
        if write.folder not in committed_dirs and exists(
            self.spark, f"{write.folder}/_SUCCESS"
        ):
            committed_dirs.add(write.folder)
        return write.folder in committed_dirs

    def _writes_in_effect(self, before: int | None = None) -> list[_Write]:
        """Return the committed writes not yet compacted into a snapshot, newest first."""
        writes = []
        for write in self._all_writes():
            if (before is None or write.version < before) and self._is_complete(write):
                writes.append(write)
                before = write.since
        return writes

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        suffix: str = "",
        *partition_by: str,
    ) -> _Write:
        write = _Write.at(
            self.path, self._new_folder(f"{version:08d}-{kind}", suffix).name
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*partition_by).parquet(write.folder)
        return write

    def _new_folder(self, prefix: str, suffix: str) -> ManagedDirectory:
        return ManagedDirectory(self.spark, self.path, prefix, suffix)


class SnapshotTable(_VersionedTable):
    """A table that each run fully replaces. Earlier versions remain readable."""

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the given version (by default the next one) and read it back."""
        write = self._write(
            df, self.next_version() if version is None else version, "snapshot"
        )
        return self.spark.read.schema(df.schema).parquet(write.folder)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        for write in self._complete_writes():
            if version in (None, write.version):
                return self.spark.read.parquet(write.folder)
        version_label = "complete version" if version is None else f"version {version}"
        raise FileNotFoundError(f"{self.path} has no {version_label}")


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key that supports inserts, updates and deletes.

    A merge writes only the changed rows, and reads apply those deltas to the latest snapshot. The
    table is compacted into a new snapshot after ``snapshot_every`` merges. An ``append_only`` table
    must never receive the same key twice. It uses size-tiered compaction, so both write
    amplification and the number of directories per read grow logarithmically with its age.

    A table with many rows per ``workspace`` is bucketed by workspace, and reads for specific
    workspaces prune the other buckets. The bucket count is recorded in each directory name and
    doubles as the table grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 16,
        append_only: bool = False,
    ):
        super().__init__(spark, path)
        if snapshot_every < 2:
            raise ValueError("A snapshot must take in at least two writes")
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self.append_only = append_only
        self._is_bucketed = "workspace" in self.key and len(self.key) > 1
        self._reader = spark.read.schema(f"{schema}, removed boolean, version bigint")
        self._reader.option("recursiveFileLookup", True)
        self._sizes = {}

    def merge(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have one row per key. Rows with ``removed`` true are deletes.

        Streaming jobs pass their batch id as ``version``, so a replay of the last batch is not
        written again. In either case, the merged rows are returned as stored.
        """
        last_merge = next(
            (write for write in self._complete_writes() if not write.is_snapshot), None
        )
        if version is None:
            version = last_merge.version + 1 if last_merge else 0
        if last_merge and last_merge.version > version:
            raise ValueError(
                f"{self.path} already has version {last_merge.version}, after {version}"
            )
        if not last_merge or last_merge.version < version:
            latest_write = next(self._complete_writes(), None)
            last_merge = self._store(
                df,
                version,
                "changes",
                version,
                latest_write.n_buckets if latest_write else 1,
            )
            self._take_snapshot_if_due(last_merge, Limit.BUCKET_BYTES.of(df))
        return self._reader.parquet(last_merge.folder).drop("version")

    def append_new(self, df: DataFrame, version: int) -> DataFrame:
        """Insert and return the rows with new keys, deduplicated by key."""
        return self.merge(self.unseen(df, before=version), version)

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Deduplicate ``df`` by key and drop the keys that existed before the given version."""
        existing_df = self.read(before=before, matching=df)
        return df.dropDuplicates(self.key).join(existing_df, self.key, "left_anti")

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        with_removed: bool = False,
    ) -> DataFrame:
        """Read the current rows.

        Args:
            before: read the table as it was before this version. Replayed batches require this.
            matching: semi-join with this DataFrame on whichever key columns it has.
                If it is small, the table is filtered during the scan without a shuffle.
            with_removed: also return the tombstone of each deleted key, flagged as ``removed``.
        """
        writes = self._writes_in_effect(before)
        matching = matching if writes else None
        key_filter = self._filter_for(matching)
        buckets = self._buckets_of(matching, writes)
        df = key_filter(
            self._scan(writes if self.append_only else writes[-1:], buckets)
        )
        if len(writes) > 1 and not self.append_only:
            changes_df = key_filter(self._scan(writes[:-1], buckets))
            unchanged_df = df.join(changes_df, self.key, "left_anti").select(
                *df.columns
            )
            df = unchanged_df.unionByName(
                latest_per_key(changes_df, self.key, "version")
            )
        df = df.drop("version")
        return df if with_removed else df.filter("NOT removed").drop("removed")

    def _take_snapshot_if_due(self, last_merge: _Write, bucket_bytes: int) -> None:
        writes, n_buckets, version_span = self._writes_in_effect(), 1, 1
        if self._is_bucketed:
            cached_sizes = self._sizes
            self._sizes = {
                write: cached_sizes.get(write)
                or get_directory_size(self.spark, write.folder)
                for write in writes
            }
            n_buckets = 1 << (sum(self._sizes.values()) // bucket_bytes).bit_length()
        needs_rebucketing = n_buckets >= _REBUCKET_FACTOR * last_merge.n_buckets

        if self.append_only:
            while (last_merge.version + 1) % (version_span * self.snapshot_every) == 0:
                version_span *= self.snapshot_every
            writes_to_compact = [
                write
                for write in writes
                if write.version > last_merge.version - version_span
            ]
            if len(writes_to_compact) > 1 or needs_rebucketing:
                df = self._scan(writes_to_compact, None)
                self._store(
                    df,
                    last_merge.version,
                    "snapshot",
                    writes_to_compact[-1].since,
                    n_buckets,
                )
        elif len(writes) > self.snapshot_every or needs_rebucketing:
            self._store(
                self.read(with_removed=True),
                last_merge.version,
                "snapshot",
                0,
                n_buckets,
            )

    def _buckets_of(
        self, matching: DataFrame | None, writes: list[_Write]
    ) -> list[Row] | None:
        """Return each ``bucket`` in ``matching`` with its workspace range, or None to scan all."""
        if (
            not self._is_bucketed
            or matching is None
            or "workspace" not in matching.columns
        ):
            return None
        if (max_buckets := max(write.n_buckets for write in writes)) == 1:
            return None
        bounds = F.expr("min(workspace) AS lowest"), F.expr("max(workspace) AS highest")
        return matching.groupBy(_workspace_bucket(max_buckets)).agg(*bounds).collect()

    def _scan(self, writes: list[_Write], buckets: list[Row] | None) -> DataFrame:
        paths = [write.folder for write in writes]
        if buckets is not None:
            paths = [
                path for write in writes for path in self._bucket_paths(write, buckets)
            ]
        if not paths:
            return self._reader.parquet().limit(0)
        df = self._reader.parquet(*paths)
        if buckets is None or len(buckets) > _MAX_FILTER_RANGES:
            return df
        # Buckets are sorted, so this skips the row groups of a large workspace in the same bucket.
        range_predicates = (
            F.col("workspace").between(row.lowest, row.highest) for row in buckets
        )
        return df.filter(reduce(operator.or_, range_predicates))

    def _bucket_paths(self, write: _Write, buckets: list[Row]) -> list[str]:
        names = {f"bucket={row.bucket % write.n_buckets}" for row in buckets}
        if write.n_buckets == _DEFAULT_BUCKET_COUNT:
            # Top-level part files were written by a release that predates bucketing.
            names |= {
                name
                for name in list_directory(self.spark, write.folder)
                if name.startswith("part-")
            }
        paths = (f"{write.folder}/{name}" for name in sorted(names))
        return [path for path in paths if exists(self.spark, path)]

    def _filter_for(
        self, matching: DataFrame | None
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a filter that keeps the stored rows whose keys appear in ``matching``.

        Numeric and timestamp keys usually increase from batch to batch, so a range predicate lets
        the scan skip all older row groups.
        """
        if matching is None:
            return lambda df: df
        keys_df = matching.select(
            [name for name in self.key if name in matching.columns]
        )
        in_range = F.lit(True)
        for name in (name for name, dtype in keys_df.dtypes if dtype != "string"):
            min_value, max_value = (
                keys_df.agg(F.min(name), F.max(name)).toArrow().to_pylist()[0].values()
            )
            in_range &= F.col(name).between(min_value, max_value)
        return lambda df: lookup(
            df.filter(in_range), keys_df.distinct(), keys_df.columns, "left_semi"
        )

    def _store(
        self, df: DataFrame, version: int, kind: str, since: int, n_buckets: int
    ) -> _Write:
        if "removed" not in df.columns:
            df = df.withColumn("removed", F.lit(False))
        df = df.withColumn("version", F.lit(version)).to(self._reader.parquet().schema)
        suffix = f"-since{since}-buckets{n_buckets}"
        if not self._is_bucketed:
            return self._write(df, version, kind, suffix)
        df = df.select("*", _workspace_bucket(n_buckets))
        if n_buckets > 1:
            # Unlike a repartition, a rebalance lets adaptive query execution split a skewed bucket.
            df = df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", "workspace"
            )
        return self._write(df, version, kind, suffix, "bucket")


class StateTable(KeyedTable):
    """A keyed table for streaming state, never read further back than just before the last batch.

    Versions written by this instance are deleted once superseded, so a long-running job uses no
    more storage than its state requires.
    """

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self._written: dict[str, ManagedDirectory] = {}

    def merge(self, df: DataFrame, version: int | None = None) -> DataFrame:
        merged_df = super().merge(df, version)
        for folder in self._written.keys() & self.superseded():
            self._written.pop(folder).remove()
            self._known_complete.discard(folder)
        return merged_df

    def _new_folder(self, prefix: str, suffix: str) -> ManagedDirectory:
        folder = super()._new_folder(prefix, suffix)
        self._written[f"{self.path}/{folder.name}"] = folder
        return folder


def _workspace_bucket(n_buckets: int) -> Column:
    """Return the workspace's ``bucket`` partition column. Existing tables depend on this formula."""
    return F.expr(f"pmod(hash(workspace), {n_buckets}) AS bucket")
