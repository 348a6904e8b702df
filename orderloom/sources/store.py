"""Parquet table store with atomic multi-table commits.

A job writes data to new directories, then publishes a small manifest listing every table's
directories. Readers use the latest manifest, so they never see a partial commit, and an interrupted
job leaves only unreferenced directories. Nothing is overwritten or deleted.

    <root>/<table>/<commit>-<random>/part-*.parquet
    <root>/_commits/<commit>.json

A store supports a single writer; a concurrent writer fails when it tries to publish.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, regexp_extract

from orderloom.algorithms.skew import build_prefilter
from orderloom.functions.rows import conform_to_schema
from orderloom.session import checkpoint, generate_output_path, create_empty_df
from orderloom.sources.files import Files

logger = logging.getLogger(__name__)

COMMIT = "_commit"

# Once a table has this many directories, the next write also compacts the newer ones.
MAX_FOLDERS = 32


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Without a `key`, new rows are appended.

    With a `key`, new rows are upserted, replacing all earlier rows for that key, or summed into the
    counters if the table is `additive`. Either way, only the delta is written and merged on read.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    additive: bool = False


@dataclass(frozen=True)
class Change:
    """A pending write to a table; see `add` and `replace`."""

    table: Table
    rows: DataFrame
    keep: Sequence[str] | None
    subfolders: Mapping[str, Column]


def add(table: Table, df: DataFrame, **partition_exprs: Column) -> Change:
    """Build a change that adds `df` to a table, partitioned by `partition_exprs`."""
    return Change(table, df, None, partition_exprs)


def replace(
    table: Table, df: DataFrame, keep: Sequence[str] = (), **partition_exprs: Column
) -> Change:
    """Build a change that replaces a table's data with `df` plus the directories in `keep`."""
    return Change(table, df, keep, partition_exprs)


class Store:
    """Snapshot of the tables under `root`, as of when this instance was opened or last committed.

    `originals` provides read-only seed data. The first change to a seeded table writes a full copy
    with that change applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        originals: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root or generate_output_path(spark)).rstrip("/")
        self._originals = originals or {}
        self._files = Files(spark, self.root)
        self.version = self._newest_version()
        manifest = (
            json.loads(self._files.read(self._listing(self.version)))
            if self.version
            else {}
        )
        self._folders: dict[str, list[str]] = manifest.get("tables", {})
        self.progress: dict = manifest.get("progress", {})

    @property
    def next_commit(self) -> str:
        """Unique identifier of the next commit, stable across restarts."""
        return f"{self.root}/{self._listing(self.version + 1)}"

    def table_names(self) -> list[str]:
        return sorted(self._folders)

    def folders(self, table: Table) -> list[str]:
        """Return a table's data directories, relative to the root."""
        return self._folders.get(table.name, [])

    def read(self, table: Table, with_commit: bool = False) -> DataFrame:
        """Read a table, optionally including each row's commit version (0 for seed data)."""
        folders = self.folders(table)
        if table.key and len(folders) > 1:
            df = _merge_into_base(
                table, self.scan(table, folders[:1]), self.scan(table, folders[1:])
            )
        else:
            df = self._as_written(table)
        return df if with_commit else df.drop(COMMIT)

    def lookup(
        self, table: Table, keys_df: DataFrame, where: Column | None = None
    ) -> DataFrame:
        """Return the rows matching `keys_df`, whose columns must be a subset of the table's key.

        Only matching rows are shuffled. `where` is pushed down to the scan, so a time predicate can
        skip files. It must match either all rows ever written for a key or none of them.
        """
        df = self._as_written(table)
        if not self.folders(table) and table not in self._originals:
            return df.drop(COMMIT)
        filtered_df = df if where is None else df.filter(where)
        matched_df = build_prefilter(keys_df, exact=True)(filtered_df)
        return checkpoint(_merge_by_key(table, matched_df).select(df.columns)).drop(
            COMMIT
        )

    def read_since(self, table: Table, version: int) -> DataFrame | None:
        """Return the rows appended after commit `version`, or None if the table is unchanged."""
        new_folders = [
            folder
            for folder in self.folders(table)
            if _parse_commit_version(folder) > version
        ]
        if not new_folders:
            return None
        return self.scan(table, new_folders).filter(col(COMMIT) > version).drop(COMMIT)

    def absent_from(
        self, table: Table, df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Anti-join `df` against the table; adding only the result keeps reruns idempotent."""
        return df.join(
            self.read(table).select(*join_keys), list(join_keys), "left_anti"
        )

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the raw rows in the given table directories without merging by key."""
        schema = f"{table.schema}, {COMMIT} bigint"
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders))

    def commit(self, *changes: Change, progress: Mapping | None = None) -> None:
        """Write the changes, one per table, and commit them atomically with a job's `progress`."""
        names = [change.table.name for change in changes]
        if len(set(names)) < len(names):
            raise ValueError(f"a commit takes one change per table, not {names}")
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), change)
                for change in changes
            ]
        tables = self._folders | {
            name: future.result() for name, future in zip(names, futures)
        }
        manifest = {"tables": tables, "progress": {**self.progress, **(progress or {})}}
        self._files.publish(self._listing(self.version + 1), json.dumps(manifest))
        self.version += 1
        self._folders, self.progress = tables, manifest["progress"]
        logger.info(
            "commit %d to %s changed %s", self.version, self.root, ", ".join(names)
        )

    def unused_folders(self) -> list[str]:
        """List directories that no table references, for removal by external storage cleanup.

        Readers that started before the latest commit may still be using them.
        """
        referenced = {
            folder for folders in self._folders.values() for folder in folders
        }
        pending = [
            folder
            for table in self._folders
            for folder in self._files.subfolders(table)
            if _parse_commit_version(folder) <= self.version
        ]
        unreferenced = []
        while pending:
            folder = pending.pop()
            if any(path.startswith(f"{folder}/") for path in referenced):
                pending += self._files.subfolders(folder)
            elif folder not in referenced:
                unreferenced.append(f"{self.root}/{folder}")
        return sorted(unreferenced)

    def _as_written(self, table: Table) -> DataFrame:
        if not self.folders(table) and table in self._originals:
            return conform_to_schema(
                self._originals[table], table.schema, f"0L as {COMMIT}"
            )
        return self.scan(table, self.folders(table))

    def _write(self, change: Change) -> list[str]:
        """Write one change and return the table's updated list of directories."""
        table, version = change.table, self.version + 1

        def prepare_for_write(df: DataFrame) -> DataFrame:
            # Rows that are only being rewritten keep their original commit version.
            commit_expr = COMMIT if COMMIT in df.columns else f"{version}L as {COMMIT}"
            with_partition_cols = df.withColumns(dict(change.subfolders))
            return conform_to_schema(
                with_partition_cols, table.schema, commit_expr, *change.subfolders
            )

        df, keep = prepare_for_write(change.rows), change.keep
        if keep is None:
            keep, to_compact = _split_for_compaction(self.folders(table), version)
            if to_compact:
                df = _merge_by_key(
                    table, prepare_for_write(self.scan(table, to_compact)).union(df)
                )
            elif not keep and table in self._originals:
                df = _merge_into_base(
                    table, prepare_for_write(self._as_written(table)), df
                )
        folder = f"{table.name}/{version:08d}-{uuid.uuid4().hex}"
        df.write.partitionBy(*change.subfolders).parquet(f"{self.root}/{folder}")
        return [*keep, folder]

    @staticmethod
    def _listing(version: int) -> str:
        return f"_commits/{version:08d}.json"

    def _newest_version(self) -> int:
        def is_missing(version: int) -> bool:
            return not self._files.exists(self._listing(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def row_folder() -> Column:
    """Return a column with each `Store.scan` row's leaf directory, relative to the root."""
    pattern = r".*/([^/]+/\d+-[0-9a-f]{32}(?:/[^/]+=[^/]+)*)/[^/]+\z"
    return regexp_extract("_metadata.file_path", pattern, 1)


def _parse_commit_version(folder: str) -> int:
    return int(folder.split("/")[1].partition("-")[0])


def _split_for_compaction(
    folders: list[str], version: int
) -> tuple[list[str], list[str]]:
    """Split `folders` into those to retain and the newer ones to compact into commit `version`.

    A directory is compacted once it is followed by at least as many commits as it spans, so each
    row is rewritten only a logarithmic number of times.
    """
    if len(folders) >= MAX_FOLDERS:
        prev_version = 0
        for index, folder_version in enumerate(map(_parse_commit_version, folders)):
            if 0 < folder_version - prev_version <= version - folder_version:
                return folders[:index], folders[index:]
            prev_version = folder_version
    return folders, []


def _merge_by_key(table: Table, df: DataFrame) -> DataFrame:
    """Merge rows across commits: sum additive counters, or keep the latest rows for each key."""
    key = list(table.key)
    if not key:
        return df
    if table.additive:
        counters = [
            F.sum(name).alias(name) for name in df.columns if name not in (*key, COMMIT)
        ]
        return (
            df.groupBy(key)
            .agg(*counters, F.max(COMMIT).alias(COMMIT))
            .select(df.columns)
        )
    commit_rank = rank().over(Window.partitionBy(key).orderBy(desc(COMMIT)))
    return df.withColumn("_age", commit_rank).filter("_age = 1").drop("_age")


def _merge_into_base(
    table: Table, base_df: DataFrame, delta_df: DataFrame
) -> DataFrame:
    """Merge `delta_df` into a large, already merged `base_df`.

    Equivalent to `_merge_by_key`, but upserting a small delta does not shuffle the base.
    """
    if table.additive or not table.key:
        return _merge_by_key(table, base_df.union(delta_df))
    unchanged_df = base_df.join(delta_df, list(table.key), "left_anti").select(
        base_df.columns
    )
    return unchanged_df.union(_merge_by_key(table, delta_df))
