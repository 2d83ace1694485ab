"""Parquet tables with atomic multi-table commits.

A store is a directory. Every write goes to a new, immutable subdirectory, and a small numbered JSON
manifest in ``_commits`` lists the subdirectories that make up each table. Publishing the manifest is the
only step visible to readers, so a job that stops at any earlier point leaves the tables unchanged.

A store supports one writer at a time; a job fails if another has already committed the same version.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from sirenlake.schemas import Table
from sirenlake.session import run_concurrently, new_scratch_path
from sirenlake.sources import files

MAX_PATCHES = 16

_TOMBSTONE_COLUMN = "is_removed"
_WRITE_NAME_PATTERN = re.compile(r"(\d{6,})-[0-9a-f]{12}(\.txt)?")


@dataclass
class _Manifest:
    """The metadata of one commit. Paths are relative to the store root unless they include a scheme."""

    folders: dict[str, list[str]] = field(default_factory=dict)
    patches: dict[str, list[str]] = field(default_factory=dict)
    documents: dict[str, str] = field(default_factory=dict)
    deliveries: dict[str, dict[str, int]] = field(default_factory=dict)


class Snapshot:
    """The tables of a store as of one commit."""

    def __init__(self, store: Store, version: int) -> None:
        self.spark = store.spark
        self.root = store.root
        self.version = version
        manifest = (
            json.loads(files.read_text(self.spark, _commit_path(self.root, version)))
            if version
            else {}
        )
        self._manifest = _Manifest(**manifest)

    def read(
        self,
        table: Table,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the table with its declared schema; the result is empty if it was never written.

        ``key_filter`` filters rows by key. It is applied to the base rows and the patches before they are merged.
        """
        rows = key_filter(self._scan(self._manifest.folders.get(table.name, []), table))
        patches = self._manifest.patches.get(table.name)
        if not patches:
            return rows
        patch_table = table.with_columns(**{_TOMBSTONE_COLUMN: "boolean"})
        changes = reduce(
            DataFrame.union,
            (
                self._scan([patch], patch_table).withColumn("age", lit(-n))
                for n, patch in enumerate(patches)
            ),
        ).transform(key_filter)
        if len(patches) > 1:
            latest_change = min_by(struct(*patch_table.columns), "age").alias("row")
            changes = changes.groupBy(*table.key).agg(latest_change).select("row.*")
        unchanged = rows.join(changes, list(table.key), "left_anti").select(
            *table.columns
        )
        return unchanged.union(
            changes.where(~col(_TOMBSTONE_COLUMN)).select(*table.columns)
        )

    def last_appended(self, table: Table) -> DataFrame:
        """Return the rows written by the table's most recent append or replace."""
        return self._scan(self._manifest.folders.get(table.name, [])[-1:], table)

    def has_table(self, table: Table) -> bool:
        return table.name in self._manifest.folders

    def last_id(self, column: str, *tables: Table) -> int:
        """Return the maximum across the tables of an ID that increases with every append, or 0 if there is none.

        Only the latest append is read unless it was empty, so the cost does not grow with the table.
        """

        def collect_max_id(rows: DataFrame) -> list[int]:
            return [
                value for value in rows.agg(F.max(column)).first() if value is not None
            ]

        existing = filter(self.has_table, tables)
        ids = (
            collect_max_id(self.last_appended(table))
            or collect_max_id(self.read(table))
            for table in existing
        )
        return max(chain.from_iterable(ids), default=0)

    def last_claimed(self, table: Table, delivery: str) -> int | None:
        """Return the highest batch ID the table has ingested for ``delivery``, or ``None`` if there is none."""
        return self._manifest.deliveries.get(table.name, {}).get(delivery)

    def document(self, name: str) -> str | None:
        """Return the path of a text document's current version, or ``None`` if it does not exist."""
        path = self._manifest.documents.get(name)
        return path and self._absolute(path)

    def tables(self) -> dict[str, list[str]]:
        """Return the Parquet directories that make up each table, with patches listed last."""
        patches = self._manifest.patches
        return {
            name: [self._absolute(folder) for folder in folders + patches.get(name, [])]
            for name, folders in sorted(self._manifest.folders.items())
        }

    def stale_paths(self) -> list[str]:
        """List unreferenced paths: replaced data, old document versions and orphaned output of aborted runs.

        Writes for later commits are excluded. The library never deletes data; these paths are safe to remove
        once no reader is using an earlier commit.
        """
        manifest = self._manifest
        referenced = set(manifest.documents.values()).union(
            *manifest.folders.values(), *manifest.patches.values()
        )
        return sorted(
            self._absolute(f"{name}/{entry}")
            for name in (
                files.list_names(self.spark, self.root) if self.version else []
            )
            for entry in files.list_names(self.spark, self._absolute(name))
            if (match := _WRITE_NAME_PATTERN.fullmatch(entry))
            and int(match[1]) <= self.version
            if f"{name}/{entry}" not in referenced
        )

    def _scan(self, folders: list[str], table: Table) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        return self.spark.read.schema(table.ddl).parquet(*map(self._absolute, folders))

    def _absolute(self, path: str) -> str:
        return path if ":/" in path else f"{self.root}/{path}"


class Transaction(Snapshot):
    """A set of writes that are committed atomically. Reads see the transaction's own writes.

    Different tables may be written from different threads.
    """

    def __init__(self, store: Store, version: int) -> None:
        super().__init__(store, version)
        self._before = asdict(self._manifest)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, and return a DataFrame over the written data."""
        self._clear(table)
        return self.append(table, rows)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows``, creating the table if needed, and return a DataFrame over the written data."""
        folder = self._write(table, rows)
        self._manifest.folders.setdefault(table.name, []).append(folder)
        return self._scan([folder], table)

    def append_all(self, rows_by_table: Mapping[Table, DataFrame]) -> None:
        """Append to several tables at the same time."""
        run_concurrently(
            self.spark,
            *(
                partial(self.append, table, rows)
                for table, rows in rows_by_table.items()
            ),
        )

    def upsert(
        self, table: Table, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by the table's key, and delete the keys in ``removed``.

        Keys must be unique across both inputs. Only the changes are written, as a patch that is merged on
        read; the table is compacted once it has more than ``MAX_PATCHES`` patches.
        """
        if not self.has_table(table):
            self.append(table, rows)
            return
        changes = table.conform(rows).withColumn(_TOMBSTONE_COLUMN, lit(False))
        if removed is not None:
            changes = changes.union(
                table.conform(removed).withColumn(_TOMBSTONE_COLUMN, lit(True))
            )
        patches = self._manifest.patches.setdefault(table.name, [])
        patches.append(
            self._write(table.with_columns(**{_TOMBSTONE_COLUMN: "boolean"}), changes)
        )
        if len(patches) > MAX_PATCHES:
            self.replace(table, self.read(table))

    def drop(self, *tables: Table) -> None:
        """Remove the tables and their ingestion history from the manifest."""
        for table in tables:
            self._clear(table)
            self._manifest.deliveries.pop(table.name, None)

    def adopt(self, table: Table, path: str) -> None:
        """Initialize the table as a shallow clone of the Parquet data at ``path``, which is never modified."""
        self._clear(table)
        self._manifest.folders[table.name] = [files.qualify_path(self.spark, path)]

    def write_document(self, name: str, lines: DataFrame) -> None:
        """Write a new version of a text document from a single sorted partition of lines."""
        version_path = self._new_path(name)
        staging_dir = self._absolute(version_path)
        lines.write.text(staging_dir)
        (part_file,) = (
            file
            for file in files.list_names(self.spark, staging_dir)
            if file.startswith("part-")
        )
        files.publish(self.spark, f"{staging_dir}/{part_file}", f"{staging_dir}.txt")
        self._manifest.documents[name] = f"{version_path}.txt"

    def claim(self, table: Table, delivery: str, batch_id: int = 0) -> bool:
        """Mark a batch as ingested into the table by this commit; return ``False`` if it already was.

        ``delivery`` and ``batch_id`` form an idempotency key. A series of batches, such as a stream's
        micro-batches, shares one ``delivery`` name and uses an increasing ``batch_id``.
        """
        last_batch_id = self.last_claimed(table, delivery)
        if last_batch_id is not None and last_batch_id >= batch_id:
            return False
        self._manifest.deliveries.setdefault(table.name, {})[delivery] = batch_id
        return True

    def commit(self) -> None:
        """Publish any pending writes as the next commit."""
        manifest = asdict(self._manifest)
        if manifest != self._before:
            files.write_text(
                self.spark,
                _commit_path(self.root, self.version + 1),
                json.dumps(manifest, indent=2),
            )

    def _clear(self, table: Table) -> None:
        self._manifest.folders.pop(table.name, None)
        self._manifest.patches.pop(table.name, None)

    def _write(self, table: Table, rows: DataFrame) -> str:
        folder = self._new_path(table.name)
        rows = table.conform(rows)
        sort_keys = table.sorted_by or table.key
        (rows.sortWithinPartitions(*sort_keys) if sort_keys else rows).write.parquet(
            self._absolute(folder)
        )
        return folder

    def _new_path(self, name: str) -> str:
        return f"{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"


class Store:
    """The tables and documents under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def snapshot(self) -> Snapshot:
        """The latest commit. Use one snapshot to read several tables that must agree."""
        return Snapshot(self, self._latest_version())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block exits without an exception."""
        transaction = Transaction(self, self._latest_version())
        yield transaction
        transaction.commit()

    def _latest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous from 1, so no listing is needed."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, _commit_path(self.root, version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_uncommitted
        )


def open_store(
    spark: SparkSession, root: str | None, seeds: Mapping[Table, str] | None = None
) -> Store:
    """Open the store at ``root``, or a new one in the shared scratch directory if no root is given.

    ``seeds`` maps tables to the Parquet data used to initialize them if they are missing from the store.
    """
    store = Store(spark, root or new_scratch_path(spark, "store"))
    if seeds:
        snapshot = store.snapshot()
        missing = {
            table: path
            for table, path in seeds.items()
            if not snapshot.has_table(table)
        }
        if missing:
            with store.transaction() as transaction:
                for table, path in missing.items():
                    transaction.adopt(table, path)
    return store


def _commit_path(root: str, version: int) -> str:
    return f"{root}/_commits/{version:06d}.json"
