"""Atomic commits for Parquet tables, so that a job can be safely interrupted at any point.

Spark's overwrite mode deletes the old files before the new ones are complete, and cannot update two
tables atomically. Here every write goes to a new folder, and a small manifest, written last,
records which folders make up each table::

    <root>/<table>/write=<id>/[<partition column>=<value>/]*.parquet
    <root>/manifests/<number>.json

Readers therefore never see a partial commit. Nothing is ever deleted; ``stale_folders`` lists what
a retention policy may remove. Only one job at a time may write to a root.

Appends use tiered compaction: eight writes to a partition are merged into one, eight of those are
merged again, and so on. This keeps both the folder count per partition and write amplification low.
"""

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit
from pyspark.sql.types import StructType

from moodmix.concurrency import run_concurrently
from moodmix.scratch import make_scratch_path
from moodmix.sources.files import Folder

WRITES_PER_MERGE = 8

MergeFunction = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A stored table, optionally partitioned by a non-null, low-cardinality column such as a date.

    Rows are rebalanced by partition before writing; otherwise every task would write a small file
    to every partition. With ``gathered_early``, the job calls ``gather`` itself, before exploding
    a few rows into many.
    """

    name: str
    partition_by: str | None = None
    gathered_early: bool = False

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition column; Spark splits large partitions across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def append(self, df: DataFrame, fold: MergeFunction | None = None) -> "Change":
        """Return a change that appends ``df``. ``fold`` may reduce earlier rows on compaction."""
        return Change(self, df, replaces=(), is_append=True, fold=fold)

    def replace(self, df: DataFrame, partitions: Collection | None = None) -> "Change":
        """Return a change that overwrites the given partitions, or the whole table, with ``df``."""
        return Change(self, df, replaces=partitions)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted distinct partition values in ``df``."""
        return sorted(
            row[0] for row in df.select(self.partition_by).distinct().collect()
        )


@dataclass(frozen=True)
class Change:
    """New rows for a table and the partitions they overwrite; ``None`` means all partitions."""

    table: Table
    rows: DataFrame
    replaces: Collection | None
    is_append: bool = False
    fold: MergeFunction | None = None


class _PendingWrite(NamedTuple):
    """Rows that are ready to be written, and the folders they replace."""

    table: Table
    rows: DataFrame
    replaced: Collection[str]
    tier: int = 0


class Store:
    """A snapshot of the tables under a root, as of the latest commit when opened or written to."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or make_scratch_path(spark))
        self._committing = threading.Lock()
        self._manifest = {"number": 0, "tables": {}, "marks": {}}
        if version := self._newest_commit():
            self._manifest = json.loads(self.folder.read_text(_manifest_name(version)))

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been committed, even if empty."""
        return table.name in self._manifest["tables"]

    def table_names(self) -> list[str]:
        """List the names of all committed tables."""
        return sorted(self._manifest["tables"])

    def mark(self, name: str) -> object:
        """Return the progress marker last committed under this name, or ``None``."""
        return self._manifest["marks"].get(name)

    def folders(self, table: Table, partitions: Collection | None = None) -> list[str]:
        """List the folders of the given partitions (default: all), relative to the table folder."""
        folders = self._manifest["tables"].get(table.name, {}).get("folders", [])
        if partitions is None:
            return folders
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in folders
            if _parse_partition_value(folder) in partition_values
        ]

    def partitions_from(self, table: Table, start_date: date) -> list[str]:
        """List the partitions of a date-partitioned table on or after ``start_date``."""
        return sorted(
            {
                day
                for day in map(_parse_partition_value, self.folders(table))
                if day >= str(start_date)
            }
        )

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the committed rows of the given partitions, or of the whole table."""
        if not self.has(table):
            raise LookupError(f"There is no table {table.name} in {self.folder.path}")
        return self._read_folders(table, self.folders(table, partitions))

    def with_stored(
        self, table: Table, df: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        """Union ``df`` with the existing rows of the given partitions, or of the whole table."""
        if not self.folders(table, partitions):
            return df
        return df.unionByName(self.read(table, partitions))

    def without_stored(
        self, table: Table, df: DataFrame, *keys: str, is_unique: bool = True
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not yet in the table.

        The scan is limited to the partitions in ``df`` and the range of its non-string keys.
        If ``is_unique`` is false, the stored keys are deduplicated before the anti join.
        """
        if not self.folders(table):
            return df
        range_keys = [
            (name, dtype)
            for name, dtype in df.dtypes
            if name in keys and dtype != "string"
        ]
        partitions, *ranges = df.agg(
            collect_set(table.partition_by) if table.partition_by else lit(None),
            *(
                array(F.min(name), F.max(name)).cast("array<string>")
                for name, _ in range_keys
            ),
        ).first()
        stored = self.read(table, partitions).select(*keys)
        for (name, dtype), bounds in zip(range_keys, ranges):
            stored = stored.filter(
                col(name).between(*(lit(bound).cast(dtype) for bound in bounds))
            )
        stored = stored if is_unique else stored.distinct()
        return df.join(stored, list(keys), "left_anti").select(*df.columns)

    def commit(
        self, *changes: Change, marks: Mapping[str, object] | None = None
    ) -> None:
        """Write the changes concurrently, then commit them and the ``marks`` atomically."""
        writes = [write for change in changes for write in self._writes_for(change)]
        written_folders = run_concurrently(
            self.spark, (partial(self._write, write) for write in writes)
        )
        with self._committing:
            tables = dict(self._manifest["tables"])
            for write, new_folders in zip(writes, written_folders):
                folders = tables.get(write.table.name, {}).get("folders", [])
                retained = [
                    folder for folder in folders if folder not in write.replaced
                ]
                schema = write.rows.schema.jsonValue()
                tables[write.table.name] = {
                    "schema": schema,
                    "folders": retained + new_folders,
                }
            version = self._manifest["number"] + 1
            marks = {**self._manifest["marks"], **(marks or {})}
            manifest = {"number": version, "tables": tables, "marks": marks}
            self.folder.create_text(_manifest_name(version), json.dumps(manifest))
            self._manifest = manifest
        for change in changes:
            _log.info("Commit %d changed %s", version, self.folder / change.table.name)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a whole table and read it back."""
        self.commit(table.replace(df))
        return self.read(table)

    def stale_folders(self) -> list[str]:
        """List unreferenced write folders: replaced, aborted or still in progress."""
        stale = []
        for name in self.table_names():
            referenced = {
                folder.partition("/")[0] for folder in self.folders(Table(name))
            }
            unreferenced = set(self.folder.entries(name)) - referenced
            stale += [self.folder / f"{name}/{write}" for write in sorted(unreferenced)]
        return stale

    def _newest_commit(self) -> int:
        """Find the latest commit version by exponential search.

        Versions are consecutive, so there is no need to list every manifest.
        """

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _writes_for(self, change: Change) -> list[_PendingWrite]:
        """Plan any compactions that are due (appends only), followed by the change's own write."""
        table = change.table
        to_compact = defaultdict(set)
        writes = []
        folder_groups = {
            name: (_parse_compaction_tier(name), _parse_partition_value(name))
            for name in self.folders(table)
        }
        folder_counts = Counter(folder_groups.values())
        for name, (tier, partition) in folder_groups.items():
            if change.is_append and folder_counts[tier, partition] >= WRITES_PER_MERGE:
                to_compact[tier].add(name)
        for tier, folders in to_compact.items():
            df = self._read_folders(table, folders)
            df = change.fold(df) if change.fold else df
            writes.append(_PendingWrite(table, table.gather(df), folders, tier + 1))
        df = change.rows if table.gathered_early else table.gather(change.rows)
        return [
            *writes,
            _PendingWrite(table, df, set(self.folders(table, change.replaces))),
        ]

    def _read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self._manifest["tables"][table.name]["schema"])
        base_path = self.folder / table.name
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _write(self, write: _PendingWrite) -> list[str]:
        table = write.table
        name = (
            f"write={self._manifest['number'] + 1}-{uuid.uuid4().hex}-tier{write.tier}"
        )
        path = f"{table.name}/{name}"
        write.rows.write.parquet(self.folder / path, partitionBy=table.partition_by)
        if table.partition_by is None:
            return [name]
        return [f"{name}/{partition}" for partition in self.folder.entries(path)]


def _manifest_name(version: int) -> str:
    return f"manifests/{version:012}.json"


def _parse_compaction_tier(folder: str) -> int:
    """Return how many times a folder's data has been compacted."""
    return int(folder.partition("/")[0].partition("-tier")[2] or 0)


def _parse_partition_value(folder: str) -> str:
    """Return the partition value in a folder name, or an empty string if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]
