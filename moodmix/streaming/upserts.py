"""Merge-on-read tables that streams update by appending only the changed rows."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from moodmix.functions.clock import date_of
from moodmix.operators.joins import join_lookup
from moodmix.operators.ranking import last_per_key
from moodmix.scratch import materialize
from moodmix.sources.store import Change, MergeFunction, Store, Table


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table to which each batch appends new row versions.

    ``resolve`` reduces any set of versions to one row per key, and must give the same result when
    applied incrementally. It runs on read and whenever the store compacts earlier appends.
    """

    versions: Table
    resolve: MergeFunction

    def read(self, store: Store, partitions: Collection | None = None) -> DataFrame:
        """Return the current row for each key in the given partitions, or in the whole table."""
        return self.resolve(store.read(self.versions, partitions))

    def upsert(self, df: DataFrame) -> Change:
        """Return a change that upserts ``df``."""
        return self.versions.append(df, fold=self.resolve)


@dataclass(frozen=True)
class LatestTable:
    """A table of the latest row per ``key`` according to ``order``, hash-bucketed by key.

    Upserts, the compactions that follow them, and lookups touch only the buckets of their keys.
    The bucket count does not limit parallelism: a large bucket is written and read by many tasks.
    """

    name: str
    key: str
    order: Sequence[str]
    n_buckets: int = 8

    @property
    def versions(self) -> Table:
        """The underlying table, which retains superseded rows until their bucket is compacted."""
        return Table(self.name, "bucket")

    def read(self, store: Store) -> DataFrame:
        """Return the current row for each key."""
        return self.resolve(store.read(self.versions).drop("bucket"))

    def find(
        self, store: Store, keys: DataFrame, incoming: DataFrame | None = None
    ) -> DataFrame:
        """Look up the current rows for ``keys``, taking any ``incoming`` rows into account."""
        lookup_keys = keys.select(self.key).dropna().distinct()
        buckets = (
            self.versions.partitions_of(self._dealt(keys))
            if store.has(self.versions)
            else []
        )
        if incoming is None:
            df = store.read(self.versions, buckets)
        else:
            df = store.with_stored(self.versions, self._dealt(incoming), buckets)
        return self.resolve(
            join_lookup(df.drop("bucket"), lookup_keys, [self.key], "left_semi")
        )

    def upsert(self, df: DataFrame) -> Change:
        """Return a change that upserts ``df``."""
        return self.versions.append(self._dealt(df), fold=self.resolve)

    def resolve(self, df: DataFrame) -> DataFrame:
        """Return the latest row in ``df`` for each key."""
        return last_per_key(df, [self.key], self.order)

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", pmod(xxhash64(self.key), lit(self.n_buckets)))


@dataclass(frozen=True)
class HistoryTable:
    """The version history of each key, partitioned so that as-of queries can prune older versions.

    ``current`` holds the latest versions; its first order column must be their timestamp. Each older
    version is archived under the date of a version that superseded it and is never valid after that.
    """

    current: LatestTable

    @property
    def replaced(self) -> Table:
        """The table of superseded versions, partitioned by replacement date."""
        return Table(f"{self.current.name}_replaced", "replaced_on")

    def since(
        self, store: Store, start_date: date, keys: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        """Return stored or incoming versions of ``keys`` possibly valid from ``start_date`` on."""
        key, versions = self.current.key, incoming
        if history_partitions := store.partitions_from(self.replaced, start_date):
            versions = incoming.unionByName(
                store.read(self.replaced, history_partitions).drop("replaced_on")
            )
        versions = join_lookup(
            versions, keys.select(key).distinct(), [key], "left_semi"
        )
        versions = versions.unionByName(
            self.current.find(store, keys, incoming.limit(0))
        )
        return versions.dropDuplicates([key, *self.current.order])

    def at_hand(self, store: Store, start_date: date, incoming: DataFrame) -> DataFrame:
        """Return all candidate versions for ``since``, duplicates included, without a shuffle."""
        history_partitions = store.partitions_from(self.replaced, start_date)
        for table, partitions in (
            (self.current.versions, None),
            (self.replaced, history_partitions),
        ):
            if store.folders(table, partitions):
                stored = store.read(table, partitions).drop(table.partition_by)
                incoming = incoming.unionByName(stored)
        return incoming

    def absorb(self, store: Store, incoming: DataFrame) -> list[Change]:
        """Return changes that merge in versions, which may be late, out of order or duplicated."""
        key, order = self.current.key, self.current.order
        stored = materialize(self.current.find(store, incoming, incoming.limit(0)))
        # Duplicates are archived too. Reads and compaction drop them, which avoids a shuffle here.
        candidates = incoming.unionByName(stored)
        latest = candidates.groupBy(key).agg(F.max(struct(*order)).alias("newest"))
        superseded = join_lookup(candidates, latest, [key]).filter(
            struct(*order) < col("newest")
        )
        archived = superseded.withColumn(
            "replaced_on", date_of(f"newest.{order[0]}")
        ).drop("newest")
        return [
            self.current.upsert(self.current.resolve(incoming)),
            self.replaced.append(archived, fold=DataFrame.distinct),
        ]


@dataclass(frozen=True)
class ChangelogTable:
    """A table that supports retractions: ``sign`` 1 inserts a row and -1 retracts it.

    Given an ``owner`` column with few rows per value, entries are netted in a shuffle on that column
    alone. This colocates similar rows for better compression, and a later join can reuse the shuffle.
    """

    entries: Table
    owner: str | None = None

    def read(self, store: Store, partitions: Collection | None = None) -> DataFrame:
        """Return the active rows in the given partitions, or in the whole table."""
        return self._balance(store.read(self.entries, partitions)).drop("sign")

    def find(self, store: Store, keys: DataFrame, partitions: Collection) -> DataFrame:
        """Return the active rows matching ``keys``. Other rows are never shuffled."""
        entries = store.read(self.entries, partitions).join(
            keys, keys.columns, "left_semi"
        )
        return self._balance(entries).drop("sign")

    def revise(self, old: DataFrame, new: DataFrame) -> Change:
        """Return a change that retracts ``old`` and inserts ``new``, skipping rows in both."""
        signed = new.withColumn("sign", lit(1)).unionByName(
            old.withColumn("sign", lit(-1))
        )
        return self.entries.append(self._balance(signed), fold=self._balance)

    def restate(
        self,
        store: Store,
        keys: DataFrame,
        partitions: Collection,
        updates: DataFrame,
        inserts: DataFrame,
    ) -> Change:
        """Return a change that replaces the result of ``find`` with ``updates`` and adds ``inserts``.

        The keys in ``inserts`` must have no active rows, as those rows are written without netting.
        """
        updates, inserts = (
            df.selectExpr("*", "1L AS sign") for df in (updates, inserts)
        )
        if store.folders(self.entries, partitions):
            stored = store.read(self.entries, partitions).join(
                keys, keys.columns, "left_semi"
            )
            updates = self._balance(
                updates.unionByName(stored.withColumn("sign", -col("sign")))
            )
        return self.entries.append(inserts.unionByName(updates), fold=self._balance)

    def _balance(self, entries: DataFrame) -> DataFrame:
        entries = entries.repartition(self.owner) if self.owner else entries
        grouped = entries.groupBy(*entries.drop("sign").columns)
        return grouped.agg(F.sum("sign").alias("sign")).filter("sign != 0")
