"""Stored tables that are bucketed by their join key."""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from moodmix.functions.expressions import to_sql
from moodmix.sources.store import Store


@dataclass(frozen=True)
class BucketedTable:
    """A date-partitioned table, bucketed by ``keys`` so that joins do not shuffle it.

    As with any ``Store`` table, each write goes to a new folder. The *layout*, which maps each
    date to its folder, is committed as a manifest marker. Spark supports bucketing only through
    its catalog, so reading registers the layout as an external table. Dropping that catalog entry
    does not delete any data.
    """

    name: str
    keys: Sequence[str]
    partition_by: str

    def layout(self, store: Store) -> dict | None:
        """Return the committed ``columns``, ``n_buckets`` and ``dates`` folder mapping, if any."""
        return store.mark(self.name)

    def write(
        self, store: Store, df: DataFrame, n_buckets: int, keep_existing: bool
    ) -> dict[str, dict]:
        """Write the date partitions in ``df`` and return the marker to commit.

        Other partitions are retained only if ``keep_existing`` is true.
        """
        layout = (
            self.layout(store)
            if keep_existing
            else {"n_buckets": n_buckets, "dates": {}}
        )
        if layout["n_buckets"] != n_buckets:
            raise ValueError(
                f"The other dates of {self.name} have {layout['n_buckets']} buckets"
            )
        write_id = f"write_{uuid.uuid4().hex}"
        folder = f"{self.name}/{write_id}"
        # Repartitioning uses the same hash as bucketing, so each task writes one file per date.
        writer = df.repartition(n_buckets, *self.keys).write.partitionBy(
            self.partition_by
        )
        writer.bucketBy(n_buckets, *self.keys).sortBy(*self.keys)
        writer.saveAsTable(write_id, "parquet", path=store.folder / folder)
        store.spark.sql(f"DROP TABLE {write_id}")
        new_partitions = {
            name.partition("=")[2]: write_id for name in store.folder.entries(folder)
        }
        columns = ", ".join(map(" ".join, df.dtypes))
        return {
            self.name: layout
            | {"columns": columns, "dates": layout["dates"] | new_partitions}
        }

    def read(self, store: Store) -> DataFrame:
        """Read the committed rows. Filters on the date column prune partitions."""
        spark = store.spark
        layout = self.layout(store)
        base_path = store.folder / self.name
        if layout is None:
            raise LookupError(f"There is no table {self.name} in {store.folder.path}")
        digest = hashlib.sha256(
            json.dumps([base_path, layout], sort_keys=True).encode()
        ).hexdigest()
        table_name = f"{self.name}_{digest[:24]}"
        keys = ", ".join(self.keys)
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({layout["columns"]}) USING parquet
                PARTITIONED BY ({self.partition_by}) CLUSTERED BY ({keys}) SORTED BY ({keys})
                INTO {layout["n_buckets"]} BUCKETS LOCATION {to_sql(base_path)}"""
        )
        partition_specs = [
            f"PARTITION ({self.partition_by} = '{day}') "
            f"LOCATION {to_sql(f'{base_path}/{write_id}/{self.partition_by}={day}')}"
            for day, write_id in layout["dates"].items()
        ]
        if partition_specs:
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        return spark.table(table_name)

    def stale_folders(self, store: Store) -> list[str]:
        """List the write folders that no committed partition references."""
        active_ids = set((self.layout(store) or {"dates": {}})["dates"].values())
        stale_ids = [
            write_id
            for write_id in store.folder.entries(self.name)
            if write_id not in active_ids
        ]
        return [store.folder / f"{self.name}/{write_id}" for write_id in stale_ids]
