"""Helpers for rerunning a job over a date range and overwriting only the changed partitions.

Late corrections affect a day or two of a table that holds years of data. A full overwrite would
double its files and force every reader to reload it, so new rows are first compared with existing
ones. This scans both sides but shuffles only one checksum per task and date. Passing a date range
also prunes the scan.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, xxhash64

from moodmix.concurrency import run_concurrently
from moodmix.sources.store import Change, Store, Table


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The first date, {self.first}, is after the last, {self.last}"
            )

    def holds(self, date_col: Column) -> Column:
        """Return a predicate that checks whether ``date_col`` is within the range."""
        on_or_after_first = date_col >= self.first if self.first else lit(True)
        return (
            on_or_after_first & (date_col <= self.last)
            if self.last
            else on_or_after_first
        )

    def stored_dates(self, store: Store, table: Table) -> list[str] | None:
        """Return the table's date partitions within the range, or ``None`` for all partitions."""
        if self == ALL_DATES:
            return None
        partitions = store.partitions_from(table, self.first or date.min)
        return [day for day in partitions if day <= str(self.last or date.max)]


ALL_DATES = DateRange()


def overwrite_date_range(
    store: Store, dfs_by_table: Mapping[Table, DataFrame], period: DateRange = ALL_DATES
) -> None:
    """Overwrite ``period`` in each date-partitioned table with its DataFrame, in one commit.

    All input rows must fall within ``period``. Partitions in the range that no longer have rows are
    dropped. Unchanged and out-of-range partitions keep their files, and the commit is skipped if
    nothing changed.
    """
    tasks = (
        partial(_plan_partition_overwrite, store, table, df, period)
        for table, df in dfs_by_table.items()
    )
    if changes := [change for change in run_concurrently(store.spark, tasks) if change]:
        store.commit(*changes)


def find_changed_partitions(
    old: DataFrame, new: DataFrame, partition_col: str
) -> list[str]:
    """Return the ``partition_col`` values, as strings, whose rows differ between two DataFrames.

    Partitions are compared by the sum of their 64-bit row hashes, so row order is ignored but
    duplicates count.
    """

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        # xxhash64 skips nulls, so hash the null flags too to detect values that shift columns.
        row_hash = xxhash64(*new.columns, *map(isnull, new.columns)).cast("decimal(20)")
        return df.select(col(partition_col).cast("string"), lit(sign), sign * row_hash)

    hashes = (
        compute_signed_hashes(old, -1)
        .union(compute_signed_hashes(new, 1))
        .toDF("value", "rows", "digest")
    )
    deltas = hashes.groupBy("value").sum("rows", "digest").toDF(*hashes.columns)
    return sorted(
        row.value for row in deltas.filter("rows != 0 OR digest != 0").collect()
    )


def _plan_partition_overwrite(
    store: Store, table: Table, rows: DataFrame, period: DateRange
) -> Change | None:
    dates = period.stored_dates(store, table)
    if not store.has(table):
        return table.replace(rows)
    existing = store.read(table, dates)
    if existing.dtypes != rows.dtypes:
        if period != ALL_DATES:
            raise ValueError(
                f"The columns of {table.name} have changed; run over all dates"
            )
        return table.replace(rows)
    if not store.folders(table, dates):
        return None if rows.isEmpty() else table.replace(rows, dates)
    changed_dates = find_changed_partitions(existing, rows, table.partition_by)
    is_changed = col(table.partition_by).cast("string").isin(changed_dates)
    return (
        table.replace(rows.filter(is_changed), changed_dates) if changed_dates else None
    )
