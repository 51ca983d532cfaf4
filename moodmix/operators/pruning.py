"""Scan pruning based on the key ranges of the other side of a join.

Spark's dynamic partition pruning only applies to partition columns that are join keys. This module
turns one small aggregate of the driving side into literal range predicates, which filter rows
before any shuffle, skip Parquet row groups by location, and prune partitions by date. Date
partitions are needed because Spark's Parquet reader does not use TIMESTAMP_NTZ statistics.
"""

from datetime import timedelta
from itertools import pairwise
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from moodmix.functions.clock import HOUR, date_of, time_bucket_index, start_of_hour

MAX_SPANS = 16


class Reach(NamedTuple):
    """A DataFrame's row count and key bounds: hour-index ``spans`` and min/max ``locations``."""

    n_rows: int
    spans: list[range]
    locations: tuple[int, int] | None

    @classmethod
    def of(cls, df: DataFrame, max_spans: int = MAX_SPANS) -> "Reach":
        """Compute bounds from daily ``location_id`` and ``local_ts`` ranges, ignoring null keys.

        Spans are split at the largest gaps, so an old outlier adds one hour to the scan rather
        than the whole period in between.
        """
        hours = df.select("location_id", start_of_hour("local_ts").alias("local_ts"))
        hour = when(isnotnull("location_id"), time_bucket_index("local_ts", HOUR))
        bounds = (
            agg_fn(column)
            for column in (hour, "location_id")
            for agg_fn in (F.min, F.max)
        )
        by_day = hours.groupBy(date_of("local_ts").alias("day"))
        daily_stats = by_day.agg(*bounds, count("*")).drop("day").collect()
        n_rows = sum(day[-1] for day in daily_stats)
        valid_days = sorted(d for d in daily_stats if d[0] is not None)
        if not valid_days:
            return cls(n_rows, [], None)
        min_hours, max_hours, min_locations, max_locations, _ = zip(*valid_days)
        neg_gaps = sorted(
            (max_hours[day - 1] - min_hours[day], day)
            for day in range(1, len(valid_days))
        )
        splits = sorted(
            day for neg_gap, day in neg_gaps[: max_spans - 1] if neg_gap < -1
        )
        spans = [
            range(min_hours[a], max_hours[b - 1] + 1)
            for a, b in pairwise([0, *splits, len(valid_days)])
        ]
        return cls(n_rows, spans, (min(min_locations), max(max_locations)))

    def looking_back(self, lookback: timedelta) -> "Reach":
        """Return a copy with each span extended back by ``lookback``, rounded up to whole hours."""
        n_hours = max(ceil(lookback / HOUR), 0)
        return self._replace(
            spans=[range(span.start - n_hours, span.stop) for span in self.spans]
        )

    def prune(self, weather: DataFrame) -> DataFrame:
        """Filter ``weather`` to these bounds, including on ``local_date`` if that column exists."""
        if not self.spans:
            return weather.limit(0)
        time_bounds = [
            tuple(map(_hour_to_timestamp_sql, (span[0], span[-1], span.stop)))
            for span in self.spans
        ]
        predicates = [
            [
                f"local_ts >= {start} AND local_ts < {stop}"
                for start, _, stop in time_bounds
            ]
        ]
        if "local_date" in weather.columns:
            predicates.append(
                [
                    f"local_date BETWEEN date({a}) AND date({b})"
                    for a, b, _ in time_bounds
                ]
            )
        time_filter = " AND ".join(
            f"({' OR '.join(clauses)})" for clauses in predicates
        )
        return weather.filter(col("location_id").between(*self.locations)).filter(
            time_filter
        )


def _hour_to_timestamp_sql(hour_number: int) -> str:
    return f"TIMESTAMP_NTZ '0001-01-01' + INTERVAL '{hour_number}' HOUR"
