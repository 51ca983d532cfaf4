"""Ordered window calculations for skewed keys that are too large for one task.

A plain window sends all rows of a key to one task. ``with_running_measures`` range-partitions the
rows into equal-sized slices, regardless of key boundaries, and works in two steps. A regular window
runs within each slice, and for the few keys that span several slices, one summary row per slice
provides the values to carry over.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from moodmix.scratch import materialize


class RunningMeasure(NamedTuple):
    """A window calculation split into a per-slice aggregate, a carry-over and a final value."""

    summarize: Callable[[Column], Column]
    hand_over: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def total(value: Column) -> RunningMeasure:
    """Return the cumulative sum of a non-null column, including the current row."""
    return RunningMeasure(
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_window(window, end=-1)),
        lambda carry, window: zeroifnull(carry)
        + F.sum(value).over(_cumulative_window(window)),
    )


def latest(value: Column) -> RunningMeasure:
    """Forward-fill the last non-null value up to and including the current row."""
    return RunningMeasure(
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        lambda summary, window: last(summary, True).over(
            _cumulative_window(window, end=-1)
        ),
        lambda carry, window: coalesce(
            last(value, True).over(_cumulative_window(window)), carry
        ),
    )


def lag(value: Column) -> RunningMeasure:
    """Return the previous row's value of a non-null column, or null on the key's first row."""
    return RunningMeasure(
        lambda sort_key: max_by(value, sort_key),
        lambda summary, window: F.lag(summary).over(window),
        lambda carry, window: coalesce(F.lag(value).over(window), carry),
    )


def lead(value: Column) -> RunningMeasure:
    """Return the next row's value of a non-null column, or null on the key's last row."""
    return RunningMeasure(
        lambda sort_key: min_by(value, sort_key),
        lambda summary, window: F.lead(summary).over(window),
        lambda carry, window: coalesce(F.lead(value).over(window), carry),
    )


def with_running_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: RunningMeasure
) -> DataFrame:
    """Add each of ``measures`` as a column per key. Requires non-null keys and a total order."""
    # Checkpoint to fix the sampled partition bounds, so both steps and any retries share them.
    partitioned = df.repartitionByRange(*keys, *order)
    sliced = materialize(partitioned.withColumn("slice", spark_partition_id()))
    slice_key = [*keys, "slice"]
    key_window = Window.partitionBy(*keys)
    slice_window = key_window.orderBy("slice")
    row_window = Window.partitionBy(*slice_key).orderBy(*order)

    sort_key = struct(*order)
    summaries = (
        measure.summarize(sort_key).alias(name) for name, measure in measures.items()
    )
    carry_cols = {
        name: measure.hand_over(col(name), slice_window)
        for name, measure in measures.items()
    }
    result_cols = {
        name: measure.finish(col(name), row_window)
        for name, measure in measures.items()
    }
    carry_df = (
        sliced.groupBy(*slice_key)
        .agg(*summaries)
        .withColumns({**carry_cols, "n_slices": count("*").over(key_window)})
        .filter("n_slices > 1")
    )
    joined = sliced.join(carry_df.hint("merge"), slice_key, "left")
    return joined.withColumns(result_cols).drop("slice", "n_slices")


def _cumulative_window(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
