"""Per-key row selection and row numbering that tolerate skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from moodmix.functions.expressions import literal_column
from moodmix.scratch import materialize

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the full row with the greatest ``order`` per key, plus any named ``aggregates``.

    This is an aggregation, so each task reduces to one row per key before the shuffle, the input
    needs no prior deduplication, and streaming DataFrames are supported.
    """
    return _select_row_per_key(max_by, df, keys, order, aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like ``last_per_key``, but return the row with the smallest ``order``."""
    return _select_row_per_key(min_by, df, keys, order, aggregates)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``count`` rows per key, numbered from 1 in ``rank_column``.

    For a count of up to 1,000, Spark applies the per-key limit in each task before the shuffle
    (``WindowGroupLimit``), so a hot key's rows are never all sent to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(
        f"{rank_column} <= {int(count)}"
    )


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], index_column: str
) -> DataFrame:
    """Add a 0-based global index in a total ``order``, without shuffling to a single partition.

    Rows are sorted across the cluster and counted per partition. A row's index is its position
    within its partition plus the sizes of all preceding partitions.
    """
    with_ids = materialize(
        df.orderBy(*order).withColumn(index_column, monotonically_increasing_id())
    )
    partition_id = shiftright(index_column, _ROW_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = [0]
    for i in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(i, 0))
    local_index = col(index_column).bitwiseAND((1 << _ROW_BITS) - 1)
    return with_ids.withColumn(
        index_column, get(literal_column(offsets), partition_id) + local_index
    )


def _select_row_per_key(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    selected_row = agg_fn(struct(*value_columns), struct(*order)).alias("chosen")
    grouped = df.groupBy(*keys).agg(
        selected_row, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return grouped.select(*keys, "chosen.*", *aggregates)
