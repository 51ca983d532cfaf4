"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json, xxhash64

from moodmix.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` that has few rows per key.

    Adaptive query execution (AQE) broadcasts a table that is small at runtime, and otherwise splits
    skewed partitions across tasks. However, it only splits them when both sides come directly from
    the join's own shuffle, and a table just aggregated by the join key skips that shuffle. Adding a
    hash of the key to the join condition forces a shuffle on both sides.
    """
    key_hash = xxhash64(*on)
    left, right = (side.withColumn("routing", key_hash) for side in (df, lookup_df))
    return left.join(right, ["routing", *on], how).drop("routing")


def materialize_for_joins(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` for reuse in joins, with a broadcast hint if it fits in ``max_bytes``."""
    df = materialize(df)
    n_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (n_bytes or 0) <= max_bytes else df
