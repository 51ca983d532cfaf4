"""As-of (point-in-time) joins: match each row to the version of its key valid at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, pmod, struct, when, xxhash64

from moodmix.operators.ordered import latest, with_running_measures

# Limit the range of the salt, since random bits do not compress.
_MAX_SLICES_PER_MOMENT = 4096


def as_of(
    queries: DataFrame,
    versions: DataFrame,
    key: str,
    time_column: str,
    order: Sequence[str],
    n_lanes: int = 0,
) -> DataFrame:
    """Left-join each query row to the latest version of its ``key`` at or before ``time_column``.

    ``order`` names the versions' timestamp and numeric tiebreaker columns; duplicates are harmless.
    Keys and timestamps must not be null. A regular join would pair every query of a hot key with
    every version. Instead, both sides are unioned, sorted and split into equal-sized slices, and
    each query takes the last version before it.

    With ``n_lanes``, each key has several histories, identified by the versions' zero-based ``lane``
    column. Each query is shuffled once for all lanes and produces one output row per lane.
    """
    valid_from, tiebreak = order
    query_rows = queries.select(
        key,
        col(time_column).alias("at"),
        lit(True).alias("is_question"),
        # Salt queries so that those with equal timestamps can span slices; their order is irrelevant.
        pmod(xxhash64(*queries.columns), lit(_MAX_SLICES_PER_MOMENT)).alias("tiebreak"),
        struct(*queries.drop(key).columns).alias("question"),
    )
    version_rows = versions.select(
        key,
        col(valid_from).alias("at"),
        lit(False).alias("is_question"),
        col(tiebreak).alias("tiebreak"),
        struct(*versions.drop(key).columns).alias("version"),
    )
    timeline = query_rows.unionByName(version_rows, allowMissingColumns=True)
    version = col("version")
    lanes = [when(version["lane"] == lane, version) for lane in range(n_lanes)] or [
        version
    ]
    measures = {
        f"known_{lane}": latest(lane_version) for lane, lane_version in enumerate(lanes)
    }
    filled = with_running_measures(
        timeline, [key], ["at", "is_question", "tiebreak"], **measures
    )
    return filled.filter("is_question").select(
        key, "question.*", inline(array(*measures))
    )
