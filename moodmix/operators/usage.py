"""Service usage and API health metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from moodmix.functions.clock import date_of
from moodmix.functions.lists import market_or_default
from moodmix.operators.playlists import IS_CREATED, MESSAGES
from moodmix.sources.bodies import REJECT_REASONS

# An HLL sketch of 2^14 registers has a standard error of 0.8% and takes at most 16 kB.
SKETCH_PRECISION = 14


def compute_api_health(calls: DataFrame) -> DataFrame:
    """Count calls and failures per source and day, with daily and rolling 7-day failure rates."""
    daily = (
        calls.select(
            "source", "payload_id", date_of("fetched_ts").alias("fetch_date"), "reason"
        )
        .distinct()
        .groupBy("source", "fetch_date")
        .agg(
            count("*").alias("n_calls"),
            *(
                count_if(col("reason") == reason).alias(f"n_{reason}")
                for reason in REJECT_REASONS
            ),
            count("reason").alias("n_failed"),
        )
    )
    week_window = (
        Window.partitionBy("source")
        .orderBy(unix_date("fetch_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumns(
        {
            "failure_rate": expr("n_failed / n_calls"),
            "week_failure_rate": F.sum("n_failed").over(week_window)
            / F.sum("n_calls").over(week_window),
        }
    ).drop("n_failed")


def count_request_outcomes(decisions: DataFrame) -> DataFrame:
    """Count requests per market and day, broken down by status."""
    return decisions.groupBy("market", "request_date").agg(
        count("*").alias("n_requests"),
        count_distinct("user_id").alias("n_users"),
        *(
            count_if(col("status") == status).alias(f"n_{status}")
            for status in MESSAGES
        ),
        count_if("is_offline").alias("n_offline"),
        expr(f"sum(if({IS_CREATED}, n_tracks, 0)) AS n_items"),
    )


def listener_sketches(conditions: DataFrame) -> DataFrame:
    """Count known users' requests and build an HLL sketch of user ids per day, market and mood."""
    day = date_of("requested_ts").alias("request_date")
    market = market_or_default().alias("market")
    return (
        conditions.filter("user_id IS NOT NULL")
        .groupBy(day, market, "mood")
        .agg(
            count("*").alias("n_requests"),
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        )
    )


def merge_listener_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users by market and mood, each alone, and overall."""
    level = expr(
        "array('market_mood', 'market', 'mood', 'all')[int(grouping_id())] AS level"
    )
    return (
        sketches.cube("market", "mood")
        .agg(
            level,
            F.sum("n_requests").alias("n_requests"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
        .fillna("ALL", ["market", "mood"])
        .select("level", "market", "mood", "n_requests", "approx_users")
    )
