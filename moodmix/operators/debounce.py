"""Debouncing of requests that arrive while the user's previous playlist is still being created.

Whether a request is accepted depends on the last accepted one, which suggests a sequential scan of
each user's requests. Pointer jumping avoids that, so a shared account cannot cause a straggler:

* a request that follows a gap of at least the cooldown is always accepted;
* every request points to the first one that is at least one cooldown later;
* the accepted requests are those reachable from the former along the pointers. Each iteration
  doubles the pointer distance, so a chain of n accepted requests takes log2(n) iterations.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lead, lit, struct

from moodmix.functions.clock import MICROSECOND, time_bucket_index
from moodmix.operators.joins import join_lookup
from moodmix.scratch import materialize, save_and_reload

_WAITS_PER_SLICE = 60


def debounce(requests: DataFrame, cooldown: timedelta) -> DataFrame:
    """Return each request with ``is_accepted`` and ``served_by``, the accepted request covering it.

    Requests with a null ``user_id`` are always accepted.
    """
    cooldown_us = cooldown // MICROSECOND
    if cooldown_us <= 0:
        raise ValueError("The wait must be positive")
    event_time = time_bucket_index("requested_ts", MICROSECOND).alias("at")
    events = requests.select("request_id", "user_id", event_time)
    # Accepted requests are at least one cooldown apart, so at most two can overlap any time slot.
    slots = f"explode(array(press.at div {cooldown_us}, press.at div {cooldown_us} + 1)) AS slot"
    accepted = _resolve_accepted_requests(
        _build_request_pointers(events, cooldown_us)
    ).selectExpr("user_id", "press", slots)
    return (
        join_lookup(
            events.withColumn("slot", expr(f"at div {cooldown_us}")),
            accepted,
            ["user_id", "slot"],
        )
        .filter(f"user_id IS NULL OR at - press.at BETWEEN 0 AND {cooldown_us - 1}")
        .withColumn("served_by", coalesce("press.request_id", "request_id"))
        .selectExpr(
            "request_id",
            "user_id",
            "served_by = request_id AS is_accepted",
            "served_by",
        )
    )


def _build_request_pointers(events: DataFrame, cooldown_us: int) -> DataFrame:
    """Return the first ``press`` per user and timestamp, with ``after_pause`` and ``pointer``.

    Both depend only on requests within two cooldowns: a successor any further ahead follows a full
    gap and needs no pointer. Time is therefore partitioned into slices, and requests near a
    boundary are replicated into the adjacent slice.
    """
    slice_us = cooldown_us * _WAITS_PER_SLICE
    first = f"(at - {2 * cooldown_us}) div {slice_us}"
    last = f"(at + {cooldown_us}) div {slice_us}"
    slices = expr(f"explode(sequence({first}, {last}))")
    desc_window = Window.partitionBy("user_id", "slice").orderBy(desc("at"))
    after_cooldown_window = desc_window.rangeBetween(
        Window.unboundedPreceding, -cooldown_us
    )
    gap = col("at") - lead("at").over(desc_window)
    return materialize(
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id", "at")
        .agg(expr("struct(at, min(request_id) AS request_id) AS press"))
        .withColumn("slice", slices)
        .withColumn("after_pause", coalesce(gap >= cooldown_us, lit(True)))
        .withColumn(
            "next", F.min(struct("press", "after_pause")).over(after_cooldown_window)
        )
        .filter(f"slice = at div {slice_us}")
        .selectExpr(
            "user_id",
            "press",
            "after_pause",
            "if(next.after_pause, NULL, next.press) AS pointer",
        )
    )


def _resolve_accepted_requests(pointers: DataFrame) -> DataFrame:
    accepted = pointers.filter("after_pause").select("user_id", "press")
    edges = pointers.filter("pointer IS NOT NULL").withColumnRenamed(
        "after_pause", "is_accepted"
    )
    while True:
        reached = edges.filter("is_accepted").selectExpr("user_id", "pointer AS press")
        if reached.isEmpty():
            return accepted
        accepted = accepted.unionByName(reached)
        next_hops = edges.selectExpr(
            "user_id", "press AS pointer", "pointer AS doubled"
        )
        edges = save_and_reload(
            join_lookup(edges, next_hops, ["user_id", "pointer"], "inner")
            .join(
                reached.withColumn("is_reached", lit(True)),
                ["user_id", "press"],
                "left",
            )
            .selectExpr(
                "user_id",
                "press",
                "doubled AS pointer",
                "is_accepted OR is_reached IS TRUE AS is_accepted",
            )
        )
