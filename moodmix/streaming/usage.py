"""Streaming jobs for app events and external API calls."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, when

from moodmix.functions.clock import (
    date_of,
    dates_around,
    interval_literal,
    start_of_hour,
)
from moodmix.operators import sessions
from moodmix.scratch import materialize
from moodmix.sources.inputs import PAYLOADS_BY_SOURCE, SESSION_EVENTS
from moodmix.sources.responses import read_calls
from moodmix.sources.store import Change, Store, Table
from moodmix.streaming.runner import StreamJob
from moodmix.streaming.upserts import LatestTable, ChangelogTable

SCREENS = LatestTable("session_state", "user_id", sessions.EVENT_ORDER)
SEEN_EVENTS = Table("seen_events", "event_date")
VISITS = ChangelogTable(Table("app_visits", "shelf"))
SEEN_CALLS = Table("seen_calls", "fetch_date")
HOURLY_CALLS = Table("hourly_calls", "fetch_date")
OUTAGE_ALERTS = Table("outage_alerts", "fetch_date")

# Visits are partitioned by start date. The rare visits longer than this go in a separate
# partition, so finding all visits near an event only requires reading a few partitions.
_LONG_VISIT = timedelta(days=1)
_LONG_SHELF = "long"


def stream_session_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain each user's current screen state from the app event stream.

    The state is the latest event per user that set or cleared the screen. A batch writes only users
    with events in it, and ``SCREENS.find`` reads only the requested users' buckets. The result
    formats each preview as one line per track.
    """
    job = StreamJob(spark, "stream_session_state", output_dir, every)
    screens = sessions.get_current_screens(job.open(input_dir, SESSION_EVENTS))
    job.run(screens, lambda store, updates: [SCREENS.upsert(updates)], "update")
    return SCREENS.read(job.store).withColumn("preview", array_join("preview", "\n"))


def stream_app_visits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    gap: timedelta = sessions.SESSION_GAP,
    every: timedelta | None = None,
) -> DataFrame:
    """Sessionize each user's app events into visits, splitting on inactivity longer than ``gap``.

    Returns one row per visit, with event, playlist, failure and reset counts. Spark's session
    windows emit a visit only after the watermark closes it. This table also includes open visits,
    and a late event can merge two stored visits.
    """
    job = StreamJob(spark, "stream_app_visits", output_dir, every)
    events = job.open(input_dir, SESSION_EVENTS).drop("weather", "summary", "preview")
    job.run(events.filter("user_id IS NOT NULL"), partial(_sessionize_events, gap=gap))
    return VISITS.read(job.store).drop("shelf")


def stream_outage_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_failures: int = 2,
    every: timedelta | None = None,
) -> DataFrame:
    """Emit an alert for each hour in which most calls to the weather or music service failed.

    There are only two counts per hour, so each batch overwrites the affected date partitions.
    Late-arriving calls can therefore add or retract an alert.
    """
    job = StreamJob(spark, "stream_outage_alerts", output_dir, every)
    payloads = {
        source: job.open(input_dir, table)
        for source, table in PAYLOADS_BY_SOURCE.items()
    }
    calls = read_calls(payloads).select("source", "payload_id", "fetched_ts", "reason")
    job.run(calls, partial(_update_call_counts, min_failures=min_failures))
    return job.store.read(OUTAGE_ALERTS).drop("fetch_date")


def _update_call_counts(
    store: Store, calls: DataFrame, min_failures: int
) -> list[Change]:
    """Add previously unseen calls to the hourly counts and recompute the affected alerts."""
    call_key = ["source", "payload_id"]
    hour_key = ["service", "hour_start", "fetch_date"]
    calls = materialize(
        calls.distinct().withColumn("fetch_date", date_of("fetched_ts"))
    )
    dates = SEEN_CALLS.partitions_of(calls)
    new_calls = materialize(store.without_stored(SEEN_CALLS, calls, *call_key))
    increments = new_calls.withColumn(
        "hour_start", start_of_hour("fetched_ts")
    ).selectExpr(
        "if(source = 'weather', 'weather', 'music') AS service",
        "hour_start",
        "fetch_date",
        "1L AS n_calls",
        "bigint(reason IS NOT NULL) AS n_failed",
    )
    totals = (F.sum(name).alias(name) for name in ("n_calls", "n_failed"))
    hourly_counts = (
        store.with_stored(HOURLY_CALLS, increments, dates)
        .groupBy(*hour_key)
        .agg(*totals)
    )
    alerts = hourly_counts.filter(
        f"n_failed >= {int(min_failures)} AND n_failed * 2 > n_calls"
    )
    return [
        SEEN_CALLS.append(new_calls.select(*call_key, "fetch_date")),
        HOURLY_CALLS.replace(hourly_counts, dates),
        OUTAGE_ALERTS.replace(alerts, dates),
    ]


def _sessionize_events(store: Store, events: DataFrame, gap: timedelta) -> list[Change]:
    """Merge new events into each user's adjacent visits, writing only the visits that change."""
    dated_events = events.distinct().withColumn("event_date", date_of("event_ts"))
    new_events = materialize(
        store.without_stored(SEEN_EVENTS, dated_events, "event_id")
    )
    incoming_visits = _add_visit_partition(
        sessions.to_single_event_sessions(new_events)
    )
    candidate_dates = new_events.select(
        explode(dates_around("event_ts", _LONG_VISIT + gap, gap)).alias("shelf")
    )
    partitions = [_LONG_SHELF, *VISITS.entries.partitions_of(candidate_dates)]
    stored_visits = incoming_visits.limit(0)
    if store.folders(VISITS.entries, partitions):
        users = new_events.select("user_id").distinct()
        stored_visits = materialize(
            VISITS.read(store, partitions).join(users, "user_id", "left_semi")
        )
    merged_visits = _add_visit_partition(
        sessions.merge_sessions(incoming_visits.unionByName(stored_visits), gap)
    )
    return [
        SEEN_EVENTS.append(new_events.select("event_id", "event_date")),
        VISITS.revise(stored_visits, merged_visits),
    ]


def _add_visit_partition(visits: DataFrame) -> DataFrame:
    is_long = col("last_ts") > col("first_ts") + interval_literal(_LONG_VISIT)
    start_date = date_of("first_ts").cast("string")
    return visits.withColumn("shelf", when(is_long, _LONG_SHELF).otherwise(start_date))


JOBS = (stream_session_state, stream_app_visits, stream_outage_alerts)
