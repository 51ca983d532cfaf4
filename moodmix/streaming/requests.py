"""Streaming jobs for playlist requests."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, window

from moodmix import rules
from moodmix.concurrency import run_concurrently
from moodmix.functions.clock import date_of, dates_around, interval_literal
from moodmix.functions.lists import market_or_default
from moodmix.operators import playlists, weather
from moodmix.operators.joins import join_lookup
from moodmix.operators.ranking import first_per_key
from moodmix.plans.playlist_tables import ITEMS, OUTCOMES, append_playlists
from moodmix.scratch import materialize
from moodmix.sources.inputs import READINGS, REQUESTS, USER_PAYLOADS, WEATHER_PAYLOADS
from moodmix.sources.responses import (
    CURRENT_FILTER,
    read_current_weather,
    read_user_profiles,
)
from moodmix.sources.store import Change, Store, Table
from moodmix.streaming.catalog import LiveCatalog
from moodmix.streaming.runner import StreamJob, split_batch, together
from moodmix.streaming.upserts import KeyedTable, LatestTable


def _get_latest_readings_with_date(readings: DataFrame) -> DataFrame:
    return weather.latest_readings(readings).withColumn(
        "local_date", date_of("local_ts")
    )


def _get_earliest_responses(matches: DataFrame) -> DataFrame:
    return first_per_key(
        matches, ["request_id"], ["is_unanswered", "fetched_ts", "payload_id"]
    )


def _aggregate_demand(counts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("n_requests", "n_users"))
    return counts.groupBy("window_start", "market", "window_date").agg(*totals)


NEWEST_READINGS = KeyedTable(
    Table("newest_readings", "local_date"), _get_latest_readings_with_date
)
ACCOUNTS = LatestTable("accounts", "user_id", ("fetched_ts", "payload_id"))
WEATHER_RESPONSES = Table("weather_responses", "fetch_date")
REQUEST_WEATHER = KeyedTable(
    Table("request_weather", "request_date"), _get_earliest_responses
)
SEEN_REQUESTS = Table("seen_requests", "request_date")
SEEN_USERS = Table("seen_users", "window_date")
DEMAND = KeyedTable(Table("request_demand", "window_date"), _aggregate_demand)

_MATCH_COLUMNS = ("request_id", "payload_id", "is_offline", "condition", "description")
_UNANSWERED = {
    "is_offline": True,
    "condition": rules.OFFLINE_WEATHER["condition"],
    "description": rules.OFFLINE_DESCRIPTION,
}


def stream_playlists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = rules.DEFAULT_SEED,
    name_template: str = rules.NAME_TEMPLATE,
    every: timedelta | None = None,
) -> DataFrame:
    """Generate playlists for incoming requests, processing each request exactly once.

    Each micro-batch uses all readings, sign-ins and tracks that have landed so far, so new data is
    picked up without a restart. Outcomes are final: a replayed request is deduplicated against its
    stored outcome, however late it arrives. The output tables match ``generate_playlists``.
    Returns one outcome per request, with its stored item count.
    """
    job = StreamJob(spark, "stream_playlists", output_dir, every)
    catalog = LiveCatalog(spark, input_dir)

    def build_headers(
        store: Store,
        new_requests: DataFrame,
        hourly_readings: DataFrame,
        sign_ins: DataFrame,
    ):
        table = NEWEST_READINGS.versions
        dates = table.partitions_of(
            new_requests.select(date_of("local_ts").alias("local_date")).dropna()
        )
        conditions = weather.join_current_conditions(
            new_requests, store.with_stored(table, hourly_readings, dates)
        )
        users = ACCOUNTS.find(store, new_requests, sign_ins)
        return playlists.materialize_headers(conditions, users, name_template)

    def process_batch(store: Store, batch: DataFrame) -> list[Change]:
        requests, readings, sign_ins = split_batch(
            batch, "request", "reading", "sign_in"
        )
        dated_requests = requests.withColumn(
            "request_date", date_of("requested_ts")
        ).distinct()
        new_requests = materialize(
            store.without_stored(OUTCOMES, dated_requests, "request_id")
        )
        hourly_readings = _get_latest_readings_with_date(readings)
        changes = [
            NEWEST_READINGS.upsert(hourly_readings),
            ACCOUNTS.upsert(ACCOUNTS.resolve(sign_ins)),
        ]
        if store.has(OUTCOMES) and new_requests.isEmpty():
            return changes
        headers_task = partial(
            build_headers, store, new_requests, hourly_readings, sign_ins
        )
        headers, pools = run_concurrently(spark, [headers_task, catalog.pools])
        results = playlists.build_results_from_pools(
            headers, pools, col("seed_genres"), seed
        )
        return changes + append_playlists(results)

    requests = job.open(input_dir, REQUESTS)
    readings = job.open(input_dir, READINGS, paced=False).select(
        *weather.HOUR_KEY, *weather.READING_ORDER, *weather.MOOD_MEASURES
    )
    sign_ins = read_user_profiles(job.open(input_dir, USER_PAYLOADS, paced=False))
    sign_ins = sign_ins.select("user_id", "account_id", *ACCOUNTS.order)
    job.run(
        together(request=requests, reading=readings, sign_in=sign_ins), process_batch
    )
    item_counts = (
        job.store.read(ITEMS).groupBy("request_id").agg(count("*").alias("n_stored"))
    )
    outcomes = job.store.read(OUTCOMES).drop("request_date")
    return outcomes.join(item_counts, "request_id", "left").fillna({"n_stored": 0})


def stream_request_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    patience: timedelta = timedelta(seconds=60),
    every: timedelta | None = None,
) -> DataFrame:
    """Join each request to its first weather response fetched within the ``patience`` timeout.

    Returns one row per request. A stream-stream outer join would delay unmatched requests until the
    watermark passes, then evict them from state. Instead, unmatched requests are written as offline
    immediately, and both sides are stored by date so the later arrival can join to the earlier one.
    """
    job = StreamJob(spark, "stream_request_weather", output_dir, every)
    requests = job.open(input_dir, REQUESTS).selectExpr(
        "request_id", "requested_ts", "date(requested_ts) AS request_date"
    )
    payloads = job.open(input_dir, WEATHER_PAYLOADS).filter(
        f"{CURRENT_FILTER} AND request_id IS NOT NULL"
    )
    observations = weather.with_weather_labels(
        weather.profile_hours(read_current_weather(payloads))
    )
    responses = observations.selectExpr(
        *_MATCH_COLUMNS, "fetched_ts", "date(fetched_ts) AS fetch_date"
    )
    job.run(
        together(request=requests, response=responses),
        partial(_join_requests_to_responses, patience=patience),
    )
    return REQUEST_WEATHER.read(job.store).select(*_MATCH_COLUMNS)


def stream_request_demand(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: timedelta | None = None,
) -> DataFrame:
    """Count requests and distinct users per market over a one-hour sliding window.

    Returns one row per market and window. Windows slide every 15 minutes. Both counts are exact.
    """
    job = StreamJob(spark, "stream_request_demand", output_dir, every)
    requests = job.open(input_dir, REQUESTS).withColumn("market", market_or_default())
    job.run(
        requests.select("request_id", "user_id", "requested_ts", "market"),
        _update_demand_counts,
    )
    return DEMAND.read(job.store).drop("window_date")


def _join_requests_to_responses(
    store: Store, batch: DataFrame, patience: timedelta
) -> list[Change]:
    """Join new requests to all responses within the timeout, and new responses to stored requests."""

    def get_partitions_in_range(
        table: Table, df: DataFrame, ts_col: str, *offsets: timedelta
    ) -> list:
        dates = explode(dates_around(ts_col, *offsets)).alias(table.partition_by)
        return table.partitions_of(df.select(dates))

    def join_within_timeout(responses: DataFrame, requests: DataFrame) -> DataFrame:
        requested_ts = col("requested_ts")
        joined = join_lookup(responses, requests.distinct(), ["request_id"], "inner")
        return joined.filter(
            col("fetched_ts").between(
                requested_ts, requested_ts + interval_literal(patience)
            )
        )

    requests, responses = split_batch(batch, "request", "response")
    fetch_dates = get_partitions_in_range(
        WEATHER_RESPONSES, requests, "requested_ts", timedelta(), patience
    )
    matches = join_within_timeout(
        store.with_stored(WEATHER_RESPONSES, responses, fetch_dates), requests
    )
    if store.has(request_table := REQUEST_WEATHER.versions):
        request_dates = get_partitions_in_range(
            request_table, responses, "fetched_ts", patience, timedelta()
        )
        stored_requests = store.read(request_table, request_dates).select(
            *requests.columns
        )
        matches = matches.unionByName(join_within_timeout(responses, stored_requests))
    versions = (
        matches.unionByName(requests, allowMissingColumns=True)
        .fillna(_UNANSWERED)
        .withColumn("is_unanswered", isnull("payload_id"))
        .drop("fetch_date")
    )
    return [
        WEATHER_RESPONSES.append(responses, fold=DataFrame.distinct),
        REQUEST_WEATHER.upsert(_get_earliest_responses(versions)),
    ]


def _update_demand_counts(store: Store, requests: DataFrame) -> list[Change]:
    """Increment each window's counts with new requests and users not yet seen in that window."""
    dated_requests = requests.distinct().withColumn(
        "request_date", date_of("requested_ts")
    )
    new_requests = materialize(
        store.without_stored(SEEN_REQUESTS, dated_requests, "request_id")
    )
    window_start = window("requested_ts", "1 hour", "15 minutes")["start"].alias(
        "window_start"
    )
    windowed = new_requests.select(window_start, "market", "user_id")
    windowed = windowed.withColumn("window_date", date_of("window_start"))
    users = windowed.filter("user_id IS NOT NULL").distinct()
    users = materialize(store.without_stored(SEEN_USERS, users, *users.columns))
    increments = windowed.selectExpr(
        "*", "1L AS n_requests", "0L AS n_users"
    ).unionByName(users.selectExpr("*", "0L AS n_requests", "1L AS n_users"))
    return [
        SEEN_REQUESTS.append(new_requests.select("request_id", "request_date")),
        SEEN_USERS.append(users),
        DEMAND.upsert(_aggregate_demand(increments)),
    ]


JOBS = (stream_playlists, stream_request_weather, stream_request_demand)
