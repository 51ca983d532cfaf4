"""Jobs that parse raw API responses into typed tables. A bad response never fails a job."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from moodmix.functions.clock import date_of
from moodmix.functions.lists import format_list
from moodmix.operators.playlists import get_latest_user_profiles
from moodmix.scratch import materialize
from moodmix.sources import responses
from moodmix.sources.bodies import parse_bodies
from moodmix.sources.inputs import (
    PAYLOADS_BY_SOURCE,
    SEARCH_PAYLOADS,
    TRACK_PAYLOADS,
    USER_PAYLOADS,
    WEATHER_PAYLOADS,
)
from moodmix.sources.store import Store, Table

FORECAST_HOURS = Table("forecast_hours", "fetch_date", gathered_early=True)
FORECAST_DAYS = Table("forecast_days", "fetch_date", gathered_early=True)
SEARCH_HITS = Table("search_hits")
TRACK_LOOKUPS = Table("track_lookups")
USERS = Table("users")
QUARANTINE = Table("quarantine", "source")

_USER_COLUMNS = ("user_id", "account_id", "display_name", "is_guest")
# Maps each table to its response body schema and the reader that flattens responses into rows.
_READERS = {
    FORECAST_HOURS: (responses.HOURLY_BODY_SCHEMA, responses.read_hourly_weather),
    FORECAST_DAYS: (responses.DAILY_BODY_SCHEMA, responses.read_daily_forecast),
    SEARCH_HITS: (responses.SEARCH_BODY_SCHEMA, responses.read_search_hits),
    TRACK_LOOKUPS: (responses.TRACK_BODY_SCHEMA, responses.read_tracks),
}


def load_hourly_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten current and hourly weather responses into a typed table partitioned by fetch date.

    Returns one row per response and position in its time array. ``forecast_ts`` is null if the
    timestamp cannot be parsed, and ``is_complete`` is false where a value array is too short.
    Already loaded responses are skipped; rejected ones go to a separate rejects table.
    """
    payloads = WEATHER_PAYLOADS.read(
        spark, input_dir, responses.CURRENT_OR_HOURLY_FILTER
    )
    columns = (
        "payload_id",
        "position",
        "location_id",
        "fetched_ts",
        "time_text",
        "forecast_ts",
        "temperature",
        "wind_speed",
        "weather_code",
        "is_complete",
    )
    store = Store(spark, output_dir)
    return _load_incremental(store, FORECAST_HOURS, payloads, columns)


def load_daily_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten daily weather responses into a typed table partitioned by fetch date.

    Returns one row per response and position in its date array, with the weather condition.
    ``forecast_date`` is null if the date cannot be parsed. Already loaded responses are skipped;
    rejected ones go to a separate rejects table.
    """
    payloads = WEATHER_PAYLOADS.read(spark, input_dir, responses.DAILY_FILTER)
    columns = (
        "payload_id",
        "position",
        "location_id",
        "fetched_ts",
        "date_text",
        "forecast_date",
        "temp_max",
        "temp_min",
        "weather_code",
        "condition",
    )
    store = Store(spark, output_dir)
    return _load_incremental(store, FORECAST_DAYS, payloads, columns)


def load_search_hits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten search responses into a table of hits, preserving the music service's ranking.

    Returns one row per response and ``hit_rank``. Hits without a URI are dropped, leaving gaps in
    the ranks. Already loaded responses are skipped; rejected ones go to a separate rejects table.
    """
    payloads = SEARCH_PAYLOADS.read(spark, input_dir)
    columns = ("payload_id", "hit_rank", "request_id", "call_no", "market", "uri")
    store = Store(spark, output_dir)
    return _load_incremental(store, SEARCH_HITS, payloads, columns)


def load_track_lookups(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the music service's track lookup responses into a table of track metadata.

    Returns one row per response and position. Artists and images are stored as ordered arrays and
    formatted as strings in the result. Already loaded responses are skipped; rejected ones go to a
    separate rejects table.
    """
    payloads = TRACK_PAYLOADS.read(spark, input_dir)
    columns = ("payload_id", "position", "uri", "title", "artists", "image_urls")
    store = Store(spark, output_dir)
    lookups = _load_incremental(store, TRACK_LOOKUPS, payloads, columns)
    return lookups.withColumns(
        {name: format_list(name) for name in ("artists", "image_urls")}
    )


def identify_users(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one row per user, with the account and display name from their latest sign-in.

    If that sign-in failed, the user is a guest without an account. Existing rows are retained
    until a later sign-in replaces them.
    """
    store = Store(spark, output_dir)
    sign_ins = responses.read_user_profiles(USER_PAYLOADS.read(spark, input_dir))
    users = get_latest_user_profiles(
        store.with_stored(USERS, sign_ins.drop("http_status"))
    )
    return store.publish(USERS, users).select(*_USER_COLUMNS)


def rejected_payloads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid responses from all four sources for inspection.

    Returns one row per source and response, with the rejection ``reason``: no response, an HTTP
    error, or a body that is not a single JSON object. The table is partitioned by source and also
    stores the raw bodies.
    """
    quarantined_df = Store(spark, output_dir).publish(
        QUARANTINE, read_rejected_calls(spark, input_dir)
    )
    return quarantined_df.drop("body")


def read_api_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the responses from all four sources into one call log, including duplicates."""
    return responses.read_calls(
        {
            source: table.read(spark, input_dir)
            for source, table in PAYLOADS_BY_SOURCE.items()
        }
    )


def read_rejected_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return rejected responses, deduplicated by source and payload ID."""
    rejected_df = read_api_calls(spark, input_dir).filter("reason IS NOT NULL")
    return rejected_df.dropDuplicates(["source", "payload_id"])


def read_known_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest profile for each user who has signed in."""
    sign_ins = responses.read_user_profiles(USER_PAYLOADS.read(spark, input_dir))
    return get_latest_user_profiles(sign_ins).select(*_USER_COLUMNS)


def get_rejects_table(table: Table) -> Table:
    """Return the table that holds responses rejected while loading ``table``."""
    return replace(table, name=f"{table.name}_rejected")


def parse_new_payloads(
    store: Store, table: Table, payloads: DataFrame, body_schema: str
) -> tuple[DataFrame, DataFrame]:
    """Return the new ``payloads`` as valid and rejected DataFrames, repartitioned for ``table``.

    Already processed responses are filtered out first, and the rest are parsed once. Only rejected
    rows retain their raw body.
    """
    dated_df = payloads.withColumn("fetch_date", date_of("fetched_ts"))
    new_df = dated_df.dropDuplicates(["payload_id"])
    for target_table in (table, get_rejects_table(table)):
        new_df = store.without_stored(
            target_table, new_df, "payload_id", is_unique=False
        )
    parsed_df = parse_bodies(table.gather(new_df), body_schema)
    parsed_df = materialize(
        parsed_df.withColumn("body", expr("nvl2(reason, body, NULL)"))
    )
    return parsed_df.filter("reason IS NULL"), parsed_df.filter(
        "reason IS NOT NULL"
    ).drop("doc")


def _load_incremental(
    store: Store, table: Table, payloads: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Append rows from new payloads, store rejects separately, and return the updated table."""
    body_schema, flatten = _READERS[table]
    valid_df, rejected_df = parse_new_payloads(store, table, payloads, body_schema)
    flattened_df = flatten(valid_df).select(*columns, "fetch_date")
    store.commit(
        table.append(flattened_df), get_rejects_table(table).append(rejected_df)
    )
    return store.read(table).select(*columns)


JOBS = (
    load_hourly_forecast,
    load_daily_forecast,
    load_search_hits,
    load_track_lookups,
    identify_users,
    rejected_payloads,
)
