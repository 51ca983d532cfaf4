"""Streaming jobs for weather responses and readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import collect_set, expr, lag

from moodmix.functions.clock import date_of
from moodmix.functions.mood import classify_condition
from moodmix.operators import weather
from moodmix.operators.ranking import last_per_key
from moodmix.plans.loading import parse_new_payloads, get_rejects_table
from moodmix.scratch import materialize
from moodmix.sources.inputs import READINGS, WEATHER_PAYLOADS
from moodmix.sources.responses import (
    HOURLY_BODY_SCHEMA,
    CURRENT_OR_HOURLY_FILTER,
    read_hourly_weather,
)
from moodmix.sources.store import Change, Store, Table
from moodmix.streaming.runner import StreamJob
from moodmix.streaming.upserts import KeyedTable, LatestTable, ChangelogTable


def _get_latest_weather_codes(readings: DataFrame) -> DataFrame:
    hours = weather.latest_readings(readings, ["weather_code"])
    return hours.withColumn("local_date", date_of("local_ts"))


FORECAST_PROFILES = Table("forecast_profiles", "fetch_date", gathered_early=True)
REJECTED_FORECASTS = get_rejects_table(FORECAST_PROFILES)
LIVE_BOARD = LatestTable(
    "live_board", "location_id", ("local_ts", *weather.READING_ORDER)
)
HOURLY_CODES = KeyedTable(
    Table("hourly_codes", "local_date"), _get_latest_weather_codes
)
CODED_DATES = KeyedTable(
    Table("coded_dates"), lambda df: last_per_key(df, ["location_id"], ["version"])
)
CONDITION_CHANGES = ChangelogTable(Table("condition_changes", "local_date"))

_DAY = ["location_id", "local_date"]


def stream_mood_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: timedelta | None = None,
) -> DataFrame:
    """Append a mood profile for every forecast hour in each incoming weather response.

    Rejected responses are quarantined. Duplicates share the original's fetch date, so deduplication
    scans only those date partitions. The stream is stateless, and each response is processed once
    however late it or its duplicate arrives.
    """
    job = StreamJob(spark, "stream_mood_profiles", output_dir, every)
    job.run(
        job.open(input_dir, WEATHER_PAYLOADS).filter(CURRENT_OR_HOURLY_FILTER),
        _append_forecast_profiles,
    )
    return job.store.read(FORECAST_PROFILES).drop("fetch_date")


def stream_live_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain each location's current weather, mood and genres from the readings stream.

    The state is one valid reading per location. A correction to an earlier hour never replaces
    it.
    """
    job = StreamJob(spark, "stream_live_weather", output_dir, every)
    valid_readings = (
        job.open(input_dir, READINGS)
        .filter(weather.IS_MEASURED)
        .select(*weather.HOUR_KEY, *weather.READING_ORDER, *weather.MOOD_MEASURES)
    )
    output_columns = (
        "reading_id",
        "local_ts",
        "temperature",
        "wind_speed",
        "mood",
        "seed_genres",
    )
    live_weather = weather.with_mood_profile(
        weather.with_condition_and_hour(LIVE_BOARD.resolve(valid_readings))
    )
    live_weather = live_weather.select("location_id", *output_columns, "fetched_ts")
    job.run(live_weather, lambda store, updates: [LIVE_BOARD.upsert(updates)], "update")
    return LIVE_BOARD.read(job.store).drop("fetched_ts")


def stream_condition_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: timedelta | None = None,
) -> DataFrame:
    """Detect weather condition changes per location, as a signal to refresh the music.

    Returns one row per change, with the previous hour that has a weather code, however old. Late
    or corrected readings can add, update or retract changes.
    """
    job = StreamJob(spark, "stream_condition_changes", output_dir, every)
    codes = job.open(input_dir, READINGS).select(
        *weather.HOUR_KEY, *weather.READING_ORDER, "weather_code"
    )
    job.run(codes, _update_condition_changes)
    return CONDITION_CHANGES.read(job.store).drop("local_date")


def _append_forecast_profiles(store: Store, payloads: DataFrame) -> list[Change]:
    valid, rejected = parse_new_payloads(
        store, FORECAST_PROFILES, payloads, HOURLY_BODY_SCHEMA
    )
    hours = read_hourly_weather(valid).filter("forecast_ts IS NOT NULL")
    profiles = weather.profile_hours(hours, "forecast_ts")
    columns = (
        "payload_id",
        "position",
        "location_id",
        "forecast_ts",
        *weather.PROFILE_COLUMNS,
    )
    return [
        FORECAST_PROFILES.append(profiles.select(*columns, "fetch_date")),
        REJECTED_FORECASTS.append(rejected),
    ]


def _update_condition_changes(store: Store, readings: DataFrame) -> list[Change]:
    """Compute condition changes around the affected dates, before and after applying ``readings``.

    Only the difference is written. Besides the affected dates, this reads each location's nearest
    other dates with a weather code, however distant, using ``CODED_DATES`` as an index.
    """

    def read_stored_codes(location_dates: DataFrame) -> DataFrame:
        dates = HOURLY_CODES.versions.partitions_of(location_dates)
        versions = store.with_stored(HOURLY_CODES.versions, incoming.limit(0), dates)
        return materialize(
            _get_latest_weather_codes(versions.join(location_dates, _DAY, "left_semi"))
        )

    incoming = materialize(_get_latest_weather_codes(readings))
    before = read_stored_codes(incoming.select(*_DAY).distinct())
    after = materialize(_get_latest_weather_codes(incoming.unionByName(before)))
    date_index = materialize(_build_location_date_index(store, after))
    adjacent_codes = read_stored_codes(
        date_index.selectExpr("location_id", "explode(nearest) AS local_date")
    )
    index_updates = date_index.filter("has_changed").select(
        "location_id", "version", "dates"
    )
    return [
        HOURLY_CODES.upsert(incoming),
        CODED_DATES.upsert(index_updates),
        CONDITION_CHANGES.revise(
            *(
                _detect_condition_changes(hours.unionByName(adjacent_codes))
                for hours in (before, after)
            )
        ),
    ]


def _build_location_date_index(store: Store, hours: DataFrame) -> DataFrame:
    """Return each location's ``dates`` that have a weather code once ``hours`` is applied.

    ``nearest`` lists the closest unaffected dates with a code on either side of each affected date.
    """
    affected_dates = hours.groupBy("location_id").agg(
        collect_set("local_date").alias("touched"),
        expr(
            "collect_set(local_date) FILTER (WHERE weather_code IS NOT NULL) AS coded"
        ),
    )
    stored_index = affected_dates.selectExpr(
        "location_id", "0L AS version", "coded AS dates"
    ).limit(0)
    if store.has(CODED_DATES.versions):
        stored_index = CODED_DATES.read(store)
    adjacent_dates_sql = """day -> array(array_max(filter(others, other -> other < day)),
                                  array_min(filter(others, other -> other > day)))"""
    return (
        affected_dates.join(stored_index, "location_id", "left")
        .withColumn("others", expr("array_except(coalesce(dates, array()), touched)"))
        .withColumn("updated", expr("sort_array(concat(others, coded))"))
        .selectExpr(
            "location_id",
            "coalesce(version + 1, 0) AS version",
            "updated IS DISTINCT FROM dates AS has_changed",
            "updated AS dates",
            f"array_except(flatten(transform(touched, {adjacent_dates_sql})), array(NULL)) AS nearest",
        )
    )


def _detect_condition_changes(hours: DataFrame) -> DataFrame:
    """Return the hours whose condition differs from the previous one, ignoring null weather codes.

    Expects one row per location and hour.
    """
    location_window = Window.partitionBy("location_id").orderBy("local_ts")
    return (
        hours.filter("weather_code IS NOT NULL")
        .withColumn("condition", classify_condition())
        .select(
            *weather.HOUR_KEY,
            "condition",
            lag("local_ts").over(location_window).alias("previous_ts"),
            lag("condition").over(location_window).alias("previous_condition"),
            "local_date",
        )
        .filter("condition != previous_condition")
    )


JOBS = (stream_mood_profiles, stream_live_weather, stream_condition_changes)
