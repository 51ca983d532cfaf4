"""Jobs on observed weather: conditions, moods and profiles, per reading, hour and request."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from moodmix.operators import climate, weather
from moodmix.operators.borrowing import fill_gaps
from moodmix.operators.pruning import Reach
from moodmix.plans.hours import load_available_readings
from moodmix.sources import responses
from moodmix.sources.inputs import LOCATIONS, READINGS, REQUESTS, WEATHER_PAYLOADS
from moodmix.sources.store import Store, Table

FILLED_HOURS = Table("filled_hours")

_RECORD = ("is_offline", "condition", "temperature", "wind_speed", "local_hour")


def latest_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate readings by location and hour, keeping the most recently fetched.

    The whole row is kept, so its nulls are never filled from older readings. The repeated hour at
    the end of daylight saving time is treated as a single hour.
    """
    return hourly_weather(spark, input_dir, weather.ALL_MEASURES)


def classify_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the condition, daypart and mood of each distinct reading."""
    return _load_reading_profiles(spark, input_dir).select(
        "reading_id", "condition", "daypart", "mood"
    )


def audio_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the four audio feature targets for each distinct reading.

    The offline fallback is not applied: a null wind speed is treated as calm and a null
    temperature as mild.
    """
    return _load_reading_profiles(spark, input_dir).select(
        "reading_id", *weather.TARGET_COLUMNS
    )


def seed_genres(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ordered, comma-separated genres to search for each distinct reading."""
    return _load_reading_profiles(spark, input_dir).select(
        "reading_id", "mood", "seed_genres"
    )


def current_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each current-weather response into a weather card for the hour of the API call.

    One row per response. Responses that are rejected or have no values for that hour fall back to
    the offline defaults.
    """
    payloads = WEATHER_PAYLOADS.read(spark, input_dir, responses.CURRENT_FILTER)
    observations = responses.read_current_weather(payloads).dropDuplicates(
        ["payload_id"]
    )
    return weather.with_weather_labels(weather.profile_hours(observations)).select(
        "payload_id", "location_id", *_RECORD, "description", "headline", "caption"
    )


def current_conditions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the weather and mood for each request.

    One row per request, using the latest reading for its location and local hour, regardless of
    when it was fetched. Requests without a usable reading fall back to the offline defaults.
    """
    conditions = load_request_conditions(spark, input_dir)
    return conditions.select("request_id", *_RECORD, "mood", "description")


def weather_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format the weather card text for each request: description, headline and caption."""
    conditions = load_request_conditions(spark, input_dir)
    return conditions.select("request_id", "description", "headline", "caption")


def last_known_weather(
    spark: SparkSession, input_dir: str, *, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Look up the point-in-time weather for each request, ignoring later corrections.

    One row per request: the usable reading with the latest local time within ``max_age``, among
    those fetched by the request time. If none matches, ``reading_id`` is null and the offline
    defaults apply.
    """
    requests = REQUESTS.read(spark, input_dir)
    readings = READINGS.read_dated(spark, input_dir)
    return weather.join_last_known_weather(requests, readings, max_age).select(
        "request_id", "reading_id", "temperature", "wind_speed", "mood"
    )


def daily_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate hourly weather into a daily high, low and condition per location.

    The condition comes from the day's highest weather code. Superseded readings are excluded.
    ``n_hours`` shows how complete a day is.
    """
    return weather.summarize_daily_weather(hourly_weather(spark, input_dir))


def mood_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count hours and locations per mood, by country and overall, for sizing candidate pools.

    Offline hours are excluded. ``share`` sums to 1 within a country. Total rows use the country
    ``ALL``, and locations without a country are grouped under ``unknown``.
    """
    locations = LOCATIONS.read(spark, input_dir)
    return climate.mood_distribution(_load_online_profiles(spark, input_dir), locations)


def mood_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how long each mood lasts, which indicates how long a playlist stays relevant.

    One row per location and run of consecutive hours with the same mood. A missing or offline hour
    ends a run.
    """
    return climate.mood_spells(_load_online_profiles(spark, input_dir))


def mood_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute hour-to-hour mood transition probabilities so playlists can be precomputed.

    One row per observed pair of moods. Transitions never span a missing or offline hour.
    """
    return climate.mood_transitions(_load_online_profiles(spark, input_dir))


def moods_by_utc_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count locations per mood and UTC hour as a measure of service load.

    Offline hours and locations without a valid time zone are excluded. Local times that are
    ambiguous or nonexistent due to a DST transition use the offset from before the transition.
    """
    locations = LOCATIONS.read(spark, input_dir)
    return climate.moods_by_utc_hour(_load_online_profiles(spark, input_dir), locations)


def weather_gaps(
    spark: SparkSession,
    input_dir: str,
    *,
    start: datetime = datetime(2024, 10, 21),
    hours: int = 14 * 24,
) -> DataFrame:
    """Find gaps in the weather feed that would trigger the offline fallback.

    One row per listed location and run of hours without usable weather in the period. ``n_missing``
    counts the hours of a run that have no reading at all.
    """
    locations = LOCATIONS.read(spark, input_dir)
    readings = READINGS.read(spark, input_dir)
    return climate.weather_gaps(locations, readings, start, hours)


def fill_weather_gaps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: datetime = datetime(2024, 10, 21),
    hours: int = 14 * 24,
    reach_km: float = 50.0,
) -> DataFrame:
    """Impute the hours in ``weather_gaps`` from the nearest location and publish the result.

    One row per location and gap hour, with the source location and its great-circle distance. If
    no location within ``reach_km`` has usable weather for that hour, the offline defaults apply.
    """
    gaps = weather_gaps(spark, input_dir, start=start, hours=hours)
    locations = LOCATIONS.read(spark, input_dir)
    hourly = hourly_weather(spark, input_dir)
    filled = fill_gaps(gaps, locations, hourly, reach_km).select(
        *weather.HOUR_KEY,
        "source_location_id",
        "distance_km",
        "temperature",
        "wind_speed",
        "mood",
    )
    return Store(spark, output_dir).publish(FILLED_HOURS, filled)


def approx_weather_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles to check whether the fixed cold and wind thresholds suit each location.

    One row per location and measure, with the approximate 5th, 50th and 95th percentiles of all its
    readings and the exact count of readings beyond the threshold.
    """
    return climate.weather_quantiles(READINGS.read_distinct(spark, input_dir))


def hourly_weather(
    spark: SparkSession, input_dir: str, measures: Sequence[str] = weather.MOOD_MEASURES
) -> DataFrame:
    """Return the latest ``measures`` for each location and hour."""
    readings, is_deduplicated = load_available_readings(spark, input_dir)
    if is_deduplicated:
        return readings.select(*weather.HOUR_KEY, "reading_id", "fetched_ts", *measures)
    return weather.latest_readings(readings, measures)


def load_request_conditions(
    spark: SparkSession, input_dir: str, requests: DataFrame | None = None
) -> DataFrame:
    """Join each distinct request to its weather and mood profile.

    Reads all requests from ``input_dir`` if ``requests`` is not provided.
    """
    requests = REQUESTS.read(spark, input_dir) if requests is None else requests
    readings, is_deduplicated = load_available_readings(spark, input_dir)
    if is_deduplicated:
        hourly = (
            Reach.of(requests)
            .prune(readings)
            .select(*weather.HOUR_KEY, *weather.MOOD_MEASURES)
        )
        return weather.join_hourly_conditions(requests, hourly)
    return weather.join_current_conditions(requests, readings)


def _load_reading_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return weather.with_mood_profile(
        weather.with_condition_and_hour(READINGS.read_distinct(spark, input_dir))
    )


def _load_online_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    usable_readings = hourly_weather(spark, input_dir).filter(weather.IS_MEASURED)
    return weather.with_mood_profile(weather.with_condition_and_hour(usable_readings))


JOBS = (
    latest_readings,
    classify_weather,
    audio_targets,
    seed_genres,
    current_weather,
    current_conditions,
    weather_labels,
    last_known_weather,
    daily_summary,
    mood_distribution,
    mood_spells,
    mood_transitions,
    moods_by_utc_hour,
    weather_gaps,
    fill_weather_gaps,
    approx_weather_quantiles,
)
