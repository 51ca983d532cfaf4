"""Transform weather readings and responses into observations, moods and mood profiles.

The row-wise steps compose in this order: ``with_condition_and_hour``, optionally
``apply_offline_fallback``, then ``with_mood_profile`` and ``with_weather_labels``. None of them
shuffles, so they also run on streams.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from moodmix import rules
from moodmix.functions import labels, mood
from moodmix.functions.clock import (
    HOUR,
    MICROSECOND,
    date_of,
    interval_literal,
    time_bucket_index,
    start_of_hour,
)
from moodmix.functions.expressions import to_sql
from moodmix.operators.joins import join_lookup
from moodmix.operators.ordered import latest, with_running_measures
from moodmix.operators.pruning import Reach
from moodmix.operators.ranking import top_per_key
from moodmix.scratch import materialize, save_and_reload

HOUR_KEY = ["location_id", "local_ts"]
READING_ORDER = ["fetched_ts", "reading_id"]
MOOD_MEASURES = ("temperature", "wind_speed", "weather_code")
ALL_MEASURES = (*MOOD_MEASURES, "rain", "snowfall", "visibility")
TARGET_COLUMNS = (
    "target_valence",
    "target_energy",
    "target_tempo",
    "target_acousticness",
)
PROFILE_COLUMNS = ("is_offline", "mood", *TARGET_COLUMNS, "seed_genres")

IS_MEASURED = "temperature IS NOT NULL AND wind_speed IS NOT NULL"

# A (location, hour) key takes under 50 bytes, so this caps the broadcast at 50 MB.
MAX_BROADCAST_REQUESTS = 1_000_000

# Each time bucket contains at most 100 buckets of the next finer granularity.
_SEARCH_GRANULARITIES = (
    HOUR,
    *(timedelta(seconds=n) for n in (60, 1, 0.01, 0.0001)),
    MICROSECOND,
)


def with_condition_and_hour(
    weather: DataFrame, time_column: str = "local_ts"
) -> DataFrame:
    """Add ``condition`` from the weather code and ``local_hour`` from ``time_column``."""
    return weather.withColumns(
        {"condition": mood.classify_condition(), "local_hour": F.hour(time_column)}
    )


def apply_offline_fallback(observations: DataFrame) -> DataFrame:
    """Add ``is_offline``, and replace all weather values of invalid rows with the offline defaults.

    A row is invalid if temperature or wind speed is null, or if the optional ``is_complete`` column
    is false. A null weather code alone does not make it invalid.
    """
    is_valid = IS_MEASURED + (
        " AND is_complete" if "is_complete" in observations.columns else ""
    )
    replacements = {
        name: expr(f"if(is_offline, {to_sql(value)}, {name})")
        for name, value in rules.OFFLINE_WEATHER.items()
    }
    flagged = observations.withColumn("is_offline", expr(f"({is_valid}) IS NOT TRUE"))
    return flagged.withColumns(replacements)


def with_mood(observations: DataFrame) -> DataFrame:
    """Add the ``daypart`` and ``mood`` columns."""
    with_daypart = observations.withColumn("daypart", mood.assign_daypart())
    return with_daypart.withColumn("mood", mood.mood_label())


def with_mood_profile(observations: DataFrame) -> DataFrame:
    """Add the mood with its four audio targets, its ``seed_genres`` and the ``track_limit``."""
    return with_mood(observations).withColumns(
        {
            "target_valence": mood.target_valence(),
            "target_energy": mood.target_energy(),
            "target_tempo": mood.target_tempo(),
            "target_acousticness": mood.target_acousticness(),
            "seed_genres": mood.seed_genres(),
            "track_limit": lit(rules.PLAYLIST_SIZE),
        }
    )


def with_weather_labels(observations: DataFrame) -> DataFrame:
    """Add ``description``, ``headline`` and ``caption``. Call after ``apply_offline_fallback``."""
    measured_text = labels.weather_description("condition", "temperature", "wind_speed")
    description = when(col("is_offline"), rules.OFFLINE_DESCRIPTION).otherwise(
        measured_text
    )
    return observations.withColumns(
        {
            "description": description,
            "headline": labels.format_degrees("temperature"),
            "caption": labels.weather_caption("condition", "wind_speed"),
        }
    )


def profile_hours(weather: DataFrame, time_column: str = "local_ts") -> DataFrame:
    """Add the mood profile to raw weather rows; invalid rows get the offline profile."""
    return with_mood_profile(
        apply_offline_fallback(with_condition_and_hour(weather, time_column))
    )


def latest_readings(
    readings: DataFrame, measures: Sequence[str] = MOOD_MEASURES
) -> DataFrame:
    """Return the latest reading per location and hour, preserving any nulls in its ``measures``."""
    return _get_latest_per_hour(_key_readings_by_hour(readings, measures))


def summarize_daily_weather(hourly: DataFrame) -> DataFrame:
    """Compute the high, the low and the condition of the highest code per location and local day."""
    return (
        hourly.groupBy("location_id", date_of("local_ts").alias("local_date"))
        .agg(
            count("*").alias("n_hours"),
            F.max("temperature").alias("temp_max"),
            F.min("temperature").alias("temp_min"),
            F.max("weather_code").alias("weather_code"),
        )
        .withColumn("condition", mood.classify_condition())
    )


def coalesce_readings_and_forecasts(
    measured: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Return each hour's valid reading, or else its valid forecast, with the source in ``origin``."""
    sources = {"reading": measured, "forecast": forecast}
    readings, forecasts = (
        hours.filter(IS_MEASURED).select(
            *HOUR_KEY, struct(lit(origin).alias("origin"), *MOOD_MEASURES).alias(origin)
        )
        for origin, hours in sources.items()
    )
    joined = readings.join(forecasts, HOUR_KEY, "full")
    return joined.withColumn("best", coalesce(*sources)).select(*HOUR_KEY, "best.*")


def join_current_conditions(
    requests: DataFrame,
    readings: DataFrame,
    max_broadcast_requests: int = MAX_BROADCAST_REQUESTS,
) -> DataFrame:
    """Join each distinct request to the labelled weather and mood profile of its clock hour.

    Uses the hour's latest reading; earlier hours are not forward-filled. Readings far outnumber
    requests, so their scan is pruned by the requests' ``Reach``. They are then filtered to the
    requested hours: before any shuffle if the requests are small enough to broadcast, and
    otherwise after deduplicating to one row per location and hour.
    """
    bounds = Reach.of(requests)
    hourly_requests = _truncate_to_hour(requests)
    request_keys = hourly_requests.select(*HOUR_KEY)
    hours = _key_readings_by_hour(bounds.prune(readings), MOOD_MEASURES)
    if bounds.n_rows <= max_broadcast_requests:
        hourly = _get_latest_per_hour(
            hours.join(broadcast(request_keys), HOUR_KEY, "left_semi")
        )
    else:
        hourly = _get_latest_per_hour(hours).join(request_keys.distinct(), HOUR_KEY)
    return _with_weather(hourly_requests, hourly.drop(*READING_ORDER))


def join_hourly_conditions(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """Like ``join_current_conditions``, given one row per hour. A bucketed table is not shuffled."""
    hourly_requests = _truncate_to_hour(requests)
    # Including the date makes the keys' partitioning unusable for the join, so they are reshuffled
    # to match the table's buckets.
    request_keys = hourly_requests.select(*HOUR_KEY, date_of("local_ts")).distinct()
    return _with_weather(
        hourly_requests, hourly.join(request_keys, HOUR_KEY, "left_semi")
    )


def join_last_known_weather(
    requests: DataFrame, readings: DataFrame, max_age: timedelta = 3 * HOUR
) -> DataFrame:
    """Join each request to the latest valid reading that had been fetched by the request time.

    A direct join would cause a row explosion at hot locations. Instead, first find the local
    reading timestamp for each request, then union the requests with the fetches for that timestamp
    and take the last fetch before each request. Unmatched requests get the offline defaults.
    """
    valid_readings = (
        Reach.of(requests).looking_back(max_age).prune(readings).filter(IS_MEASURED)
    )
    request_times = materialize(
        _with_latest_reading_time(requests, valid_readings, max_age)
    )
    join_keys = ["location_id", "moment"]
    queries = request_times.filter("moment IS NOT NULL").selectExpr(
        *join_keys,
        "requested_ts AS at",
        "true AS is_request",
        "request_id AS id",
        "local_ts",
    )
    fetches = valid_readings.selectExpr(
        "location_id",
        "local_ts AS moment",
        "fetched_ts AS at",
        "false AS is_request",
        "reading_id AS id",
        f"struct(reading_id, {', '.join(MOOD_MEASURES)}) AS reading",
    )
    candidates = join_lookup(
        fetches, queries.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    timeline = queries.unionByName(
        candidates.dropDuplicates(["id"]), allowMissingColumns=True
    )
    matched = (
        with_running_measures(
            timeline,
            join_keys,
            ["at", "is_request", "id"],
            known=latest(col("reading")),
        )
        .filter("is_request")
        .selectExpr("id AS request_id", "local_ts", "known.*")
    )
    unmatched = request_times.filter("moment IS NULL").select("request_id", "local_ts")
    return profile_hours(matched.unionByName(unmatched, allowMissingColumns=True))


def _truncate_to_hour(requests: DataFrame) -> DataFrame:
    return requests.withColumn("local_ts", start_of_hour("local_ts"))


def _with_weather(hourly_requests: DataFrame, hourly: DataFrame) -> DataFrame:
    joined = join_lookup(
        hourly_requests.dropDuplicates(["request_id"]), hourly, HOUR_KEY
    )
    return with_weather_labels(profile_hours(joined))


def _key_readings_by_hour(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    hour = expr("window(local_ts, '1 hour').start AS local_ts")
    return readings.select("location_id", hour, "reading_id", "fetched_ts", *measures)


def _get_latest_per_hour(hours: DataFrame) -> DataFrame:
    latest_first = [desc(name) for name in READING_ORDER]
    return top_per_key(hours, HOUR_KEY, latest_first, 1, "recency").drop("recency")


def _with_latest_reading_time(
    requests: DataFrame, valid_readings: DataFrame, max_age: timedelta
) -> DataFrame:
    """Add ``moment``: the latest local time within ``max_age`` with a reading already fetched.

    Each request is first joined to per-minute aggregates of the hours in its lookback window. The
    match is in either the last earlier minute with a fetched reading or the request's own minute.
    If minutes contain several timestamps, those two are searched again by second, and so on, which
    bounds the join fan-out per request.
    """
    reading_times = save_and_reload(
        valid_readings.groupBy("location_id", col("local_ts").alias("moment")).agg(
            F.min("fetched_ts").alias("known_from")
        )
    )
    is_eligible = "moment BETWEEN oldest AND local_ts AND known_from <= requested_ts"
    request_times = requests.withColumn(
        "oldest", col("local_ts") - interval_literal(max_age)
    )
    search_buckets = sequence(
        time_bucket_index("oldest", HOUR), time_bucket_index("local_ts", HOUR)
    )
    for coarse, fine in pairwise(_SEARCH_GRANULARITIES):
        bucket_stats = reading_times.groupBy(
            "location_id",
            time_bucket_index("moment", coarse).alias("slot"),
            time_bucket_index("moment", fine),
        ).agg(
            F.max("moment").alias("moment"),
            F.min("known_from").alias("known_from"),
            count("*").alias("n_moments"),
        )
        exploded = request_times.withColumn("slot", explode_outer(search_buckets)).drop(
            "moment"
        )
        request_times = (
            join_lookup(exploded, bucket_stats, ["location_id", "slot"])
            .groupBy("request_id", "location_id", "requested_ts", "local_ts", "oldest")
            .agg(expr(f"max(moment) FILTER (WHERE {is_eligible}) AS moment"))
        )
        if bucket_stats.filter("n_moments > 1").isEmpty():
            break
        search_buckets = array(
            time_bucket_index("moment", fine), time_bucket_index("local_ts", fine)
        )
    return request_times.drop("oldest")
