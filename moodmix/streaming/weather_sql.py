"""DuckDB SQL over the input tables for the expected final output of the streams in ``weather``."""

from moodmix.plans.loading_sql import CONDITION, FORECAST_HOURS
from moodmix.plans.weather_sql import (
    LATEST_READINGS,
    READING_PROFILES,
    build_profile_query_with_fallback,
)

STREAM_MOOD_PROFILES = f"""
SELECT payload_id, position, location_id, forecast_ts, is_offline, mood, target_valence,
       target_energy, target_tempo, target_acousticness, seed_genres
FROM ({build_profile_query_with_fallback(FORECAST_HOURS, "forecast_ts", "is_complete")})
WHERE forecast_ts IS NOT NULL"""

STREAM_LIVE_WEATHER = f"""
SELECT location_id, reading_id, local_ts, temperature, wind_speed, mood, seed_genres
FROM ({READING_PROFILES}) WHERE temperature + wind_speed IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id ORDER BY local_ts DESC, fetched_ts DESC, reading_id DESC) = 1"""

STREAM_CONDITION_CHANGES = f"""
SELECT location_id, local_ts, condition, lag(local_ts) OVER w AS previous_ts,
       lag(condition) OVER w AS previous_condition
FROM (SELECT *, {CONDITION} AS condition FROM ({LATEST_READINGS}) WHERE weather_code IS NOT NULL)
WINDOW w AS (PARTITION BY location_id ORDER BY local_ts)
QUALIFY condition <> previous_condition"""
