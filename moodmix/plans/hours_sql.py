"""DuckDB SQL equivalents of the jobs in ``hours``, run against the input tables."""

from moodmix.plans.forecasts_sql import UPSERT_HOURLY_FORECAST
from moodmix.plans.weather_sql import (
    LATEST_READINGS,
    REQUESTS,
    build_profile_query_with_fallback,
)

STORE_HOURLY_WEATHER = f"""
SELECT location_id, local_ts, origin, temperature, wind_speed, weather_code
FROM (SELECT *, 'reading' AS origin FROM ({LATEST_READINGS})
      UNION ALL BY NAME
      SELECT *, forecast_ts AS local_ts, 'forecast' AS origin FROM ({UPSERT_HOURLY_FORECAST}))
WHERE temperature IS NOT NULL AND wind_speed IS NOT NULL AND minute(local_ts) = 0
QUALIFY row_number() OVER (PARTITION BY location_id, local_ts ORDER BY origin = 'forecast') = 1"""

BEST_KNOWN_PROFILES = build_profile_query_with_fallback(f"""
SELECT request_id, r.local_ts, origin, temperature, wind_speed, weather_code
FROM ({REQUESTS}) r LEFT JOIN ({STORE_HOURLY_WEATHER}) w
  ON w.location_id = r.location_id AND w.local_ts = date_trunc('hour', r.local_ts)""")

BEST_KNOWN_CONDITIONS = f"""
SELECT request_id, origin, is_offline, temperature, wind_speed, mood, description
FROM ({BEST_KNOWN_PROFILES})"""
