"""DuckDB SQL over the input tables for the expected final output of the streams in ``requests``."""

from moodmix.plans.playlists_sql import WEATHER_MOOD_RESULTS
from moodmix.plans.weather_sql import CURRENT_OBSERVATIONS, REQUESTS

STREAM_PLAYLISTS = f"""
SELECT request_id, user_id, mood, status, message, n_tracks,
       if(status = 'created', n_tracks, 0)::BIGINT AS n_stored
FROM ({WEATHER_MOOD_RESULTS})"""

STREAM_REQUEST_WEATHER = f"""
SELECT r.request_id, payload_id, coalesce(is_offline, true) AS is_offline,
       coalesce(condition, 'Neutral') AS condition,
       coalesce(description, 'Offline Mode') AS description
FROM ({REQUESTS}) r LEFT JOIN ({CURRENT_OBSERVATIONS}) w
  ON w.request_id = r.request_id
 AND fetched_ts BETWEEN requested_ts AND requested_ts + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY fetched_ts, payload_id) = 1"""

STREAM_REQUEST_DEMAND = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, requested_ts) - to_minutes(back) AS window_start, market,
       count(*) AS n_requests, count(DISTINCT user_id) AS n_users
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({REQUESTS})) GROUP BY 1, 2"""
