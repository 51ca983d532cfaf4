"""DuckDB reference query over the input tables for the job in ``erasure``."""

from moodmix.plans.loading_sql import IDENTIFY_USERS

ERASE_USERS = f"""
WITH guests AS (SELECT user_id FROM ({IDENTIFY_USERS}) WHERE is_guest),
theirs AS (SELECT request_id FROM playlist_requests WHERE user_id IN (FROM guests)),
judged(table_name, id, ts, is_erased) AS (
    SELECT 'user_payloads', payload_id, fetched_ts, user_id IN (FROM guests) FROM user_payloads
    UNION SELECT 'playlist_requests', request_id, requested_ts, user_id IN (FROM guests)
          FROM playlist_requests
    UNION SELECT 'saved_playlists', playlist_id, created_ts, user_id IN (FROM guests)
          FROM saved_playlists
    UNION SELECT 'session_events', event_id, event_ts, user_id IN (FROM guests) FROM session_events
    UNION SELECT 'search_payloads', payload_id, fetched_ts, request_id IN (FROM theirs)
          FROM search_payloads
    UNION SELECT 'weather_payloads', payload_id, fetched_ts, request_id IN (FROM theirs)
          FROM weather_payloads
)
SELECT table_name, ts::DATE AS row_date, count(*) FILTER (WHERE is_erased) AS n_erased,
       count(*) - n_erased AS n_left
FROM judged GROUP BY 1, 2"""
