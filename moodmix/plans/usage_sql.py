"""DuckDB SQL reference queries for the ``usage`` jobs, run against the input tables."""

from moodmix.plans.loading_sql import ALL_CALLS
from moodmix.plans.playlists_sql import WEATHER_MOOD_RESULTS
from moodmix.plans.weather_sql import REQUEST_CONDITIONS, REQUESTS

DEBOUNCE_REQUESTS = f"""
WITH RECURSIVE presses AS MATERIALIZED (
    SELECT request_id, user_id, requested_ts,
           row_number() OVER (PARTITION BY user_id ORDER BY requested_ts, request_id) AS n
    FROM ({REQUESTS})
), walk(request_id, user_id, n, served_by, busy_since) AS (
    SELECT request_id, user_id, n, request_id, requested_ts
    FROM presses WHERE n = 1 OR user_id IS NULL
    UNION ALL
    SELECT p.request_id, p.user_id, p.n,
           if(requested_ts >= busy_since + INTERVAL 10 SECOND, p.request_id, served_by),
           if(requested_ts >= busy_since + INTERVAL 10 SECOND, requested_ts, busy_since)
    FROM walk w JOIN presses p ON p.user_id = w.user_id AND p.n = w.n + 1
)
SELECT request_id, user_id, served_by = request_id AS is_accepted, served_by FROM walk"""

USER_EVENTS = "SELECT DISTINCT * FROM session_events WHERE user_id IS NOT NULL"

SCREENS = f"""
SELECT user_id, event_id, event_ts,
       CASE WHEN event_type <> 'reset' THEN weather END AS weather,
       CASE WHEN event_type = 'create_ok' THEN summary END AS summary,
       CASE WHEN event_type = 'create_ok' THEN preview END AS preview
FROM ({USER_EVENTS}) WHERE event_type IN ('create_ok', 'create_failed', 'reset')"""

EVENTS_WITH_LAST_SCREEN = f"""
SELECT event_id, user_id, event_type,
       last_value(CASE WHEN event_type IN ('create_ok', 'create_failed', 'reset')
                       THEN event_id END IGNORE NULLS)
           OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS set_by
FROM ({USER_EVENTS})"""

SESSION_STATE_HISTORY = f"""
SELECT t.event_id, t.user_id, weather, summary, coalesce(len(preview), 0)::INTEGER AS n_preview,
       CASE WHEN event_type = 'open_preview' AND n_preview = 0 THEN 'Generate first!' END AS message
FROM ({EVENTS_WITH_LAST_SCREEN}) t LEFT JOIN ({SCREENS}) s ON s.event_id = t.set_by"""

PREVIEW_TILES = f"""
SELECT event_id, user_id, place::INTEGER AS position, split_part(entry, '|', 1) AS artist,
       split_part(entry, '|', 2) AS title, split_part(entry, '|', 3) AS image_url
FROM (SELECT t.*, unnest(preview) AS entry, generate_subscripts(preview, 1) AS place
      FROM ({EVENTS_WITH_LAST_SCREEN}) t JOIN ({SCREENS}) s ON s.event_id = t.set_by)
WHERE event_type = 'open_preview' AND length(entry) - length(replace(entry, '|', '')) = 2"""

API_HEALTH = f"""
SELECT source, fetch_date, count(*) AS n_calls,
       count(*) FILTER (reason = 'no_response') AS n_no_response,
       count(*) FILTER (reason = 'http_error') AS n_http_error,
       count(*) FILTER (reason = 'bad_body') AS n_bad_body,
       count(reason) / count(*) AS failure_rate,
       sum(count(reason)) OVER w / sum(count(*)) OVER w AS week_failure_rate
FROM (SELECT *, fetched_ts::DATE AS fetch_date FROM ({ALL_CALLS})) GROUP BY source, fetch_date
WINDOW w AS (PARTITION BY source ORDER BY fetch_date RANGE INTERVAL 6 DAY PRECEDING)"""

REQUEST_OUTCOMES = f"""
SELECT market, requested_ts::DATE AS request_date, count(*) AS n_requests,
       count(DISTINCT user_id) AS n_users, count(*) FILTER (status = 'created') AS n_created,
       count(*) FILTER (status = 'not_enough_tracks') AS n_not_enough_tracks,
       count(*) FILTER (status = 'creation_error') AS n_creation_error,
       count(*) FILTER (is_offline) AS n_offline,
       sum(if(status = 'created', n_tracks, 0))::BIGINT AS n_items
FROM ({WEATHER_MOOD_RESULTS}) GROUP BY 1, 2"""

EXACT_LISTENERS_PER_MOOD = f"""
SELECT level, if(level LIKE 'market%', market, 'ALL') AS market,
       if(level LIKE '%mood', mood, 'ALL') AS mood,
       count(*) AS n_requests, count(DISTINCT user_id) AS n_users
FROM (SELECT *, unnest(['market_mood', 'market', 'mood', 'all']) AS level
      FROM ({REQUEST_CONDITIONS}) WHERE user_id IS NOT NULL)
GROUP BY 1, 2, 3"""
