"""DuckDB SQL equivalents of the jobs in ``playlists``, run against the input tables.

Track sampling cannot be reproduced in SQL. The ``*_RESULTS`` queries return all other fields for
each request, plus the candidate ``pool`` that its tracks must come from.
"""

from moodmix.plans.loading_sql import IDENTIFY_USERS
from moodmix.plans.search_sql import (
    POOL_LISTS,
    RANK_BY_AUDIO_FEATURES,
    TOP_UP_CANDIDATES,
)
from moodmix.plans.weather_sql import (
    CURRENT_VALUES,
    REQUEST_CONDITIONS,
    REQUESTS,
    build_profile_query_with_fallback,
)

PROFILE_SUMMARY = f"""
SELECT request_id, mood, target_valence AS valence, target_energy AS energy,
       trunc(target_tempo)::INTEGER AS tempo,
       array_to_string(string_split(seed_genres, ',')[1:3], ',') AS genres
FROM ({REQUEST_CONDITIONS})"""

HEADER_TEXT_COLUMNS = """
'Weather mix: ' || condition AS playlist_name,
'Weather: ' || description || ' | Mood: ' || mood AS description"""

PLAYLIST_HEADERS = f"""
SELECT request_id, account_id, {HEADER_TEXT_COLUMNS}, true AS is_public,
       CASE WHEN account_id IS NULL THEN 'Creation Error' END AS message
FROM ({REQUEST_CONDITIONS}) LEFT JOIN ({IDENTIFY_USERS}) USING (user_id)"""


def build_results_query(requests_query: str) -> str:
    """Build the outcome query from a query of requests with their conditions and pool ``uris``."""
    return f"""
SELECT request_id, user_id, market, requested_ts, is_offline, mood,
       CASE WHEN n_tracks < 5 THEN 'not_enough_tracks'
            WHEN account_id IS NULL THEN 'creation_error' ELSE 'created' END AS status,
       CASE WHEN n_tracks < 5 THEN 'Not enough tracks (' || n_tracks || ').'
            WHEN account_id IS NULL THEN 'Creation Error' ELSE 'Playlist Created!' END AS message,
       n_tracks, account_id, {HEADER_TEXT_COLUMNS}, uris AS pool
FROM (SELECT *, least(coalesce(len(uris), 0), 20)::INTEGER AS n_tracks FROM ({requests_query}))
LEFT JOIN ({IDENTIFY_USERS}) USING (user_id)"""


WEATHER_MOOD_RESULTS = build_results_query(f"""
SELECT r.*, uris FROM ({REQUEST_CONDITIONS}) r
LEFT JOIN ({POOL_LISTS}) p ON p.market = r.market AND p.genres = r.seed_genres""")

NAMED_MOOD_RESULTS = build_results_query(f"""
SELECT r.*, uris FROM ({REQUEST_CONDITIONS}) r
LEFT JOIN ({POOL_LISTS}) p ON p.market = r.market AND p.genres = 'chill,ambient'""")

SEARCHED_REQUESTS = f"""
SELECT request_id, user_id, market, requested_ts, w.* EXCLUDE (request_id)
FROM ({REQUESTS}) LEFT JOIN (
    SELECT * FROM ({CURRENT_VALUES})
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY fetched_ts DESC, payload_id DESC) = 1
) w USING (request_id)
WHERE request_id IN (SELECT request_id FROM search_payloads)"""

RESPONSE_RESULTS = build_results_query(f"""
SELECT * FROM ({build_profile_query_with_fallback(SEARCHED_REQUESTS, is_complete="has_code")})
LEFT JOIN (SELECT request_id, list(uri) AS uris FROM ({TOP_UP_CANDIDATES}) GROUP BY ALL)
    USING (request_id)""")

PLAYLIST_STATUS = f"""
SELECT request_id, market, mood, status, message, n_tracks FROM ({WEATHER_MOOD_RESULTS})"""

AUDIO_FEATURE_RESULTS = build_results_query(f"""
SELECT * FROM ({REQUEST_CONDITIONS}) LEFT JOIN (
    SELECT request_id, list(uri ORDER BY position) AS uris
    FROM ({RANK_BY_AUDIO_FEATURES}) GROUP BY request_id
) USING (request_id)""")

GENERATE_PLAYLISTS_BY_SOUND = f"""
WITH answers AS MATERIALIZED ({AUDIO_FEATURE_RESULTS})
SELECT request_id, generate_subscripts(pool, 1)::INTEGER AS position, unnest(pool) AS uri,
       mood, status, message, n_tracks, playlist_name, description
FROM answers WHERE status = 'created'
UNION ALL
SELECT request_id, 0, NULL, mood, status, message, n_tracks, NULL, NULL
FROM answers WHERE status <> 'created'"""
