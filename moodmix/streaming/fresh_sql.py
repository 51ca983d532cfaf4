"""DuckDB SQL over the input tables for the expected final output of the stream in ``fresh``.

SQL cannot reproduce the track sampling, so the query returns all other fields and the candidate
``pool`` that the tracks are sampled from.
"""

from moodmix.plans.loading_sql import DOCUMENT, REASON, SEARCH_HITS
from moodmix.plans.weather_sql import REQUEST_CONDITIONS

FRESH_ANSWERS = f"""
WITH asked AS (
    SELECT request_id, user_id, market, mood, requested_ts + INTERVAL 60 SECOND AS deadline,
           ['genre:"' || genre || '"' FOR genre IN string_split(seed_genres, ',')] AS texts
    FROM ({REQUEST_CONDITIONS})
), accounts AS (
    SELECT request_id, ({DOCUMENT}) ->> '$.id' AS account_id
    FROM asked JOIN user_payloads USING (user_id) WHERE fetched_ts <= deadline
    QUALIFY row_number() OVER (PARTITION BY request_id
                               ORDER BY fetched_ts DESC, payload_id DESC) = 1
), searches AS (
    SELECT request_id, market, deadline, unnest(texts) AS search_text, false AS is_top_up FROM asked
    UNION ALL SELECT request_id, market, deadline, array_to_string(texts, ' OR '), true FROM asked
), pages AS (
    SELECT searches.request_id, is_top_up, payload_id
    FROM searches JOIN (FROM search_payloads WHERE ({REASON}) IS NULL) USING (market, search_text)
    WHERE fetched_ts <= deadline
    QUALIFY row_number() OVER (PARTITION BY searches.request_id, search_text, is_top_up
                               ORDER BY fetched_ts DESC, payload_id DESC) = 1
), hits AS (
    SELECT pages.request_id, uri FROM pages JOIN ({SEARCH_HITS}) USING (payload_id)
    QUALIFY NOT is_top_up
         OR count(*) FILTER (WHERE NOT is_top_up) OVER (PARTITION BY pages.request_id) < 20
), pools AS (
    SELECT request_id, list(DISTINCT uri) AS pool FROM hits GROUP BY request_id
)
SELECT request_id, mood, account_id, coalesce(len(pool), 0) AS n_candidates,
       least(n_candidates, 20)::INTEGER AS n_tracks,
       CASE WHEN n_candidates < 5 THEN 'not_enough_tracks'
            WHEN account_id IS NULL THEN 'creation_error' ELSE 'created' END AS status,
       pool
FROM asked LEFT JOIN accounts USING (request_id) LEFT JOIN pools USING (request_id)"""
