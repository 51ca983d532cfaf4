"""DuckDB SQL over the input tables for the expected final output of the streams in ``usage``."""

from moodmix.plans.loading_sql import ALL_CALLS
from moodmix.plans.usage_sql import SCREENS, USER_EVENTS

STREAM_SESSION_STATE = f"""
SELECT * REPLACE (
    CASE WHEN preview IS NOT NULL THEN coalesce(array_to_string(preview, chr(10)), '') END
        AS preview)
FROM ({SCREENS})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC) = 1"""

STREAM_APP_VISITS = f"""
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id)
                         + INTERVAL 30 MINUTE AS starts
    FROM ({USER_EVENTS})
)
SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS n_events,
       count(*) FILTER (event_type = 'create_ok') AS n_created,
       count(*) FILTER (event_type = 'create_failed') AS n_failed,
       count(*) FILTER (event_type = 'reset') AS n_resets
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id)
                    AS visit
      FROM marked)
GROUP BY user_id, visit"""

STREAM_OUTAGE_ALERTS = f"""
SELECT if(source = 'weather', 'weather', 'music') AS service,
       date_trunc('hour', fetched_ts) AS hour_start, count(*) AS n_calls, count(reason) AS n_failed
FROM ({ALL_CALLS}) GROUP BY 1, 2 HAVING n_failed >= 2 AND n_failed > n_calls / 2"""
