"""DuckDB reference query over the input tables for the job in ``refresh``."""

from moodmix.plans.forecasts_sql import FIVE_DAY_FORECAST, UPSERT_HOURLY_FORECAST
from moodmix.plans.loading_sql import IDENTIFY_USERS, REJECTED_PAYLOADS
from moodmix.plans.playlists_sql import PLAYLIST_STATUS
from moodmix.plans.profiles_sql import MOOD_PROFILES
from moodmix.plans.search_sql import CANDIDATE_POOLS

REFRESH_ALL_TABLES = f"""
SELECT 'rejected_payloads' AS table_name, count(*) AS n_rows FROM ({REJECTED_PAYLOADS})
UNION ALL SELECT 'upsert_hourly_forecast', count(*) FROM ({UPSERT_HOURLY_FORECAST})
UNION ALL SELECT 'five_day_forecast', count(*) FROM ({FIVE_DAY_FORECAST})
UNION ALL SELECT 'identify_users', count(*) FROM ({IDENTIFY_USERS})
UNION ALL SELECT 'mood_profiles', count(*) FROM ({MOOD_PROFILES})
UNION ALL SELECT 'candidate_pools', count(*) FROM ({CANDIDATE_POOLS})
UNION ALL SELECT 'generate_playlists', coalesce(sum(if(status = 'created', n_tracks, 1)), 0)::BIGINT
          FROM ({PLAYLIST_STATUS})"""
