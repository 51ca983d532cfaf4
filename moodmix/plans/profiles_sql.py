"""DuckDB reference queries over the input tables for the jobs in ``profiles``."""

from moodmix.plans.weather_sql import (
    LATEST_READINGS,
    build_latest_per_hour_query,
    build_profile_query_with_fallback,
)

MOOD_PROFILES = f"""
SELECT location_id, local_ts, is_offline, mood, target_valence, target_energy, target_tempo,
       target_acousticness, seed_genres, 20 AS track_limit
FROM ({build_profile_query_with_fallback(LATEST_READINGS)})"""

EARLY_READINGS = (
    "(SELECT * FROM weather_readings WHERE fetched_ts < TIMESTAMP '2024-10-28')"
)

BACKFILL_MOOD_PROFILES = f"""
SELECT location_id, local_ts, if(o.mood IS NULL, 'added', 'changed') AS outcome,
       o.mood AS old_mood, n.mood AS new_mood,
       o.target_tempo AS old_tempo, n.target_tempo AS new_tempo
FROM ({MOOD_PROFILES}) n
LEFT JOIN ({build_profile_query_with_fallback(build_latest_per_hour_query(EARLY_READINGS))}) o USING (location_id, local_ts)
WHERE o.mood IS NULL OR o.is_offline <> n.is_offline OR o.mood <> n.mood
   OR o.target_tempo <> n.target_tempo OR o.target_acousticness <> n.target_acousticness"""
