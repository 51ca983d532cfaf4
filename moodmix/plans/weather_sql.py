"""DuckDB SQL reference queries for the ``weather`` jobs, run against the input tables.

The business rules are deliberately duplicated here rather than imported from ``rules``, so that a
bug in either copy causes a mismatch.
"""

from moodmix.plans.loading_sql import CONDITION, WEATHER_DOCUMENTS

DAYPART = """
CASE WHEN local_hour BETWEEN 5 AND 11 THEN 'Morning'
     WHEN local_hour BETWEEN 12 AND 17 THEN 'Day'
     WHEN local_hour BETWEEN 19 AND 22 THEN 'Evening'
     ELSE 'Night' END"""

VALENCE = """
CASE condition WHEN 'Clear' THEN 8 WHEN 'Rain' THEN 3 WHEN 'Snow' THEN 6
               WHEN 'Thunderstorm' THEN 2 ELSE 5 END / 10"""

ENERGY = """
CASE condition WHEN 'Snow' THEN 3 WHEN 'Thunderstorm' THEN 9
     ELSE CASE daypart WHEN 'Morning' THEN 3 WHEN 'Day' THEN 7 ELSE 4 END
          - (condition = 'Rain')::INTEGER END / 10"""

GENRES = """
CASE WHEN mood = 'Clear Morning' THEN 'acoustic,folk,singer-songwriter'
     WHEN mood = 'Clear Day' THEN 'pop,disco,summer'
     WHEN mood = 'Clear Night' THEN 'tropical-house,synth-pop'
     WHEN mood LIKE 'Cloudy %' THEN 'indie,alternative,lo-fi'
     WHEN mood = 'Rain Night' THEN 'jazz,piano,sleep'
     WHEN mood LIKE 'Rain %' THEN 'blues,soul,r-n-b'
     WHEN mood LIKE 'Snow %' THEN 'classical,ambient,christmas'
     WHEN mood LIKE 'Thunderstorm %' THEN 'rock,metal,soundtracks'
     WHEN mood = 'Neutral Night' THEN 'deep-house,ambient,minimal-techno'
     ELSE 'pop' END"""


def build_profile_query(observations_query: str) -> str:
    """Build a query that adds the mood profile columns to ``observations_query``.

    The input must provide condition, local_hour, temperature and wind_speed.
    """
    return f"""
SELECT *, {VALENCE} AS target_valence, {ENERGY} AS target_energy,
       CASE WHEN condition = 'Snow' THEN 80 WHEN daypart = 'Evening' THEN 100 ELSE 110 END
           + CASE WHEN wind_speed > 20 THEN wind_speed / 2 ELSE 0 END AS target_tempo,
       CASE WHEN temperature < 5 THEN 7 ELSE 2 END / 10 AS target_acousticness,
       {GENRES} AS seed_genres
FROM (SELECT *, condition || ' ' || daypart AS mood
      FROM (SELECT *, {DAYPART} AS daypart FROM ({observations_query})))"""


def build_profile_query_with_fallback(
    weather_query: str, ts_col: str = "local_ts", is_complete: str = "true"
) -> str:
    """Build a query that adds a description and profile to raw weather, with offline fallback."""
    return build_profile_query(f"""
SELECT * REPLACE (if(is_offline, 15, temperature) AS temperature,
                  if(is_offline, 10, wind_speed) AS wind_speed),
       if(is_offline, 'Neutral', measured_condition) AS condition,
       if(is_offline, 12, hour({ts_col}))::INTEGER AS local_hour,
       if(is_offline, 'Offline Mode',
          printf('%s | %.1f°C | Wind %.1f km/h', measured_condition, temperature, wind_speed))
           AS description
FROM (SELECT *, {CONDITION} AS measured_condition,
             temperature IS NULL OR wind_speed IS NULL OR ({is_complete}) IS NOT TRUE AS is_offline
      FROM ({weather_query}))""")


def build_latest_per_hour_query(readings: str) -> str:
    """Build a query for the latest reading per location and hour in a table or subquery."""
    return f"""
SELECT location_id, hour_start AS local_ts, reading_id, fetched_ts, temperature, wind_speed,
       weather_code, rain, snowfall, visibility
FROM (SELECT *, date_trunc('hour', local_ts) AS hour_start FROM {readings})
QUALIFY row_number() OVER (
    PARTITION BY location_id, hour_start ORDER BY fetched_ts DESC, reading_id DESC) = 1"""


LATEST_READINGS = build_latest_per_hour_query("weather_readings")

READING_PROFILES = build_profile_query(
    f"SELECT DISTINCT *, {CONDITION} AS condition, hour(local_ts) AS local_hour "
    "FROM weather_readings"
)

CLASSIFY_WEATHER = (
    f"SELECT reading_id, condition, daypart, mood FROM ({READING_PROFILES})"
)

AUDIO_TARGETS = f"""
SELECT reading_id, target_valence, target_energy, target_tempo, target_acousticness
FROM ({READING_PROFILES})"""

SEED_GENRES = f"SELECT reading_id, mood, seed_genres FROM ({READING_PROFILES})"

CARD_TEXT_COLUMNS = """
description, printf('%.0f°', temperature) AS headline,
condition || ' | ' || wind_speed::VARCHAR || ' km/h' AS caption"""

CURRENT_VALUES = f"""
SELECT payload_id, location_id, request_id, local_ts, fetched_ts,
       ((doc -> '$.hourly.temperature_2m')::DOUBLE[])[hour(local_ts) + 1] AS temperature,
       ((doc -> '$.hourly.wind_speed_10m')::DOUBLE[])[hour(local_ts) + 1] AS wind_speed,
       ((doc -> '$.hourly.weather_code')::DOUBLE[])[hour(local_ts) + 1] AS weather_code,
       len((doc -> '$.hourly.weather_code')::DOUBLE[]) > hour(local_ts) AS has_code
FROM ({WEATHER_DOCUMENTS}) WHERE kind = 'current'"""

CURRENT_OBSERVATIONS = build_profile_query_with_fallback(
    CURRENT_VALUES, is_complete="has_code"
)

CURRENT_WEATHER = f"""
SELECT payload_id, location_id, is_offline, condition, temperature, wind_speed, local_hour,
       {CARD_TEXT_COLUMNS}
FROM ({CURRENT_OBSERVATIONS})"""

REQUESTS = "SELECT DISTINCT * REPLACE (coalesce(market, 'AT') AS market) FROM playlist_requests"

REQUEST_CONDITIONS = build_profile_query_with_fallback(f"""
SELECT r.*, w.temperature, w.wind_speed, w.weather_code
FROM ({REQUESTS}) r LEFT JOIN ({LATEST_READINGS}) w
  ON w.location_id = r.location_id AND w.local_ts = date_trunc('hour', r.local_ts)""")

CURRENT_CONDITIONS = f"""
SELECT request_id, is_offline, condition, temperature, wind_speed, local_hour, mood, description
FROM ({REQUEST_CONDITIONS})"""

WEATHER_LABELS = f"SELECT request_id, {CARD_TEXT_COLUMNS} FROM ({REQUEST_CONDITIONS})"

LAST_KNOWN_READINGS = f"""
SELECT r.request_id, r.local_ts, w.reading_id, w.temperature, w.wind_speed, w.weather_code
FROM ({REQUESTS}) r
LEFT JOIN (SELECT * FROM weather_readings WHERE temperature + wind_speed IS NOT NULL) w
  ON w.location_id = r.location_id AND w.fetched_ts <= r.requested_ts
 AND w.local_ts BETWEEN r.local_ts - INTERVAL 3 HOUR AND r.local_ts
QUALIFY row_number() OVER (
    PARTITION BY r.request_id ORDER BY w.local_ts DESC, w.fetched_ts DESC, w.reading_id DESC) = 1"""

LAST_KNOWN_WEATHER = f"""
SELECT request_id, reading_id, temperature, wind_speed, mood
FROM ({build_profile_query_with_fallback(LAST_KNOWN_READINGS)})"""

DAILY_SUMMARY = f"""
SELECT *, {CONDITION} AS condition
FROM (SELECT location_id, local_ts::DATE AS local_date, count(*) AS n_hours,
             max(temperature) AS temp_max, min(temperature) AS temp_min,
             max(weather_code) AS weather_code
      FROM ({LATEST_READINGS}) GROUP BY 1, 2)"""

ONLINE_PROFILES = f"SELECT * FROM ({build_profile_query_with_fallback(LATEST_READINGS)}) WHERE NOT is_offline"

MOOD_DISTRIBUTION = f"""
WITH placed AS (
    SELECT coalesce(country, 'unknown') AS country, mood, location_id, target_tempo
    FROM ({ONLINE_PROFILES}) LEFT JOIN locations USING (location_id)
)
SELECT is_total, country, mood, count(*) AS n_hours, count(DISTINCT location_id) AS n_locations,
       count(*) / sum(count(*)) OVER (PARTITION BY is_total, country) AS share,
       avg(target_tempo) AS mean_tempo
FROM (SELECT false AS is_total, * FROM placed
      UNION ALL SELECT true, * REPLACE ('ALL' AS country) FROM placed)
GROUP BY is_total, country, mood"""

MOOD_SPELLS = f"""
WITH marked AS (
    SELECT *, (lag(mood) OVER w = mood AND lag(local_ts) OVER w = local_ts - INTERVAL 1 HOUR)
              IS NOT TRUE AS starts
    FROM ({ONLINE_PROFILES}) WINDOW w AS (PARTITION BY location_id ORDER BY local_ts)
)
SELECT location_id, min(local_ts) AS first_ts, max(local_ts) AS last_ts, mood, count(*) AS n_hours,
       max(target_tempo) AS max_tempo
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY location_id ORDER BY local_ts) AS spell
      FROM marked)
GROUP BY location_id, spell, mood"""

MOOD_TRANSITIONS = f"""
WITH online AS ({ONLINE_PROFILES})
SELECT a.mood AS from_mood, b.mood AS to_mood, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.mood) AS probability
FROM online a JOIN online b
  ON b.location_id = a.location_id AND b.local_ts = a.local_ts + INTERVAL 1 HOUR
GROUP BY a.mood, b.mood"""

# DuckDB resolves an ambiguous local time to the later instant; check one hour back for the earlier.
MOODS_BY_UTC_HOUR = f"""
WITH zoned AS MATERIALIZED (
    SELECT location_id, mood, local_ts, time_zone
    FROM ({ONLINE_PROFILES}) JOIN locations USING (location_id)
    WHERE time_zone IN (SELECT name FROM pg_timezone_names())
), instants AS (
    SELECT *, timezone('UTC', timezone(time_zone, local_ts)) AS later FROM zoned
)
SELECT date_trunc('hour',
           if(timezone(time_zone, timezone('UTC', later - INTERVAL 1 HOUR)) = local_ts,
              later - INTERVAL 1 HOUR, later)) AS utc_hour,
       mood, count(DISTINCT location_id) AS n_locations
FROM instants GROUP BY 1, 2"""

WEATHER_GAPS = f"""
WITH bad AS (
    SELECT location_id, local_ts, reading_id IS NULL AS is_missing,
           n - row_number() OVER (PARTITION BY location_id ORDER BY n) AS run
    FROM (SELECT location_id, n, TIMESTAMP '2024-10-21' + to_hours(n) AS local_ts
          FROM (SELECT location_id, unnest(range(336)) AS n FROM locations))
    LEFT JOIN ({LATEST_READINGS}) USING (location_id, local_ts)
    WHERE temperature IS NULL OR wind_speed IS NULL
)
SELECT location_id, min(local_ts) AS first_ts, max(local_ts) AS last_ts, count(*) AS n_hours,
       count(*) FILTER (is_missing) AS n_missing
FROM bad GROUP BY location_id, run"""

IMPUTED_HOURS = f"""
WITH neighbours AS (
    SELECT a.location_id, b.location_id AS source_location_id,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(a.latitude - b.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(a.longitude - b.longitude) / 2) ** 2))) AS distance_km
    FROM locations a, locations b
), offers AS (
    SELECT n.*, local_ts, temperature, wind_speed, weather_code
    FROM neighbours n JOIN ({LATEST_READINGS}) r ON r.location_id = source_location_id
    WHERE round(distance_km, 6) <= 50 AND temperature + wind_speed IS NOT NULL
)
SELECT *
FROM (SELECT location_id, unnest(generate_series(first_ts, last_ts, INTERVAL 1 HOUR)) AS local_ts
      FROM ({WEATHER_GAPS}))
LEFT JOIN offers USING (location_id, local_ts)
QUALIFY row_number() OVER (
    PARTITION BY location_id, local_ts ORDER BY round(distance_km, 6), source_location_id) = 1"""

FILL_WEATHER_GAPS = f"""
SELECT location_id, local_ts, source_location_id, distance_km, temperature, wind_speed, mood
FROM ({build_profile_query_with_fallback(IMPUTED_HOURS)})"""
