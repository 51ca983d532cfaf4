"""DuckDB SQL equivalents of the jobs in ``loading``, run against the input tables."""

REASON = """
CASE WHEN http_status IS NULL THEN 'no_response'
     WHEN http_status >= 400 THEN 'http_error'
     WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
     WHEN json_type(body) <> 'OBJECT' THEN 'bad_body' END"""

DOCUMENT = f"CASE WHEN ({REASON}) IS NULL THEN body END::JSON"

CONDITION = """
CASE WHEN weather_code = 0 THEN 'Clear'
     WHEN weather_code IN (1, 2, 3) THEN 'Cloudy'
     WHEN weather_code IN (51, 53, 55, 56, 57, 61, 63, 65, 66, 67, 80, 81, 82) THEN 'Rain'
     WHEN weather_code IN (71, 73, 75, 77, 85, 86) THEN 'Snow'
     WHEN weather_code IN (95, 96, 99) THEN 'Thunderstorm'
     ELSE 'Neutral' END"""

ALL_CALLS = f"""
SELECT DISTINCT source, payload_id, fetched_ts, http_status, {REASON} AS reason
FROM (SELECT 'weather' AS source, * FROM weather_payloads
      UNION ALL BY NAME SELECT 'search' AS source, * FROM search_payloads
      UNION ALL BY NAME SELECT 'track' AS source, * FROM track_payloads
      UNION ALL BY NAME SELECT 'user' AS source, * FROM user_payloads)"""

REJECTED_PAYLOADS = f"SELECT * FROM ({ALL_CALLS}) WHERE reason IS NOT NULL"

WEATHER_DOCUMENTS = (
    f"SELECT *, {DOCUMENT} AS doc FROM (SELECT DISTINCT * FROM weather_payloads)"
)

FORECAST_HOURS = rf"""
WITH arrays AS (
    SELECT payload_id, kind, location_id, local_ts, fetched_ts,
           (doc -> '$.hourly.time')::VARCHAR[] AS times,
           (doc -> '$.hourly.temperature_2m')::DOUBLE[] AS temperatures,
           (doc -> '$.hourly.wind_speed_10m')::DOUBLE[] AS winds,
           coalesce((doc -> '$.hourly.weather_code')::DOUBLE[],
                    (doc -> '$.hourly.weathercode')::DOUBLE[]) AS codes
    FROM ({WEATHER_DOCUMENTS}) WHERE kind IN ('current', 'hourly')
)
SELECT payload_id, i::INTEGER AS position, location_id, fetched_ts, times[i] AS time_text,
       CASE WHEN regexp_full_match(times[i], '\d\d\d\d-\d\d-\d\dT\d\d:\d\d')
            THEN try_strptime(times[i], '%Y-%m-%dT%H:%M') END AS forecast_ts,
       temperatures[i] AS temperature, winds[i] AS wind_speed, codes[i]::INTEGER AS weather_code,
       coalesce(len(temperatures) >= i AND len(winds) >= i AND len(codes) >= i, false)
           AS is_complete,
       kind, local_ts
FROM (SELECT *, unnest(generate_series(1, len(times))) AS i FROM arrays)"""

LOAD_HOURLY_FORECAST = f"SELECT * EXCLUDE (kind, local_ts) FROM ({FORECAST_HOURS})"

FORECAST_DAYS = rf"""
WITH days AS (
    SELECT payload_id, i::INTEGER AS position, location_id, fetched_ts, local_ts,
           dates[i] AS date_text,
           ((doc -> '$.daily.temperature_2m_max')::DOUBLE[])[i] AS temp_max,
           ((doc -> '$.daily.temperature_2m_min')::DOUBLE[])[i] AS temp_min,
           ((doc -> '$.daily.weathercode')::DOUBLE[])[i]::INTEGER AS weather_code
    FROM (SELECT *, unnest(generate_series(1, len(dates))) AS i
          FROM (SELECT *, (doc -> '$.daily.time')::VARCHAR[] AS dates
                FROM ({WEATHER_DOCUMENTS}) WHERE kind = 'daily'))
)
SELECT payload_id, position, location_id, fetched_ts, date_text,
       CASE WHEN regexp_full_match(date_text, '\d\d\d\d-\d\d-\d\d')
            THEN try_cast(date_text AS DATE) END AS forecast_date,
       temp_max, temp_min, weather_code, {CONDITION} AS condition, local_ts
FROM days"""

LOAD_DAILY_FORECAST = f"SELECT * EXCLUDE (local_ts) FROM ({FORECAST_DAYS})"

SEARCH_HITS = f"""
WITH stored_pages AS (
    SELECT *, (({DOCUMENT}) -> '$.tracks.items')::JSON[] AS items
    FROM (SELECT DISTINCT * FROM search_payloads)
)
SELECT payload_id, i::INTEGER AS hit_rank, request_id, call_no, market,
       (item ->> '$.uri') AS uri, search_text
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS i FROM stored_pages)
WHERE (item ->> '$.uri') <> ''"""

LOAD_SEARCH_HITS = f"SELECT * EXCLUDE (search_text) FROM ({SEARCH_HITS})"

TRACK_LOOKUPS = f"""
WITH lookups AS (
    SELECT *, (({DOCUMENT}) -> '$.tracks')::JSON[] AS items
    FROM (SELECT DISTINCT * FROM track_payloads)
)
SELECT payload_id, i::INTEGER AS position, (item ->> '$.uri') AS uri, (item ->> '$.name') AS title,
       coalesce(array_to_string(item ->> '$.artists[*].name', '; '), '') AS artists,
       coalesce(array_to_string(item ->> '$.album.images[*].url', '; '), '') AS image_urls,
       fetched_ts
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS i FROM lookups)
WHERE json_type(item) = 'OBJECT'"""

LOAD_TRACK_LOOKUPS = f"SELECT * EXCLUDE (fetched_ts) FROM ({TRACK_LOOKUPS})"

IDENTIFY_USERS = f"""
SELECT user_id, (doc ->> '$.id') AS account_id,
       CASE WHEN doc IS NULL THEN 'Guest'
            WHEN json_exists(doc, '$.display_name') THEN doc ->> '$.display_name'
            ELSE 'Music Lover' END AS display_name,
       doc IS NULL AS is_guest
FROM (SELECT *, {DOCUMENT} AS doc FROM user_payloads)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_ts DESC, payload_id DESC) = 1"""
