"""DuckDB SQL equivalents of the jobs in ``forecasts``, run against the input tables."""

from moodmix.plans.loading_sql import CONDITION, FORECAST_DAYS, FORECAST_HOURS
from moodmix.plans.weather_sql import (
    DAILY_SUMMARY,
    LATEST_READINGS,
    build_profile_query,
)

NEWEST_FIRST = "ORDER BY fetched_ts DESC, payload_id DESC, position DESC"

DAY_CARD_COLUMNS = """
coalesce(strftime(forecast_date, '%a %d %b'), date_text) AS date_label, condition,
printf('%.0f° / %.0f°', if(temp_max != 0, temp_max, 0), if(temp_min != 0, temp_min, 0)) AS temps"""

FIVE_DAY_FORECAST = f"""
SELECT payload_id, coalesce(position, 0) AS position, location_id, date_label, condition, temps,
       CASE WHEN temps IS NULL THEN 'Forecast unavailable' END AS message
FROM (SELECT DISTINCT payload_id, location_id FROM weather_payloads WHERE kind = 'daily')
LEFT JOIN (SELECT payload_id, position, {DAY_CARD_COLUMNS} FROM ({FORECAST_DAYS})) USING (payload_id)"""

HOURLY_FORECAST_FOR_DATE = f"""
SELECT payload_id, position, location_id, time_text, temperature, wind_speed, weather_code
FROM ({FORECAST_HOURS}) WHERE kind = 'hourly' AND starts_with(time_text, '2024-10-27')"""

UPSERT_HOURLY_FORECAST = f"""
SELECT location_id, forecast_ts, payload_id, fetched_ts,
       min(fetched_ts) OVER (PARTITION BY location_id, forecast_ts) AS first_fetched_ts,
       temperature, wind_speed, weather_code, is_complete
FROM ({FORECAST_HOURS}) WHERE forecast_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, forecast_ts {NEWEST_FIRST}) = 1"""

FORECAST_HORIZON = f"""
SELECT location_id, forecast_date, (forecast_date - DATE '2024-10-30')::INTEGER AS days_ahead,
       payload_id, temp_max, temp_min, weather_code, condition
FROM ({FORECAST_DAYS})
WHERE local_ts < TIMESTAMP '2024-10-31'
  AND forecast_date BETWEEN DATE '2024-10-30' AND DATE '2024-11-03'
QUALIFY row_number() OVER (PARTITION BY location_id, forecast_date {NEWEST_FIRST}) = 1"""

HOURLY_FORECAST_HORIZON = f"""
SELECT location_id, forecast_ts, (forecast_ts::DATE - DATE '2024-10-30')::INTEGER AS days_ahead,
       payload_id, temperature, wind_speed, weather_code
FROM ({FORECAST_HOURS})
WHERE kind = 'hourly' AND local_ts < TIMESTAMP '2024-10-31'
  AND forecast_ts >= TIMESTAMP '2024-10-30' AND forecast_ts < TIMESTAMP '2024-11-04'
QUALIFY row_number() OVER (PARTITION BY location_id, forecast_ts {NEWEST_FIRST}) = 1"""

FORECAST_REPORT = f"""
SELECT location_id, forecast_date, payload_id, {DAY_CARD_COLUMNS}
FROM ({FORECAST_DAYS}) WHERE forecast_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, forecast_date {NEWEST_FIRST}) = 1"""

USABLE_NEWEST_HOURS = f"""
SELECT *, {CONDITION} AS condition, hour(forecast_ts) AS local_hour,
       forecast_ts::DATE AS forecast_date
FROM ({UPSERT_HOURLY_FORECAST}) WHERE is_complete AND temperature + wind_speed IS NOT NULL"""

MOOD_OUTLOOK = f"""
SELECT * EXCLUDE (forecast_ts)
FROM (SELECT location_id, forecast_date, daypart, mood, seed_genres, count(*) OVER part AS n_hours,
             count(*) OVER (PARTITION BY location_id, forecast_date, mood) AS n_agreeing,
             avg(target_tempo) OVER part AS mean_tempo, forecast_ts
      FROM ({build_profile_query(USABLE_NEWEST_HOURS)})
      WINDOW part AS (PARTITION BY location_id, forecast_date, daypart))
QUALIFY row_number() OVER (
    PARTITION BY location_id, forecast_date, daypart ORDER BY n_agreeing DESC, forecast_ts) = 1"""

FORECAST_ACCURACY = f"""
SELECT (f.forecast_ts::DATE - f.local_ts::DATE)::INTEGER AS lead_days, count(*) AS n_pairs,
       avg(f.temperature - r.temperature) AS temp_bias,
       avg(abs(f.temperature - r.temperature)) AS temp_mae,
       avg(abs(f.wind_speed - r.wind_speed)) AS wind_mae,
       avg((f.condition = r.condition)::INTEGER) AS condition_hit_rate
FROM (SELECT *, {CONDITION} AS condition FROM ({FORECAST_HOURS})) f
JOIN (SELECT *, {CONDITION} AS condition FROM ({LATEST_READINGS})) r
  ON r.location_id = f.location_id AND r.local_ts = f.forecast_ts
WHERE f.kind = 'hourly' AND f.forecast_ts > f.local_ts
  AND f.temperature + f.wind_speed + f.weather_code IS NOT NULL
  AND r.temperature + r.wind_speed + r.weather_code IS NOT NULL
GROUP BY 1"""

DAILY_FORECAST_ACCURACY = f"""
SELECT lead_days, count(*) AS n_pairs,
       count(high) AS n_max, avg(high) AS max_bias, avg(abs(high)) AS max_mae,
       count(low) AS n_min, avg(low) AS min_bias, avg(abs(low)) AS min_mae,
       count(hit) AS n_coded, avg(hit::INTEGER) AS condition_hit_rate
FROM (SELECT (f.forecast_date - f.local_ts::DATE)::INTEGER AS lead_days,
             f.temp_max - s.temp_max AS high, f.temp_min - s.temp_min AS low,
             if(f.weather_code + s.weather_code IS NULL, NULL, f.condition = s.condition) AS hit
      FROM ({FORECAST_DAYS}) f
      JOIN ({DAILY_SUMMARY}) s ON s.location_id = f.location_id AND s.local_date = f.forecast_date)
WHERE lead_days >= 0 GROUP BY lead_days"""

DAILY_FORECAST_HISTORY = f"""
WITH fetches AS (
    SELECT *, [temp_max, temp_min, weather_code] AS forecast
    FROM ({FORECAST_DAYS}) WHERE forecast_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, forecast_date, fetched_ts {NEWEST_FIRST}) = 1
), versions AS (
    SELECT * FROM fetches
    QUALIFY forecast IS DISTINCT FROM
        lag(forecast) OVER (PARTITION BY location_id, forecast_date ORDER BY fetched_ts)
)
SELECT location_id, forecast_date, (row_number() OVER w)::INTEGER AS version_no,
       fetched_ts AS valid_from, lead(fetched_ts) OVER w AS valid_to,
       temp_max, temp_min, weather_code
FROM versions WINDOW w AS (PARTITION BY location_id, forecast_date ORDER BY fetched_ts)"""
