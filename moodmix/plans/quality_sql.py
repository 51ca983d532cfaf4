"""DuckDB reference queries over the input tables for the jobs in ``quality``."""

from moodmix.plans.loading_sql import DOCUMENT

VALID_DOCUMENTS = f"""
SELECT DISTINCT source, coalesce(kind, '') AS kind, payload_id, fetched_ts, {DOCUMENT} AS doc
FROM (SELECT 'weather' AS source, * FROM weather_payloads
      UNION ALL BY NAME SELECT 'search' AS source, * FROM search_payloads
      UNION ALL BY NAME SELECT 'track' AS source, * FROM track_payloads
      UNION ALL BY NAME SELECT 'user' AS source, * FROM user_payloads)
WHERE doc IS NOT NULL"""

JSON_TYPE = """
CASE coalesce(json_type(value), 'NULL')
     WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
     WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END"""

ARRAY_ELEMENTS = f"""
WITH declared(source, field, wanted) AS (
    VALUES ('weather', 'hourly.time', 'string'), ('weather', 'hourly.temperature_2m', 'number'),
           ('weather', 'hourly.wind_speed_10m', 'number'),
           ('weather', 'hourly.weather_code', 'number'),
           ('weather', 'hourly.weathercode', 'number'),
           ('weather', 'daily.time', 'string'), ('weather', 'daily.temperature_2m_max', 'number'),
           ('weather', 'daily.temperature_2m_min', 'number'),
           ('weather', 'daily.weathercode', 'number'),
           ('search', 'tracks.items', 'object'), ('track', 'tracks', 'object')
)
SELECT source, payload_id, field, wanted, len(items) AS n_all, unnest(items) AS value,
       generate_subscripts(items, 1)::INTEGER AS position
FROM (SELECT *, try_cast(doc -> ('$.' || field) AS JSON[]) AS items
      FROM ({VALID_DOCUMENTS}) JOIN declared USING (source))"""


def mistyped(array_elements: str = ARRAY_ELEMENTS) -> str:
    """Build the reference query for ``salvage_responses``. Well-typed input yields no rows."""
    return f"""
SELECT source, payload_id, field, position, value::VARCHAR AS raw_value,
       count(*) FILTER (WHERE found = wanted) OVER whole AS n_kept,
       count(*) FILTER (WHERE found = 'null') OVER whole AS n_null
FROM (SELECT *, {JSON_TYPE} AS found FROM ({array_elements}))
WINDOW whole AS (PARTITION BY source, payload_id, field)
QUALIFY found NOT IN (wanted, 'null')"""


RESPONSE_SCHEMA_DRIFT = f"""
WITH RECURSIVE taken AS ({VALID_DOCUMENTS}), inside AS (
    SELECT source, kind, payload_id, fetched_ts, NULL::VARCHAR AS path, doc AS value FROM taken
    UNION ALL
    SELECT source, kind, payload_id, fetched_ts, unnest(CASE json_type(value)
        WHEN 'OBJECT' THEN [{{'path': concat_ws('.', path, entry.key), 'value': entry.value}}
                            FOR entry IN map_entries(value::MAP(VARCHAR, JSON))]
        ELSE [{{'path': path || '[]', 'value': item}} FOR item IN value::JSON[]]
        END, max_depth := 2)
    FROM inside WHERE json_type(value) IN ('OBJECT', 'ARRAY')
)
SELECT source, kind, path, {JSON_TYPE} AS json_type, count(*) AS n_values,
       count(DISTINCT payload_id) AS n_payloads, n_payloads / any_value(n_taken) AS share,
       min(fetched_ts) AS first_seen, max(fetched_ts) AS last_seen
FROM inside JOIN (SELECT source, kind, count(*) AS n_taken FROM taken GROUP BY ALL)
     USING (source, kind)
WHERE path IS NOT NULL GROUP BY 1, 2, 3, 4"""
