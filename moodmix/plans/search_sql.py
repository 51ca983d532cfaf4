"""DuckDB SQL reference queries for the ``search`` jobs, run against the input tables."""

from moodmix.plans.catalog_sql import GENRE_LISTS, TRACKS_BY_URI
from moodmix.plans.loading_sql import SEARCH_HITS
from moodmix.plans.weather_sql import REQUEST_CONDITIONS, REQUESTS

TRACKS_IN_MARKET = """
SELECT track_id, uri, title, search_rank FROM tracks WHERE list_contains(markets, 'AT')"""

TRACKS_PER_MARKET = "SELECT *, unnest(list_distinct(markets)) AS market FROM tracks"

TOP_HITS_PER_GENRE = f"""
SELECT market, genre,
       (row_number() OVER (PARTITION BY market, genre ORDER BY search_rank NULLS LAST, track_id))
           ::INTEGER AS hit_rank,
       track_id, uri
FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM ({TRACKS_PER_MARKET}))
QUALIFY hit_rank <= 50"""

MOOD_GENRES = f"""
SELECT request_id, asked_mood, coalesce(listed, 'chill,ambient') AS genres,
       listed IS NULL AS is_fallback
FROM ({REQUESTS}) LEFT JOIN (VALUES
    ('Energize', 'pop,dance,electronic'), ('Calm', 'acoustic,jazz,lo-fi'),
    ('Reflective', 'indie,alternative'), ('Melancholy', 'blues,sad,piano'),
    ('Intense', 'rock,metal,punk'), ('Neutral', 'chill,ambient')
) named(asked_mood, listed) USING (asked_mood)"""

POOLS = f"""
SELECT market, unnest({GENRE_LISTS}) AS genres FROM (SELECT DISTINCT market FROM ({REQUESTS}))"""

GENRE_MATCHES = f"""
SELECT market, genres, list_position(string_split(genres, ','), genre)::INTEGER AS genre_pos,
       hit_rank, genre, track_id, uri
FROM (SELECT *, unnest(string_split(genres, ',')) AS genre FROM ({POOLS}))
JOIN ({TOP_HITS_PER_GENRE}) USING (market, genre)
WHERE uri <> ''"""

ANY_GENRE_MATCHES = f"""
SELECT market, p.genres,
       (row_number() OVER (PARTITION BY market, p.genres ORDER BY search_rank NULLS LAST, track_id))
           ::INTEGER AS hit_rank,
       track_id, uri
FROM ({POOLS}) p JOIN ({TRACKS_PER_MARKET}) t USING (market)
WHERE list_has_any(t.genres, string_split(p.genres, ','))
QUALIFY hit_rank <= 50 AND uri <> ''"""

UNDERFILLED_POOLS = f"""
SELECT market, genres, count(uri) AS n_hits, count(DISTINCT uri) AS n_distinct
FROM ({POOLS}) LEFT JOIN ({GENRE_MATCHES}) USING (market, genres)
GROUP BY market, genres HAVING count(uri) < 25"""

CANDIDATE_POOLS = f"""
SELECT market, genres,
       (row_number() OVER (PARTITION BY market, genres ORDER BY genre_pos, hit_rank))::INTEGER
           AS position,
       uri, genre
FROM (SELECT * FROM ({GENRE_MATCHES})
      QUALIFY row_number() OVER (
          PARTITION BY market, genres, uri ORDER BY genre_pos, hit_rank) = 1)"""

APPLY_MOOD_TABLE = f"""
WITH moods(mood, genres) AS (VALUES
    ('Calm', 'piano,sleep,ambient'), ('Rain Night', 'jazz,blues,soul,sad'),
    ('Träumig', 'dream-pop'), ('Workout', 'dance'), ('Neutral', 'folk,indie')
), demand AS (
    SELECT market, coalesce(moods.mood, 'Neutral') AS mood, count(*) AS n_requests,
           count(*) - count(moods.mood) AS n_fallback
    FROM ({REQUESTS}) LEFT JOIN moods ON asked_mood = moods.mood GROUP BY 1, 2
), supply AS (
    SELECT market, mood, count(DISTINCT nullif(uri, '')) AS n_uris
    FROM (SELECT mood, unnest(string_split(genres, ',')) AS genre FROM moods)
    JOIN ({TOP_HITS_PER_GENRE}) USING (genre) GROUP BY 1, 2
)
SELECT market, mood, genres, coalesce(n_requests, 0) AS n_requests,
       coalesce(n_fallback, 0) AS n_fallback, coalesce(n_uris, 0) AS n_candidates,
       coalesce(n_uris, 0) >= 5 AS is_enough
FROM (SELECT * FROM (SELECT DISTINCT market FROM demand), moods)
LEFT JOIN demand USING (market, mood) LEFT JOIN supply USING (market, mood)"""

WIDEN_UNDERFILLED_POOLS = f"""
WITH RECURSIVE tags AS (SELECT track_id, unnest(list_distinct(genres)) AS genre FROM tracks),
related AS MATERIALIZED (
    SELECT DISTINCT a.genre, b.genre AS other FROM tags a JOIN tags b USING (track_id)
), reached(genres, genre, step) USING KEY (genres, genre) AS (
    SELECT genres, unnest(string_split(genres, ',')), 0
    FROM (SELECT unnest({GENRE_LISTS}) AS genres)
    UNION ALL
    SELECT DISTINCT r.genres, other, step + 1 FROM reached r JOIN related USING (genre)
    ANTI JOIN recurring.reached known ON known.genres = r.genres AND known.genre = other
), widths AS (
    SELECT market, genres, n_rounds, count(DISTINCT genre) AS n_genres,
           count(DISTINCT nullif(uri, '')) AS n_uris
    FROM ({POOLS})
    JOIN (SELECT DISTINCT genres, step AS n_rounds FROM reached) USING (genres)
    JOIN reached USING (genres)
    LEFT JOIN ({TOP_HITS_PER_GENRE}) USING (market, genre)
    WHERE step <= n_rounds GROUP BY market, genres, n_rounds
)
SELECT *, n_uris >= 20 AS is_filled FROM widths
QUALIFY row_number() OVER (
    PARTITION BY market, genres
    ORDER BY CASE WHEN n_uris >= 20 THEN n_rounds END NULLS LAST, n_rounds DESC) = 1"""

TOP_UP_CANDIDATES = f"""
WITH admitted AS (
    SELECT * FROM (SELECT *, contains(search_text, ' OR ') AS from_top_up FROM ({SEARCH_HITS}))
    QUALIFY NOT from_top_up
         OR count(*) FILTER (NOT from_top_up) OVER (PARTITION BY request_id) < 20
), firsts AS (
    SELECT * FROM admitted
    QUALIFY row_number() OVER (
        PARTITION BY request_id, uri ORDER BY from_top_up, call_no, payload_id, hit_rank) = 1
)
SELECT request_id,
       (row_number() OVER (
           PARTITION BY request_id ORDER BY from_top_up, call_no, payload_id, hit_rank))::INTEGER
           AS position,
       uri, from_top_up
FROM firsts"""

DISTANCE = """
pow(valence - target_valence, 2) + pow(energy - target_energy, 2)
+ pow(acousticness - target_acousticness, 2) + pow((tempo - target_tempo) / 200, 2)"""

RANK_BY_AUDIO_FEATURES = f"""
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(distance, 12), uri))::INTEGER
           AS position,
       uri, distance
FROM (SELECT request_id, uri, {DISTANCE} AS distance
      FROM ({REQUEST_CONDITIONS}) r
      JOIN ({CANDIDATE_POOLS}) p ON p.market = r.market AND p.genres = r.seed_genres
      JOIN ({TRACKS_BY_URI}) USING (uri))
WHERE distance IS NOT NULL QUALIFY position <= 20"""

NEAREST_TRACKS_IN_MARKET = f"""
WITH asking AS (
    SELECT market, target_valence, target_energy, target_acousticness, target_tempo,
           list(request_id) AS request_ids, min(request_id) AS target_id
    FROM ({REQUEST_CONDITIONS}) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY round(distance, 12), track_id) AS n
    FROM (SELECT target_id, track_id, {DISTANCE} AS distance
          FROM asking JOIN ({TRACKS_PER_MARKET}) USING (market) WHERE uri <> '')
    WHERE distance IS NOT NULL QUALIFY n <= 20
)
SELECT unnest(request_ids) AS request_id, n::INTEGER AS position, track_id, distance
FROM ranked JOIN asking USING (target_id)"""

POOL_LISTS = (
    f"SELECT market, genres, list(uri) AS uris FROM ({CANDIDATE_POOLS}) GROUP BY ALL"
)

DOCUMENTED_VS_CODED_POOLS = f"""
WITH lists AS ({POOL_LISTS}), paired AS (
    SELECT d.market, mood, n_requests, coalesce(a.uris, []) AS own, coalesce(b.uris, []) AS fallback
    FROM (SELECT market, mood, seed_genres, count(*) AS n_requests
          FROM ({REQUEST_CONDITIONS}) GROUP BY ALL) d
    LEFT JOIN lists a ON a.market = d.market AND a.genres = d.seed_genres
    LEFT JOIN lists b ON b.market = d.market AND b.genres = 'chill,ambient'
)
SELECT market, mood, n_requests, len(own) AS n_documented, len(fallback) AS n_coded,
       len(list_intersect(own, fallback)) AS n_shared,
       n_shared / nullif(len(list_distinct(own || fallback)), 0) AS jaccard
FROM paired"""

SEARCH_CATALOG_AGREEMENT = f"""
WITH first_pages AS (
    SELECT market, genre, list(uri) AS top_uris FROM ({TOP_HITS_PER_GENRE}) GROUP BY ALL
), single AS (
    SELECT *, search_text[8:-2] AS genre FROM ({SEARCH_HITS})
    WHERE regexp_full_match(search_text, 'genre:"[^"]+"')
)
SELECT market, genre, count(DISTINCT payload_id) AS n_pages, count(*) AS n_hits,
       count(DISTINCT uri) AS n_uris,
       count(DISTINCT uri) FILTER (list_contains(top_uris, uri)) AS n_in_top,
       count(DISTINCT uri) FILTER (is_known IS NULL) AS n_unknown
FROM single
LEFT JOIN first_pages USING (market, genre)
LEFT JOIN (SELECT DISTINCT uri, true AS is_known FROM tracks) USING (uri)
GROUP BY market, genre"""
