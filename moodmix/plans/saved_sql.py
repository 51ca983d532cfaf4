"""DuckDB reference queries over the input tables for the jobs in ``saved``."""

from moodmix.plans.catalog_sql import TRACKS_BY_URI
from moodmix.plans.loading_sql import IDENTIFY_USERS
from moodmix.plans.weather_sql import ENERGY, GENRES, VALENCE

PLAYLISTS = r"""
SELECT *, split_part(mood, ' ', 1) AS condition, split_part(mood, ' ', 2) AS daypart
FROM (SELECT DISTINCT * REPLACE (coalesce(market, 'AT') AS market),
             nullif(regexp_extract(description, ' \| Mood: ('
                 || '(Clear|Cloudy|Rain|Snow|Thunderstorm|Neutral) (Morning|Day|Evening|Night))$',
                 1), '') AS mood
      FROM saved_playlists)"""

ITEMS = """
SELECT playlist_id, uri, min(place) AS place
FROM (SELECT playlist_id, unnest(uris) AS uri, generate_subscripts(uris, 1) AS place
      FROM saved_playlists)
WHERE uri <> '' GROUP BY playlist_id, uri"""

STORE_PLAYLISTS = f"""
SELECT playlist_id,
       (row_number() OVER (PARTITION BY playlist_id ORDER BY place))::INTEGER AS position,
       uri, account_id, created_ts::DATE AS created_date, playlist_name, description, is_public,
       (count(*) OVER (PARTITION BY playlist_id))::INTEGER AS n_tracks
FROM ({PLAYLISTS}) JOIN ({ITEMS}) USING (playlist_id) JOIN ({IDENTIFY_USERS}) USING (user_id)
WHERE account_id IS NOT NULL QUALIFY n_tracks >= 5"""

PLAYLIST_PREVIEWS = f"""
WITH cards AS (
    SELECT *, bool_or(coalesce(len(artists), 0) = 0) OVER (PARTITION BY playlist_id) AS is_spoilt
    FROM (SELECT playlist_id, unnest(uris) AS uri, generate_subscripts(uris, 1) AS place
          FROM ({PLAYLISTS}))
    LEFT JOIN ({TRACKS_BY_URI}) USING (uri) WHERE place <= 6
)
SELECT playlist_id, place::INTEGER AS position, artists[1] AS artist, title,
       coalesce(image_urls[-1], '') AS image_url
FROM cards WHERE NOT is_spoilt
UNION ALL
SELECT DISTINCT playlist_id, 1, 'System', 'Preview Unavailable', '' FROM cards WHERE is_spoilt"""

PLAYLIST_AUDIT = f"""
WITH checked AS (
    SELECT playlist_id, count(*) AS n_different, count(*) FILTER (offered IS NULL) AS n_missing,
           count(*) FILTER (NOT list_contains(offered, market)) AS n_blocked
    FROM ({ITEMS}) JOIN ({PLAYLISTS}) USING (playlist_id)
    LEFT JOIN (SELECT uri, flatten(list(coalesce(markets, []))) AS offered FROM tracks GROUP BY uri)
        USING (uri)
    GROUP BY playlist_id
)
SELECT playlist_id, mood, coalesce(len(uris), 0) AS n_items,
       coalesce(len([u FOR u IN uris IF coalesce(u, '') = '']), 0) AS n_blank,
       coalesce(n_different, 0) AS n_distinct, coalesce(n_missing, 0) AS n_unknown,
       coalesce(n_blocked, 0) AS n_unavailable,
       n_items BETWEEN 5 AND 20 AND n_distinct = n_items AND n_unknown + n_unavailable = 0
           AS is_valid
FROM ({PLAYLISTS}) LEFT JOIN checked USING (playlist_id)"""

TRACKS_WITH_MOOD = f"""
SELECT * FROM ({PLAYLISTS}) JOIN ({ITEMS}) USING (playlist_id) JOIN ({TRACKS_BY_URI}) USING (uri)
WHERE mood IS NOT NULL"""

PLAYLIST_MOOD_FIT = f"""
SELECT playlist_id, mood, count(*) AS n_tracks,
       avg((list_has_any(genres, string_split({GENRES}, ',')) IS TRUE)::INTEGER) AS genre_share,
       avg(abs(valence - {VALENCE})) AS valence_gap, avg(abs(energy - {ENERGY})) AS energy_gap
FROM ({TRACKS_WITH_MOOD}) GROUP BY playlist_id, mood"""

TOP_ARTISTS_PER_MOOD = f"""
SELECT mood,
       (row_number() OVER (PARTITION BY mood ORDER BY count(DISTINCT playlist_id) DESC, artist))
           ::INTEGER AS artist_rank,
       artist, count(DISTINCT playlist_id) AS n_playlists, count(DISTINCT user_id) AS n_users
FROM (SELECT mood, playlist_id, user_id, unnest(artists) AS artist FROM ({TRACKS_WITH_MOOD}))
WHERE artist IS NOT NULL GROUP BY mood, artist QUALIFY artist_rank <= 10"""

REPEAT_EXPOSURE = f"""
WITH numbered AS (
    SELECT playlist_id, user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY created_ts, playlist_id))::INTEGER
               AS playlist_no
    FROM ({PLAYLISTS})
), sightings AS (
    SELECT playlist_id, uri,
           lag(playlist_no) OVER (PARTITION BY user_id, uri ORDER BY playlist_no) AS last_seen
    FROM numbered JOIN ({ITEMS}) USING (playlist_id)
)
SELECT playlist_id, user_id, playlist_no, count(uri) AS n_uris, count(last_seen) AS n_seen_before,
       count(*) FILTER (last_seen = playlist_no - 1) AS n_in_previous
FROM numbered LEFT JOIN sightings USING (playlist_id) GROUP BY playlist_id, user_id, playlist_no"""

TRACKS_SAVED_TOGETHER = f"""
WITH held AS (SELECT *, count(*) OVER (PARTITION BY uri) AS n_playlists FROM ({ITEMS}))
SELECT a.uri,
       (row_number() OVER (PARTITION BY a.uri ORDER BY count(*) DESC, b.uri))::INTEGER AS pair_rank,
       b.uri AS other_uri, count(*) AS n_together,
       count(*) / (min(a.n_playlists) + min(b.n_playlists) - count(*)) AS jaccard
FROM held a JOIN held b ON a.playlist_id = b.playlist_id AND a.uri <> b.uri
GROUP BY a.uri, b.uri HAVING count(*) >= 2 QUALIFY pair_rank <= 10"""

APPROX_OVEREXPOSED_TRACKS = f"""
SELECT uri, count(*) AS approx_playlists FROM ({ITEMS}) GROUP BY uri
HAVING count(*) * 100 >= (SELECT count(DISTINCT playlist_id) FROM saved_playlists)"""

WEATHER_TRACK_AFFINITY = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT playlist_id, uri, count(*) OVER (PARTITION BY playlist_id) AS n_uris,
           count(*) OVER (PARTITION BY uri) AS n_playlists
    FROM ({ITEMS})
), starts AS MATERIALIZED (
    SELECT condition, playlist_id, 1 / count(*) OVER (PARTITION BY condition) AS weight
    FROM ({PLAYLISTS}) WHERE mood IS NOT NULL AND playlist_id IN (SELECT playlist_id FROM links)
), first_scores AS MATERIALIZED (
    SELECT condition, uri, sum(weight / n_uris) AS score
    FROM starts JOIN links USING (playlist_id) GROUP BY condition, uri
), walk(step, condition, uri, score) AS (
    SELECT 1, * FROM first_scores
    UNION ALL
    SELECT step + 1, condition, uri, 0.85 * sum(received / n_uris) + 0.15 * coalesce(min(score), 0)
    FROM (SELECT step, condition, playlist_id, sum(score / n_playlists) AS received
          FROM walk JOIN links USING (uri) WHERE step < 10 GROUP BY step, condition, playlist_id)
    JOIN links USING (playlist_id) LEFT JOIN first_scores USING (condition, uri)
    GROUP BY step, condition, uri
)
SELECT condition, uri, score FROM walk WHERE step = 10"""
