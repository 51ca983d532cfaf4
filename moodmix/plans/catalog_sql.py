"""DuckDB reference queries over the input tables for the jobs in ``catalog``."""

from moodmix.plans.loading_sql import TRACK_LOOKUPS

# The genre lists of the weather moods, then those of the named moods.
GENRE_LISTS = """[
    'acoustic,folk,singer-songwriter', 'pop,disco,summer', 'pop', 'tropical-house,synth-pop',
    'indie,alternative,lo-fi', 'jazz,piano,sleep', 'blues,soul,r-n-b',
    'classical,ambient,christmas', 'rock,metal,soundtracks', 'deep-house,ambient,minimal-techno',
    'pop,dance,electronic', 'acoustic,jazz,lo-fi', 'indie,alternative', 'blues,sad,piano',
    'rock,metal,punk', 'chill,ambient']"""

TRACKS_BY_URI = """
SELECT * FROM tracks WHERE uri <> ''
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY track_id) = 1"""

MERGE_TRACK_CATALOG = f"""
WITH known AS (
    SELECT uri, track_id, title, coalesce(array_to_string(artists, '; '), '') AS artists,
           coalesce(array_to_string(image_urls, '; '), '') AS image_urls
    FROM ({TRACKS_BY_URI})
), newest AS (
    SELECT * FROM ({TRACK_LOOKUPS}) WHERE uri <> ''
    QUALIFY row_number() OVER (
        PARTITION BY uri ORDER BY fetched_ts DESC, payload_id DESC, position DESC) = 1
)
SELECT uri, track_id, if(payload_id IS NULL, k.title, n.title) AS title,
       coalesce(n.artists, k.artists) AS artists,
       coalesce(n.image_urls, k.image_urls) AS image_urls,
       CASE WHEN track_id IS NULL THEN 'inserted'
            WHEN payload_id IS NULL THEN 'unchanged'
            WHEN k.title IS DISTINCT FROM n.title OR k.artists <> n.artists
              OR k.image_urls <> n.image_urls THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM known k FULL JOIN newest n USING (uri)"""

CATALOG_AUDIT = f"""
WITH owned AS (SELECT *, min(track_id) OVER (PARTITION BY uri) AS first_id FROM tracks)
SELECT * FROM (
    SELECT track_id, unnest([
        CASE WHEN coalesce(uri, '') = '' THEN 'no_uri' END,
        CASE WHEN uri <> '' AND first_id < track_id THEN 'shadowed_uri' END,
        CASE WHEN coalesce(len(artists), 0) = 0 THEN 'no_artist' END,
        CASE WHEN coalesce(list_count(markets), 0) = 0 THEN 'no_market' END,
        CASE WHEN list_has_any(genres, string_split(array_to_string({GENRE_LISTS}, ','), ','))
                  IS NOT TRUE THEN 'no_searched_genre' END,
        CASE WHEN valence + energy + tempo + acousticness IS NULL THEN 'no_features' END
    ]) AS problem, uri FROM owned)
WHERE problem IS NOT NULL"""

CREDITS = """
SELECT DISTINCT * FROM (SELECT track_id, unnest(artists) AS artist FROM tracks)
WHERE artist IS NOT NULL"""

ARTIST_LINKS = f"""
SELECT DISTINCT a.artist, b.artist AS other
FROM ({CREDITS}) a JOIN ({CREDITS}) b USING (track_id)"""

ARTIST_CIRCLES = f"""
WITH RECURSIVE links AS MATERIALIZED ({ARTIST_LINKS}),
circles(artist, circle_id) USING KEY (artist) AS (
    SELECT artist, min(track_id) FROM ({CREDITS}) GROUP BY artist
    UNION ALL
    SELECT l.other, min(c.circle_id)
    FROM circles c JOIN links l USING (artist)
    JOIN recurring.circles known ON known.artist = l.other
    WHERE c.circle_id < known.circle_id GROUP BY l.other
)
SELECT artist, circle_id, count(*) OVER (PARTITION BY circle_id) AS n_artists FROM circles"""

SPREAD_GENRES = f"""
WITH RECURSIVE links AS MATERIALIZED ({ARTIST_LINKS}),
tagged AS (
    SELECT artist, genre
    FROM ({CREDITS})
    JOIN (SELECT track_id, unnest(list_distinct(genres)) AS genre FROM tracks) USING (track_id)
    GROUP BY artist, genre
    QUALIFY row_number() OVER (PARTITION BY artist ORDER BY count(*) DESC, genre) = 1
), reached(artist, genre, hops) USING KEY (artist) AS (
    SELECT artist, genre, 0 FROM tagged
    UNION ALL
    SELECT l.other, min(r.genre), min(r.hops) + 1
    FROM reached r JOIN links l USING (artist)
    WHERE l.other NOT IN (SELECT artist FROM recurring.reached) GROUP BY l.other
)
SELECT artist, genre, hops
FROM (SELECT DISTINCT artist FROM links) LEFT JOIN reached USING (artist)"""
