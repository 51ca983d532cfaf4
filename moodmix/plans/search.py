"""Jobs that search the catalog and the stored search pages for candidate tracks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodmix import rules
from moodmix.functions.lists import market_or_default
from moodmix.operators import nearest, search
from moodmix.operators.joins import materialize_for_joins
from moodmix.operators.playlists import collect_pool_lists, sample_playlist
from moodmix.operators.search import PAGE, POOL
from moodmix.plans.weather import load_request_conditions
from moodmix.scratch import materialize
from moodmix.sources.inputs import REQUESTS, SEARCH_PAYLOADS, TRACKS
from moodmix.sources.responses import read_search_hits, read_search_pages
from moodmix.sources.store import Store, Table

MOOD_POOLS = Table("mood_pools")

# Default mood-to-genres mapping, used when the caller does not provide one.
TRIAL_MOODS = {
    "Calm": "piano,sleep,ambient",
    "Rain Night": "jazz,blues,soul,sad",
    "Träumig": "dream-pop",
    "Workout": "dance",
    "Neutral": "folk,indie",
}


def tracks_in_market(
    spark: SparkSession, input_dir: str, *, market: str = rules.DEFAULT_MARKET
) -> DataFrame:
    """List the tracks available in a market. The market code must match exactly."""
    playable = search.tracks_in_market(TRACKS.read(spark, input_dir), market)
    return playable.select("track_id", "uri", "title", "search_rank")


def top_hits_per_genre(
    spark: SparkSession, input_dir: str, *, page_size: int = rules.PAGE_SIZE
) -> DataFrame:
    """Simulate a genre search on the catalog, returning one page of hits per market and genre.

    Tracks are ordered by ``search_rank`` (nulls last), then by track ID.
    """
    pages = search.get_top_hits_per_genre(TRACKS.read(spark, input_dir), page_size)
    return pages.select(*PAGE, "hit_rank", "track_id", "uri")


def mood_genres(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each requested mood name to its genres, returning one row per request.

    Values that do not exactly match a named mood get the neutral genres, with ``is_fallback`` set.
    """
    with_genres = search.with_mood_genres(
        REQUESTS.read_distinct(spark, input_dir), "asked_mood"
    )
    return with_genres.select("request_id", "asked_mood", "genres", "is_fallback")


def genre_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each pool's hits per genre, before deduplication.

    A pool is keyed by a requested market and a mood's genre list. Hits without a URI are dropped
    after the page limit is applied, so ranks may have gaps.
    """
    hits = search.find_genre_matches(_load_requested_pages(spark, input_dir))
    return hits.select(*POOL, "genre_pos", "hit_rank", "genre", "track_id", "uri")


def any_genre_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the hits of one combined search per pool, matching any of its genres.

    A track appears once even if several genres match. Hits without a URI leave gaps in the ranks.
    """
    hits = search.find_any_genre_matches(_load_requested_pages(spark, input_dir))
    return hits.select(*POOL, "hit_rank", "track_id", "uri")


def underfilled_pools(
    spark: SparkSession, input_dir: str, *, wanted: int = rules.SEARCH_SIZE
) -> DataFrame:
    """Find pools with fewer than ``wanted`` hits, including empty pools.

    The threshold applies to ``n_hits``, which includes duplicates. ``n_distinct`` counts distinct
    URIs.
    """
    hits = search.find_genre_matches(
        search.get_top_hits_per_genre(TRACKS.read(spark, input_dir))
    )
    return search.find_underfilled_pools(
        _load_requested_pools(spark, input_dir), hits, wanted
    )


def candidate_pools(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the candidate tracks for playlist sampling, per requested market and genre list.

    Returns one row per pool and distinct URI, in first-seen order, with the first matching genre.
    """
    return search.dedup_candidates(
        search.find_genre_matches(_load_requested_pages(spark, input_dir))
    )


def apply_mood_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    moods: Mapping = TRIAL_MOODS,
) -> DataFrame:
    """Publish candidate pools for a custom mood mapping and report their request coverage.

    ``moods`` maps each name to an ordered, comma-separated genre list. It replaces the named moods
    and must include Neutral. Returns one row per requested market and mood, with its request,
    fallback and candidate counts, and whether there are enough candidates for a playlist.
    """
    demand = search.compute_mood_demand(REQUESTS.read_distinct(spark, input_dir), moods)
    demand = materialize(demand)
    genre_lists = sorted(set(moods.values()))
    candidates = search.candidate_pools(TRACKS.read(spark, input_dir), genre_lists)
    pools = candidates.join(demand, POOL).select(
        "market", "mood", "position", "uri", "genre"
    )
    stored_pools = Store(spark, output_dir).publish(MOOD_POOLS, pools)
    pool_sizes = stored_pools.groupBy("market", "mood").agg(
        F.count("*").alias("n_candidates")
    )
    coverage = demand.join(pool_sizes, ["market", "mood"], "left").fillna(0)
    return coverage.withColumn(
        "is_enough", col("n_candidates") >= rules.MIN_PLAYLIST_SIZE
    )


def widen_underfilled_pools(
    spark: SparkSession, input_dir: str, *, wanted: int = rules.PLAYLIST_SIZE
) -> DataFrame:
    """Compute how far each pool must expand into related genres to fill a playlist.

    Returns one row per pool with the number of expansion rounds (``n_rounds``), the resulting
    genres and URIs, and whether they suffice. Two genres are related if any track lists both.
    """
    tracks = TRACKS.read(spark, input_dir)
    return search.widen_pools(_load_requested_pools(spark, input_dir), tracks, wanted)


def top_up_candidates(
    spark: SparkSession, input_dir: str, *, wanted: int = rules.PLAYLIST_SIZE
) -> DataFrame:
    """Extract each request's candidates from its stored search responses.

    Returns one row per request and distinct URI, in first-seen order. The combined search is used
    only if the single-genre searches returned fewer than ``wanted`` hits.
    """
    hits = read_search_hits(SEARCH_PAYLOADS.read_distinct(spark, input_dir))
    return search.top_up_candidates(hits, wanted)


def search_tracks_for_mood(
    spark: SparkSession,
    input_dir: str,
    *,
    count: int = rules.SEARCH_SIZE,
    seed: int = rules.DEFAULT_SEED,
) -> DataFrame:
    """Sample up to ``count`` tracks for the mood named in each request.

    Returns one row per request and position; empty pools produce no rows. Sampling is deterministic
    for a given seed.
    """
    genre_lists = tuple(rules.NAMED_MOODS.values())
    candidates = search.candidate_pools(TRACKS.read(spark, input_dir), genre_lists)
    requests = REQUESTS.read_distinct(spark, input_dir).withColumn(
        "market", market_or_default()
    )
    with_genres = search.with_mood_genres(requests, "asked_mood")
    return sample_playlist(
        with_genres,
        materialize_for_joins(collect_pool_lists(candidates, "uri")),
        count,
        seed,
    )


def rank_by_audio_features(
    spark: SparkSession, input_dir: str, *, count: int = rules.PLAYLIST_SIZE
) -> DataFrame:
    """Select the tracks in each request's genre pool that are nearest to its target audio features.

    Returns one row per request and position, with the ``distance``. Ties are broken by ascending
    URI, and tracks with a missing feature are excluded.
    """
    tracks = TRACKS.read(spark, input_dir)
    profiles = load_request_conditions(spark, input_dir)
    return nearest.rank_by_audio_features(
        profiles, search.candidate_pools(tracks), tracks, count
    )


def nearest_tracks_in_market(
    spark: SparkSession, input_dir: str, *, count: int = rules.PLAYLIST_SIZE
) -> DataFrame:
    """Find the exact nearest neighbors of each request's audio targets across its whole market.

    Returns one row per request and position, with the ``distance``. Genres are ignored, and ties
    are broken by ascending track ID.
    """
    profiles = load_request_conditions(spark, input_dir)
    return nearest.find_nearest_in_market(
        profiles, TRACKS.read(spark, input_dir), count
    )


def documented_vs_coded_pools(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the overlap of each mood's pool with the fallback pool to show the effect of weather.

    Returns one row per requested market and mood. ``n_documented`` is the pool size used by
    ``generate_playlists``, and ``n_coded`` the one used by ``generate_playlists_as_coded``.
    """
    candidates = search.candidate_pools(TRACKS.read(spark, input_dir))
    return search.compare_with_fallback(
        load_request_conditions(spark, input_dir), candidates
    )


def search_catalog_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the catalog with the music service's stored single-genre search results.

    Returns one row per market and genre, counting how many of the distinct URIs from the service
    are on the catalog's first page and how many are missing from the catalog.
    """
    pages = read_search_pages(SEARCH_PAYLOADS.read_distinct(spark, input_dir))
    return search.search_agreement(pages, TRACKS.read(spark, input_dir))


def _load_requested_pools(spark: SparkSession, input_dir: str) -> DataFrame:
    return search.build_pool_keys(
        search.get_requested_markets(REQUESTS.read(spark, input_dir))
    )


def _load_requested_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    markets = search.get_requested_markets(REQUESTS.read(spark, input_dir))
    # Avoid a semi join: Spark would push it below the ranking and shuffle the catalog by market.
    return search.get_top_hits_per_genre(TRACKS.read(spark, input_dir)).join(
        markets, "market"
    )


JOBS = (
    tracks_in_market,
    top_hits_per_genre,
    mood_genres,
    genre_matches,
    any_genre_matches,
    underfilled_pools,
    candidate_pools,
    apply_mood_table,
    widen_underfilled_pools,
    top_up_candidates,
    search_tracks_for_mood,
    rank_by_audio_features,
    nearest_tracks_in_market,
    documented_vs_coded_pools,
    search_catalog_agreement,
)
