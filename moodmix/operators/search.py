"""Catalog search by market and genre, and candidate pools built from the hits.

Requests are never joined directly to the catalog. The catalog is first reduced to one result page
per market and genre. A *pool*, keyed by market and a comma-separated genre list, combines a few of
those pages and is shared by every request that would run the same search.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    find_in_set,
    lead,
    lit,
    posexplode,
    regexp_extract,
    row_number,
    split,
    when,
    zeroifnull,
)

from moodmix import rules
from moodmix.functions.expressions import literal_column, map_lookup
from moodmix.functions.lists import is_valid_uri, market_or_default, distinct_non_null
from moodmix.functions.mood import is_named_mood, named_mood_genres, seed_genres
from moodmix.operators.graph import propagate_labels
from moodmix.operators.joins import join_lookup
from moodmix.operators.ordered import with_running_measures, total
from moodmix.operators.ranking import first_per_key, top_per_key
from moodmix.scratch import materialize

POOL = ["market", "genres"]
PAGE = ["market", "genre"]

_IS_COMBINED_SEARCH = "contains(search_text, ' OR ')"
_SINGLE_GENRE_SEARCH = r'\Agenre:"([^"]+)"\z'


def with_mood_genres(
    df: DataFrame, mood_column: str, moods: Mapping[str, str] = rules.NAMED_MOODS
) -> DataFrame:
    """Add the ``genres`` for the mood in ``mood_column``, and an ``is_fallback`` flag."""
    if rules.FALLBACK_MOOD not in moods:
        raise ValueError(
            f"A table of moods needs {rules.FALLBACK_MOOD} to fall back on"
        )
    with_genres = df.withColumn("genres", named_mood_genres(mood_column, moods))
    return with_genres.withColumn("is_fallback", ~is_named_mood(mood_column, moods))


def compute_mood_demand(requests: DataFrame, moods: Mapping[str, str]) -> DataFrame:
    """Count the requests that resolve to each of ``moods`` in every requested market."""
    resolved_mood = when(col("is_fallback"), rules.FALLBACK_MOOD).otherwise(
        col("asked_mood")
    )
    counts = (
        with_mood_genres(requests, "asked_mood", moods)
        .groupBy(market_or_default().alias("market"), resolved_mood.alias("mood"))
        .agg(
            count("*").alias("n_requests"), count_if("is_fallback").alias("n_fallback")
        )
    )
    markets = counts.select("market").distinct()
    market_moods = markets.select(
        "market", explode(literal_column(moods)).alias("mood", "genres")
    )
    return market_moods.join(counts, ["market", "mood"], "left").fillna(0)


def tracks_in_market(
    tracks: DataFrame, market: str = rules.DEFAULT_MARKET
) -> DataFrame:
    """Return the tracks playable in ``market`` (exact match)."""
    return tracks.filter(array_contains("markets", market))


def get_top_hits_per_genre(
    tracks: DataFrame, page_size: int = rules.PAGE_SIZE
) -> DataFrame:
    """Return the first page per market and genre. Invalid URIs still count toward ``page_size``."""
    exploded = (
        tracks.withColumn("genre", explode(distinct_non_null("genres")))
        .withColumn("market", explode(distinct_non_null("markets")))
        .select(*PAGE, "search_rank", "track_id", "uri")
    )
    return _get_first_page(exploded, PAGE, page_size)


def drop_unusable_hits(hits: DataFrame) -> DataFrame:
    """Drop hits with a null or empty URI."""
    return hits.filter(is_valid_uri())


def get_requested_markets(requests: DataFrame) -> DataFrame:
    """Return the distinct markets searched by the requests."""
    return requests.select(market_or_default().alias("market")).distinct()


def build_pool_keys(
    markets: DataFrame, genre_lists: Sequence[str] = rules.GENRE_LISTS
) -> DataFrame:
    """Build a pool key for each market and genre list, including those with no hits."""
    return markets.select(
        "market", explode(literal_column(genre_lists)).alias("genres")
    )


def find_genre_matches(
    pages: DataFrame, genre_lists: Sequence[str] = rules.GENRE_LISTS
) -> DataFrame:
    """Return the valid hits for each genre of each pool. A track in two genres appears twice."""
    return drop_unusable_hits(_expand_pages_to_pools(pages, genre_lists))


def find_any_genre_matches(
    pages: DataFrame,
    genre_lists: Sequence[str] = rules.GENRE_LISTS,
    page_size: int = rules.PAGE_SIZE,
) -> DataFrame:
    """Return the valid hits of one combined search per pool, matching any of its genres.

    All searches share one ranking, so the combined page is a subset of the single-genre ``pages``
    of the same size and the catalog does not need to be rescanned.
    """
    pool_hits = _expand_pages_to_pools(pages, genre_lists).select(
        *POOL, "search_rank", "track_id", "uri"
    )
    return drop_unusable_hits(_get_first_page(pool_hits.distinct(), POOL, page_size))


def find_underfilled_pools(
    pools: DataFrame, hits: DataFrame, wanted: int = rules.SEARCH_SIZE
) -> DataFrame:
    """Return pools with fewer than ``wanted`` hits, counting duplicates. Includes empty pools."""
    counts = hits.groupBy(*POOL).agg(
        count("*").alias("n_hits"), count_distinct("uri").alias("n_distinct")
    )
    return pools.join(counts, POOL, "left").fillna(0).filter(col("n_hits") < wanted)


def dedup_candidates(hits: DataFrame) -> DataFrame:
    """Deduplicate each pool's URIs in first-seen order. A pool has at most one page per genre."""
    order = ["genre_pos", "hit_rank"]
    pool_hits = hits.select(*POOL, "uri", "genre", *order).repartition(*POOL)
    position = row_number().over(Window.partitionBy(*POOL).orderBy(*order))
    return first_per_key(pool_hits, [*POOL, "uri"], order).select(
        *POOL, position.alias("position"), "uri", "genre"
    )


def candidate_pools(
    tracks: DataFrame, genre_lists: Sequence[str] = rules.GENRE_LISTS
) -> DataFrame:
    """Return the candidates for each genre list in every catalog market.

    No top-up is applied, because a combined search of the same catalog finds no new URIs.
    """
    return dedup_candidates(
        find_genre_matches(get_top_hits_per_genre(tracks), genre_lists)
    )


def top_up_candidates(hits: DataFrame, wanted: int = rules.PLAYLIST_SIZE) -> DataFrame:
    """Return each request's distinct URIs from the service's stored search result pages.

    Combined-search hits are ordered last, and are included only if the single-genre searches
    returned fewer than ``wanted`` hits, counting duplicates.
    """
    order = ["from_top_up", "call_no", "payload_id", "hit_rank"]
    flagged = hits.withColumn("from_top_up", expr(_IS_COMBINED_SEARCH))
    first_hits = first_per_key(
        flagged.select("request_id", "uri", *order),
        ["request_id", "uri"],
        order,
        single_hits=expr("count_if(NOT from_top_up)"),
    )
    with_counts = with_running_measures(
        first_hits,
        ["request_id"],
        order,
        position=total(lit(1)),
        single_hits_so_far=total(col("single_hits")),
    )
    return with_counts.filter(
        f"NOT from_top_up OR single_hits_so_far < {int(wanted)}"
    ).selectExpr("request_id", "int(position) AS position", "uri", "from_top_up")


def top_up_uris(hits: DataFrame, wanted: int = rules.PLAYLIST_SIZE) -> DataFrame:
    """Return the URIs of ``top_up_candidates`` unordered, using two aggregations and no sort."""
    single_hits = expr(f"count_if(NOT {_IS_COMBINED_SEARCH}) AS single_hits")
    uri_counts = materialize(hits.groupBy("request_id", "uri").agg(single_hits))
    totals = uri_counts.groupBy("request_id").agg(F.sum("single_hits").alias("total"))
    underfilled = totals.filter(col("total") < wanted)
    top_ups = join_lookup(
        uri_counts.filter("single_hits = 0"), underfilled, ["request_id"], "left_semi"
    )
    return uri_counts.filter("single_hits > 0").unionByName(top_ups).drop("single_hits")


def compare_with_fallback(conditions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Measure the overlap between the mood's pool and the fallback pool per requested market and mood."""
    pools = candidates.groupBy(*POOL).agg(collect_list("uri").alias("uris"))
    fallback = pools.filter(col("genres") == rules.FALLBACK_GENRES)
    demand = (
        conditions.groupBy(market_or_default().alias("market"), "mood")
        .agg(count("*").alias("n_requests"))
        .withColumn("genres", seed_genres())
    )
    return (
        demand.join(pools, POOL, "left")
        .join(fallback.selectExpr("market", "uris AS fallback_uris"), "market", "left")
        .selectExpr(
            "market",
            "mood",
            "n_requests",
            "coalesce(array_size(uris), 0L) AS n_documented",
            "coalesce(array_size(fallback_uris), 0L) AS n_coded",
            "coalesce(array_size(array_intersect(uris, fallback_uris)), 0L) AS n_shared",
        )
        .withColumn(
            "jaccard", expr("try_divide(n_shared, n_documented + n_coded - n_shared)")
        )
    )


def search_agreement(stored_pages: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count the service's hits that are also on the catalog's first page, per market and genre."""
    genre = regexp_extract("search_text", _SINGLE_GENRE_SEARCH, 1)
    valid_uris = expr("filter(uris, uri -> uri != '')")
    # Count each page at its first valid hit to avoid a second distinct count.
    uri_counts = (
        stored_pages.withColumn("genre", genre)
        .filter("genre != ''")
        .select(*PAGE, posexplode(valid_uris).alias("place", "uri"))
        .groupBy(*PAGE, "uri")
        .agg(count("*").alias("hits"), expr("count_if(place = 0) AS pages"))
    )
    top_hits = (
        get_top_hits_per_genre(tracks)
        .selectExpr(*PAGE, "uri", "true AS in_top")
        .distinct()
    )
    catalog_uris = tracks.selectExpr("uri", "true AS is_known").distinct()
    return (
        join_lookup(
            uri_counts.join(top_hits, [*PAGE, "uri"], "left"), catalog_uris, ["uri"]
        )
        .groupBy(*PAGE)
        .agg(
            F.sum("pages").alias("n_pages"),
            F.sum("hits").alias("n_hits"),
            count("*").alias("n_uris"),
            count("in_top").alias("n_in_top"),
            expr("count_if(is_known IS NULL) AS n_unknown"),
        )
    )


def widen_pools(
    pools: DataFrame, tracks: DataFrame, wanted: int = rules.PLAYLIST_SIZE
) -> DataFrame:
    """Compute how many hops to related genres each pool needs to reach ``wanted`` URIs.

    Two genres are related if a track lists both. Pools that are already full skip the traversal.
    """
    markets = pools.select("market").distinct()
    pages = drop_unusable_hits(get_top_hits_per_genre(tracks)).join(
        markets, "market", "left_semi"
    )
    pages = materialize(pages.select(*PAGE, "uri"))
    initial_counts = materialize(
        pools.withColumn("genre", explode(split("genres", ",")))
        .join(pages, PAGE, "left")
        .groupBy(*POOL)
        .agg(
            count_distinct("genre").alias("n_genres"),
            count_distinct("uri").alias("n_uris"),
        )
        .select(*POOL, lit(0).alias("n_rounds"), "n_genres", "n_uris")
        .withColumn("is_filled", col("n_uris") >= wanted)
    )
    underfilled = initial_counts.filter("NOT is_filled").select(*POOL)
    return initial_counts.filter("is_filled").unionByName(
        _widen(underfilled, pages, tracks, wanted)
    )


def _widen(
    pools: DataFrame, pages: DataFrame, tracks: DataFrame, wanted: int
) -> DataFrame:
    """Expand each genre list once for all markets, then find the first round that fills each pool."""
    seeds = (
        pools.select("genres")
        .distinct()
        .selectExpr(
            "genres AS lane", "explode(split(genres, ',')) AS node", "'' AS label"
        )
    )
    reachable = propagate_labels(
        tracks.select(distinct_non_null("genres").alias("nodes")), seeds
    ).selectExpr("lane AS genres", "node AS genre", "hops AS n_rounds")
    new_genres = reachable.groupBy("genres", "n_rounds").agg(
        count("*").alias("new_genres")
    )
    new_uris = (
        join_lookup(pools, reachable, ["genres"], "inner")
        .join(pages, PAGE)
        .groupBy(*POOL, "uri")
        .agg(F.min("n_rounds").alias("n_rounds"))
        .groupBy(*POOL, "n_rounds")
        .agg(count("*").alias("new_uris"))
    )
    pool_window = Window.partitionBy(*POOL).orderBy("n_rounds")
    running_counts = (
        join_lookup(pools, new_genres, ["genres"], "inner")
        .join(new_uris, [*POOL, "n_rounds"], "left")
        .select(
            *POOL,
            "n_rounds",
            F.sum("new_genres").over(pool_window).alias("n_genres"),
            zeroifnull(F.sum("new_uris").over(pool_window)).alias("n_uris"),
            lead("n_rounds").over(pool_window).isNull().alias("is_widest"),
        )
        .withColumn("is_filled", col("n_uris") >= wanted)
    )
    terminal_rounds = running_counts.filter("is_filled OR is_widest").drop("is_widest")
    return first_per_key(terminal_rounds, POOL, ["n_rounds"])


def _get_first_page(
    tracks: DataFrame, keys: Sequence[str], page_size: int
) -> DataFrame:
    order = [asc_nulls_last("search_rank"), "track_id"]
    return top_per_key(tracks, keys, order, page_size, "hit_rank")


def _expand_pages_to_pools(pages: DataFrame, genre_lists: Sequence[str]) -> DataFrame:
    """Explode each hit to one row per list containing its genre, with the genre's list position."""
    lists_by_genre: dict[str, list[str]] = {}
    for genres in genre_lists:
        for genre in dict.fromkeys(genres.split(",")):
            lists_by_genre.setdefault(genre, []).append(genres)
    return (
        pages.filter(array_contains(literal_column(list(lists_by_genre)), col("genre")))
        .withColumn("genres", explode(map_lookup("genre", lists_by_genre)))
        .withColumn("genre_pos", find_in_set("genre", "genres"))
    )
