"""Point-in-time resolution of requests against music service responses.

A *fact* is a service response for a *topic*: a user's account, or the result page of one search in
one market. A request depends on a few topics, and the facts valid as of its ``deadline`` form its
*basis*. The same basis gives the same result, so a stream can detect which results a late-arriving
fact changes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from moodmix import rules
from moodmix.functions.draws import sample_indices
from moodmix.functions.expressions import map_lookup
from moodmix.functions.lists import market_or_default, distinct_valid_uris
from moodmix.operators.joins import join_lookup, materialize_for_joins
from moodmix.operators.playlists import IS_CREATED, with_playlist_status
from moodmix.operators.temporal import as_of
from moodmix.sources.bodies import parse_bodies
from moodmix.sources.responses import (
    SEARCH_BODY_SCHEMA,
    read_search_pages,
    read_user_profiles,
)

FACT_ORDER = ("fetched_ts", "payload_id")

# Pools used by more requests than this are salted to spread the requests across tasks.
REQUESTS_PER_POOL = 1000


def _build_search_queries(genres: str) -> dict[str, bool]:
    """Map each search query for a genre list to whether it is a fallback for too few hits."""
    queries = [f'genre:"{genre}"' for genre in genres.split(",")]
    return {" OR ".join(queries): True} | dict.fromkeys(queries, False)


_SEARCHES = {
    mood.genres: _build_search_queries(mood.genres)
    for mood in rules.WEATHER_MOODS.values()
}
_MOST_SEARCHES = max(map(len, _SEARCHES.values()))


def extract_facts(user_payloads: DataFrame, search_payloads: DataFrame) -> DataFrame:
    """Extract facts from sign-ins and from the searches used by weather moods. Supports streaming.

    A failed sign-in still produces a fact, which leaves the user without an account. A failed
    search produces none, so the previous page remains valid.
    """
    sign_ins = read_user_profiles(user_payloads)
    accounts = sign_ins.select(_build_topic_key("user_id"), *FACT_ORDER, "account_id")
    is_mood_query = col("search_text").isin(sorted(set().union(*_SEARCHES.values())))
    valid_payloads = parse_bodies(
        search_payloads.filter(is_mood_query), SEARCH_BODY_SCHEMA
    ).filter("reason IS NULL")
    pages = read_search_pages(valid_payloads).select(
        _build_topic_key("market", "search_text"),
        *FACT_ORDER,
        expr("coalesce(array_size(filter(uris, uri -> uri != '')), 0) AS n_hits"),
        distinct_valid_uris().alias("uris"),
    )
    return accounts.unionByName(pages, allowMissingColumns=True)


def explode_request_dependencies(requests: DataFrame) -> DataFrame:
    """Return one row per request and ``topic`` it depends on, with the request's ``deadline``."""
    normalized = requests.withColumn("market", market_or_default())
    searches = explode(map_lookup("seed_genres", _SEARCHES)).alias(
        "search_text", "is_top_up"
    )
    columns = ("request_id", "deadline", "is_top_up")
    page_deps = normalized.select("*", searches).select(
        _build_topic_key("market", "search_text"), *columns
    )
    account_deps = normalized.withColumn("is_top_up", lit(False)).select(
        _build_topic_key("user_id"), *columns
    )
    return page_deps.unionByName(account_deps)


def bases(
    requests: DataFrame, facts: DataFrame, wanted: int = rules.PLAYLIST_SIZE
) -> DataFrame:
    """Return each request's ``basis``: its ``account_id`` and its candidate pool's ``page_ids``.

    The combined search is used only if the others total fewer than ``wanted`` hits, including
    duplicates. Each request needs only two as-of lookups: one for its account and one for all of
    its genre searches.
    """
    normalized = requests.withColumn("market", market_or_default())
    subjects = array(
        _build_topic_key("user_id"), _build_topic_key("market", "seed_genres")
    )
    lookups = normalized.select(
        explode(subjects).alias("subject"), "request_id", "deadline"
    )
    keyed_facts = _key_facts_by_subject(facts.drop("uris"), normalized)
    matched_facts = as_of(
        lookups, keyed_facts, "subject", "deadline", FACT_ORDER, _MOST_SEARCHES
    )
    page_ids = f"""sort_array(if(sum(n_hits) FILTER (WHERE NOT is_top_up) >= {int(wanted)},
        collect_list(payload_id) FILTER (WHERE n_hits > 0 AND NOT is_top_up),
        collect_list(payload_id) FILTER (WHERE n_hits > 0)))"""
    basis = f"struct(max(account_id) AS account_id, {page_ids} AS page_ids) AS basis"
    return matched_facts.groupBy("request_id").agg(expr(basis))


def build_results_from_facts(
    requests: DataFrame, facts: DataFrame, seed: int
) -> DataFrame:
    """Add the status, ``n_candidates`` and sampled ``uris`` to requests that have a ``basis``.

    Requests with the same pages share a candidate pool, which is built in the task that samples
    from it and so is never shuffled. The pool is sorted, so a sample depends only on its contents,
    the request and the seed. Duplicate ``facts`` do not affect the result.
    """
    salted = _with_pool_salt(requests.select("*", "basis.*"))
    pool_key = ["page_ids", "copy"]
    page_refs = (
        salted.select(*pool_key)
        .distinct()
        .withColumn("payload_id", explode("page_ids"))
    )
    pages = facts.filter("n_hits > 0").select("payload_id", "uris")
    pool_uris = expr("sort_array(array_distinct(flatten(collect_set(uris)))) AS pool")
    pool_pages = join_lookup(page_refs, pages, ["payload_id"], "inner").repartition(
        *pool_key
    )
    pools = pool_pages.groupBy(*pool_key).agg(pool_uris)
    joined = salted.join(pools.hint("merge"), pool_key, "left").drop(*pool_key)
    with_pool_size = joined.selectExpr("*", "nvl(array_size(pool), 0) AS pool_size")
    indices = sample_indices("pool_size", rules.PLAYLIST_SIZE, seed, "request_id")
    uris = when(expr(IS_CREATED), transform(indices, lambda idx: get("pool", idx)))
    result_cols = {"uris": uris, "n_candidates": col("pool_size").cast("bigint")}
    return (
        with_playlist_status(with_pool_size)
        .withColumns(result_cols)
        .drop("pool", "pool_size")
    )


def _key_facts_by_subject(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Key accounts by topic, and pages by each genre list using them, one ``lane`` per search."""
    searches = posexplode(map_lookup("seed_genres", _SEARCHES))
    subject_lookup = (
        requests.select("market", "seed_genres")
        .distinct()
        .select("*", searches.alias("lane", "search_text", "is_top_up"))
        .withColumn("subject", _build_topic_key("market", "seed_genres"))
        .select(
            _build_topic_key("market", "search_text"), "subject", "lane", "is_top_up"
        )
    )
    pages = join_lookup(
        facts.filter("n_hits IS NOT NULL"), subject_lookup, ["topic"], "inner"
    )
    accounts = facts.filter("n_hits IS NULL").selectExpr(
        "*", "topic AS subject", "0 AS lane", "false AS is_top_up"
    )
    return pages.unionByName(accounts).drop("topic")


def _with_pool_salt(requests: DataFrame) -> DataFrame:
    """Add ``copy``, a salt that assigns each request to a pool replica. Few pools can be hot."""
    n_copies = ceil(count("*") / REQUESTS_PER_POOL).alias("n_copies")
    hot_pools = requests.groupBy("page_ids").agg(n_copies).filter("n_copies > 1")
    joined = requests.join(materialize_for_joins(hot_pools), "page_ids", "left")
    salt = expr("pmod(xxhash64(request_id), nvl(n_copies, 1))")
    return joined.withColumn("copy", salt).drop("n_copies")


def _build_topic_key(*columns: str) -> Column:
    return to_json(struct(*columns)).alias("topic")
