"""Playlist request processing: resolve the owner and status, and select the tracks."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    format_string,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from moodmix import rules
from moodmix.functions import labels
from moodmix.functions.clock import date_of
from moodmix.functions.draws import sample_indices, random_sort_key
from moodmix.functions.lists import market_or_default
from moodmix.operators.joins import join_lookup, materialize_for_joins
from moodmix.operators.previews import explode_preview_cards, build_track_cards
from moodmix.operators.ranking import last_per_key, top_per_key
from moodmix.operators.search import POOL, candidate_pools
from moodmix.scratch import materialize

# Request statuses and their user-facing messages.
CREATED = "created"
NOT_ENOUGH_TRACKS = "not_enough_tracks"
CREATION_ERROR = "creation_error"
MESSAGES = {
    CREATED: "Playlist Created!",
    NOT_ENOUGH_TRACKS: "Not enough tracks (%d).",
    CREATION_ERROR: "Creation Error",
}

IS_CREATED = f"status = '{CREATED}'"
OUTCOME_COLUMNS = ("mood", "status", "message", "n_tracks")
HEADER_COLUMNS = ("account_id", "playlist_name", "description", "is_public")

_REQUEST_COLUMNS = (
    "request_id",
    "request_date",
    "user_id",
    "market",
    *HEADER_COLUMNS,
    "mood",
    "target_valence",
    "target_energy",
    "target_tempo",
    "seed_genres",
)


class PlaylistResults(NamedTuple):
    """Results for a batch of playlist requests.

    ``requests`` has one row per request, with its status and ordered ``uris`` (null unless the
    playlist was created). ``previews`` is set only if a track catalog was provided. Both are
    partitioned by ``request_date``, ready to be written.
    """

    requests: DataFrame
    previews: DataFrame | None = None


def get_latest_user_profiles(sign_ins: DataFrame) -> DataFrame:
    """Return each user's profile from their latest sign-in, even if that sign-in failed."""
    columns = ["account_id", "display_name", "is_guest"]
    order = ["fetched_ts", "payload_id"]
    return last_per_key(
        sign_ins.select("user_id", *columns, *order), ["user_id"], order
    )


def summarize_profiles(profiles: DataFrame, *keys: str) -> DataFrame:
    """Summarize profiles for display, truncating tempo to an int and keeping the first genres."""
    return profiles.selectExpr(
        *keys,
        "mood",
        "target_valence AS valence",
        "target_energy AS energy",
        "int(least(target_tempo, 2147483647)) AS tempo",
        f"substring_index(seed_genres, ',', {rules.SUMMARY_GENRE_COUNT}) AS genres",
    )


def playlist_headers(
    conditions: DataFrame, users: DataFrame, name_template: str = rules.NAME_TEMPLATE
) -> DataFrame:
    """Add the owner's ``account_id`` and the playlist's name, description and visibility.

    ``message`` reports a creation error if the user has no account.
    """
    with_account = join_lookup(
        conditions, users.select("user_id", "account_id"), ["user_id"]
    )
    message = when(isnull("account_id"), MESSAGES[CREATION_ERROR])
    return with_header_text(with_account, name_template).withColumn("message", message)


def with_header_text(conditions: DataFrame, name_template: str) -> DataFrame:
    """Add the header columns that depend only on the request and its weather."""
    return conditions.withColumns(
        {
            "playlist_name": labels.playlist_name(name_template, "condition"),
            "description": labels.playlist_description("description", "mood"),
            "is_public": lit(True),
            "request_date": date_of("requested_ts"),
        }
    )


def materialize_headers(
    conditions: DataFrame, users: DataFrame, name_template: str
) -> DataFrame:
    """Materialize ``playlist_headers`` once for reuse across all output tables."""
    return _materialize_by_date(
        playlist_headers(conditions, users, name_template).select(*_REQUEST_COLUMNS)
    )


def with_playlist_status(
    headers: DataFrame, min_tracks: int = rules.MIN_PLAYLIST_SIZE
) -> DataFrame:
    """Add ``n_tracks``, ``status`` and ``message`` to headers that have a ``pool_size`` column."""
    too_few_tracks = col("n_tracks") < min_tracks
    no_account = isnull("account_id")
    status = (
        when(too_few_tracks, NOT_ENOUGH_TRACKS)
        .when(no_account, CREATION_ERROR)
        .otherwise(CREATED)
    )
    message = (
        when(too_few_tracks, format_string(MESSAGES[NOT_ENOUGH_TRACKS], "n_tracks"))
        .when(no_account, MESSAGES[CREATION_ERROR])
        .otherwise(MESSAGES[CREATED])
    )
    n_tracks = expr(f"least(coalesce(pool_size, 0), {rules.PLAYLIST_SIZE})")
    with_counts = headers.withColumn("n_tracks", n_tracks)
    return with_counts.withColumns({"status": status, "message": message})


def collect_pool_lists(candidates: DataFrame, *columns: str) -> DataFrame:
    """Aggregate each pool into its ``pool_size`` and an ordered ``pool_<name>s`` array per column."""
    entries = sort_array(collect_list(struct("position", *columns)))
    array_columns = (entries[name].alias(f"pool_{name}s") for name in columns)
    return candidates.groupBy(*POOL).agg(
        expr("int(count(*)) AS pool_size"), *array_columns
    )


def catalog_pools(tracks: DataFrame) -> DataFrame:
    """Build all catalog pools with their URIs and preview cards, materialized for repeated joins."""
    candidates = join_lookup(
        candidate_pools(tracks), build_track_cards(tracks), ["uri"]
    )
    return materialize_for_joins(collect_pool_lists(candidates, "uri", "card"))


def resolve_request_status(
    headers: DataFrame, pools: DataFrame, genres: Column
) -> DataFrame:
    """Join each request to the pool for its market and ``genres``, and add its status."""
    with_pool_keys = headers.withColumns(
        {"market": market_or_default(), "genres": genres}
    )
    return with_playlist_status(join_lookup(with_pool_keys, pools, POOL))


def sample_playlist(
    searches: DataFrame, pools: DataFrame, count: int, seed: int
) -> DataFrame:
    """Sample up to ``count`` URIs from each request's pool, one per row. Empty pools yield no rows."""
    indices = sample_indices("pool_size", count, seed, "request_id")
    return (
        join_lookup(searches, pools, POOL, "inner")
        .select("*", posexplode(indices).alias("turn", "place"))
        .selectExpr(
            "request_id",
            "turn + 1 AS position",
            "pool_uris[place] AS uri",
            "genres",
            f"least(pool_size, {int(count)}) AS n_tracks",
        )
    )


def shuffle_tracks(candidates: DataFrame, count: int, seed: int) -> DataFrame:
    """Return up to ``count`` candidates per request in random order, numbered by ``position``."""
    order = [random_sort_key(seed, "request_id", "uri"), "uri"]
    pool = candidates.select("request_id", "uri")
    return top_per_key(pool, ["request_id"], order, count, "position")


def build_results_from_pools(
    headers: DataFrame, pools: DataFrame, genres: Column, seed: int
) -> PlaylistResults:
    """Build results from the output of ``materialize_headers`` and the shared ``catalog_pools``.

    Tracks are sampled lazily at write time, and the seed gives every output table the same sample.
    This way the wide array columns never go through a shuffle.
    """

    def with_sampled_indices(array_column: str) -> DataFrame:
        indices = sample_indices("pool_size", rules.PLAYLIST_SIZE, seed, "request_id")
        with_status = resolve_request_status(
            headers, pools.select(*POOL, "pool_size", array_column), genres
        )
        return with_status.withColumn("places", when(expr(IS_CREATED), indices))

    uris = expr("transform(places, place -> pool_uris[place])")
    cards = expr(
        f"transform(slice(places, 1, {rules.PREVIEW_SIZE}), place -> pool_cards[place])"
    )
    return PlaylistResults(
        with_sampled_indices("pool_uris").withColumn("uris", uris),
        explode_preview_cards(
            with_sampled_indices("pool_cards"), cards, "request_id", "request_date"
        ),
    )


def build_results_from_tracks(
    headers: DataFrame, items: DataFrame, tracks: DataFrame | None = None
) -> PlaylistResults:
    """Build results from preselected ``items``, expecting at most ``PLAYLIST_SIZE`` per request.

    Previews are included only if the ``tracks`` catalog is provided.
    """
    array_fields = {"uris": "uri"}
    if tracks is not None:
        preview_card = expr(f"if(position <= {rules.PREVIEW_SIZE}, card, NULL)")
        items = join_lookup(items, build_track_cards(tracks), ["uri"]).withColumn(
            "card", preview_card
        )
        array_fields["cards"] = "card"
    entries = sort_array(collect_list(struct("position", *array_fields.values())))
    items_by_request = items.groupBy("request_id").agg(
        expr("int(count(*)) AS pool_size"), entries.alias("entries")
    )
    with_status = with_playlist_status(
        headers.join(items_by_request, "request_id", "left")
    )
    array_exprs = (
        f"if({IS_CREATED}, entries.{field}, NULL) AS {name}"
        for name, field in array_fields.items()
    )
    outcome_exprs = ("status", "message", "n_tracks", *array_exprs)
    results = _materialize_by_date(
        with_status.selectExpr(*_REQUEST_COLUMNS, *outcome_exprs)
    )
    if tracks is None:
        return PlaylistResults(results)
    cards = F.slice("cards", 1, rules.PREVIEW_SIZE)
    return PlaylistResults(
        results, explode_preview_cards(results, cards, "request_id", "request_date")
    )


def flatten_results(results: PlaylistResults) -> DataFrame:
    """Explode created playlists to one row per track. Other requests get one row at position 0."""
    tracks = results.requests.select("*", posexplode_outer("uris").alias("turn", "uri"))
    return tracks.selectExpr(
        "request_id",
        "coalesce(turn + 1, 0) AS position",
        "uri",
        *OUTCOME_COLUMNS,
        f"if({IS_CREATED}, playlist_name, NULL) AS playlist_name",
        f"if({IS_CREATED}, description, NULL) AS description",
    )


def _materialize_by_date(requests: DataFrame) -> DataFrame:
    """Rebalance by date and materialize before exploding, so the item rows need no shuffle."""
    return materialize(requests.hint("rebalance", "request_date"))
