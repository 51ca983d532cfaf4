"""Validation, repair and analysis of saved playlists. ``playlists`` has one row per playlist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from moodmix import rules
from moodmix.functions import mood
from moodmix.functions.clock import date_of
from moodmix.functions.draws import random_sort_key
from moodmix.functions.labels import extract_mood
from moodmix.functions.lists import (
    is_valid_uri,
    market_or_default,
    distinct_non_null,
    distinct_valid_uris,
)
from moodmix.operators.catalog import deduplicate_tracks_by_uri
from moodmix.operators.joins import join_lookup
from moodmix.operators.ordered import lag, with_running_measures, total
from moodmix.operators.playlists import NOT_ENOUGH_TRACKS, collect_pool_lists
from moodmix.operators.ranking import top_per_key
from moodmix.operators.search import POOL, candidate_pools

NO_ACCOUNT = "no_account"


def validate_playlists(playlists: DataFrame, users: DataFrame) -> DataFrame:
    """Clean each playlist's ``uris`` and add its account and rejection ``reason`` (null if valid)."""
    cleaned = playlists.withColumns(
        {"uris": distinct_valid_uris(), "created_date": date_of("created_ts")}
    )
    too_few_tracks = col("n_tracks") < rules.MIN_PLAYLIST_SIZE
    reason = when(too_few_tracks, NOT_ENOUGH_TRACKS).when(
        isnull("account_id"), NO_ACCOUNT
    )
    return (
        join_lookup(cleaned, users.select("user_id", "account_id"), ["user_id"])
        .withColumn("n_tracks", size("uris"))
        .withColumn("reason", reason)
    )


def audit_playlists(playlists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Report each playlist's mood, size and counts of unknown and unplayable tracks."""
    group_columns = ["playlist_id", "mood", "n_items", "n_blank"]
    items = playlists.select(
        "playlist_id",
        extract_mood("description").alias("mood"),
        expr("coalesce(array_size(uris), 0L) AS n_items"),
        expr(
            "coalesce(array_size(filter(uris, uri -> ifnull(uri, '') = '')), 0L) AS n_blank"
        ),
        market_or_default().alias("market"),
        distinct_valid_uris().alias("uris"),
    ).select(*group_columns, "market", explode_outer("uris").alias("uri"))
    catalog_uris = tracks.selectExpr("uri", "true AS is_known").distinct()
    playable = tracks.selectExpr(
        "uri", "explode(markets) AS market", "true AS is_playable"
    )
    flagged = join_lookup(
        join_lookup(items, catalog_uris, ["uri"]),
        playable.distinct(),
        ["uri", "market"],
    )
    is_valid = expr(
        f"n_items BETWEEN {rules.MIN_PLAYLIST_SIZE} AND {rules.PLAYLIST_SIZE} "
        "AND n_distinct = n_items AND n_unknown = 0 AND n_unavailable = 0"
    )
    return (
        flagged.groupBy(*group_columns)
        .agg(
            F.count("uri").alias("n_distinct"),
            expr("count(uri) - count(is_known) AS n_unknown"),
            expr("count(is_known) - count(is_playable) AS n_unavailable"),
        )
        .withColumn("is_valid", is_valid)
    )


def repair_playlists(playlists: DataFrame, tracks: DataFrame, seed: int) -> DataFrame:
    """Rebuild the items of playlists that are empty or contain unplayable or duplicate URIs.

    Valid items keep their order and are followed by a seeded sample from the mood's pool.
    """
    normalized = playlists.select(
        "playlist_id",
        market_or_default().alias("market"),
        extract_mood("description").alias("mood"),
        expr("coalesce(array_size(uris), 0) AS n_items"),
        "uris",
    )
    items = normalized.select(
        "playlist_id", "market", posexplode("uris").alias("place", "uri")
    )
    playable = (
        tracks.filter(is_valid_uri())
        .selectExpr("uri", "explode(markets) AS market")
        .distinct()
    )
    valid_items = (
        join_lookup(items, playable, ["uri", "market"], "left_semi")
        .repartition("playlist_id")
        .groupBy("playlist_id", "uri")
        .agg(expr("min(place) + 1 AS old_position"))
        .groupBy("playlist_id")
        .agg(expr("sort_array(collect_list(struct(old_position, uri))) AS kept"))
    )
    invalid_playlists = (
        normalized.join(valid_items, "playlist_id", "left")
        .withColumns(
            {"kept": expr("coalesce(kept, array())"), "genres": mood.seed_genres()}
        )
        .filter("n_items = 0 OR size(kept) < n_items")
    )
    candidate_uris = expr("array_except(coalesce(pool_uris, array()), kept.uri)")
    keyed_candidates = transform(
        candidate_uris,
        lambda uri: struct(random_sort_key(seed, "playlist_id", uri), uri.alias("uri")),
    )
    n_missing = expr(
        f"greatest(least(nullif(n_items, 0), {rules.PLAYLIST_SIZE}) - size(kept), 0)"
    )
    return (
        join_lookup(
            invalid_playlists, collect_pool_lists(candidate_pools(tracks), "uri"), POOL
        )
        .withColumn(
            "uris",
            concat(
                "kept.uri", F.slice(sort_array(keyed_candidates)["uri"], 1, n_missing)
            ),
        )
        .selectExpr(
            "playlist_id",
            "size(uris) AS n_tracks",
            "posexplode_outer(arrays_zip(uris, kept)) AS (place, item)",
        )
        .selectExpr(
            "playlist_id",
            "coalesce(place + 1, 0) AS position",
            "item.uris AS uri",
            "item.kept.old_position",
            "n_tracks",
        )
    )


def compute_mood_fit(playlists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Measure how well each playlist's catalog tracks match the genres and targets of its mood."""
    catalog = deduplicate_tracks_by_uri(
        tracks, [distinct_non_null("genres").alias("genres"), "valence", "energy"]
    )
    matches_genre = arrays_overlap("genres", split(mood.seed_genres(), ","))
    return (
        join_lookup(_explode_items_with_mood(playlists), catalog, ["uri"], "inner")
        .groupBy("playlist_id", "mood")
        .agg(
            F.count("*").alias("n_tracks"),
            avg(matches_genre.cast("int")).alias("genre_share"),
            avg(F.abs(col("valence") - mood.target_valence())).alias("valence_gap"),
            avg(F.abs(col("energy") - mood.target_energy())).alias("energy_gap"),
        )
    )


def rank_top_artists(playlists: DataFrame, tracks: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` artists per mood by playlist count, with distinct user counts."""
    catalog = deduplicate_tracks_by_uri(
        tracks, [distinct_non_null("artists").alias("artists")]
    )
    playlist_artists = (
        join_lookup(_explode_items_with_mood(playlists), catalog, ["uri"], "inner")
        .select("mood", "user_id", "playlist_id", explode("artists").alias("artist"))
        .distinct()
    )
    counts = playlist_artists.groupBy("mood", "artist").agg(
        F.count("*").alias("n_playlists"), count_distinct("user_id").alias("n_users")
    )
    ranked = top_per_key(
        counts, ["mood"], [desc("n_playlists"), "artist"], count, "artist_rank"
    )
    return ranked.select("mood", "artist_rank", "artist", "n_playlists", "n_users")


def compute_repeat_exposure(playlists: DataFrame) -> DataFrame:
    """Count each playlist's URIs seen in any of the user's earlier playlists and in the previous one.

    A URI is new to a user exactly once, so counting first occurrences avoids comparing each
    playlist with all earlier ones.
    """
    order = ["created_ts", "playlist_id"]
    cleaned = playlists.select("user_id", *order, distinct_valid_uris().alias("uris"))
    new_uri_counts = (
        cleaned.select("user_id", *order, explode("uris").alias("uri"))
        .groupBy("user_id", "uri")
        .agg(min_by("playlist_id", struct(*order)).alias("playlist_id"))
        .groupBy("playlist_id")
        .agg(F.count("*").alias("n_new"))
    )
    history = with_running_measures(
        cleaned, ["user_id"], order, playlist_no=total(lit(1)), before=lag(col("uris"))
    ).selectExpr(
        "playlist_id",
        "user_id",
        "int(playlist_no) AS playlist_no",
        "bigint(size(uris)) AS n_uris",
        "coalesce(array_size(array_intersect(uris, before)), 0L) AS n_in_previous",
    )
    return history.join(new_uri_counts, "playlist_id", "left").selectExpr(
        "playlist_id",
        "user_id",
        "playlist_no",
        "n_uris",
        "n_uris - coalesce(n_new, 0) AS n_seen_before",
        "n_in_previous",
    )


def find_overexposed_tracks(playlists: DataFrame, min_share: float) -> DataFrame:
    """Return the URIs found in at least ``min_share`` of all playlists, with their playlist counts.

    The counts are exact. Partial aggregation means a popular track shuffles only one row per
    task.
    """
    n_playlists = playlists.select(F.count("*")).scalar()
    return (
        playlists.select(explode(distinct_valid_uris()).alias("uri"))
        .groupBy("uri")
        .agg(F.count("*").alias("n_playlists"))
        .filter(try_divide("n_playlists", n_playlists) >= min_share)
    )


def _explode_items_with_mood(playlists: DataFrame) -> DataFrame:
    return (
        playlists.withColumn("mood", extract_mood("description"))
        .filter("mood IS NOT NULL")
        .select(
            "playlist_id",
            "user_id",
            "mood",
            explode(distinct_valid_uris()).alias("uri"),
        )
    )
