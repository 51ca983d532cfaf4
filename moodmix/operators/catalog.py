"""Music catalog maintenance: deduplication, metadata upserts, audits and artist graph analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    count,
    explode,
    explode_outer,
    expr,
    isnull,
    size,
    struct,
    when,
)

from moodmix import rules
from moodmix.functions.audio import has_features
from moodmix.functions.expressions import literal_column
from moodmix.functions.lists import is_valid_uri, distinct_non_null, format_list
from moodmix.operators.graph import connected_components, propagate_labels
from moodmix.operators.joins import join_lookup
from moodmix.operators.ranking import first_per_key, last_per_key
from moodmix.scratch import materialize

DETAIL_COLUMNS = ("title", "artists", "image_urls")


def deduplicate_tracks_by_uri(
    tracks: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return one row per valid URI, taking ``columns`` from the track with the lowest id."""
    valid_tracks = tracks.filter(is_valid_uri()).select("uri", "track_id", *columns)
    return first_per_key(valid_tracks, ["uri"], ["track_id"])


def merge_lookups(tracks: DataFrame, lookups: DataFrame) -> DataFrame:
    """Upsert the latest lookup for each URI into the catalog, returning one row per URI.

    Title, artists and images are replaced together; other columns are preserved. ``outcome`` marks
    each row as inserted, updated (its displayed details changed) or unchanged.
    """
    other_cols = [
        name
        for name in tracks.columns
        if name not in ("uri", "track_id", *DETAIL_COLUMNS)
    ]
    order_by = ["fetched_ts", "payload_id", "position"]
    details = struct(*DETAIL_COLUMNS)
    existing = deduplicate_tracks_by_uri(tracks, [details.alias("old"), *other_cols])
    updates = lookups.filter(is_valid_uri()).select(
        "uri", *order_by, details.alias("new")
    )

    def format_details(struct_col: str) -> Column:
        formatted = (
            format_list(f"{struct_col}.{name}") for name in ("artists", "image_urls")
        )
        return array(f"{struct_col}.title", *formatted)

    outcome = (
        when(isnull("old"), "inserted")
        .when(
            isnull("new") | (format_details("old") == format_details("new")),
            "unchanged",
        )
        .otherwise("updated")
    )
    return (
        existing.join(last_per_key(updates, ["uri"], order_by), "uri", "full")
        .withColumn("details", coalesce("new", "old"))
        .select("uri", "track_id", "details.*", *other_cols, outcome.alias("outcome"))
    )


def audit_catalog(tracks: DataFrame) -> DataFrame:
    """Return one row per track and ``problem`` that excludes it from search or degrades results."""
    checks = {
        "no_uri": ~is_valid_uri(),
        "no_artist": expr("coalesce(array_size(artists), 0) = 0"),
        "no_market": size(distinct_non_null("markets")) == 0,
        "no_searched_genre": ~arrays_overlap(
            distinct_non_null("genres"), literal_column(rules.SEARCHED_GENRES)
        ),
        "no_features": ~has_features(),
    }
    failed_checks = array(
        *(when(condition, problem) for problem, condition in checks.items())
    )
    row_problems = tracks.select(
        "track_id", explode(failed_checks).alias("problem"), "uri"
    )

    valid_tracks = tracks.filter(is_valid_uri()).select("track_id", "uri")
    duplicate_uris = (
        valid_tracks.groupBy("uri")
        .agg(F.min("track_id").alias("owner"), count("*").alias("n_tracks"))
        .filter("n_tracks > 1")
    )
    duplicate_tracks = (
        join_lookup(valid_tracks, duplicate_uris, ["uri"], "inner")
        .filter("track_id > owner")
        .selectExpr("track_id", "'shadowed_uri' AS problem", "uri")
    )
    return row_problems.filter("problem IS NOT NULL").unionByName(duplicate_tracks)


def find_artist_components(tracks: DataFrame) -> DataFrame:
    """Assign each artist to a connected component of the collaboration graph.

    ``circle_id`` is the lowest track id in the component. Each artist is represented by their first
    track, and each multi-artist track is linked to the first track of each of its artists. This
    requires one edge per credit rather than one per pair of artists.
    """
    credits = tracks.select(
        "track_id", distinct_non_null("artists").alias("names")
    ).selectExpr("track_id", "size(names) > 1 AS is_shared", "explode(names) AS artist")
    artists = materialize(
        credits.groupBy("artist").agg(F.min("track_id").alias("node"))
    )
    edges = join_lookup(credits.filter("is_shared"), artists, ["artist"], "inner")
    components = connected_components(edges, "track_id", "node")
    assignments = join_lookup(artists, components, ["node"]).selectExpr(
        "artist", "coalesce(component, node) AS circle_id"
    )
    sizes = assignments.groupBy("circle_id").agg(count("*").alias("n_artists"))
    return join_lookup(assignments, sizes, ["circle_id"]).select(
        "artist", "circle_id", "n_artists"
    )


def propagate_genres(tracks: DataFrame) -> DataFrame:
    """Assign each artist their most frequent genre, or that of the nearest tagged collaborator.

    ``hops`` is the distance to that collaborator. Ties are broken by genre in ascending order. Both
    ``genre`` and ``hops`` are null for artists with no path to a tagged artist.
    """
    genre_counts = (
        tracks.withColumn("artist", explode(distinct_non_null("artists")))
        .select("artist", explode_outer(distinct_non_null("genres")).alias("genre"))
        .groupBy("artist", "genre")
        .agg(count("*").alias("n_tracks"))
    )
    top_genre = expr("min_by(genre, struct(genre IS NULL, -n_tracks, genre)) AS genre")
    artists = materialize(genre_counts.groupBy("artist").agg(top_genre))
    seeds = artists.filter("genre IS NOT NULL").selectExpr(
        "'' AS lane", "artist AS node", "genre AS label"
    )
    labels = propagate_labels(
        _get_collaboration_groups(artists.filter("genre IS NULL"), tracks), seeds
    )
    return artists.select("artist").join(
        labels.selectExpr("node AS artist", "label AS genre", "hops"), "artist", "left"
    )


def _get_collaboration_groups(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the artist list (``nodes``) of each multi-artist track crediting any of ``artists``."""
    collaborations = tracks.filter("size(artists) > 1").select(
        "track_id", distinct_non_null("artists").alias("nodes")
    )
    credits = collaborations.select("track_id", explode("nodes").alias("artist"))
    return collaborations.join(
        join_lookup(credits, artists, ["artist"], "inner"), "track_id", "left_semi"
    )
