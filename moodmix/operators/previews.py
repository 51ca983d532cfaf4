"""Playlist previews: the artist, title and cover image of the first few tracks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    expr,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from moodmix import rules
from moodmix.operators.catalog import deduplicate_tracks_by_uri
from moodmix.operators.joins import join_lookup

# Placeholder card shown when a preview cannot be built.
UNAVAILABLE_CARD = {"artist": "System", "title": "Preview Unavailable", "image_url": ""}


def build_track_cards(tracks: DataFrame) -> DataFrame:
    """Build a ``card`` per URI (lead artist, title, smallest cover), or null if it has no artists."""
    card = struct(
        expr("get(artists, 0) AS artist"),
        "title",
        expr("coalesce(try_element_at(image_urls, -1), '') AS image_url"),
    )
    card_or_null = when(size("artists") > 0, card).alias("card")
    return deduplicate_tracks_by_uri(tracks, [card_or_null]).select("uri", "card")


def select_preview_uris(
    playlists: DataFrame, count: int = rules.PREVIEW_SIZE
) -> DataFrame:
    """Explode the first ``count`` URIs of each distinct playlist, with the index in ``place``."""
    preview_uris = playlists.select(
        "playlist_id", F.slice("uris", 1, count).alias("uris")
    ).distinct()
    return preview_uris.select("playlist_id", posexplode("uris").alias("place", "uri"))


def build_track_previews(preview_uris: DataFrame, tracks: DataFrame) -> DataFrame:
    """Build preview rows from the output of ``select_preview_uris``."""
    cards = expr("sort_array(collect_list(struct(place, card))).card AS cards")
    previews = (
        join_lookup(preview_uris, build_track_cards(tracks), ["uri"])
        .groupBy("playlist_id")
        .agg(cards)
    )
    return explode_preview_cards(previews, col("cards"), "playlist_id")


def explode_preview_cards(playlists: DataFrame, cards: Column, *keys: str) -> DataFrame:
    """Explode cards with 1-based positions. If any card is null, emit only the placeholder."""
    placeholder = struct(
        *(lit(text).alias(name) for name, text in UNAVAILABLE_CARD.items())
    )
    display_cards = when(exists("shown", isnull), array(placeholder)).otherwise(
        col("shown")
    )
    return (
        playlists.select(*keys, cards.alias("shown"))
        .select(*keys, posexplode(display_cards).alias("place", "card"))
        .selectExpr(*keys, "place + 1 AS position", "card.*")
    )
