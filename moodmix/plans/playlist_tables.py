"""Output tables for playlist results, shared by the batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer

from moodmix.operators.playlists import (
    HEADER_COLUMNS,
    IS_CREATED,
    OUTCOME_COLUMNS,
    PlaylistResults,
    summarize_profiles,
)
from moodmix.plans.reruns import ALL_DATES, DateRange, overwrite_date_range
from moodmix.sources.store import Change, Store, Table

OUTCOMES = Table("playlist_outcomes", "request_date", gathered_early=True)
HEADERS = Table("playlist_headers", "request_date", gathered_early=True)
ITEMS = Table("playlist_items", "request_date", gathered_early=True)
PREVIEWS = Table("playlist_previews", "request_date", gathered_early=True)


def explode_playlist_items(playlists: DataFrame, *keys: str) -> DataFrame:
    """Explode ``uris`` into one row per element, with a 1-based ``position``."""
    # With a non-outer explode, Spark would evaluate the arrays twice more to filter out empty ones.
    items = playlists.select(*keys, posexplode_outer("uris").alias("place", "uri"))
    return items.filter("place IS NOT NULL").selectExpr(
        *keys, "place + 1 AS position", "uri"
    )


def playlist_rows(answers: PlaylistResults) -> dict[Table, DataFrame]:
    """Map each output table to its rows from the playlist results.

    Every request gets an outcome. Only created playlists get a header with a profile summary,
    items and a preview.
    """
    requests = answers.requests
    keys = ("request_id", "request_date")
    dfs_by_table = {
        ITEMS: explode_playlist_items(requests, *keys),
        HEADERS: summarize_profiles(
            requests.filter(IS_CREATED), *keys, *HEADER_COLUMNS, "n_tracks"
        ),
        OUTCOMES: requests.select(*keys, "user_id", *OUTCOME_COLUMNS),
    }
    return (
        dfs_by_table
        if answers.previews is None
        else dfs_by_table | {PREVIEWS: answers.previews}
    )


def write_playlists(
    store: Store, answers: PlaylistResults, period: DateRange = ALL_DATES
) -> None:
    """Atomically overwrite the playlist results for ``period`` across all tables.

    In each table, only the date partitions whose rows have changed are rewritten.
    """
    overwrite_date_range(store, playlist_rows(answers), period)


def append_playlists(answers: PlaylistResults) -> list[Change]:
    """Return the append for each table. Commit them together so readers see no partial results."""
    return [table.append(df) for table, df in playlist_rows(answers).items()]
