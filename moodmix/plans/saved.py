"""Jobs that process the playlists saved in user accounts."""

from pyspark.sql import DataFrame, SparkSession

from moodmix import rules
from moodmix.operators import saved
from moodmix.operators.affinity import condition_affinity
from moodmix.operators.cooccurrence import find_cooccurring_tracks
from moodmix.operators.previews import select_preview_uris, build_track_previews
from moodmix.plans.loading import read_known_users
from moodmix.plans.playlist_tables import explode_playlist_items
from moodmix.scratch import materialize
from moodmix.sources.inputs import SAVED_PLAYLISTS, TRACKS
from moodmix.sources.store import Store, Table

SAVED_HEADERS = Table("saved_headers", "created_date", gathered_early=True)
SAVED_ITEMS = Table("saved_items", "created_date", gathered_early=True)
REFUSED = Table("refused_playlists")
REPAIRED_ITEMS = Table("repaired_items")


def store_playlists(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically publish playlist headers and ordered items, partitioned by creation date.

    Blank and duplicate URIs are removed first. Playlists that are then too short, or have no
    account, are written to ``REFUSED`` with a rejection reason. Returns the stored items joined to
    their headers.
    """
    playlists = SAVED_PLAYLISTS.read_distinct(spark, input_dir)
    validated = saved.validate_playlists(playlists, read_known_users(spark, input_dir))
    validated = materialize(SAVED_ITEMS.gather(validated))
    accepted = validated.filter("reason IS NULL")
    rejected = validated.filter("reason IS NOT NULL")
    header_cols = (
        "account_id",
        "created_date",
        "playlist_name",
        "description",
        "is_public",
        "n_tracks",
    )
    store = Store(spark, output_dir)
    store.commit(
        SAVED_HEADERS.replace(accepted.select("playlist_id", *header_cols)),
        SAVED_ITEMS.replace(
            explode_playlist_items(accepted, "playlist_id", "created_date")
        ),
        REFUSED.replace(
            rejected.select("playlist_id", "user_id", "n_tracks", "reason")
        ),
    )
    items = store.read(SAVED_ITEMS)
    headers = store.read(SAVED_HEADERS)
    joined = items.join(headers, ["playlist_id", "created_date"])
    return joined.select("playlist_id", "position", "uri", *header_cols)


def playlist_previews(
    spark: SparkSession, input_dir: str, *, count: int = rules.PREVIEW_SIZE
) -> DataFrame:
    """Build a preview of each saved playlist's first tracks: primary artist, title and cover.

    Returns one row per playlist and position. If any preview track is unknown or has no artist, the
    playlist gets a single placeholder row instead.
    """
    preview_uris = select_preview_uris(SAVED_PLAYLISTS.read(spark, input_dir), count)
    return build_track_previews(preview_uris, TRACKS.read(spark, input_dir))


def playlist_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate saved playlists against the catalog, returning one row per playlist.

    A valid playlist has 5 to 20 items, none of them blank, duplicated, unknown or unavailable in
    its market. ``mood`` is parsed from the description and is null if that was overwritten.
    """
    playlists = SAVED_PLAYLISTS.read_distinct(spark, input_dir)
    return saved.audit_playlists(playlists, TRACKS.read(spark, input_dir))


def repair_playlists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = rules.DEFAULT_SEED,
) -> DataFrame:
    """Publish repaired versions of saved playlists that are empty or contain invalid tracks.

    Unplayable and duplicate URIs are removed. Each playlist is then refilled from its mood's pool
    to its original length, capped at 20, or to 20 if it was empty. Returns one row per item, with
    ``old_position`` set for retained items. A playlist that ends up empty has one row at position 0.
    """
    playlists = SAVED_PLAYLISTS.read_distinct(spark, input_dir)
    repaired = saved.repair_playlists(playlists, TRACKS.read(spark, input_dir), seed)
    return Store(spark, output_dir).publish(REPAIRED_ITEMS, repaired)


def playlist_mood_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each saved playlist against its mood by genre match rate and audio feature deviation.

    Returns one row per playlist with a mood in its description and at least one known track.
    """
    playlists = SAVED_PLAYLISTS.read_distinct(spark, input_dir)
    return saved.compute_mood_fit(playlists, TRACKS.read(spark, input_dir))


def top_artists_per_mood(
    spark: SparkSession, input_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank the top artists for each mood by the number of saved playlists that feature them.

    Returns one row per mood and rank, with the distinct user count for those playlists. Guest
    artists are included.
    """
    playlists = SAVED_PLAYLISTS.read(spark, input_dir)
    return saved.rank_top_artists(playlists, TRACKS.read(spark, input_dir), count)


def repeat_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each saved playlist's overlap with the same user's earlier playlists.

    Returns one row per playlist, numbered per user in creation order, with counts of the URIs that
    appeared in any earlier playlist and in the immediately preceding one.
    """
    return saved.compute_repeat_exposure(
        SAVED_PLAYLISTS.read_distinct(spark, input_dir)
    )


def tracks_saved_together(
    spark: SparkSession, input_dir: str, *, count: int = 10
) -> DataFrame:
    """Find the tracks that co-occur most often with each track in saved playlists.

    Returns one row per URI and rank, with the exact number of shared playlists (at least two) and
    the Jaccard index. Long playlists are not truncated.
    """
    return find_cooccurring_tracks(
        SAVED_PLAYLISTS.read_distinct(spark, input_dir), count
    )


def approx_overexposed_tracks(
    spark: SparkSession, input_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find overexposed tracks, which appear in at least ``min_share`` of all playlists.

    Returns one row per overexposed URI, with the number of playlists that contain it.
    """
    overexposed = saved.find_overexposed_tracks(
        SAVED_PLAYLISTS.read_distinct(spark, input_dir), min_share
    )
    return overexposed.withColumnRenamed("n_playlists", "approx_playlists")


def weather_track_affinity(
    spark: SparkSession, input_dir: str, *, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score track affinity to each weather condition with a random walk from its playlists.

    Returns one row per condition and reached URI; scores sum to 1 per condition. A track can also
    score purely by co-occurring with tracks typical of the condition.
    """
    return condition_affinity(
        SAVED_PLAYLISTS.read_distinct(spark, input_dir), steps, damping
    )


JOBS = (
    store_playlists,
    playlist_previews,
    playlist_audit,
    repair_playlists,
    playlist_mood_fit,
    top_artists_per_mood,
    repeat_exposure,
    tracks_saved_together,
    approx_overexposed_tracks,
    weather_track_affinity,
)
