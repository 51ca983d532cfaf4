"""Jobs that maintain and explore the music catalog."""

from pyspark.sql import DataFrame, SparkSession

from moodmix.functions.lists import format_list
from moodmix.operators import catalog
from moodmix.operators.similar import find_similar_tracks
from moodmix.sources.inputs import TRACK_PAYLOADS, TRACKS
from moodmix.sources.responses import read_tracks
from moodmix.sources.store import Store, Table

MERGED_CATALOG = Table("merged_catalog")


def merge_track_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a catalog snapshot with titles, artists and covers upserted from the latest lookups.

    Returns one row per uri, marked as inserted, updated or unchanged. Existing tracks keep their
    other columns. The previous snapshot stays readable until the new one is complete.
    """
    lookups = read_tracks(TRACK_PAYLOADS.read(spark, input_dir))
    merged = catalog.merge_lookups(TRACKS.read(spark, input_dir), lookups)
    list_columns = (format_list(name).alias(name) for name in ("artists", "image_urls"))
    published = Store(spark, output_dir).publish(MERGED_CATALOG, merged)
    return published.select("uri", "track_id", "title", *list_columns, "outcome")


def catalog_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report data quality problems in the catalog, one row per track and problem.

    A track may lack a uri, an artist, a market, a searched genre or an audio feature, or duplicate
    the uri of a track with a lower id.
    """
    return catalog.audit_catalog(TRACKS.read(spark, input_dir))


def approx_similar_tracks(
    spark: SparkSession, input_dir: str, *, count: int = 10
) -> DataFrame:
    """Find the nearest neighbours of each track with audio features, for use as replacements.

    Returns one row per track and position, nearest first. The search is approximate; ``distance``
    is exact.
    """
    return find_similar_tracks(TRACKS.read(spark, input_dir), count)


def artist_circles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of the artist collaboration graph, to help diversify playlists.

    Returns one row per artist, with the component's size. A component's id is its lowest track id.
    """
    return catalog.find_artist_components(TRACKS.read(spark, input_dir))


def spread_genres(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each artist a genre, propagating it from collaborators where tags are missing.

    Returns one row per artist. ``hops`` is 0 for a tagged artist and otherwise the graph distance to
    the genre's source; ``genre`` and ``hops`` are null if no tagged artist is reachable.
    """
    return catalog.propagate_genres(TRACKS.read(spark, input_dir))


JOBS = (
    merge_track_catalog,
    catalog_audit,
    approx_similar_tracks,
    artist_circles,
    spread_genres,
)
