"""Keep a running stream's candidate pools in sync with a changing track catalog."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from moodmix.functions.lists import is_valid_uri
from moodmix.operators.catalog import deduplicate_tracks_by_uri
from moodmix.operators.joins import materialize_for_joins
from moodmix.operators.playlists import catalog_pools
from moodmix.operators.search import get_top_hits_per_genre
from moodmix.rules import SEARCHED_GENRES
from moodmix.scratch import materialize
from moodmix.sources.inputs import TRACKS, DataFile, InputError

_log = logging.getLogger(__name__)


class LiveCatalog:
    """The ``catalog_pools`` of the ``tracks`` table, refreshed on access if the table has changed.

    The catalog is not append-only: files may be added, but also rewritten or replaced, which a
    file stream would miss. Changes are detected by comparing file listings instead. The pools are
    derived from a small *shortlist* of tracks, so when files are only added, their tracks need to
    be ranked against just that shortlist.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self._spark, self._input_dir = spark, input_dir
        self._files, self._shortlist = frozenset(), None
        self._refresh(TRACKS.files(spark, input_dir))

    def pools(self) -> DataFrame:
        """Return the current pools, or the last known good ones if the catalog is unreadable."""
        try:
            files = TRACKS.files(self._spark, self._input_dir)
            if files and files != self._files:
                self._refresh(files)
        except (InputError, Py4JJavaError) as error:
            _log.warning("Keeping the last good catalog: %s", error)
        return self._pools

    def _refresh(self, files: frozenset[DataFile]) -> None:
        tracks = candidates = TRACKS.read_files(self._spark, files)
        is_append_only = self._files and self._files < files
        if is_append_only:
            new_tracks = TRACKS.read_files(self._spark, files - self._files)
            candidates = self._shortlist.unionByName(new_tracks)
        top_hits = get_top_hits_per_genre(candidates)
        hits = materialize_for_joins(
            top_hits.filter(top_hits.genre.isin(*SEARCHED_GENRES)).select(
                "track_id", "uri"
            )
        )
        # A URI resolves to its track with the lowest id, which for a new URI may be in any file.
        if is_append_only and not self._has_newcomers(hits):
            tracks = candidates
        detail_columns = tracks.drop("uri", "track_id").columns
        canonical_tracks = deduplicate_tracks_by_uri(
            tracks.join(hits, "uri", "left_semi"), detail_columns
        )
        matched_tracks = candidates.join(hits, "track_id", "left_semi")
        shortlist = materialize(
            matched_tracks.unionByName(canonical_tracks).dropDuplicates(["track_id"])
        )
        self._files, self._shortlist, self._pools = (
            files,
            shortlist,
            catalog_pools(shortlist),
        )

    def _has_newcomers(self, hits: DataFrame) -> bool:
        return (
            not hits.filter(is_valid_uri())
            .join(self._shortlist, "uri", "left_anti")
            .isEmpty()
        )
