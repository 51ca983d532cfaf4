"""Approximate k-nearest-neighbour search over tracks, scaling linearly with catalog size.

Tracks are sorted along several Z-order curves, each with a different rotation and shift, and every
track is compared with a fixed number of candidates on either side of it (after Zhang, Li and Jestes,
"Efficient Parallel kNN Joins for Large Data in MapReduce", 2012). Neighbours that are far apart on
one curve tend to be close on another. Curves are split into segments of equal row count, so dense
regions do not cause skew. The neighbours are approximate; the distances are exact.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    expr,
    flatten,
    posexplode,
    sort_array,
)

from moodmix import rules
from moodmix.functions.audio import FEATURE_SCALES, FEATURES, has_features
from moodmix.functions.expressions import literal_column
from moodmix.operators.ranking import with_row_index
from moodmix.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRETCH_LENGTH = 8192
_CELLS_PER_AXIS = 1 << 15
_AXIS_SPAN = 4.0


def find_similar_tracks(
    tracks: DataFrame,
    count: int,
    n_curves: int = 4,
    radius: int = 96,
    seed: int = rules.DEFAULT_SEED,
) -> DataFrame:
    """Return ``count`` approximate neighbours for each track with all four features, nearest first.

    A track is compared with at least ``radius`` candidates on either side of it on each of
    ``n_curves`` curves. The defaults give over 95% recall of the true ten nearest neighbours.
    """
    radius = max(radius, count)
    track_features = materialize(
        tracks.filter(has_features()).select("track_id", *FEATURES)
    )
    n_tracks = track_features.count()
    indexed = with_row_index(
        _project_onto_z_curves(track_features, n_curves, seed),
        ["curve", "z", "track_id"],
        "place",
    ).withColumn("place", expr(f"place - curve * {n_tracks}L"))
    # Segments overlap: each also gets copies of the tracks within ``radius`` of its boundaries.
    first_segment = f"greatest(place - {radius}, 0) div {_STRETCH_LENGTH}"
    last_segment = f"least(place + {radius}, {n_tracks - 1}) div {_STRETCH_LENGTH}"
    candidates = (
        indexed.drop("z")
        .withColumn(
            "stretch", expr(f"explode(sequence({first_segment}, {last_segment}))")
        )
        .groupBy("curve", "stretch")
        .applyInArrow(
            lambda segment: _find_neighbours_in_segment(segment, count, radius),
            "track_id bigint, nearest array<struct<distance: double, other_track_id: bigint>>",
        )
    )
    merged = sort_array(array_distinct(flatten(collect_list("nearest"))))
    return (
        candidates.groupBy("track_id")
        .agg(F.slice(merged, 1, count).alias("nearest"))
        .select("track_id", posexplode("nearest").alias("place", "other"))
        .selectExpr(
            "track_id",
            "place + 1 AS position",
            "other.other_track_id",
            "other.distance",
        )
    )


def _project_onto_z_curves(tracks: DataFrame, n_curves: int, seed: int) -> DataFrame:
    """Return one row per track and ``curve``, with its Z-order ``z`` in a rotated, shifted grid."""
    rng = np.random.default_rng(seed)
    n_axes = len(FEATURES)
    rotations = (
        np.linalg.qr(rng.normal(size=(n_curves, n_axes, n_axes)))[0] / _AXIS_SPAN
    )
    shifts = rng.uniform(0.4, 0.6, size=(n_curves, n_axes, 1))
    grids = literal_column(np.concatenate([rotations, shifts], axis=2).tolist())

    interleaved = []
    for axis in range(n_axes):
        projection = " + ".join(
            f"({feature} / {scale}D - 0.5D) * grid[{axis}][{column}]"
            for column, (feature, scale) in enumerate(FEATURE_SCALES.items())
        )
        coordinate = f"least(greatest({projection} + grid[{axis}][{n_axes}], 0), 1)"
        cell = f"bigint({coordinate} * {_CELLS_PER_AXIS - 1})"
        # Parsing binary digits as hexadecimal spaces them four bits apart for interleaving.
        interleaved.append(f"shiftleft(bigint(conv(bin({cell}), 16, 10)), {axis})")
    exploded = tracks.select("*", posexplode(grids).alias("curve", "grid"))
    return exploded.selectExpr("* EXCEPT (grid)", f"{' | '.join(interleaved)} AS z")


def _find_neighbours_in_segment(segment: pa.Table, count: int, radius: int) -> pa.Table:
    """Find each track's nearest neighbours in a segment; overlap rows are only candidates."""
    segment = segment.sort_by("place")
    ids = segment["track_id"].to_numpy()
    features = [
        (segment[name].to_numpy(), scale) for name, scale in FEATURE_SCALES.items()
    ]
    is_core = (
        segment["place"].to_numpy() // _STRETCH_LENGTH == segment["stretch"].to_numpy()
    )
    core_rows = np.flatnonzero(is_core)
    count = min(count, len(ids) - 1)

    distances, neighbour_ids = [], []
    for start in range(0, len(core_rows), radius):
        rows = core_rows[start : start + radius]
        candidates = np.arange(
            max(rows[0] - radius, 0), min(rows[-1] + radius + 1, len(ids))
        )
        diffs = (
            (values[rows, None] - values[candidates]) / scale
            for values, scale in features
        )
        squared_distances = sum(diff * diff for diff in diffs)
        squared_distances[np.arange(len(rows)), rows - candidates[0]] = np.nan
        nearest = np.argpartition(squared_distances, count, axis=1)[:, :count]
        distances.append(np.take_along_axis(squared_distances, nearest, axis=1).ravel())
        neighbour_ids.append(ids[candidates[nearest]].ravel())

    entries = pa.StructArray.from_arrays(
        [np.concatenate(distances), np.concatenate(neighbour_ids)],
        ["distance", "other_track_id"],
    )
    offsets = np.arange(len(core_rows) + 1, dtype=np.int32) * count
    return pa.table(
        {
            "track_id": ids[core_rows],
            "nearest": pa.ListArray.from_arrays(offsets, entries),
        }
    )
