"""Distance expressions over audio features."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Divisors that normalize the four audio features so they carry roughly equal weight.
FEATURE_SCALES = {"valence": 1.0, "energy": 1.0, "acousticness": 1.0, "tempo": 200.0}
FEATURES = tuple(FEATURE_SCALES)
TARGETS = tuple(f"target_{feature}" for feature in FEATURES)


def has_features() -> Column:
    """Return whether all four audio features are non-null."""
    return expr(" AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES))


def distance_to_targets() -> Column:
    """Return the squared Euclidean distance between a row's scaled features and targets."""
    diffs = [
        f"(({name} - target_{name}) / {scale}D)"
        for name, scale in FEATURE_SCALES.items()
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def distance_sort_key(distance_col: str = "distance") -> Column:
    """Return a distance sort key that ignores floating-point noise beyond 12 decimal places."""
    return expr(f"rint({distance_col} * 1e12)")
