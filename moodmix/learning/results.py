"""Shared model result type and holdout split for evaluation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from moodmix.functions.draws import random_sort_key

HOLDOUT_FRACTION = 0.2


class ModelResult(NamedTuple):
    """A model's ``predictions`` and a small evaluation ``report``."""

    predictions: DataFrame
    report: DataFrame


def is_held_out(id_col: str, seed: int) -> Column:
    """Return whether a row is in the holdout set, based on a seeded hash of its id."""
    return random_sort_key(seed, id_col) < int((HOLDOUT_FRACTION - 0.5) * 2**64)
