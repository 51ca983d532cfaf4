"""Materialize the results of full-corpus steps in the shared scratch directory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from moodmix.scratch import save_and_reload

# Neither setting affects results.
STAGING_SETTINGS = {
    # Without this, shuffle files from every step accumulate until the next full garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each task holds several copies of a text batch off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` with ``STAGING_SETTINGS`` and reload it. Retries read from the staged table."""
    with frugally(df.sparkSession):
        return save_and_reload(df)


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Apply ``STAGING_SETTINGS`` to reduce disk and memory use, restoring the config on exit.

    A session already configured with ``STAGING_SETTINGS`` is never modified, so jobs can share it.
    """
    current = {name: spark.conf.get(name) for name in STAGING_SETTINGS}
    overridden = {
        name: value
        for name, value in current.items()
        if value != STAGING_SETTINGS[name]
    }
    try:
        for name in overridden:
            spark.conf.set(name, STAGING_SETTINGS[name])
        yield
    finally:
        for name, value in overridden.items():
            spark.conf.set(name, value)
