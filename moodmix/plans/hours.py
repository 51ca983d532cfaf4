"""Jobs that store the latest reading and forecast per hour, deduplicated and bucketed for joins.

If these tables are stored in the ``hourly_weather`` subdirectory of an input directory, other jobs
read hourly data from them and scan only the raw reading files that have landed since.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmix.concurrency import run_concurrently
from moodmix.functions.clock import date_of
from moodmix.operators import forecasts, weather
from moodmix.operators.pruning import Reach
from moodmix.scratch import materialize
from moodmix.sources.buckets import BucketedTable
from moodmix.sources.inputs import (
    READINGS,
    REQUESTS,
    WEATHER_PAYLOADS,
    DataFile,
    Input,
    check_inputs,
)
from moodmix.sources.responses import CURRENT_OR_HOURLY_FILTER, read_hourly_weather
from moodmix.sources.store import Store, Table

STORED_HOURS = "hourly_weather"

_FILES = pa.schema(zip(DataFile._fields, [pa.string(), pa.int64(), pa.int64()]))
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LatestHourlyTable:
    """A bucketed ``table`` holding the latest record in ``source`` for each location and hour.

    ``versions`` extracts all record versions from the source, and ``newest`` deduplicates them.
    """

    table: BucketedTable
    source: Input
    versions: Callable[[DataFrame], DataFrame]
    newest: Callable[[DataFrame], DataFrame]

    def update(self, store: Store, input_dir: str, n_buckets: int) -> None:
        """Upsert rows from new files, rewriting only the affected date partitions.

        Replaced or removed files, or a different bucket count, trigger a full rebuild.
        """
        files = self.source.files(store.spark, input_dir)
        new_files = self.added_files(store, files)
        is_incremental = (
            new_files is not None and self.table.layout(store)["n_buckets"] == n_buckets
        )
        if is_incremental and not new_files:
            return
        hourly_df = self.newest_in(store.spark, new_files if is_incremental else files)
        if is_incremental:
            hourly_df = materialize(hourly_df)
            dates = [
                day for (day,) in hourly_df.select("local_date").distinct().collect()
            ]
            existing_df = self.table.read(store).filter(col("local_date").isin(dates))
            hourly_df = self._dated(existing_df.unionByName(hourly_df))
        commit_metadata = self.table.write(store, hourly_df, n_buckets, is_incremental)
        manifest = pa.Table.from_pylist([file._asdict() for file in files], _FILES)
        store.commit(
            self._taken.replace(store.spark.createDataFrame(manifest)),
            marks=commit_metadata,
        )

    def added_files(
        self, store: Store, files: frozenset[DataFile]
    ) -> frozenset[DataFile] | None:
        """Return the ``files`` that have not been ingested yet.

        Return ``None`` if there is no file manifest or an ingested file is no longer in ``files``.
        """
        if not store.has(self._taken):
            return None
        ingested_files = {DataFile(*row) for row in store.read(self._taken).collect()}
        return files - ingested_files if ingested_files <= files else None

    def newest_in(self, spark: SparkSession, files: frozenset[DataFile]) -> DataFrame:
        """Return the latest record in ``files`` for each location and hour."""
        return self._dated(self.versions(self.source.read_files(spark, files)))

    @property
    def _taken(self) -> Table:
        return Table(f"{self.table.name}_files")

    def _dated(self, versions: DataFrame) -> DataFrame:
        return self.newest(versions).withColumn("local_date", date_of("local_ts"))


def _extract_forecast_versions(payloads: DataFrame) -> DataFrame:
    hourly_df = read_hourly_weather(payloads.filter(CURRENT_OR_HOURLY_FILTER)).filter(
        "minute(forecast_ts) = 0"
    )
    return hourly_df.withColumn("local_ts", col("forecast_ts"))


MEASURED = LatestHourlyTable(
    BucketedTable("measured_hours", weather.HOUR_KEY, "local_date"),
    READINGS,
    lambda readings: readings,
    partial(weather.latest_readings, measures=weather.ALL_MEASURES),
)
FORECAST = LatestHourlyTable(
    BucketedTable("forecast_hours", weather.HOUR_KEY, "local_date"),
    WEATHER_PAYLOADS,
    _extract_forecast_versions,
    partial(
        forecasts.latest_forecast, keys=weather.HOUR_KEY, values=weather.MOOD_MEASURES
    ),
)


def store_hourly_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Store the latest reading and forecast for each location and hour, bucketed for joins.

    Both tables are partitioned by date and have the same number of ``buckets``. A join runs one
    task per bucket, so the initial count defaults to the session's shuffle partition count. Reruns
    read only new files.

    The result needs no shuffle. Each hour uses its reading if that has temperature and wind speed,
    and otherwise a forecast that has both. ``origin`` indicates which was used.
    """
    store = _update_store(spark, input_dir, output_dir, buckets)
    return weather.coalesce_readings_and_forecasts(
        MEASURED.table.read(store), FORECAST.table.read(store)
    )


def best_known_conditions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Like ``current_conditions``, but fall back to a forecast before marking a request offline.

    Returns one row per request with the ``origin`` of its weather, null for offline requests.
    Updates the ``store_hourly_weather`` tables, then reads only the relevant date partitions.
    """
    requests = REQUESTS.read(spark, input_dir)
    store = _update_store(spark, input_dir, output_dir, buckets)
    request_scope = Reach.of(requests)
    pruned_dfs = (
        request_scope.prune(hourly.table.read(store)) for hourly in (MEASURED, FORECAST)
    )
    return weather.join_hourly_conditions(
        requests, weather.coalesce_readings_and_forecasts(*pruned_dfs)
    ).selectExpr(
        "request_id",
        "origin",
        "is_offline",
        "temperature",
        "wind_speed",
        "mood",
        "description",
    )


def load_available_readings(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, bool]:
    """Return rows that include the latest reading per hour, and whether they are deduplicated."""
    store = Store(spark, f"{input_dir}/{STORED_HOURS}")
    if MEASURED.table.layout(store):
        new_files = MEASURED.added_files(store, READINGS.files(spark, input_dir))
        if new_files:
            return (
                MEASURED.table.read(store).unionByName(
                    MEASURED.newest_in(spark, new_files)
                ),
                False,
            )
        if new_files is not None:
            return MEASURED.table.read(store), True
        _log.warning(
            "Not using %s, as readings were replaced or removed", store.folder.path
        )
    return READINGS.read_dated(spark, input_dir), False


def _update_store(
    spark: SparkSession, input_dir: str, output_dir: str | None, n_buckets: int | None
) -> Store:
    check_inputs(spark, input_dir, [READINGS, WEATHER_PAYLOADS])
    store = Store(spark, output_dir)
    layout = MEASURED.table.layout(store)
    default_buckets = (
        layout["n_buckets"]
        if layout
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    update_args = (store, input_dir, n_buckets or default_buckets)
    run_concurrently(
        spark, (partial(hourly.update, *update_args) for hourly in (MEASURED, FORECAST))
    )
    return store


JOBS = (store_hourly_weather, best_known_conditions)
