"""The end-to-end pipeline from raw inputs to playlists, as a single resumable job."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmix import rules
from moodmix.concurrency import run_concurrently
from moodmix.operators.playlists import flatten_results
from moodmix.plans import forecasts, loading, playlists, profiles, search
from moodmix.sources import inputs
from moodmix.sources.responses import CURRENT_OR_HOURLY_FILTER
from moodmix.sources.store import Store, Table

REQUIRED_INPUTS = (
    *inputs.PAYLOADS_BY_SOURCE.values(),
    inputs.READINGS,
    inputs.REQUESTS,
    inputs.TRACKS,
)


def refresh_all_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = rules.DEFAULT_SEED,
) -> DataFrame:
    """Rebuild the seven main tables from the raw inputs in one resumable run.

    Input schemas are validated before anything is written. Each table is committed with a
    checkpoint of its input fingerprint and seed; a restart skips tables whose checkpoint still
    matches. Returns the row count of each table.
    """
    inputs.check_inputs(spark, input_dir, REQUIRED_INPUTS)
    checkpoint = {
        "seed": seed,
        "inputs": inputs.fingerprint(spark, input_dir, REQUIRED_INPUTS),
    }
    store = Store(spark, output_dir)
    builders = _get_table_builders(spark, input_dir, seed)

    def refresh_table(name: str) -> None:
        store.commit(Table(name).replace(builders[name]()), marks={name: checkpoint})

    stale_tables = [name for name in builders if store.mark(name) != checkpoint]
    run_concurrently(spark, (partial(refresh_table, name) for name in stale_tables))
    counts = (
        store.read(Table(name)).selectExpr(
            f"'{name}' AS table_name", "count(*) AS n_rows"
        )
        for name in builders
    )
    return reduce(DataFrame.unionByName, counts)


def _get_table_builders(
    spark: SparkSession, input_dir: str, seed: int
) -> dict[str, Callable[[], DataFrame]]:
    """Map table names to builders. Each table matches the output of the job with the same name."""

    def build_hourly_forecast() -> DataFrame:
        payloads = inputs.WEATHER_PAYLOADS.read(
            spark, input_dir, CURRENT_OR_HOURLY_FILTER
        )
        return forecasts.get_latest_forecast_hours(payloads).select(
            *forecasts.NEWEST_HOUR_COLUMNS
        )

    def build_mood_profiles() -> DataFrame:
        readings = inputs.READINGS.read(spark, input_dir)
        return profiles.build_hourly_profiles(readings).select(*profiles.SHOWN_COLUMNS)

    def build_playlists() -> DataFrame:
        genres = col("seed_genres")
        template = rules.NAME_TEMPLATE
        return flatten_results(
            playlists.build_catalog_results(spark, input_dir, genres, seed, template)
        )

    return {
        "rejected_payloads": lambda: loading.read_rejected_calls(spark, input_dir).drop(
            "body"
        ),
        "upsert_hourly_forecast": build_hourly_forecast,
        "five_day_forecast": lambda: forecasts.day_cards(spark, input_dir),
        "identify_users": lambda: loading.read_known_users(spark, input_dir),
        "mood_profiles": build_mood_profiles,
        "candidate_pools": lambda: search.candidate_pools(spark, input_dir),
        "generate_playlists": build_playlists,
    }


JOBS = (refresh_all_tables,)
