"""Jobs that maintain the hourly mood profiles table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from moodmix.functions.clock import date_of, timestamp_ntz_literal
from moodmix.operators.weather import (
    HOUR_KEY,
    PROFILE_COLUMNS,
    READING_ORDER,
    latest_readings,
    profile_hours,
)
from moodmix.scratch import materialize
from moodmix.sources.inputs import READINGS
from moodmix.sources.store import Store, Table

PROFILES = Table("mood_profiles", "local_date", gathered_early=True)
PROFILE_CHANGES = Table("mood_profile_changes")

SHOWN_COLUMNS = (*HOUR_KEY, *PROFILE_COLUMNS, "track_limit")

# Columns compared for change detection. All other profile columns are derived from these.
_DECIDING = ("is_offline", "mood", "target_tempo", "target_acousticness")


def mood_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a mood profile for each location and hour with a reading, partitioned by local date.

    Hours whose latest reading is missing temperature or wind fall back to the offline profile.
    """
    profiles = build_hourly_profiles(READINGS.read(spark, input_dir))
    return Store(spark, output_dir).publish(PROFILES, profiles).select(*SHOWN_COLUMNS)


def backfill_mood_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = datetime(2024, 10, 28),
) -> DataFrame:
    """Upsert profiles from the readings fetched at or after ``cutoff``.

    If the table does not exist, it is first initialized from the readings before the cutoff. Only
    date partitions with new readings are rewritten. Returns the change log of inserted and updated
    hours, with the old and new mood and tempo.
    """
    store = Store(spark, output_dir)
    readings = READINGS.read(spark, input_dir)
    is_before_cutoff = col("fetched_ts") < timestamp_ntz_literal(cutoff)
    if not store.has(PROFILES):
        store.commit(
            PROFILES.replace(build_hourly_profiles(readings.filter(is_before_cutoff)))
        )
    upsert_profiles(store, readings.filter(~is_before_cutoff))
    return store.read(PROFILE_CHANGES)


def build_hourly_profiles(readings: DataFrame) -> DataFrame:
    """Build ``PROFILES`` rows from the latest reading for each location and hour.

    Rows keep the ``READING_ORDER`` columns so that an older reading cannot overwrite a newer one.
    Readings are repartitioned by date before the profile columns are added, to shuffle less data.
    """
    hours = PROFILES.gather(
        latest_readings(readings).withColumn("local_date", date_of("local_ts"))
    )
    return profile_hours(hours).select(*SHOWN_COLUMNS, *READING_ORDER, "local_date")


def upsert_profiles(store: Store, readings: DataFrame) -> None:
    """Upsert the date partitions covered by ``readings`` and log each inserted or changed hour.

    The profiles and the change log are committed atomically. The operation is idempotent.
    """
    dates = PROFILES.partitions_of(
        readings.withColumn("local_date", date_of("local_ts"))
    )
    existing = store.read(PROFILES, dates)
    incoming = build_hourly_profiles(readings)
    profile = struct(*existing.drop(*HOUR_KEY).columns)

    def struct_sql(alias: str, field_names) -> str:
        return f"struct({', '.join(f'{alias}.{name}' for name in field_names)})"

    is_newer = (
        f"{struct_sql('arrived', READING_ORDER)} > {struct_sql('old', READING_ORDER)}"
    )
    merged = materialize(
        existing.select(*HOUR_KEY, profile.alias("old"))
        .join(incoming.select(*HOUR_KEY, profile.alias("arrived")), HOUR_KEY, "full")
        .selectExpr(
            *HOUR_KEY, "old", f"if(old IS NULL OR {is_newer}, arrived, old) AS new"
        )
    )
    is_changed = f"{struct_sql('old', _DECIDING)} != {struct_sql('new', _DECIDING)}"
    changes = merged.filter(f"old IS NULL OR {is_changed}").selectExpr(
        *HOUR_KEY,
        "if(old IS NULL, 'added', 'changed') AS outcome",
        "old.mood AS old_mood",
        "new.mood AS new_mood",
        "old.target_tempo AS old_tempo",
        "new.target_tempo AS new_tempo",
    )
    updated = PROFILES.gather(merged.select(*HOUR_KEY, "new.*"))
    store.commit(PROFILES.replace(updated, dates), PROFILE_CHANGES.append(changes))


JOBS = (mood_profiles, backfill_mood_profiles)
