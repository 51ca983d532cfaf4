"""Transformations for forecasts, which can overlap and conflict across fetches.

``hours`` and ``days`` are the outputs of ``read_hourly_weather`` and ``read_daily_forecast``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, lit, struct, when

from moodmix.functions import labels
from moodmix.functions.clock import date_of
from moodmix.functions.mood import classify_condition, seed_genres
from moodmix.operators.joins import join_lookup
from moodmix.operators.ordered import lead, lag, with_running_measures, total
from moodmix.operators.ranking import last_per_key
from moodmix.operators.weather import (
    IS_MEASURED,
    MOOD_MEASURES,
    with_mood_profile,
    with_condition_and_hour,
)

HOUR_KEY = ["location_id", "forecast_ts"]
DAY_KEY = ["location_id", "forecast_date"]
VERSION_ORDER = ["fetched_ts", "payload_id", "position"]
HOUR_VALUE_COLUMNS = (*MOOD_MEASURES, "is_complete")
DAY_VALUE_COLUMNS = ("temp_max", "temp_min", "weather_code")

UNAVAILABLE_MESSAGE = "Forecast unavailable"


def filter_hours_by_date(hours: DataFrame, date_prefix: str) -> DataFrame:
    """Keep hours whose ``time_text`` starts with ``date_prefix``: a day, month, or ``""`` (all)."""
    return hours.filter(col("time_text").startswith(date_prefix))


def latest_forecast(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the latest version per key. All ``values`` come from that row, including nulls."""
    versions = rows.dropna(subset=list(keys)).select(*keys, *VERSION_ORDER, *values)
    return last_per_key(versions, keys, VERSION_ORDER)


def to_hour_versions(hours: DataFrame) -> DataFrame:
    """Project hourly forecasts to the input and output schema of ``merge_hour_versions``."""
    return hours.filter("forecast_ts IS NOT NULL").selectExpr(
        *HOUR_KEY,
        *VERSION_ORDER,
        *HOUR_VALUE_COLUMNS,
        "date(forecast_ts) AS forecast_date",
        "fetched_ts AS first_fetched_ts",
    )


def merge_hour_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each hour, with its earliest fetch timestamp.

    The merge is associative and idempotent, so batches may arrive out of order or be replayed.
    """
    first_fetched = F.min("first_fetched_ts")
    return last_per_key(
        versions, HOUR_KEY, VERSION_ORDER, first_fetched_ts=first_fetched
    )


def forecast_horizon(days: DataFrame, as_of: date, n_days: int) -> DataFrame:
    """Return the latest daily forecasts for ``n_days`` days from ``as_of``, with ``days_ahead``."""
    in_horizon = _filter_to_horizon(days, "forecast_date", as_of, n_days)
    return latest_forecast(
        in_horizon, DAY_KEY, ["days_ahead", *DAY_VALUE_COLUMNS, "condition"]
    )


def get_hourly_horizon(hours: DataFrame, as_of: date, n_days: int) -> DataFrame:
    """Return the latest hourly forecasts over the same date range as ``forecast_horizon``."""
    in_horizon = _filter_to_horizon(hours, "forecast_ts", as_of, n_days)
    return latest_forecast(in_horizon, HOUR_KEY, ["days_ahead", *MOOD_MEASURES])


def format_forecast_report(days: DataFrame) -> DataFrame:
    """Add display labels for a daily forecast card. Rows at position 0 get a ``message`` instead."""
    has_forecast = col("position") > 0
    return days.withColumns(
        {
            "date_label": labels.day_label("forecast_date", "date_text"),
            "condition": when(has_forecast, col("condition")),
            "temps": when(
                has_forecast, labels.format_temperature_range("temp_max", "temp_min")
            ),
            "message": when(~has_forecast, UNAVAILABLE_MESSAGE),
        }
    )


def compute_mood_outlook(hours: DataFrame) -> DataFrame:
    """Return the most frequent mood per location, day and daypart; ties go to the earliest."""
    valid_hours = latest_forecast(hours, HOUR_KEY, HOUR_VALUE_COLUMNS).filter(
        f"is_complete AND {IS_MEASURED}"
    )
    profiles = with_mood_profile(with_condition_and_hour(valid_hours, "forecast_ts"))
    daypart_key = [*DAY_KEY, "daypart"]
    # Each day has few rows after deduplication, and one shuffle by day serves both aggregations.
    per_mood = (
        profiles.withColumn("forecast_date", date_of("forecast_ts"))
        .repartition(*DAY_KEY)
        .groupBy(*daypart_key, "mood")
        .agg(
            count("*").alias("hours"),
            F.min("forecast_ts").alias("earliest"),
            F.sum("target_tempo").alias("tempo_sum"),
        )
    )
    return (
        per_mood.groupBy(*daypart_key)
        .agg(
            expr("min_by(mood, struct(-hours, earliest)) AS mood"),
            F.sum("hours").alias("n_hours"),
            F.max("hours").alias("n_agreeing"),
            expr("sum(tempo_sum) / sum(hours) AS mean_tempo"),
        )
        .withColumn("seed_genres", seed_genres())
        .select(
            *daypart_key, "mood", "seed_genres", "n_hours", "n_agreeing", "mean_tempo"
        )
    )


def with_observed(
    hours: DataFrame, observations: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Add ``observed``, a struct of the forecast hour's actual ``measures``; null if missing."""
    actuals = observations.select(
        "location_id",
        col("local_ts").alias("forecast_ts"),
        struct(*measures).alias("observed"),
    )
    # Spark estimates the hourly data's size from the compressed responses and might broadcast it.
    return join_lookup(hours, actuals.hint("merge"), HOUR_KEY)


def compute_hourly_accuracy(hours: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute error metrics for all forecasts of a future hour, grouped by lead time in days."""
    forecasts = hours.filter("forecast_ts > local_ts").dropna(
        subset=list(MOOD_MEASURES)
    )
    actuals = observations.dropna(subset=list(MOOD_MEASURES))
    same_condition = classify_condition() == classify_condition("observed.weather_code")
    return (
        with_observed(forecasts, actuals, MOOD_MEASURES)
        .filter("observed IS NOT NULL")
        .groupBy(expr("datediff(date(forecast_ts), date(local_ts)) AS lead_days"))
        .agg(
            count("*").alias("n_pairs"),
            expr("avg(temperature - observed.temperature) AS temp_bias"),
            expr("avg(abs(temperature - observed.temperature)) AS temp_mae"),
            expr("avg(abs(wind_speed - observed.wind_speed)) AS wind_mae"),
            avg(same_condition.cast("int")).alias("condition_hit_rate"),
        )
    )


def compute_daily_accuracy(days: DataFrame, summaries: DataFrame) -> DataFrame:
    """Compute daily forecast errors by ``lead_days``, ignoring values missing on either side."""
    actuals = summaries.select(
        "location_id",
        col("local_date").alias("forecast_date"),
        struct(*DAY_VALUE_COLUMNS, "condition").alias("observed"),
    )
    metrics = []
    for stat in ("max", "min"):
        error = expr(f"temp_{stat} - observed.temp_{stat}")
        metrics += [
            count(error).alias(f"n_{stat}"),
            avg(error).alias(f"{stat}_bias"),
            avg(F.abs(error)).alias(f"{stat}_mae"),
        ]
    has_codes = expr("weather_code IS NOT NULL AND observed.weather_code IS NOT NULL")
    hit = when(has_codes, expr("int(condition = observed.condition)"))
    metrics += [count(hit).alias("n_coded"), avg(hit).alias("condition_hit_rate")]
    forecasts = days.withColumn(
        "lead_days", datediff("forecast_date", date_of("local_ts"))
    )
    joined = join_lookup(
        forecasts.filter("lead_days >= 0"), actuals.hint("merge"), DAY_KEY, "inner"
    )
    return joined.groupBy("lead_days").agg(count("*").alias("n_pairs"), *metrics)


def build_forecast_history(days: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each location's daily forecast, with validity intervals.

    A popular location has an unbounded number of fetches, so versions are computed over range
    partitions rather than in a single window.
    """
    fetches = days.filter("forecast_date IS NOT NULL").select(
        *DAY_KEY, *VERSION_ORDER, struct(*DAY_VALUE_COLUMNS).alias("forecast")
    )
    deduplicated = last_per_key(
        fetches, [*DAY_KEY, "fetched_ts"], ["payload_id", "position"]
    )
    changes = (
        with_running_measures(
            deduplicated, DAY_KEY, ["fetched_ts"], before=lag(col("forecast"))
        )
        .filter("forecast IS DISTINCT FROM before")
        .selectExpr(*DAY_KEY, "fetched_ts AS valid_from", "forecast")
    )
    versions = with_running_measures(
        changes,
        DAY_KEY,
        ["valid_from"],
        version_no=total(lit(1)),
        valid_to=lead(col("valid_from")),
    )
    return versions.selectExpr(
        *DAY_KEY,
        "int(version_no) AS version_no",
        "valid_from",
        "valid_to",
        "forecast.*",
    )


def _filter_to_horizon(
    rows: DataFrame, time_col: str, as_of: date, n_days: int
) -> DataFrame:
    forecasts = rows.withColumn("days_ahead", datediff(date_of(time_col), lit(as_of)))
    return forecasts.filter(col("days_ahead").between(0, n_days - 1))
