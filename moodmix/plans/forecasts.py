"""Weather forecast jobs."""

import math
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from moodmix.functions.clock import date_of
from moodmix.operators import forecasts
from moodmix.operators.forecasts import (
    DAY_KEY,
    DAY_VALUE_COLUMNS,
    HOUR_KEY,
    HOUR_VALUE_COLUMNS,
)
from moodmix.operators.weather import MOOD_MEASURES
from moodmix.plans.weather import daily_summary, hourly_weather
from moodmix.scratch import materialize
from moodmix.sources.bodies import may_contain
from moodmix.sources.inputs import WEATHER_PAYLOADS
from moodmix.sources.responses import (
    DAILY_FILTER,
    HOURLY_FILTER,
    CURRENT_OR_HOURLY_FILTER,
    read_daily_forecast,
    read_hourly_weather,
)
from moodmix.sources.store import Store, Table

DAY_CARDS = Table("day_cards")
NEWEST_HOURS = Table("newest_forecast_hours", "forecast_date")
DAY_HISTORY = Table("forecast_day_history")

CARD_COLUMNS = ("date_label", "condition", "temps")
NEWEST_HOUR_COLUMNS = (
    *HOUR_KEY,
    "payload_id",
    "fetched_ts",
    "first_fetched_ts",
    *HOUR_VALUE_COLUMNS,
)


def five_day_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish display cards for each daily forecast response: day, condition, high and low.

    Returns one row per response and position. A response without days has one row at position 0,
    with a notice in ``message``.
    """
    return Store(spark, output_dir).publish(DAY_CARDS, day_cards(spark, input_dir))


def hourly_forecast_for_date(
    spark: SparkSession, input_dir: str, *, date_text: str = "2024-10-27"
) -> DataFrame:
    """Filter hourly responses to a day or month by matching ``date_text`` as a timestamp prefix.

    Returns one row per response and matching position. An empty string matches every timestamp.
    """
    payloads = WEATHER_PAYLOADS.read(spark, input_dir, HOURLY_FILTER)
    hours = read_hourly_weather(payloads.filter(may_contain(date_text)))
    return (
        forecasts.filter_hours_by_date(hours, date_text)
        .select("payload_id", "position", "location_id", "time_text", *MOOD_MEASURES)
        .dropDuplicates(["payload_id", "position", "time_text"])
    )


def upsert_hourly_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3
) -> DataFrame:
    """Upsert the latest forecast for each location and hour, processing the responses in batches.

    A batch rewrites only the date partitions it covers. ``first_fetched_ts`` records when an hour
    was first forecast. The result is unaffected by batching, ordering or duplicate responses.
    """
    store = Store(spark, output_dir)
    payloads = WEATHER_PAYLOADS.read(spark, input_dir, CURRENT_OR_HOURLY_FILTER)
    for batch in split_into_batches(payloads, n_batches):
        upsert_forecasts(store, batch)
    return store.read(NEWEST_HOURS).select(*NEWEST_HOUR_COLUMNS)


def forecast_horizon(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: date = date(2024, 10, 30),
    days: int = 5
) -> DataFrame:
    """Return the daily forecast horizon from ``as_of``, using only forecasts made by that date.

    Returns the latest forecast per location and covered day, with a zero-based ``days_ahead``.
    """
    payloads = WEATHER_PAYLOADS.read(spark, input_dir, DAILY_FILTER)
    available_forecasts = read_daily_forecast(
        payloads.filter(date_of("local_ts") <= lit(as_of))
    )
    return forecasts.forecast_horizon(available_forecasts, as_of, days).select(
        *DAY_KEY, "days_ahead", "payload_id", *DAY_VALUE_COLUMNS, "condition"
    )


def hourly_forecast_horizon(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: date = date(2024, 10, 30),
    days: int = 5
) -> DataFrame:
    """Return the hourly forecast horizon from ``as_of``, using only forecasts made by that date.

    Returns the latest forecast per location and covered hour, with a zero-based ``days_ahead``.
    """
    payloads = WEATHER_PAYLOADS.read(spark, input_dir, HOURLY_FILTER)
    available_forecasts = read_hourly_weather(
        payloads.filter(date_of("local_ts") <= lit(as_of))
    )
    hours = forecasts.get_hourly_horizon(available_forecasts, as_of, days)
    return hours.select(*HOUR_KEY, "days_ahead", "payload_id", *MOOD_MEASURES)


def forecast_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one card per location and day, from the latest daily forecast that covers it."""
    days = read_daily_forecast(WEATHER_PAYLOADS.read(spark, input_dir, DAILY_FILTER))
    latest = forecasts.latest_forecast(
        days, DAY_KEY, ["date_text", *DAY_VALUE_COLUMNS, "condition"]
    )
    return forecasts.format_forecast_report(latest).select(
        *DAY_KEY, "payload_id", *CARD_COLUMNS
    )


def mood_outlook(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the most frequent mood and its genres per location, day and daypart.

    Uses the latest complete forecast for each hour. ``n_agreeing`` counts how many of the
    ``n_hours`` have that mood.
    """
    payloads = WEATHER_PAYLOADS.read(spark, input_dir, CURRENT_OR_HOURLY_FILTER)
    return forecasts.compute_mood_outlook(read_hourly_weather(payloads))


def forecast_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate hourly forecasts against observed weather, grouped by lead time in days.

    Returns one row per ``lead_days``, with the bias and errors of temperature and wind, and the
    accuracy of the condition. All forecast versions are included.
    """
    hours = read_hourly_weather(
        WEATHER_PAYLOADS.read_distinct(spark, input_dir, HOURLY_FILTER)
    )
    return forecasts.compute_hourly_accuracy(hours, hourly_weather(spark, input_dir))


def daily_forecast_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate daily forecasts against the daily summaries, grouped by lead time in days.

    Returns one row per ``lead_days``, with the bias and mean error of the high and the low, and the
    accuracy of the condition. All forecast versions are included; missing values are excluded.
    """
    days = read_daily_forecast(
        WEATHER_PAYLOADS.read_distinct(spark, input_dir, DAILY_FILTER)
    )
    return forecasts.compute_daily_accuracy(days, daily_summary(spark, input_dir))


def daily_forecast_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of the forecast for each location and day.

    Returns one row per version, valid from the fetch that introduced it until the next change. The
    current version has a null ``valid_to``.
    """
    days = read_daily_forecast(WEATHER_PAYLOADS.read(spark, input_dir, DAILY_FILTER))
    return Store(spark, output_dir).publish(
        DAY_HISTORY, forecasts.build_forecast_history(days)
    )


def day_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the rows of the ``DAY_CARDS`` table."""
    payloads = WEATHER_PAYLOADS.read_distinct(spark, input_dir, DAILY_FILTER)
    cards = forecasts.format_forecast_report(
        read_daily_forecast(payloads, keep_empty=True)
    )
    return cards.select(
        "payload_id", "position", "location_id", *CARD_COLUMNS, "message"
    )


def get_latest_forecast_hours(payloads: DataFrame) -> DataFrame:
    """Return the latest forecast per location and hour in ``payloads`` as ``NEWEST_HOURS`` rows."""
    return forecasts.merge_hour_versions(
        forecasts.to_hour_versions(read_hourly_weather(payloads))
    )


def upsert_forecasts(store: Store, payloads: DataFrame) -> None:
    """Upsert one batch of responses, rewriting only the date partitions it covers.

    A late-arriving older version never overwrites a newer one, so batches can be reordered or
    replayed.
    """
    hours = materialize(get_latest_forecast_hours(payloads))
    dates = NEWEST_HOURS.partitions_of(hours)
    if store.folders(NEWEST_HOURS, dates):
        hours = forecasts.merge_hour_versions(
            store.with_stored(NEWEST_HOURS, hours, dates)
        )
    store.commit(NEWEST_HOURS.replace(hours, dates))


def split_into_batches(payloads: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split payloads into batches of contiguous ``payload_id`` ranges that cover the whole input."""
    min_id, max_id = payloads.select(F.min("payload_id"), F.max("payload_id")).first()
    if min_id is None:
        yield payloads
        return
    range_size = math.ceil((max_id - min_id + 1) / n_batches)
    for start in range(min_id, max_id + 1, range_size):
        yield payloads.filter(
            col("payload_id").between(start, min(start + range_size - 1, max_id))
        )


JOBS = (
    five_day_forecast,
    hourly_forecast_for_date,
    upsert_hourly_forecast,
    forecast_horizon,
    hourly_forecast_horizon,
    forecast_report,
    mood_outlook,
    forecast_accuracy,
    daily_forecast_accuracy,
    daily_forecast_history,
)
