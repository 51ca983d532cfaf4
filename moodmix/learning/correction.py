"""Bias correction for temperature forecasts, by hour of day and location.

The bias has three additive terms, each fitted to the residuals of the previous one: global hour of
day, location, and hour within location. The last two are shrunk towards zero when the sample is
small.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get

from moodmix.functions.clock import timestamp_ntz_literal
from moodmix.functions.expressions import literal_column
from moodmix.learning.results import ModelResult
from moodmix.operators.forecasts import with_observed
from moodmix.operators.joins import join_lookup
from moodmix.operators.weather import latest_readings
from moodmix.scratch import materialize

# Shrinkage priors: pseudo-counts of zero-error forecasts per location and per location-hour.
_LOCATION_PRIOR = 5
_LOCAL_HOUR_PRIOR = 30


def correct_forecast_bias(
    hourly: DataFrame, readings: DataFrame, cutoff: datetime
) -> ModelResult:
    """Correct forecasts fetched at or after ``cutoff``, training only on earlier data."""
    forecasts = hourly.dropna(subset=["forecast_ts", "temperature"]).selectExpr(
        "payload_id",
        "position",
        "location_id",
        "forecast_ts",
        "fetched_ts",
        "temperature AS forecast_temp",
        "hour(forecast_ts) AS hour",
    )
    before_cutoff = col("fetched_ts") < timestamp_ntz_literal(cutoff)
    train_df = _with_observed_temp(
        forecasts.filter(before_cutoff), readings.filter(before_cutoff)
    )
    test_df = _with_observed_temp(forecasts.filter(~before_cutoff), readings)
    predictions = materialize(
        _with_bias(test_df, train_df.filter("observed_temp IS NOT NULL")).selectExpr(
            "payload_id",
            "position",
            "location_id",
            "forecast_ts",
            "forecast_temp",
            "observed_temp",
            "forecast_temp - bias AS corrected_temp",
        )
    )
    report = predictions.selectExpr(
        "count(observed_temp) AS n_scored",
        "avg(abs(forecast_temp - observed_temp)) AS mae_before",
        "avg(abs(corrected_temp - observed_temp)) AS mae_after",
    )
    return ModelResult(predictions, report)


def _with_observed_temp(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    joined = with_observed(
        forecasts, latest_readings(readings, ["temperature"]), ["temperature"]
    )
    return joined.withColumn("observed_temp", col("observed.temperature"))


def _with_bias(forecasts: DataFrame, train_df: DataFrame) -> DataFrame:
    errors = materialize(
        train_df.groupBy("location_id", "hour").agg(
            count("*").alias("n"), expr("sum(forecast_temp - observed_temp) AS error")
        )
    )
    bias_by_hour = dict(
        errors.groupBy("hour").agg(expr("sum(error) / sum(n)")).collect()
    )
    hour_bias = get(
        literal_column([bias_by_hour.get(hour, 0.0) for hour in range(24)]), "hour"
    )

    window = Window.partitionBy("location_id")
    location_bias = F.sum("error").over(window) / (
        F.sum("n").over(window) + _LOCATION_PRIOR
    )
    location_hour_bias = f"(error - n * place_bias) / (n + {_LOCAL_HOUR_PRIOR})"
    bias_lookup = (
        errors.withColumn("error", col("error") - col("n") * hour_bias)
        .withColumn("place_bias", location_bias)
        .groupBy("location_id", "place_bias")
        .agg(
            expr(
                f"map_from_entries(collect_list(struct(hour, {location_hour_bias}))) AS local_biases"
            )
        )
    )
    residual_bias = expr(
        "coalesce(place_bias, 0) + coalesce(try_element_at(local_biases, hour), 0)"
    )
    return join_lookup(forecasts, bias_lookup, ["location_id"]).withColumn(
        "bias", hour_bias + residual_bias
    )
