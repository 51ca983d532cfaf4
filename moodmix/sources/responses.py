"""Parse stored weather and music API responses into typed rows.

Every reader preserves the payload's columns except its body, and is stateless, so it works on both
batch and streaming DataFrames. Rejected responses produce no rows unless documented otherwise.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from moodmix.functions.clock import parse_date, parse_minute
from moodmix.functions.expressions import with_pushdown_barrier
from moodmix.functions.lists import is_valid_uri
from moodmix.functions.mood import classify_condition
from moodmix.sources.bodies import parse_bodies, rejection_reason

# Weather codes are declared as doubles because the service sometimes writes 61 as 61.0.
HOURLY_BODY_SCHEMA = """hourly: struct<
    time: array<string>, temperature_2m: array<double>, wind_speed_10m: array<double>,
    weather_code: array<double>, weathercode: array<double>>"""
CURRENT_BODY_SCHEMA = """hourly: struct<
    temperature_2m: array<double>, wind_speed_10m: array<double>, weather_code: array<double>>"""
DAILY_BODY_SCHEMA = """daily: struct<
    time: array<string>, temperature_2m_max: array<double>, temperature_2m_min: array<double>,
    weathercode: array<double>>"""
SEARCH_BODY_SCHEMA = "tracks: struct<items: array<struct<uri: string>>>"
TRACK_BODY_SCHEMA = """tracks: array<struct<
    uri: string, name: string, artists: array<struct<name: string>>,
    album: struct<images: array<struct<url: string>>>>>"""
USER_BODY_SCHEMA = "id: string, display_name: string"

# Predicates that filter weather payloads by kind.
CURRENT_FILTER = "kind = 'current'"
HOURLY_FILTER = "kind = 'hourly'"
DAILY_FILTER = "kind = 'daily'"
CURRENT_OR_HOURLY_FILTER = "kind IN ('current', 'hourly')"

# Fallback display names for a failed sign-in and for a profile without a name.
GUEST_NAME = "Guest"
DEFAULT_DISPLAY_NAME = "Music Lover"

_RAW_COLUMNS = ("body", "doc", "reason")


def read_calls(payloads_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union the responses from several sources and add each one's rejection ``reason``, if any."""
    logs = [
        payloads.select(
            lit(source).alias("source"),
            "payload_id",
            "fetched_ts",
            "http_status",
            "body",
        )
        for source, payloads in payloads_by_source.items()
    ]
    return reduce(DataFrame.unionByName, logs).withColumn("reason", rejection_reason())


def read_hourly_weather(payloads: DataFrame) -> DataFrame:
    """Explode each response's ``hourly.time`` into rows with a 1-based ``position``.

    Values are matched to times by position. An array that is too short yields nulls and sets
    ``is_complete`` to false; extra values are ignored.
    """
    codes_expr = "coalesce(doc.hourly.weather_code, doc.hourly.weathercode)"
    hours = _parse_hourly_arrays(payloads, HOURLY_BODY_SCHEMA, codes_expr).select(
        "*", posexplode("doc.hourly.time").alias("slot", "time_text")
    )
    forecast_ts = with_pushdown_barrier(parse_minute("time_text")).alias("forecast_ts")
    return _extract_slot_values(
        hours.select("*", expr("slot + 1 AS position"), forecast_ts)
    )


def read_current_weather(payloads: DataFrame) -> DataFrame:
    """Return one row per response, including rejected ones, with the values for the call's hour.

    The arrays start at local midnight, so they are indexed by hour and the time array is ignored.
    """
    parsed = _parse_hourly_arrays(
        payloads, CURRENT_BODY_SCHEMA, "doc.hourly.weather_code"
    )
    return _extract_slot_values(parsed.withColumn("slot", hour("local_ts")))


def read_daily_forecast(payloads: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``daily.time`` into rows with a weather ``condition`` and a 1-based ``position``.

    With ``keep_empty``, a response that is rejected or has no days produces one row at position 0.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    return (
        parse_bodies(payloads, DAILY_BODY_SCHEMA)
        .select("*", explode_fn("doc.daily.time").alias("slot", "date_text"))
        .withColumns(
            {
                "position": expr("coalesce(slot + 1, 0)"),
                "forecast_date": parse_date("date_text"),
                "temp_max": expr("get(doc.daily.temperature_2m_max, slot)"),
                "temp_min": expr("get(doc.daily.temperature_2m_min, slot)"),
                "weather_code": _get_code_at_slot("doc.daily.weathercode"),
            }
        )
        .withColumn("condition", classify_condition())
        .drop("slot", *_RAW_COLUMNS)
    )


def read_search_pages(payloads: DataFrame) -> DataFrame:
    """Return one row per response, with ``uris`` in API order, or null if it has no result page."""
    parsed = parse_bodies(payloads, SEARCH_BODY_SCHEMA)
    return parsed.withColumn("uris", col("doc.tracks.items.uri")).drop(*_RAW_COLUMNS)


def read_search_hits(payloads: DataFrame) -> DataFrame:
    """Return one row per valid hit. ``hit_rank`` also counts invalid hits, so it may have gaps."""
    return (
        read_search_pages(payloads)
        .select("*", posexplode_outer("uris").alias("slot", "uri"))
        .filter(is_valid_uri())
        .withColumn("hit_rank", expr("slot + 1"))
        .drop("slot", "uris")
    )


def read_tracks(payloads: DataFrame) -> DataFrame:
    """Return one row per track in a lookup, with ordered ``artists`` and ``image_urls`` arrays."""
    return (
        parse_bodies(payloads, TRACK_BODY_SCHEMA)
        .select("*", posexplode_outer("doc.tracks").alias("slot", "track"))
        .filter("track IS NOT NULL")
        .selectExpr(
            "*",
            "slot + 1 AS position",
            "track.uri AS uri",
            "track.name AS title",
            "coalesce(track.artists.name, array()) AS artists",
            "coalesce(track.album.images.url, array()) AS image_urls",
        )
        .drop("slot", "track", *_RAW_COLUMNS)
    )


def read_user_profiles(payloads: DataFrame) -> DataFrame:
    """Return one row per sign-in, with ``account_id``, ``display_name`` and ``is_guest``.

    A rejected response is treated as a guest sign-in. A profile without a name field gets the
    default display name, while an explicit null is preserved.
    """
    is_guest = col("reason").isNotNull()
    has_name_field = expr(
        "doc.display_name IS NOT NULL OR array_contains(json_object_keys(body), 'display_name')"
    )
    display_name = (
        when(is_guest, GUEST_NAME)
        .when(has_name_field, col("doc.display_name"))
        .otherwise(DEFAULT_DISPLAY_NAME)
    )
    return (
        parse_bodies(payloads, USER_BODY_SCHEMA)
        .withColumns(
            {
                "account_id": col("doc.id"),
                "display_name": display_name,
                "is_guest": is_guest,
            }
        )
        .drop(*_RAW_COLUMNS)
    )


def _parse_hourly_arrays(
    payloads: DataFrame, body_schema: str, codes_expr: str
) -> DataFrame:
    return parse_bodies(payloads, body_schema).selectExpr(
        "*",
        "doc.hourly.temperature_2m AS temperatures",
        "doc.hourly.wind_speed_10m AS winds",
        f"{codes_expr} AS codes",
    )


def _extract_slot_values(hours: DataFrame) -> DataFrame:
    array_columns = ("temperatures", "winds", "codes")
    in_bounds = " AND ".join(f"size({column}) > slot" for column in array_columns)
    return hours.withColumns(
        {
            "temperature": expr("get(temperatures, slot)"),
            "wind_speed": expr("get(winds, slot)"),
            "weather_code": _get_code_at_slot("codes"),
            "is_complete": expr(f"({in_bounds}) IS TRUE"),
        }
    ).drop("slot", *array_columns, *_RAW_COLUMNS)


def _get_code_at_slot(codes_expr: str) -> Column:
    code = f"get({codes_expr}, slot)"
    return expr(f"if({code} = rint({code}), try_cast({code} AS int), NULL)")
