"""Formatting for user-facing labels. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, nullif, regexp_extract, replace

from moodmix import rules

_NO_DECIMALS = "0"
_ONE_DECIMAL = "0.0"
_ALL_DECIMALS = "0.0" + "#" * 40


def format_degrees(temperature: str) -> Column:
    """Format a temperature in whole degrees, like ``4°``."""
    return expr(f"{_format_number_sql(temperature, _NO_DECIMALS)} || '°'")


def format_temperature_range(high: str, low: str) -> Column:
    """Format a daily high and low, like ``7° / -3°``. Null and -0.0 are shown as 0."""
    return concat_ws(
        " / ", *(format_degrees(f"if({name} != 0, {name}, 0)") for name in (high, low))
    )


def day_label(date: str, raw_date: str) -> Column:
    """Format a date like ``Fri 05 Jan``, falling back to the raw string if the date is null."""
    day = f"lpad(string(day({date})), 2, '0')"
    label = f"dayname({date}) || ' ' || {day} || ' ' || monthname({date})"
    return expr(f"coalesce({label}, {raw_date})")


def weather_description(condition: str, temperature: str, wind_speed: str) -> Column:
    """Format a one-line weather summary, like ``Rain | 3.5°C | Wind 21.0 km/h``."""
    temp = _format_number_sql(temperature, _ONE_DECIMAL)
    wind = _format_number_sql(wind_speed, _ONE_DECIMAL)
    return expr(f"{condition} || ' | ' || {temp} || '°C | Wind ' || {wind} || ' km/h'")


def weather_caption(condition: str, wind_speed: str) -> Column:
    """Format the condition and unrounded wind speed, like ``Rain | 21.25 km/h``."""
    return expr(
        f"{condition} || ' | ' || {_format_number_sql(wind_speed, _ALL_DECIMALS)} || ' km/h'"
    )


def playlist_name(template: str, condition: str) -> Column:
    """Replace the ``{condition}`` placeholder in the literal ``template`` with the condition."""
    return replace(lit(template), lit("{condition}"), condition)


def playlist_description(weather: str, mood: str) -> Column:
    """Build a playlist description from its weather and mood."""
    return expr(f"'Weather: ' || {weather} || ' | Mood: ' || {mood}")


def extract_mood(description: str) -> Column:
    """Extract the weather mood suffix from a playlist description, or null if it was edited out."""
    suffix_pattern = rf" \| Mood: ({'|'.join(rules.WEATHER_MOODS)})\z"
    return nullif(regexp_extract(description, suffix_pattern, 1), lit(""))


def _format_number_sql(value: str, pattern: str) -> str:
    """Return SQL that formats a number using ``pattern``.

    Unlike ``format_string``, it rounds half-even on the exact double value and preserves the sign.
    """
    return f"format_number({value}, '{pattern}')"
