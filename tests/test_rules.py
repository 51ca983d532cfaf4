"""Test mood rules and display labels against hand-written expected values."""

import itertools
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from moodmix import rules
from moodmix.functions import labels, mood
from moodmix.functions.expressions import literal_column, map_lookup
from moodmix.operators import weather
from moodmix.operators.playlists import with_playlist_status, summarize_profiles
from moodmix.operators.search import with_mood_genres
from moodmix.plans.weather_sql import READING_PROFILES
from moodmix.sources.inputs import READINGS
from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    collect_sorted_tuples,
    write_inputs,
)


def reading(hour=12, code=0, temperature=10.0, wind=5.0):
    return {
        "local_ts": datetime(2024, 1, 5, hour),
        "weather_code": code,
        "temperature": temperature,
        "wind_speed": wind,
    }


def collect_profiles(spark, readings, *columns):
    profiles = weather.with_weather_labels(
        weather.profile_hours(frame(spark, READINGS, readings))
    )
    return [row[1:] for row in collect_sorted_tuples(profiles, "reading_id", *columns)]


def test_rule_tables_are_complete():
    dayparts = [*rules.DAYPART_HOURS, rules.DEFAULT_DAYPART]
    moods = {" ".join(pair) for pair in itertools.product(rules.CONDITIONS, dayparts)}
    assert set(rules.WEATHER_MOODS) == moods
    assert (len(moods), len(rules.GENRE_LISTS), len(rules.SEARCHED_GENRES)) == (
        24,
        16,
        30,
    )


def test_profiles_match_reference_sql_for_all_codes_and_hours(spark, tmp_path):
    cases = itertools.product(range(24), [None, *range(-1, 101)])
    rows = [
        {"reading_id": reading_id, **reading(*case)}
        for reading_id, case in enumerate(cases)
    ]
    columns = ["reading_id", "mood", *weather.TARGET_COLUMNS, "seed_genres"]
    expected = run_sql(READING_PROFILES, write_inputs(tmp_path, {READINGS: rows}))
    actual = weather.with_mood_profile(
        weather.with_condition_and_hour(frame(spark, READINGS, rows))
    )
    assert_same_rows(actual.select(*columns), expected.select(columns))


def test_hour_18_between_day_and_evening_defaults_to_night(spark):
    hours = [4, 5, 11, 12, 17, 18, 19, 22, 23]
    dayparts = [
        row[0]
        for row in collect_profiles(spark, [reading(hour) for hour in hours], "daypart")
    ]
    assert (
        dayparts == "Night Morning Morning Day Day Night Evening Evening Night".split()
    )


def test_wind_and_cold_thresholds_are_exclusive(spark):
    readings = [
        reading(wind=20.0, temperature=5.0),
        reading(wind=20.1, temperature=4.9),
        reading(hour=20, code=71, wind=30.0),
    ]
    assert collect_profiles(spark, readings, "target_tempo", "target_acousticness") == [
        (110.0, 0.2),
        (120.05, 0.7),
        (95.0, 0.2),
    ]


def test_offline_fallback_replaces_record_but_is_not_triggered_by_null_code(spark):
    readings = [
        reading(hour=2, code=95, temperature=None, wind=80.0),
        reading(hour=2, code=95, temperature=-9.0, wind=None),
        reading(hour=2, code=None, temperature=3.5, wind=21.0),
    ]
    offline = (
        True,
        "Neutral Day",
        110.0,
        0.2,
        "Offline Mode",
        "15°",
        "Neutral | 10.0 km/h",
    )
    online = (
        False,
        "Neutral Night",
        120.5,
        0.7,
        "Neutral | 3.5°C | Wind 21.0 km/h",
        "4°",
    )
    columns = (
        "is_offline mood target_tempo target_acousticness description headline caption"
    )
    assert collect_profiles(spark, readings, *columns.split()) == [
        offline,
        offline,
        (*online, "Neutral | 21.0 km/h"),
    ]


def test_label_rounding_matches_python_formatting(spark):
    rng = random.Random(1)
    values = [step / 20 for step in range(-600, 600)] + [
        rng.uniform(-1, 1) for _ in range(500)
    ]
    readings = [
        reading(temperature=value, wind=abs(value)) for value in [*values, -0.0]
    ]
    assert collect_profiles(spark, readings, "description", "headline", "caption") == [
        (
            f"Clear | {value:.1f}°C | Wind {abs(value):.1f} km/h",
            f"{value:.0f}°",
            f"Clear | {abs(value)} km/h",
        )
        for value in [*values, -0.0]
    ]


def test_profile_summary_truncates_tempo(spark):
    profiles = weather.profile_hours(frame(spark, READINGS, [reading(wind=21.9)]))
    assert collect_sorted_tuples(summarize_profiles(profiles)) == [
        ("Clear Day", 0.8, 0.7, 120, "pop,disco,summer")
    ]


def test_named_moods_match_exactly(spark):
    requested_moods = spark.createDataFrame(
        [("Calm",), ("Neutral",), ("Rain Night",), ("calm",), (None,)]
    )
    assert collect_sorted_tuples(
        with_mood_genres(requested_moods.toDF("asked"), "asked")
    ) == [
        ("Calm", "acoustic,jazz,lo-fi", False),
        ("Neutral", "chill,ambient", False),
        ("Rain Night", "chill,ambient", True),
        ("calm", "chill,ambient", True),
        (None, "chill,ambient", True),
    ]


def test_not_enough_tracks_takes_precedence_over_missing_account(spark):
    cases = [(1, None, "a"), (2, 4, None), (3, 5, None), (4, 5, ""), (5, 150, "a")]
    headers = spark.createDataFrame(cases, "id int, pool_size int, account_id string")
    assert collect_sorted_tuples(
        with_playlist_status(headers), "id", "status", "message", "n_tracks"
    ) == [
        (1, "not_enough_tracks", "Not enough tracks (0).", 0),
        (2, "not_enough_tracks", "Not enough tracks (4).", 4),
        (3, "creation_error", "Creation Error", 5),
        (4, "created", "Playlist Created!", 5),
        (5, "created", "Playlist Created!", 20),
    ]


def test_mood_round_trips_through_playlist_description(spark):
    moods = spark.createDataFrame(
        [(name, "any") for name in rules.WEATHER_MOODS], ["mood", "text"]
    )
    descriptions = moods.withColumn(
        "description", labels.playlist_description("text", "mood")
    )
    extracted_df = descriptions.select(
        "mood", labels.extract_mood("description"), mood.seed_genres()
    )
    expected = [
        (name, name, profile.genres) for name, profile in rules.WEATHER_MOODS.items()
    ]
    assert collect_sorted_tuples(extracted_df) == sorted(expected)


def test_literals_preserve_quotes_and_backslashes(spark):
    text = "rock 'n' roll \\n"
    keys = spark.range(1).select(lit(text).alias("key"))
    row = keys.select(literal_column([text]), map_lookup("key", {text: 0.1})).first()
    assert tuple(row) == ([text], 0.1)
    with pytest.raises(TypeError):
        literal_column(object())
