"""Small test cases with hand-computed expected results. All responses and accounts are synthetic."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from moodmix.plans import forecasts, playlists, saved, search, usage, weather
from tests.support import ALL_INPUTS, collect_sorted_tuples, write_inputs

NOON = datetime(2024, 10, 21, 12)
DAY = NOON.date()
FALLBACK_GENRES = "chill,ambient"


@pytest.fixture
def given(tmp_path):
    """Return a function that writes rows, keyed by table name, to a new input directory.

    Missing IDs default to the row's 1-based position.
    """
    input_dirs = (tmp_path / f"input-{index}" for index in count())

    def write_tables(**rows_by_table):
        tables = {
            table: [
                {table.id_column: n, **row}
                for n, row in enumerate(rows_by_table[table.name], start=1)
            ]
            for table in ALL_INPUTS
            if table.name in rows_by_table
        }
        return write_inputs(next(input_dirs), tables)

    return write_tables


def at(hours):
    return NOON + timedelta(hours=hours)


def reading(hour, code=0, **overrides):
    measures = {"temperature": 10.0, "wind_speed": 5.0, "weather_code": code}
    return {
        "location_id": 1,
        "local_ts": at(hour),
        "fetched_ts": at(hour),
        **measures,
        **overrides,
    }


def request(hour=0, **overrides):
    timestamps = {"local_ts": at(hour), "requested_ts": at(hour)}
    return {"user_id": 1, "location_id": 1, **timestamps, **overrides}


def track(uri, genres, rank=None, **overrides):
    return {
        "uri": uri,
        "genres": genres.split(),
        "markets": ["AT"],
        "search_rank": rank,
        **overrides,
    }


def response(body, hour=0, **overrides):
    return {
        "fetched_ts": at(hour),
        "http_status": 200,
        "body": json.dumps(body),
        **overrides,
    }


def make_daily_forecast(hour, max_temps, **daily_fields):
    dates = [
        str(DAY + timedelta(days=days_ahead)) for days_ahead in range(len(max_temps))
    ]
    body = {"daily": {"time": dates, "temperature_2m_max": max_temps, **daily_fields}}
    return response(body, hour, kind="daily", location_id=1, local_ts=at(hour))


def test_candidate_pools_preserve_genre_order_and_count_duplicate_hits(spark, given):
    tracks = [
        track("a", "ambient", 1),
        track("b", "chill ambient", 3),
        track("", "chill", 2),
    ]
    tracks += [
        track("c", "chill"),
        track("d", "chill", 0, markets=["DE"]),
        track("e", "Chill", 0),
    ]
    input_dir = given(tracks=tracks, playlist_requests=[request()])

    def collect_fallback_rows(job, *columns, **options):
        return collect_sorted_tuples(
            job(spark, input_dir, **options).filter(f"genres = '{FALLBACK_GENRES}'"),
            *columns,
        )

    candidates = collect_fallback_rows(
        search.candidate_pools, "position", "uri", "genre"
    )
    assert candidates == [(1, "b", "chill"), (2, "c", "chill"), (3, "a", "ambient")]
    combined_hits = collect_fallback_rows(search.any_genre_matches, "hit_rank", "uri")
    assert combined_hits == [(1, "a"), (3, "b"), (4, "c")]
    assert collect_fallback_rows(search.underfilled_pools, wanted=5) == [
        ("AT", FALLBACK_GENRES, 4, 3)
    ]
    assert collect_fallback_rows(search.underfilled_pools, wanted=4) == []


def test_custom_mood_table_replaces_default_moods(spark, given):
    request_rows = [
        request(asked_mood=mood) for mood in ("Calm", "It's on", "Neutral", None)
    ]
    input_dir = given(
        tracks=[track(uri, "ska") for uri in "abcde"], playlist_requests=request_rows
    )
    result_df = search.apply_mood_table(
        spark, input_dir, moods={"It's on": "ska,dub", "Neutral": "x"}
    )
    assert collect_sorted_tuples(result_df) == [
        ("AT", "It's on", "ska,dub", 1, 0, 5, True),
        ("AT", "Neutral", "x", 3, 2, 0, False),
    ]
    with pytest.raises(ValueError, match="Neutral"):
        search.apply_mood_table(spark, input_dir, moods={"Calm": "ska"})


def test_combined_search_is_used_only_when_single_genre_hits_are_insufficient(
    spark, given
):
    def make_search_page(request_id, call_no, search_text, uris):
        body = {"tracks": {"items": [{"uri": uri} for uri in uris]}}
        return response(
            body, request_id=request_id, call_no=call_no, search_text=search_text
        )

    pages = [
        make_search_page(1, 1, "x OR y", "zb"),
        make_search_page(1, 2, "x", "b" * 18 + "a"),
    ]
    pages += [
        make_search_page(2, 1, "x", "a" * 20),
        make_search_page(2, 2, "x OR y", "z"),
    ]
    candidates = collect_sorted_tuples(
        search.top_up_candidates(spark, given(search_payloads=pages))
    )
    assert candidates == [
        (1, 1, "b", False),
        (1, 2, "a", False),
        (1, 3, "z", True),
        (2, 1, "a", False),
    ]


def test_last_known_weather_ignores_readings_fetched_after_request(spark, given):
    readings = [
        reading(0, 61),
        reading(0, 71, fetched_ts=at(2)),
        reading(1, temperature=None),
    ]
    request_rows = [request(hour) for hour in (-0.5, 1.5, 3, 3.01)]
    input_dir = given(weather_readings=readings, playlist_requests=request_rows)
    last_known_df = weather.last_known_weather(spark, input_dir)
    assert collect_sorted_tuples(last_known_df, "request_id", "reading_id", "mood") == [
        (1, None, "Neutral Day"),
        (2, 1, "Rain Day"),
        (3, 2, "Snow Day"),
        (4, None, "Neutral Day"),
    ]


def test_gaps_are_filled_from_nearest_location_across_antimeridian(spark, given):
    locations = [
        {"latitude": 0.0, "longitude": lon} for lon in (179.9, -179.9, 179.7, 179.895)
    ]
    readings = [reading(0), reading(1, wind_speed=None)]
    readings += [
        reading(hour, 71, location_id=n) for hour, n in [(1, 3), (1, 2), (2, 2), (2, 4)]
    ]
    input_dir = given(locations=locations, weather_readings=readings)
    period = {"start": NOON, "hours": 4}
    gaps_df = weather.weather_gaps(spark, input_dir, **period).filter(
        "location_id <= 2"
    )
    assert collect_sorted_tuples(gaps_df) == [
        (1, at(1), at(3), 3, 2),
        (2, NOON, NOON, 1, 1),
        (2, at(3), at(3), 1, 1),
    ]
    filled_df = weather.fill_weather_gaps(spark, input_dir, **period, reach_km=23)
    assert collect_sorted_tuples(
        filled_df.filter("location_id = 1").drop("location_id", "wind_speed")
    ) == [
        (at(1), 2, pytest.approx(22.239, abs=1e-3), 10.0, "Snow Day"),
        (at(2), 4, pytest.approx(0.556, abs=1e-3), 10.0, "Snow Day"),
        (at(3), None, None, 15.0, "Neutral Day"),
    ]


def test_mood_spells_span_midnight_and_split_on_missing_hour(spark, given):
    readings = [reading(10), reading(11), reading(12, wind_speed=30.0), reading(14)]
    spells_df = weather.mood_spells(spark, given(weather_readings=readings))
    assert collect_sorted_tuples(spells_df.drop("location_id")) == [
        (at(10), at(10), "Clear Evening", 1, 100.0),
        (at(11), at(12), "Clear Night", 2, 125.0),
        (at(14), at(14), "Clear Night", 1, 110.0),
    ]


def test_utc_conversion_uses_dst_offset_for_ambiguous_hour(spark, given):
    locations = [
        {"time_zone": zone}
        for zone in ("Europe/Vienna", "Asia/Kolkata", "Nowhere", None)
    ]
    readings = [
        reading(0, location_id=location_id, local_ts=datetime(2024, 10, 27, hour))
        for location_id, hour in [(1, 2), (1, 3), (2, 6), (3, 2), (4, 2)]
    ]
    hourly_df = weather.moods_by_utc_hour(
        spark, given(locations=locations, weather_readings=readings)
    )
    assert collect_sorted_tuples(hourly_df) == [
        (datetime(2024, 10, 27, 0), "Clear Morning", 1),
        (datetime(2024, 10, 27, 0), "Clear Night", 1),
        (datetime(2024, 10, 27, 2), "Clear Night", 1),
    ]


def test_forecast_reverting_to_earlier_value_creates_new_version(spark, given):
    payloads = [
        make_daily_forecast(hour, [temp_max])
        for hour, temp_max in [(3, 7), (0, 7), (1, 7), (2, None)]
    ]
    history_df = forecasts.daily_forecast_history(
        spark, given(weather_payloads=payloads)
    )
    assert collect_sorted_tuples(
        history_df, "version_no", "valid_from", "valid_to", "temp_max"
    ) == [
        (1, NOON, at(2), 7.0),
        (2, at(2), at(3), None),
        (3, at(3), None, 7.0),
    ]


def test_daily_and_hourly_horizons_respect_as_of_and_days(spark, given):
    hourly = {"time": [f"2024-10-{day}T23:00" for day in (21, 22, 23, 24)]}
    payloads = [
        make_daily_forecast(0, [1, 2, 3, 4]),
        make_daily_forecast(35, [5, 6]),
        make_daily_forecast(36, [7] * 4),
    ]
    payloads += [
        response(
            {"hourly": hourly}, hour, kind="hourly", location_id=1, local_ts=at(hour)
        )
        for hour in (35, 36)
    ]
    input_dir = given(weather_payloads=payloads)
    options = {"as_of": date(2024, 10, 22), "days": 2}
    daily_df = forecasts.forecast_horizon(spark, input_dir, **options)
    assert collect_sorted_tuples(daily_df, "days_ahead", "temp_max") == [
        (0, 6.0),
        (1, 3.0),
    ]
    hourly_df = forecasts.hourly_forecast_horizon(spark, input_dir, **options)
    latest_forecasts = collect_sorted_tuples(
        hourly_df, "forecast_ts", "days_ahead", "payload_id"
    )
    assert latest_forecasts == [(at(35), 0, 4), (at(59), 1, 4)]


def test_daily_accuracy_scores_only_measures_with_forecast_and_observation(
    spark, given
):
    payloads = [
        make_daily_forecast(0, [12, None], weathercode=[61, None]),
        make_daily_forecast(1, [6, 11, 9]),
    ]
    input_dir = given(
        weather_payloads=payloads, weather_readings=[reading(0, 63), reading(24)]
    )
    assert collect_sorted_tuples(
        forecasts.daily_forecast_accuracy(spark, input_dir)
    ) == [
        (0, 2, 2, -1.0, 3.0, 0, None, None, 1, 1.0),
        (1, 2, 1, 1.0, 1.0, 0, None, None, 0, None),
    ]


def test_forecast_card_drops_minus_sign_only_for_exact_zero(spark, given):
    payloads = [make_daily_forecast(0, [-0.0], temperature_2m_min=[-0.4])]
    cards_df = forecasts.five_day_forecast(spark, given(weather_payloads=payloads))
    assert collect_sorted_tuples(cards_df, "temps") == [("0° / -0°",)]


def test_repeat_exposure_includes_empty_playlists_in_sequence(spark, given):
    uri_lists = [["a", "b", "a", ""], None, ["b", "c"], ["a", "c", "d", None]]
    rows = [{"user_id": 1, "created_ts": NOON, "uris": uris} for uris in uri_lists]
    exposure_df = saved.repeat_exposure(spark, given(saved_playlists=rows))
    counts = collect_sorted_tuples(exposure_df.drop("playlist_id", "user_id"))
    assert counts == [(1, 2, 0, 0), (2, 0, 0, 0), (3, 2, 1, 0), (4, 3, 2, 1)]


def test_playlist_repair_keeps_valid_tracks_and_samples_replacements(spark, given):
    tracks = [track(uri, "pop") for uri in "abc"] + [track("x", "pop", markets=["DE"])]
    description = "Weather: Offline Mode | Mood: Neutral Day"
    rows = [{"uris": ["b", "a"]}, {"uris": ["x", "b", "b", "a"]}, {"uris": []}]
    rows += [
        {"description": description},
        *[{"description": description, "uris": [None, "b"]}] * 200,
    ]
    items = collect_sorted_tuples(
        saved.repair_playlists(spark, given(saved_playlists=rows, tracks=tracks))
    )
    assert items[:3] == [(2, 1, "b", 2, 2), (2, 2, "a", 4, 2), (3, 0, None, None, 0)]
    assert sorted(item[2:] for item in items[3:6]) == [(uri, None, 3) for uri in "abc"]
    item_counts = Counter(item[1:] for item in items[6:])
    assert item_counts.pop((1, "b", 2, 2)) == 200 and min(item_counts.values()) > 70
    assert item_counts.keys() == {(2, "a", None, 2), (2, "c", None, 2)}


def test_preview_tiles_use_latest_successful_creation_until_reset(spark, given):
    event_types = ["open_preview", "create_ok", "open_preview", "reset", "open_preview"]
    common_fields = {
        "user_id": 1,
        "event_ts": NOON,
        "preview": ["A|One|a.png", "B|T|wo|", "C|Three|"],
    }
    events = [{"event_type": event_type, **common_fields} for event_type in event_types]
    tiles_df = usage.preview_tiles(spark, given(session_events=events))
    assert collect_sorted_tuples(tiles_df) == [
        (3, 1, 1, "A", "One", "a.png"),
        (3, 1, 3, "C", "Three", ""),
    ]


def test_playlists_favor_faster_tracks_in_high_wind_and_apply_name_template(
    spark, given
):
    audio_features = {"valence": 0.8, "energy": 0.7, "acousticness": 0.2}
    tempos = (90, 110, 121, 130, 140, None)
    tracks = [
        track(str(tempo), "disco", tempo=tempo, **audio_features) for tempo in tempos
    ]
    input_dir = given(
        tracks=tracks,
        playlist_requests=[request(), request(1, user_id=2)],
        weather_readings=[reading(0, wind_speed=40.0)],
        user_payloads=[response({"id": "account"}, user_id=1)],
    )
    options = {"name_template": "100% {condition}'s"}
    playlists_df = playlists.generate_playlists_by_sound(spark, input_dir, **options)
    assert collect_sorted_tuples(playlists_df, "position", "uri", "playlist_name") == [
        (0, None, None),
        *(
            (n + 1, uri, "100% Clear's")
            for n, uri in enumerate(["130", "121", "140", "110", "90"])
        ),
    ]
    headers_df = playlists.playlist_headers(spark, input_dir, **options)
    assert collect_sorted_tuples(
        headers_df, "playlist_name", "account_id", "message"
    ) == [
        ("100% Clear's", "account", None),
        ("100% Neutral's", None, "Creation Error"),
    ]
