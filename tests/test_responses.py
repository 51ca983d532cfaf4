"""Test API response parsing. Bodies and accounts are synthetic; malformed ones are intentional."""

import json
from datetime import date, datetime, timedelta

from moodmix.functions import clock
from moodmix.operators.forecasts import format_forecast_report, filter_hours_by_date
from moodmix.sources import responses
from moodmix.sources.bodies import may_contain, parse_bodies, rejection_reason
from moodmix.sources.inputs import (
    SEARCH_PAYLOADS,
    TRACK_PAYLOADS,
    USER_PAYLOADS,
    WEATHER_PAYLOADS,
)
from tests.support import frame, collect_sorted_tuples

GOOD_BODIES = [
    "{}",
    ' \n{"id": "a"}\t',
    '{"id": "a", "id": "b"}',
    '{"hourly": 5}',
    '{"x": [{}]}',
]
BAD_BODIES = [
    *(None, "", " ", "null", "3", '"ok"', "[]", '[{"id": "a"}]', "<html></html>"),
    *(
        '{"id": "a"',
        '{"id": "a",}',
        "{'id': 'a'}",
        '{"x": NaN}',
        '{"x": "line\nbreak"}',
    ),
    *("{} x", "{}{}", "{},{}", "{}]", "{}]}", '{"x": [1,}, "id": "a"}'),
    *(
        '{"id":"x"}],"closed":true} <html>',
        '{"id":"y"}],"z":[',
        '{"id":"y"}],"z":[{}',
        '{"x":[1',
    ),
]
RAGGED_HOURS = {
    "time": ["2024-01-05T00:00", "2024-01-05T01:00", "2024-02-01T02:00", None],
    "temperature_2m": [3.5, 5],
    "wind_speed_10m": [21.0, 20.0, 8.0, 1.0, 99.0],
    "weather_code": [61.0, None, 0, 61.5],
}


def make_responses_df(spark, table, *documents, **columns):
    rows = [
        {"http_status": 200, "body": json.dumps(body), **columns} for body in documents
    ]
    return frame(spark, table, rows)


def test_valid_body_is_exactly_one_json_object(spark):
    rows = [{"http_status": 200, "body": body} for body in GOOD_BODIES + BAD_BODIES]
    rows += [{"http_status": status, "body": "{}"} for status in (399, 400, None)]
    expected = [None] * len(GOOD_BODIES) + ["bad_body"] * len(BAD_BODIES)
    expected = list(enumerate([*expected, None, "http_error", "no_response"], start=1))
    payloads = frame(spark, WEATHER_PAYLOADS, rows)
    assert (
        collect_sorted_tuples(payloads.select("payload_id", rejection_reason()))
        == expected
    )
    assert (
        collect_sorted_tuples(
            parse_bodies(payloads, responses.HOURLY_BODY_SCHEMA), "payload_id", "reason"
        )
        == expected
    )


def test_malformed_body_falls_back_to_guest_profile(spark):
    rows = [{"http_status": 200, "body": body} for body in BAD_BODIES]
    profiles = responses.read_user_profiles(frame(spark, USER_PAYLOADS, rows))
    assert set(collect_sorted_tuples(profiles, "account_id", "display_name")) == {
        (None, "Guest")
    }


def test_ragged_hourly_arrays_are_zipped_by_position(spark):
    payloads = make_responses_df(spark, WEATHER_PAYLOADS, {"hourly": RAGGED_HOURS})
    hourly_df = responses.read_hourly_weather(payloads)
    columns = ("position", "temperature", "wind_speed", "weather_code", "is_complete")
    assert collect_sorted_tuples(hourly_df, *columns) == [
        (1, 3.5, 21.0, 61, True),
        (2, 5.0, 20.0, None, True),
        (3, None, 8.0, 0, False),
        (4, None, 1.0, None, False),
    ]
    counts = [
        filter_hours_by_date(hourly_df, date_text).count()
        for date_text in ("2024-02-01", "2024-01", "")
    ]
    assert counts == [1, 2, 3]


def test_may_contain_matches_json_escaped_text(spark):
    bodies = [
        '{"a": "2024-10-27T00"}',
        r'{"a": "2024\u002d10-27"}',
        '{"a": "2024-10-28"}',
        None,
    ]
    payloads = frame(spark, WEATHER_PAYLOADS, [{"body": body} for body in bodies])
    assert collect_sorted_tuples(
        payloads.filter(may_contain("2024-10-27")), "payload_id"
    ) == [(1,), (2,)]
    assert payloads.filter(may_contain("")).count() == 3


def test_only_forecasts_accept_legacy_weathercode_field(spark):
    hourly = {
        "time": ["x"],
        "temperature_2m": [1],
        "wind_speed_10m": [2],
        "weathercode": [3],
    }
    payloads = make_responses_df(
        spark, WEATHER_PAYLOADS, {"hourly": hourly}, local_ts=datetime(2024, 1, 5)
    )
    columns = ("weather_code", "is_complete")
    assert collect_sorted_tuples(responses.read_hourly_weather(payloads), *columns) == [
        (3, True)
    ]
    assert collect_sorted_tuples(
        responses.read_current_weather(payloads), *columns
    ) == [(None, False)]


def test_forecast_report_shows_raw_invalid_dates_and_zero_for_missing_temperatures(
    spark,
):
    daily = {"time": ["2024-01-05", "2024-02-30"], "temperature_2m_min": [-3.0, -0.4]}
    payloads = make_responses_df(spark, WEATHER_PAYLOADS, {"daily": daily}, {})
    report = format_forecast_report(
        responses.read_daily_forecast(payloads, keep_empty=True)
    )
    assert collect_sorted_tuples(
        report, "position", "forecast_date", "date_label", "temps", "message"
    ) == [
        (0, None, None, None, "Forecast unavailable"),
        (1, date(2024, 1, 5), "Fri 05 Jan", "0° / -3°", None),
        (2, None, "2024-02-30", "0° / -0°", None),
    ]


def test_invalid_search_hits_leave_rank_gaps(spark):
    items = [{"uri": "a"}, None, {}, {"uri": ""}, {"uri": "a"}]
    pages = make_responses_df(
        spark, SEARCH_PAYLOADS, {"tracks": {"items": items}}, {"tracks": {}}
    )
    assert collect_sorted_tuples(
        responses.read_search_hits(pages), "hit_rank", "uri"
    ) == [(1, "a"), (5, "a")]


def test_read_tracks_preserves_array_order(spark):
    track = {"uri": "a", "name": "Ä|b", "artists": [{"name": "Z"}, {"name": "A"}]}
    tracks = responses.read_tracks(
        make_responses_df(spark, TRACK_PAYLOADS, {"tracks": [None, track]})
    )
    columns = ("position", "title", "artists", "image_urls")
    assert collect_sorted_tuples(tracks, *columns) == [(2, "Ä|b", ["Z", "A"], [])]


def test_missing_display_name_differs_from_explicit_null(spark):
    profiles = [
        {"id": "a", "more": {"display_name": "x"}},
        {"display_name": None},
        "no object",
    ]
    users = responses.read_user_profiles(
        make_responses_df(spark, USER_PAYLOADS, *profiles)
    )
    assert collect_sorted_tuples(
        users, "payload_id", "account_id", "display_name", "is_guest"
    ) == [
        (1, "a", "Music Lover", False),
        (2, None, None, False),
        (3, None, "Guest", True),
    ]


def test_timestamps_in_session_time_zone_dst_gap_are_not_shifted(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    payloads = frame(
        spark, WEATHER_PAYLOADS, [{"local_ts": dst_gap_ts, "body": "2024-03-10T02:30"}]
    )
    result_df = payloads.select(
        clock.start_of_hour("local_ts"),
        clock.parse_minute("body"),
        clock.dates_around("local_ts", timedelta(hours=3), timedelta(hours=21)),
        clock.time_bucket_index("local_ts", timedelta(minutes=10)),
    )
    bucket_index = (dst_gap_ts - datetime.min) // timedelta(minutes=10)
    dates = [date(2024, 3, 9), date(2024, 3, 10)]
    assert collect_sorted_tuples(result_df) == [
        (datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 2, 30), dates, bucket_index)
    ]
