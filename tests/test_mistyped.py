"""Tests that a mistyped array element does not invalidate the rest of a response.

All response bodies are synthetic and deliberately corrupted.
"""

import json
import random
from datetime import datetime

from moodmix.plans import quality, quality_sql
from moodmix.sources import responses
from moodmix.sources.inputs import (
    SEARCH_PAYLOADS,
    TRACK_PAYLOADS,
    USER_PAYLOADS,
    WEATHER_PAYLOADS,
)
from moodmix.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    append_input_file,
    frame,
    count_rows_written,
    run_sql,
    stopping_after,
    collect_sorted_tuples,
    write_inputs,
)

MIDNIGHT = datetime(2024, 1, 5)
ALWAYS_INVALID_VALUES = [True, False, [], [1.5, "x"], [{"uri": "nested"}]]
NON_NUMERIC_VALUES = [
    *ALWAYS_INVALID_VALUES,
    "n/a",
    "1.5",
    "NaN",
    "",
    {"value": 1},
    'a "quoted": ["text"]\\',
]
NON_OBJECT_VALUES = [*ALWAYS_INVALID_VALUES, "n/a", '{"uri": "in a string"}', 7, -2.5]


def payload(body, **overrides):
    text = body if isinstance(body, str) else json.dumps(body)
    return {"http_status": 200, "body": text, "fetched_ts": MIDNIGHT, **overrides}


def corrupt_array_elements(rows, replace):
    """Replace about 20% of the numbers and objects in JSON arrays with ``replace(invalid_value)``."""

    def corrupt_value(value, rng):
        if isinstance(value, dict):
            return {key: corrupt_value(child, rng) for key, child in value.items()}
        if not isinstance(value, list):
            return value
        return [corrupt_element(element, rng) for element in value]

    def corrupt_element(element, rng):
        if isinstance(element, (dict, int, float)) and rng.random() < 0.2:
            return replace(
                rng.choice(
                    NON_OBJECT_VALUES
                    if isinstance(element, dict)
                    else NON_NUMERIC_VALUES
                )
            )
        return corrupt_value(element, rng)

    def corrupt_body(row):
        try:
            return json.dumps(
                corrupt_value(json.loads(row["body"]), random.Random(row["payload_id"]))
            )
        except (TypeError, ValueError):
            return row["body"]

    return [row | {"body": corrupt_body(row)} for row in rows]


def test_mistyped_measurement_is_nulled_without_affecting_other_hours(spark):
    body = """{"hourly": {"time": ["a", "b\\"", "c"], "temperature_2m": [1.0, "n/a", -0.0],
        "wind_speed_10m": ["1.5", true, 6], "weather_code": [{"a": 1, "a": 2}, [61], 61.0]}}"""
    payloads = [
        payload(body, local_ts=MIDNIGHT.replace(hour=hour)) for hour in range(3)
    ]
    columns = ("temperature", "wind_speed", "weather_code", "is_complete")
    expected = [
        (1.0, None, None, True),
        (None, None, None, True),
        (-0.0, 6.0, 61, True),
    ]
    hourly_df = responses.read_hourly_weather(
        frame(spark, WEATHER_PAYLOADS, payloads[:1])
    )
    current_df = responses.read_current_weather(
        frame(spark, WEATHER_PAYLOADS, payloads)
    )
    for df, sort_key in ((hourly_df, "position"), (current_df, "payload_id")):
        assert repr(
            [row[1:] for row in collect_sorted_tuples(df, sort_key, *columns)]
        ) == repr(expected)
    assert collect_sorted_tuples(hourly_df, "time_text") == [("a",), ('b"',), ("c",)]


def test_non_object_items_are_skipped_and_hit_ranks_preserved(spark):
    items = '[{"uri": "a"}, "n/a", 3, [{"uri": "x"}], {"uri": "x", "uri": "b"}]'
    body = '{"tracks": {"items": ' + items + "}}"
    hits_df = responses.read_search_hits(frame(spark, SEARCH_PAYLOADS, [payload(body)]))
    assert collect_sorted_tuples(hits_df, "hit_rank", "uri") == [(1, "a"), (5, "b")]


def test_track_is_parsed_despite_mistyped_sibling_and_nested_fields(spark):
    artists = [{"name": "A"}, "B", {"name": "C"}]
    body = {
        "tracks": [
            False,
            {"uri": "a", "artists": artists, "album": "none", "name": "T"},
        ]
    }
    tracks_df = responses.read_tracks(frame(spark, TRACK_PAYLOADS, [payload(body)]))
    columns = ("position", "uri", "title", "artists", "image_urls")
    assert collect_sorted_tuples(tracks_df, *columns) == [
        (2, "a", "T", ["A", None, "C"], [])
    ]


def test_readers_treat_mistyped_elements_as_null(spark):
    tables = generate_edge_case_tables()
    for table, read in (
        (WEATHER_PAYLOADS, responses.read_hourly_weather),
        (WEATHER_PAYLOADS, responses.read_current_weather),
        (WEATHER_PAYLOADS, responses.read_daily_forecast),
        (SEARCH_PAYLOADS, responses.read_search_hits),
        (TRACK_PAYLOADS, responses.read_tracks),
    ):
        mistyped, nulled = (
            corrupt_array_elements(tables[table], replace)
            for replace in (lambda e: e, lambda e: None)
        )
        assert mistyped != nulled
        assert_same_rows(
            read(frame(spark, table, mistyped)), read(frame(spark, table, nulled))
        )


def test_salvage_keeps_valid_elements_in_place_and_quarantines_invalid(
    spark, tmp_path, output_dir
):
    hourly = {"time": ["a", 0, "c", "d"], "temperature_2m": [1.0, "n/a", None, 3]}
    hourly |= {"weathercode": [], "wind_speed_10m": None}
    items = [{"uri": "a"}, '[é"]', None, [1, "x"]]
    weather = [payload({"hourly": hourly}, payload_id=1)] * 2
    weather += [payload({"hourly": hourly}, payload_id=2, http_status=500)]
    searches = [payload({"tracks": {"items": items}}, payload_id=1)]
    input_dir = write_inputs(
        tmp_path, {WEATHER_PAYLOADS: weather, SEARCH_PAYLOADS: searches}
    )
    assert collect_sorted_tuples(
        quality.salvage_responses(spark, input_dir, output_dir)
    ) == [
        ("search", 1, "tracks.items", 2, r'"[é\"]"', 1, 1),
        ("search", 1, "tracks.items", 4, '[1,"x"]', 1, 1),
        ("weather", 1, "hourly.temperature_2m", 2, '"n/a"', 2, 1),
        ("weather", 1, "hourly.time", 2, "0", 3, 0),
    ]
    salvaged_df = Store(spark, output_dir).read(quality.SALVAGED["weather"])
    hourly_df = responses.read_hourly_weather(salvaged_df)
    expected = [(1, "a", 1.0), (2, None, None), (3, "c", None), (4, "d", 3.0)]
    assert (
        collect_sorted_tuples(hourly_df, "position", "time_text", "temperature")
        == expected
    )


def test_incremental_salvage_matches_sql_and_is_idempotent(spark, tmp_path, output_dir):
    tables = generate_edge_case_tables()
    for start in range(2):
        for table in (WEATHER_PAYLOADS, SEARCH_PAYLOADS, TRACK_PAYLOADS, USER_PAYLOADS):
            input_dir = append_input_file(
                tmp_path,
                table,
                corrupt_array_elements(tables[table], lambda e: e)[start::2],
            )
        with stopping_after(0):
            quality.salvage_responses(spark, input_dir, output_dir)
        quality.salvage_responses(spark, input_dir, output_dir)
    count_before = count_rows_written(output_dir)
    expected = run_sql(quality_sql.mistyped(), input_dir)
    assert_same_rows(quality.salvage_responses(spark, input_dir, output_dir), expected)
    assert len(expected) > 1000 and count_rows_written(output_dir) == count_before


def test_schema_drift_reports_renamed_field_and_type_change(spark, tmp_path):
    later = datetime(2024, 2, 1)
    sign_ins = [
        payload(r'{"name": 1, "name": "x", "a": [[1, 2.5], [], null, {" b": true}]}'),
        payload({"Name": None, "a": "none"}, fetched_ts=later),
        payload({"name": "y"}, fetched_ts=later),
        payload({}),
        payload('{"cut": '),
    ]
    rows = [row | {"payload_id": payload_id} for payload_id, row in enumerate(sign_ins)]
    drift_df = quality.response_schema_drift(
        spark, write_inputs(tmp_path, {USER_PAYLOADS: rows * 2})
    )
    assert [row[2:] for row in collect_sorted_tuples(drift_df)] == [
        ("Name", "null", 1, 1, 0.25, later, later),
        ("a", "array", 1, 1, 0.25, MIDNIGHT, MIDNIGHT),
        ("a", "string", 1, 1, 0.25, later, later),
        ("a[]", "array", 2, 1, 0.25, MIDNIGHT, MIDNIGHT),
        ("a[]", "null", 1, 1, 0.25, MIDNIGHT, MIDNIGHT),
        ("a[]", "object", 1, 1, 0.25, MIDNIGHT, MIDNIGHT),
        ("a[]. b", "boolean", 1, 1, 0.25, MIDNIGHT, MIDNIGHT),
        ("a[][]", "number", 2, 1, 0.25, MIDNIGHT, MIDNIGHT),
        ("name", "string", 2, 2, 0.5, MIDNIGHT, later),
    ]
