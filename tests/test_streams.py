"""Test streaming jobs with restarts and late data. All responses and landing files are synthetic."""

import json
import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from moodmix.plans.playlist_tables import OUTCOMES
from moodmix.sources import inputs
from moodmix.sources.store import Store
from moodmix.streaming import landing, requests, usage, weather
from tests.support import (
    ALL_INPUTS,
    assert_same_rows,
    append_input_file,
    count_rows_written,
    run_sql,
    running,
    get_reference_sql,
    stopping_after,
    collect_sorted_tuples,
)

NOON = datetime(2024, 10, 27, 12)
STATEFUL_JOBS = [weather.stream_live_weather, usage.stream_session_state]


def at(**offset):
    return NOON + timedelta(**offset)


@pytest.mark.parametrize("job", [*weather.JOBS, *requests.JOBS[1:], *usage.JOBS])
def test_restarted_stream_matches_reference_sql(spark, delivered_dir, output_dir, job):
    with stopping_after(2):
        job(spark, delivered_dir, output_dir)
    assert_same_rows(
        job(spark, delivered_dir, output_dir),
        run_sql(get_reference_sql(job), delivered_dir),
    )
    assert Store(spark, output_dir).mark(job.__name__) == 2
    assert Path(output_dir, "checkpoints", job.__name__, "state").exists() == (
        job in STATEFUL_JOBS
    )


def test_replaying_committed_batch_is_idempotent(
    spark, tmp_path, output_dir, monkeypatch
):
    def append_and_run(event_id):
        event = {"event_id": event_id, "user_id": 1, "event_ts": NOON}
        input_dir = append_input_file(tmp_path, inputs.SESSION_EVENTS, [event])
        return usage.stream_app_visits(spark, input_dir, output_dir)

    def commit_then_fail(store, *changes, original_commit=Store.commit, **kwargs):
        original_commit(store, *changes, **kwargs)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patcher.setattr(Store, "commit", commit_then_fail)
        append_and_run(1)
    assert collect_sorted_tuples(append_and_run(1), "n_events") == [(1,)]


def test_stream_rejects_existing_tables_without_checkpoint(
    spark, awkward_dir, output_dir
):
    Store(spark, output_dir).commit(marks={"stream_app_visits": 5})
    with pytest.raises(Exception, match="older than its tables"):
        usage.stream_app_visits(spark, awkward_dir, output_dir)


def test_late_event_updates_visits_incrementally(spark, tmp_path, output_dir):
    user_timestamps = [
        (user_id, at(days=day)) for day in range(14) for user_id in range(500)
    ]
    events = [
        {"event_id": n, "user_id": u, "event_ts": ts}
        for n, (u, ts) in enumerate(user_timestamps)
    ]
    usage.stream_app_visits(
        spark, append_input_file(tmp_path, inputs.SESSION_EVENTS, events), output_dir
    )
    initial_row_count = count_rows_written(output_dir)
    late_event = {"event_id": -1, "user_id": 7, "event_ts": at(days=1, minutes=-5)}
    input_dir = append_input_file(tmp_path, inputs.SESSION_EVENTS, [late_event])
    visits_df = usage.stream_app_visits(spark, input_dir, output_dir)
    assert count_rows_written(output_dir) - initial_row_count == 3
    assert_same_rows(
        visits_df, run_sql(get_reference_sql(usage.stream_app_visits), input_dir)
    )


def test_correction_updates_condition_changes_incrementally(
    spark, tmp_path, output_dir
):
    readings = [
        {
            "reading_id": 500 * day + location_id,
            "location_id": location_id,
            "weather_code": 61 * (day % 2),
        }
        | dict.fromkeys(["local_ts", "fetched_ts"], at(days=day))
        for day in range(14)
        for location_id in range(500)
    ]
    job = weather.stream_condition_changes
    job(spark, append_input_file(tmp_path, inputs.READINGS, readings), output_dir)
    initial_row_count = count_rows_written(output_dir)
    correction = readings[507] | {
        "reading_id": -1,
        "fetched_ts": at(days=31),
        "weather_code": 71,
    }
    changes_df = job(
        spark, append_input_file(tmp_path, inputs.READINGS, [correction]), output_dir
    )
    assert count_rows_written(output_dir) - initial_row_count == 5
    assert_same_rows(changes_df, run_sql(get_reference_sql(job), str(tmp_path)))


def test_late_event_merges_into_middle_of_multi_day_visit(spark, tmp_path, output_dir):
    for minutes in (range(0, 30 * 1440, 30), [15 * 1440 + 1], [0, -30]):
        events = [
            {"event_id": n, "user_id": 1, "event_ts": at(minutes=n)} for n in minutes
        ]
        input_dir = append_input_file(tmp_path, inputs.SESSION_EVENTS, events)
        visits_df = usage.stream_app_visits(spark, input_dir, output_dir)
    assert collect_sorted_tuples(visits_df, "first_ts", "n_events") == [
        (at(minutes=-30), 1442)
    ]


def test_late_event_merges_two_visits_across_midnight(spark, tmp_path, output_dir):
    def append_and_run(*minutes):
        timestamps = {n: at(hours=12, minutes=n) for n in minutes}
        events = [
            {"event_id": n, "user_id": 1, "event_ts": timestamps[n]} for n in minutes
        ]
        input_dir = append_input_file(tmp_path, inputs.SESSION_EVENTS, events)
        visits_df = usage.stream_app_visits(spark, input_dir, output_dir)
        return [
            row[1] for row in collect_sorted_tuples(visits_df, "first_ts", "n_events")
        ]

    assert append_and_run(-3000, -20, 40) == [1, 1, 1]
    assert append_and_run(10, 40) == [1, 3]


def test_correction_moves_condition_change_to_another_date(spark, tmp_path, output_dir):
    def append_and_run(fetch_no, codes_by_day):
        readings = [
            {
                "reading_id": 100 * fetch_no + day,
                "location_id": 1,
                "local_ts": at(days=day),
                "fetched_ts": at(days=10 + fetch_no),
                "weather_code": code,
            }
            for day, code in codes_by_day.items()
        ]
        input_dir = append_input_file(tmp_path, inputs.READINGS, readings)
        changes_df = weather.stream_condition_changes(spark, input_dir, output_dir)
        return collect_sorted_tuples(changes_df, "local_ts", "condition", "previous_ts")

    assert append_and_run(1, {0: 0, 3: 61, 6: 61}) == [(at(days=3), "Rain", NOON)]
    assert append_and_run(2, {3: None}) == [(at(days=6), "Rain", NOON)]
    assert append_and_run(3, {6: 0}) == []


def test_late_successful_calls_retract_outage_alert(spark, tmp_path, output_dir):
    def append_and_run(status, fetched_ts, *tables):
        for table in inputs.PAYLOADS_BY_SOURCE.values():
            payload = {
                "payload_id": status,
                "fetched_ts": fetched_ts,
                "http_status": status,
                "body": "{}",
            }
            append_input_file(
                tmp_path, table, [payload, payload] if table in tables else []
            )
        return collect_sorted_tuples(
            usage.stream_outage_alerts(spark, str(tmp_path), output_dir)
        )

    expected_alerts = [("music", NOON, 2, 2)]
    assert (
        append_and_run(500, NOON, inputs.USER_PAYLOADS, inputs.TRACK_PAYLOADS)
        == expected_alerts
    )
    assert append_and_run(201, at(days=30), inputs.USER_PAYLOADS) == expected_alerts
    assert append_and_run(200, NOON, inputs.USER_PAYLOADS, inputs.SEARCH_PAYLOADS) == []


def test_request_joins_response_when_either_is_a_month_late(
    spark, tmp_path, output_dir
):
    hourly = {
        "temperature_2m": [1.0] * 24,
        "wind_speed_10m": [2.0] * 24,
        "weather_code": [71] * 24,
    }
    requested_ts_by_id = {
        1: at(hours=12, seconds=-1),
        2: at(hours=12, seconds=-1),
        3: at(days=30),
    }

    def append_and_run(request_ids, response_request_ids):
        request_rows = [
            {"request_id": n, "requested_ts": requested_ts_by_id[n]}
            for n in request_ids
        ]
        response_rows = [
            {
                "request_id": n,
                "fetched_ts": requested_ts_by_id[n] + timedelta(minutes=1),
            }
            | {
                "payload_id": 10 * n,
                "kind": "current",
                "local_ts": NOON,
                "http_status": 200,
            }
            | {"body": json.dumps({"hourly": hourly})}
            for n in response_request_ids
        ]
        append_input_file(tmp_path, inputs.REQUESTS, request_rows)
        input_dir = append_input_file(tmp_path, inputs.WEATHER_PAYLOADS, response_rows)
        joined_df = requests.stream_request_weather(spark, input_dir, output_dir)
        return collect_sorted_tuples(joined_df, "request_id", "payload_id", "condition")

    assert append_and_run([1, 3], [2, 3]) == [(1, None, "Neutral"), (3, 30, "Snow")]
    assert append_and_run([2, 3], [1]) == [
        (1, 10, "Snow"),
        (2, 20, "Snow"),
        (3, 30, "Snow"),
    ]


def test_late_requests_are_counted_exactly_once(spark, tmp_path, output_dir):
    for days_by_id in ({1: 0, 2: 30}, {1: 0, 3: 0}):
        rows = [
            {"request_id": request_id, "user_id": 1, "requested_ts": at(days=day)}
            for request_id, day in days_by_id.items()
        ]
        input_dir = append_input_file(tmp_path, inputs.REQUESTS, rows)
        demand_df = requests.stream_request_demand(spark, input_dir, output_dir)
    assert collect_sorted_tuples(demand_df) == [
        (at(days=day, minutes=-window_offset), "AT", n_requests, 1)
        for day, n_requests in [(0, 2), (30, 1)]
        for window_offset in (45, 30, 15, 0)
    ]


def test_mood_uses_readings_from_files_with_old_mtime(spark, tmp_path, output_dir):
    def append_reading_and_request(index, weather_code):
        join_keys = {"location_id": 1, "local_ts": at(hours=index)}
        measures = {"temperature": 1.0, "wind_speed": 2.0, "weather_code": weather_code}
        append_input_file(
            tmp_path / "staged",
            inputs.READINGS,
            [{"reading_id": index, **join_keys, **measures}],
        )
        (staged_file,) = (tmp_path / "staged").rglob("part-*")
        os.utime(
            staged_file, (time.time() - timedelta(days=30 * index).total_seconds(),) * 2
        )
        staged_file.rename(
            tmp_path / inputs.READINGS.file_name / f"staged-{index}.parquet"
        )
        append_input_file(
            tmp_path,
            inputs.REQUESTS,
            [{"request_id": index, "requested_ts": NOON, **join_keys}],
        )

    def read_moods(store):
        return (
            collect_sorted_tuples(store.read(OUTCOMES), "request_id", "mood")
            if store.has(OUTCOMES)
            else []
        )

    for table in ALL_INPUTS:
        (tmp_path / table.file_name).mkdir()
    append_reading_and_request(0, 61)
    with running(spark, requests.stream_playlists, tmp_path, output_dir) as wait_until:
        assert read_moods(wait_until(read_moods)) == [(0, "Rain Day")]
        append_reading_and_request(1, 71)
        assert read_moods(wait_until(lambda store: read_moods(store)[1:])) == [
            (0, "Rain Day"),
            (1, "Snow Day"),
        ]


def test_running_stream_picks_up_new_files(spark, tmp_path, output_dir):
    def append_event(event_id, event_type):
        event = {
            "user_id": 1,
            "event_ts": NOON,
            "weather": event_type,
            "summary": "any",
        }
        event |= {"event_id": event_id, "event_type": event_type}
        append_input_file(tmp_path, inputs.SESSION_EVENTS, [event])

    def read_screen_after_batch(batch_id):
        store = wait_until(lambda store: store.mark("stream_session_state") == batch_id)
        return collect_sorted_tuples(usage.SCREENS.read(store), "weather", "summary")

    append_event(1, "create_ok")
    with running(spark, usage.stream_session_state, tmp_path, output_dir) as wait_until:
        assert read_screen_after_batch(0) == [("create_ok", "any")]
        append_event(2, "create_failed")
        assert read_screen_after_batch(1) == [("create_failed", None)]


def test_ingestion_deduplicates_payloads_and_quarantines_malformed_lines(
    spark, tmp_path, output_dir
):
    def make_line(payload_id, body):
        timestamps = dict.fromkeys(
            ("local_ts", "fetched_ts"), "2024-10-27T12:00:00.000001"
        )
        common_fields = {"kind": "daily", "location_id": 1, "http_status": 200}
        return json.dumps(
            {"payload_id": payload_id, "body": body, **common_fields, **timestamps}
        )

    def ingest():
        payloads_df = landing.ingest_landed_files(spark, str(landing_dir), output_dir)
        return collect_sorted_tuples(
            payloads_df, "payload_id", "fetched_ts", "body", "reason"
        )

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.jsonl").write_text(
        "\n".join([make_line(1, "{}"), make_line(1, "{}"), make_line(9, "{}")[:-1]])
    )
    assert len(ingest()) == 1
    (landing_dir / "b.jsonl").write_text(
        "\n".join([make_line(1, "{}"), make_line(2, "音\n"), '{"payload_id":3}'])
    )
    with stopping_after(0):
        ingest()
    fetched_ts = at(microseconds=1)
    assert (
        ingest()
        == ingest()
        == [(1, fetched_ts, "{}", None), (2, fetched_ts, "音\n", "bad_body")]
    )
    quarantined_rows = collect_sorted_tuples(
        Store(spark, output_dir).read(landing.UNREADABLE_LINES)
    )
    assert [(path.rpartition("/")[2], line) for path, line in quarantined_rows] == [
        ("a.jsonl", make_line(9, "{}")[:-1]),
        ("b.jsonl", '{"payload_id":3}'),
    ]
