"""Tests comparing operators that split skewed keys with sequential reference implementations."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc, expr

from moodmix.operators.debounce import debounce
from moodmix.operators.ordered import lead, latest, lag, with_running_measures, total
from moodmix.operators.ranking import with_row_index
from moodmix.operators.sessions import merge_sessions, to_single_event_sessions
from moodmix.operators.weather import join_last_known_weather
from moodmix.sources.inputs import READINGS, REQUESTS, SESSION_EVENTS
from tests.support import (
    MULTI_PARTITION_CONF,
    frame,
    collect_sorted_tuples,
    with_settings,
)

START = datetime(2024, 10, 27)


def test_running_measures_carry_across_partitions(spark):
    rng = random.Random(3)
    rows = [
        (key, step, rng.choice([None] * 9 + [step]))
        for key, n_rows in {"a": 3, "b": 60, "c": 1, "d": 15}.items()
        for step in sorted(rng.sample(range(400), n_rows))
    ]
    expected = []
    for key, group in groupby(rows, key=lambda row: row[0]):
        _, steps, values = zip(*group)
        for n, step in enumerate(steps):
            seen_values = [None] + [
                value for value in values[: n + 1] if value is not None
            ]
            lag_and_lead = (None, *steps)[n], (*steps, None)[n + 1]
            expected.append(
                (key, step, sum(steps[: n + 1]), seen_values[-1], *lag_and_lead)
            )

    step = col("step")
    with with_settings(spark, MULTI_PARTITION_CONF):
        result_df = with_running_measures(
            spark.createDataFrame(rows, "key string, step int, value int"),
            ["key"],
            ["step"],
            so_far=total(step),
            known=latest(col("value")),
            before=lag(step),
            after=lead(step),
        )
    assert (
        collect_sorted_tuples(
            result_df, "key", "step", "so_far", "known", "before", "after"
        )
        == expected
    )


def test_row_indexes_are_contiguous_across_partitions(spark):
    with with_settings(spark, MULTI_PARTITION_CONF):
        indexed_df = with_row_index(spark.range(500), [desc("id")], "n")
    assert indexed_df.rdd.getNumPartitions() == 8
    assert collect_sorted_tuples(indexed_df) == [
        (value, 499 - value) for value in range(500)
    ]


@pytest.mark.parametrize(
    "step", [timedelta(seconds=1), timedelta(microseconds=333_333)]
)
def test_debounce_matches_reference_for_high_frequency_user(spark, step):
    rng = random.Random(5)
    wait = timedelta(seconds=10)
    requests = [
        {
            "request_id": request_id,
            "user_id": rng.choice([1] * 8 + [2, None]),
            "requested_ts": START + step * rng.randrange(-1000, 1000),
        }
        for request_id in range(1500)
    ]
    expected, last_accepted = [], {}
    for request in sorted(
        requests, key=lambda request: (request["requested_ts"], request["request_id"])
    ):
        user = request["user_id"]
        last = last_accepted.get(request["user_id"])
        if (
            user is None
            or last is None
            or request["requested_ts"] - last["requested_ts"] >= wait
        ):
            last = last_accepted[user] = request
        expected.append(
            (request["request_id"], user, last is request, last["request_id"])
        )
    assert collect_sorted_tuples(
        debounce(frame(spark, REQUESTS, requests), wait)
    ) == sorted(expected)


def test_debounce_handles_two_weeks_of_continuous_requests(spark):
    requests_df = spark.range(300_000).selectExpr(
        "id AS request_id",
        "1L AS user_id",
        f"TIMESTAMP_NTZ '{START}' + id * INTERVAL 4 SECOND AS requested_ts",
    )
    debounced_df = debounce(requests_df, timedelta(seconds=10))
    offset_counts_df = debounced_df.groupBy(
        expr("request_id - served_by"), expr("served_by % 3")
    ).count()
    assert collect_sorted_tuples(offset_counts_df) == [
        (offset, 0, 100_000) for offset in range(3)
    ]


def test_debounce_rejects_zero_interval(spark):
    with pytest.raises(ValueError):
        debounce(frame(spark, REQUESTS, []), timedelta(0))


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark):
    times = [
        START,
        START + timedelta(minutes=30),
        START + timedelta(hours=1, microseconds=1),
    ]
    events_df = frame(
        spark, SESSION_EVENTS, [{"user_id": 1, "event_ts": time} for time in times]
    )
    sessions_df = merge_sessions(to_single_event_sessions(events_df))
    assert collect_sorted_tuples(sessions_df, "first_ts", "n_events") == [
        (times[0], 2),
        (times[2], 1),
    ]


def test_last_known_weather_matches_reference_for_closely_spaced_readings(spark):
    rng = random.Random(8)
    max_age = timedelta(minutes=61)

    def random_ts():
        hours, minutes, seconds, *digits = (rng.randrange(3) for _ in range(6))
        micros = digits[0] * 10_000 + digits[1] * 100 + digits[2]
        return START + timedelta(
            hours=hours, minutes=minutes, seconds=seconds, microseconds=micros
        )

    def generate_rows(ts_column, count):
        base_rows = (
            {"location_id": rng.choice([1] * 9 + [2]), "n": n} for n in range(count)
        )
        return [
            {**base_row, "local_ts": random_ts(), ts_column: random_ts()}
            for base_row in base_rows
        ]

    readings = generate_rows("fetched_ts", 300)
    requests = generate_rows("requested_ts", 400)
    for row in readings:
        row.update(reading_id=row.pop("n"), temperature=1.0, wind_speed=1.0)
    expected = []
    for request in requests:
        request["request_id"] = request.pop("n")
        candidates = [
            (row["local_ts"], row["fetched_ts"], row["reading_id"])
            for row in readings
            if row["location_id"] == request["location_id"]
            and row["fetched_ts"] <= request["requested_ts"]
            and timedelta(0) <= request["local_ts"] - row["local_ts"] <= max_age
        ]
        expected.append((request["request_id"], max(candidates, default=[None])[-1]))
    input_dfs = frame(spark, REQUESTS, requests), frame(spark, READINGS, readings)
    assert (
        collect_sorted_tuples(
            join_last_known_weather(*input_dfs, max_age), "request_id", "reading_id"
        )
        == expected
    )


def test_last_known_weather_avoids_join_explosion_for_dense_readings(spark):
    ts_expr = "TIMESTAMP_NTZ '2024-10-27 12:00:00' + id * INTERVAL '0.01' SECOND"
    base_df = spark.range(100_000).selectExpr(
        "id", "1L AS location_id", f"{ts_expr} AS local_ts"
    )
    measures = ("1D AS temperature", "1D AS wind_speed", "0 AS weather_code")
    readings_df = base_df.selectExpr(
        "*", "id AS reading_id", "local_ts AS fetched_ts", *measures
    )
    requested_ts_expr = "local_ts - INTERVAL '0.05' SECOND AS requested_ts"
    joined_df = join_last_known_weather(
        base_df.selectExpr("*", "id AS request_id", requested_ts_expr), readings_df
    )
    assert (
        joined_df.filter(
            "reading_id <=> if(request_id < 5, NULL, request_id - 5)"
        ).count()
        == 100_000
    )
