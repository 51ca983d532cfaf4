"""Tests for filling weather gaps with readings from nearby locations."""

import random
from datetime import datetime, timedelta
from moodmix.plans.weather import fill_weather_gaps
from moodmix.plans.weather_sql import FILL_WEATHER_GAPS
from moodmix.sources.inputs import LOCATIONS, READINGS
from tests.support import assert_same_rows, run_sql, write_inputs

START = datetime(2024, 10, 21)


def test_gap_filling_matches_sql_with_dense_cluster_duplicate_coordinates_and_outage(
    spark, tmp_path
):
    rng = random.Random(1)
    spreads = [0.05] * 20 + [1.5] * 12
    coordinates = [
        (48 + spread * rng.random(), 16 + spread * rng.random()) for spread in spreads
    ]
    coordinates += coordinates[:2] * 2
    locations = [
        {"location_id": n, "latitude": latitude, "longitude": longitude}
        for n, (latitude, longitude) in enumerate(
            rng.sample(coordinates, len(coordinates))
        )
    ]
    readings = [
        {"reading_id": 1000 * n + hour, "location_id": n, "fetched_ts": START}
        | {
            "local_ts": START + timedelta(hours=hour),
            "weather_code": rng.choice([0, 61, None]),
        }
        | {
            "temperature": float(n),
            "wind_speed": rng.choice([float(hour)] * 9 + [None]),
        }
        for n in range(len(coordinates))
        for hour in range(-3, 340)
        if rng.random() < (0.9, 0.5, 0.05, 0.0, 0.9)[hour % 5]
    ]
    input_dir = write_inputs(tmp_path, {LOCATIONS: locations, READINGS: readings})
    assert_same_rows(
        fill_weather_gaps(spark, input_dir), run_sql(FILL_WEATHER_GAPS, input_dir)
    )
