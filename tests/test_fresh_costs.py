"""Tests for the shuffle size and input sources of ``stream_fresh_answers``.

All accounts, payloads and URIs are synthetic.
"""

import random

from moodmix.operators import facts
from moodmix.sources import inputs
from moodmix.streaming.fresh import stream_fresh_answers
from tests.support import measure_shuffle_bytes, write_inputs
from tests.test_live_service import (
    assert_answers_match_sql,
    at,
    generate_service_traffic,
    make_search_page,
    request,
    sign_in,
)


def test_shuffle_size_is_bounded_relative_to_uri_bytes(spark, tmp_path):
    rng, request_ids = random.Random(1), range(100)
    uris = [[rng.randbytes(200).hex() for _ in range(20)] for _ in request_ids]
    tables = {
        inputs.REQUESTS: [request(n, moment=at(minutes=5 * n)) for n in request_ids],
        inputs.SEARCH_PAYLOADS: [
            make_search_page(n, ["pop"], uris[n], at(minutes=5 * n))
            for n in request_ids
        ],
        inputs.USER_PAYLOADS: [sign_in(1, "a")],
    }
    input_dir = write_inputs(tmp_path, tables)
    expected_uris = sorted(sum(uris, []))

    def run_and_verify():
        tracks = stream_fresh_answers(spark, input_dir).collect()
        assert sorted(track.uri for track in tracks) == expected_uris

    assert measure_shuffle_bytes(spark, run_and_verify) < 8 * sum(
        map(len, expected_uris)
    )


def test_answers_match_sql_with_hot_pools_and_separate_readings_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(facts, "REQUESTS_PER_POOL", 2)
    tables = generate_service_traffic(3)
    full_input_dir = write_inputs(tmp_path / "whole", tables)
    stream_input_dir = write_inputs(
        tmp_path / "streams", tables | {inputs.READINGS: []}
    )
    answers_df = stream_fresh_answers(
        spark, stream_input_dir, readings_dir=full_input_dir
    )
    assert_answers_match_sql(answers_df.toArrow(), full_input_dir)
