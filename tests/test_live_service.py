"""Tests for streaming playlists as sign-ins, search pages and tracks arrive.

All accounts and response bodies are synthetic.
"""

import json
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodmix.operators.playlists import catalog_pools
from moodmix.operators.temporal import as_of
from moodmix.plans import playlist_tables
from moodmix.sources import inputs
from moodmix.sources.store import Store
from moodmix.streaming import fresh
from moodmix.streaming.catalog import LiveCatalog
from moodmix.streaming.fresh_sql import FRESH_ANSWERS
from moodmix.streaming.requests import stream_playlists
from moodmix.streaming.upserts import LatestTable, HistoryTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    ALL_INPUTS,
    MULTI_PARTITION_CONF,
    as_arrow,
    assert_same_rows,
    append_input_file,
    count_rows_written,
    run_sql,
    running,
    stopping_after,
    collect_sorted_tuples,
    with_settings,
    write_inputs,
)

NOON = datetime(2024, 10, 27, 12)
RAINY_NOON_READING = {
    **{"reading_id": 1, "location_id": 1, "local_ts": NOON, "fetched_ts": NOON},
    **{"temperature": 9.0, "wind_speed": 3.0, "weather_code": 61},
}
RAIN_GENRES = ["blues", "soul", "r-n-b"]
VERSIONS_SCHEMA = "key string, since timestamp_ntz, number bigint"


def at(**offset):
    return NOON + timedelta(**offset)


def request(request_id, user_id=1, moment=NOON, **overrides):
    return {
        "request_id": request_id,
        "user_id": user_id,
        "requested_ts": moment,
        **overrides,
    }


def sign_in(payload_id, account_id, moment=NOON, user_id=1):
    response = {
        "http_status": 200 if account_id else 503,
        "body": json.dumps({"id": account_id}),
    }
    return {
        "payload_id": payload_id,
        "user_id": user_id,
        "fetched_ts": moment,
        **response,
    }


def make_search_page(payload_id, genres, uris, moment=NOON, **overrides):
    body = json.dumps({"tracks": {"items": [{"uri": uri} for uri in uris]}})
    search_text = " OR ".join(f'genre:"{genre}"' for genre in genres)
    search = {
        "search_text": search_text,
        "market": "AT",
        "http_status": 200,
        "body": body,
    }
    return {
        "payload_id": payload_id,
        "request_id": -1,
        "fetched_ts": moment,
        **search,
        **overrides,
    }


def track(track_id, **overrides):
    defaults = {
        "genres": ["pop"],
        "markets": ["AT"],
        "search_rank": track_id,
        "artists": ["A"],
    }
    return {
        "track_id": track_id,
        "uri": f"music:{track_id}",
        "title": "T",
        **defaults,
        **overrides,
    }


def generate_service_traffic(seed):
    """Generate traffic for a few users and searches.

    Responses arrive close to the request deadlines, and timestamps span midnight.
    """
    rng = random.Random(seed)

    def random_ts():
        return at(
            days=rng.choice([0, 0, 0, 2, 40]), hours=12, seconds=30 * rng.randint(-5, 5)
        )

    def random_uris():
        return rng.choices(
            [*"abcdefghijklmnopqrstuvwxyzäö", "", None], k=rng.randrange(14)
        )

    searches = [
        ["pop"],
        ["Pop"],
        RAIN_GENRES,
        RAIN_GENRES[::-1],
        *([genre] for genre in RAIN_GENRES),
    ]
    locations = [{"location_id": 1, "local_ts": NOON}] * 3 + [{}]
    tables = {
        inputs.REQUESTS: [
            request(
                n, rng.choice([1, 1, 2, 3, None]), random_ts(), **rng.choice(locations)
            )
            | {"market": rng.choice(["AT", None, None, "DE", "at"])}
            for n in range(250)
        ],
        inputs.USER_PAYLOADS: [
            sign_in(
                n, rng.choice(["a", "b", "c", None]), random_ts(), rng.choice([1, 2])
            )
            for n in range(30)
        ],
        inputs.SEARCH_PAYLOADS: [
            make_search_page(
                n,
                rng.choice(searches),
                random_uris(),
                random_ts(),
                market=rng.choice(["AT", "AT", "DE"]),
            )
            | rng.choice(
                [{}] * 8 + [{"http_status": 500}, {"body": "{}"}, {"body": "{"}]
            )
            for n in range(220)
        ],
    }
    shuffled = {
        table: rng.sample(rows * 2, 2 * len(rows)) for table, rows in tables.items()
    }
    return shuffled | {inputs.READINGS: [RAINY_NOON_READING]}


def assert_tables_consistent(store):
    created_df = fresh.ANSWERS.read(store).filter("status = 'created'")
    columns = ("request_id", "n_tracks", "account_id")
    headers = collect_sorted_tuples(fresh.HEADERS.read(store), *columns)
    assert headers == collect_sorted_tuples(created_df, *columns)
    item_counts_df = fresh.ITEMS.read(store).groupBy("request_id").count()
    assert [row[:2] for row in headers] == collect_sorted_tuples(item_counts_df)


def assert_answers_match_sql(result, input_dir):
    rows_by_request = defaultdict(list)
    expected_answers = run_sql(FRESH_ANSWERS, input_dir).to_pylist()
    for row in result.sort_by("position").to_pylist():
        rows_by_request[row["request_id"]].append(row)
    assert len(rows_by_request) == len(expected_answers)
    assert len({answer["status"] for answer in expected_answers}) == 3
    for answer in expected_answers:
        request_rows, pool = rows_by_request[answer["request_id"]], answer.pop("pool")
        assert all(row.items() >= answer.items() for row in request_rows)
        positions = [row["position"] for row in request_rows]
        uris = {row["uri"] for row in request_rows}
        if answer["status"] == "created":
            assert positions == list(range(1, answer["n_tracks"] + 1))
            assert len(uris) == len(request_rows) and uris <= set(pool)
        else:
            assert (positions, uris) == ([0], {None})


@pytest.fixture
def landing(tmp_path):
    """Create a landing directory with an empty subdirectory for each input table."""
    for table in ALL_INPUTS:
        (tmp_path / table.file_name).mkdir()
    return tmp_path


def test_sign_ins_and_tracks_added_mid_stream_apply_to_next_request(
    spark, landing, output_dir
):
    def submit_request(request_id):
        def get_outcome_messages(store):
            rows = store.read(outcomes).collect() if store.has(outcomes) else []
            return [row.message for row in rows if row.request_id == request_id]

        append_input_file(landing, inputs.REQUESTS, [request(request_id)])
        return get_outcome_messages(wait_until(get_outcome_messages))

    outcomes = playlist_tables.OUTCOMES
    append_input_file(
        landing, inputs.TRACKS, [track(track_id) for track_id in range(4)]
    )
    with running(spark, stream_playlists, landing, output_dir) as wait_until:
        assert submit_request(1) == ["Not enough tracks (4)."]
        append_input_file(landing, inputs.TRACKS, [track(4)])
        assert submit_request(2) == ["Creation Error"]
        append_input_file(landing, inputs.USER_PAYLOADS, [sign_in(2, "new")])
        assert submit_request(3) == ["Playlist Created!"]
        append_input_file(
            landing, inputs.USER_PAYLOADS, [sign_in(3, "outdated", at(days=-1))]
        )
        assert submit_request(4) == ["Playlist Created!"]
    store = Store(spark, output_dir)
    assert collect_sorted_tuples(store.read(playlist_tables.HEADERS), "account_id") == [
        ("new",),
        ("new",),
    ]
    assert (3, "music:4") in collect_sorted_tuples(
        store.read(playlist_tables.ITEMS), "request_id", "uri"
    )


def test_incremental_pools_match_full_recompute(spark, landing):
    tracks = generate_edge_case_tables()[inputs.TRACKS]
    genreless_duplicate = track(-100, uri="music:twin", title="Lowest id", genres=[])
    late_duplicate = track(5000, uri="music:twin", search_rank=-1)
    catalog = LiveCatalog(spark, str(landing))
    metadata_update = track(-200, uri="music:1", genres=[])
    for batch in (
        [genreless_duplicate, *tracks[::2]],
        tracks[1::2],
        [late_duplicate],
        [metadata_update],
    ):
        all_tracks_df = inputs.TRACKS.read(
            spark, append_input_file(landing, inputs.TRACKS, batch)
        )
        assert sorted(catalog.pools().collect()) == sorted(
            catalog_pools(all_tracks_df).collect()
        )
    assert catalog.pools() is catalog.pools()


def test_catalog_reloads_replaced_file_and_skips_malformed_file(spark, tmp_path):
    def get_pop_uris():
        return catalog.pools().filter("genres = 'pop'").first().pool_uris

    catalog = LiveCatalog(
        spark, write_inputs(tmp_path, {inputs.TRACKS: [track(1), track(2)]})
    )
    file = tmp_path / inputs.TRACKS.file_name
    assert get_pop_uris() == ["music:1", "music:2"]
    pq.write_table(as_arrow(inputs.TRACKS, [track(2), track(3)]), file)
    assert get_pop_uris() == ["music:2", "music:3"]
    pq.write_table(pa.table({"track_id": [4]}), file)
    assert get_pop_uris() == ["music:2", "music:3"]
    file.write_bytes(b"PAR1 and the rest is still being written")
    assert get_pop_uris() == ["music:2", "music:3"]
    pq.write_table(as_arrow(inputs.TRACKS, [track(5)]), file)
    assert get_pop_uris() == ["music:5"]


def test_as_of_join_returns_point_in_time_version_with_skewed_key(spark):
    rng = random.Random(1)
    versions, lookups = (
        [
            (rng.choice("aaaaaabc" + extra_keys), at(hours=rng.randrange(30)), n)
            for n in range(300)
        ]
        for extra_keys in ("", "d")
    )
    lookups_df = spark.createDataFrame(
        lookups, "key string, time timestamp_ntz, question bigint"
    )
    versions_df = spark.createDataFrame(versions + versions[:50], VERSIONS_SCHEMA)
    with with_settings(spark, MULTI_PARTITION_CONF):
        actual = collect_sorted_tuples(
            as_of(lookups_df, versions_df, "key", "time", ["since", "number"]),
            "question",
            "number",
        )
    assert actual == [
        (
            n,
            max((v for v in versions if v[0] == key and v[1] <= time), default=[None])[
                -1
            ],
        )
        for key, time, n in lookups
    ]


def test_history_since_keeps_effective_versions_and_prunes_most_older_ones(spark):
    history = HistoryTable(LatestTable("versions", "key", ("since", "number")))
    store = Store(spark)
    for days in ([0], [10], [20, 30], [5, 10], [40]):
        batch_df = spark.createDataFrame(
            [("a", at(days=day), day) for day in days], VERSIONS_SCHEMA
        )
        store.commit(*history.absorb(store, batch_df))

    def get_versions_since(day):
        versions_df = history.since(store, day, batch_df, batch_df.limit(0))
        return [number for (number,) in collect_sorted_tuples(versions_df, "number")]

    assert get_versions_since(date.min) == [0, 5, 10, 20, 30, 40]
    assert get_versions_since(at(days=11).date()) == [5, 10, 20, 30, 40]
    assert get_versions_since(at(days=40).date()) == [30, 40]
    assert get_versions_since(at(days=41).date()) == [40]


def test_fresh_answers_match_sql_on_sample_data(spark, sample_dir):
    assert_answers_match_sql(
        fresh.stream_fresh_answers(spark, sample_dir).toArrow(), sample_dir
    )


def test_fresh_answers_are_independent_of_order_batching_and_restart(
    spark, tmp_path, output_dir
):
    tables = generate_service_traffic(3)
    single_batch_dir = write_inputs(tmp_path / "at once", tables)
    expected = fresh.stream_fresh_answers(spark, single_batch_dir).toArrow()
    assert_answers_match_sql(expected, single_batch_dir)

    for table, rows in tables.items():
        for start in range(3):
            multi_batch_dir = append_input_file(
                tmp_path / "in pieces", table, rows[start::3]
            )
    with stopping_after(2):
        fresh.stream_fresh_answers(spark, multi_batch_dir, output_dir)
    assert_tables_consistent(Store(spark, output_dir))
    assert_same_rows(
        fresh.stream_fresh_answers(spark, multi_batch_dir, output_dir), expected
    )
    assert_tables_consistent(store := Store(spark, output_dir))
    assert set(collect_sorted_tuples(fresh.ANSWERS.read(store), "revision")) == {
        (0,),
        (1,),
        (2,),
    }


def test_late_failed_sign_in_retracts_only_affected_playlist(
    spark, landing, output_dir
):
    def run_and_get_created_ids():
        result_df = fresh.stream_fresh_answers(spark, str(landing), output_dir)
        return {
            row[0]
            for row in collect_sorted_tuples(
                result_df.filter("status = 'created'"), "request_id"
            )
        }

    users, deadline = range(300), at(seconds=60)
    append_input_file(landing, inputs.REQUESTS, [request(user, user) for user in users])
    append_input_file(
        landing, inputs.USER_PAYLOADS, [sign_in(n, "a", at(days=-90), n) for n in users]
    )
    append_input_file(
        landing, inputs.SEARCH_PAYLOADS, [make_search_page(1, ["pop"], "abcde")]
    )
    assert run_and_get_created_ids() == set(users)

    count_before = count_rows_written(output_dir)
    past_deadline = deadline + timedelta(microseconds=1)
    failed_sign_ins = [
        sign_in(-1, None, deadline, user_id=7),
        sign_in(-2, None, past_deadline, user_id=8),
    ]
    append_input_file(landing, inputs.USER_PAYLOADS, failed_sign_ins)
    assert run_and_get_created_ids() == set(users) - {7}
    # Two sign-ins are upserted and two archived; one answer, its header and its five items change.
    assert count_rows_written(output_dir) - count_before == 11
    assert_tables_consistent(Store(spark, output_dir))
