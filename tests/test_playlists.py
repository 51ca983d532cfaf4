"""Playlists are randomly sampled, so these tests check invariants that hold for any sample."""

from collections import Counter, defaultdict

import pytest

from moodmix.functions.draws import sample_indices
from moodmix.operators.playlists import shuffle_tracks
from moodmix.operators.previews import build_track_previews
from moodmix.plans import playlists, playlists_sql, search_sql
from moodmix.plans.playlist_tables import HEADERS, ITEMS, OUTCOMES, PREVIEWS
from moodmix.plans.search import search_tracks_for_mood
from moodmix.sources.inputs import TRACKS
from moodmix.sources.store import Store
from moodmix.streaming.requests import stream_playlists
from tests.support import (
    assert_same_rows,
    run_sql,
    stopping_after,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def generated(spark, awkward_dir, tmp_path_factory):
    """Run playlist generation once and return the result and its output store."""
    output_dir = str(tmp_path_factory.mktemp("generated"))
    result = playlists.generate_playlists(spark, awkward_dir, output_dir).toArrow()
    return result, Store(spark, output_dir)


def group_by_request(table):
    grouped = defaultdict(list)
    for row in table.sort_by("position").to_pylist():
        grouped[row["request_id"]].append(row)
    return grouped


def assert_sampled_from(rows, pool, count):
    uris = {row["uri"] for row in rows}
    assert [row["position"] for row in rows] == list(range(1, count + 1))
    assert len(uris) == count and uris <= set(pool)


def assert_answers(result, store, reference):
    actual = group_by_request(result)
    expected = reference.to_pylist()
    assert actual.keys() == {outcome["request_id"] for outcome in expected}
    assert len({outcome["status"] for outcome in expected}) == 3
    for outcome in expected:
        rows, is_created = actual[outcome["request_id"]], outcome["status"] == "created"
        common_fields = {
            name: outcome[name] for name in ("mood", "status", "message", "n_tracks")
        }
        for name in ("playlist_name", "description"):
            common_fields[name] = outcome[name] if is_created else None
        assert all(common_fields.items() <= row.items() for row in rows)
        if is_created:
            assert_sampled_from(rows, outcome["pool"], outcome["n_tracks"])
        else:
            assert [(row["position"], row["uri"]) for row in rows] == [(0, None)]

    header_columns = ("request_id", "account_id", "playlist_name", "description")
    created = [
        row[1:]
        for row in collect_sorted_tuples(reference, "status", *header_columns)
        if row[0] == "created"
    ]
    assert (
        collect_sorted_tuples(store.read(HEADERS).filter("is_public"), *header_columns)
        == created
    )
    items = [
        row
        for row in collect_sorted_tuples(result, "request_id", "position", "uri")
        if row[1] > 0
    ]
    assert (
        collect_sorted_tuples(store.read(ITEMS), "request_id", "position", "uri")
        == items
    )


def assert_previews(store, input_dir):
    items = store.read(ITEMS).filter("position <= 6").drop("request_date")
    tracks = TRACKS.read(store.spark, input_dir)
    expected = collect_sorted_tuples(
        build_track_previews(items.toDF("playlist_id", "place", "uri"), tracks)
    )
    assert (
        expected
        and collect_sorted_tuples(store.read(PREVIEWS).drop("request_date")) == expected
    )


def assert_uniform_distribution(counts, n_cells):
    """Check uniformity with a chi-squared test whose false positive rate is below 1e-6."""
    expected = sum(counts.values()) / n_cells
    statistic = sum((count - expected) ** 2 / expected for count in counts.values())
    assert len(counts) == n_cells and statistic < n_cells + 7 * (2 * n_cells) ** 0.5


def test_playlists_are_sampled_from_weather_mood_pool(generated, awkward_dir):
    assert_answers(*generated, run_sql(playlists_sql.WEATHER_MOOD_RESULTS, awkward_dir))


@pytest.mark.parametrize(
    ("job", "answers"),
    [
        (playlists.generate_playlists_as_coded, playlists_sql.NAMED_MOOD_RESULTS),
        (playlists.playlists_from_responses, playlists_sql.RESPONSE_RESULTS),
    ],
    ids=["fallback genres", "stored searches"],
)
def test_playlists_are_sampled_from_alternative_pools(
    spark, awkward_dir, output_dir, job, answers
):
    result = job(spark, awkward_dir, output_dir).toArrow()
    assert_answers(result, Store(spark, output_dir), run_sql(answers, awkward_dir))


def test_summaries_and_previews_match_stored_playlists(generated, awkward_dir):
    _, store = generated
    summaries = run_sql(playlists_sql.PROFILE_SUMMARY, awkward_dir)
    assert set(
        collect_sorted_tuples(store.read(HEADERS), *summaries.column_names)
    ) <= set(collect_sorted_tuples(summaries))
    assert_previews(store, awkward_dir)


def test_generate_playlists_by_sound_writes_previews(spark, awkward_dir, output_dir):
    playlists.generate_playlists_by_sound(spark, awkward_dir, output_dir)
    assert_previews(Store(spark, output_dir), awkward_dir)


def test_single_date_read_prunes_other_partitions(generated):
    _, store = generated
    day, *other_days = HEADERS.partitions_of(store.read(HEADERS))
    for table in (OUTCOMES, HEADERS, ITEMS, PREVIEWS):
        files = store.read(table, [day]).inputFiles()
        assert (
            other_days
            and files
            and all(f"/request_date={day}/" in file for file in files)
        )


def test_rerun_on_reordered_input_is_idempotent(spark, generated, delivered_dir):
    result, store = generated
    assert_same_rows(
        playlists.generate_playlists(spark, delivered_dir, store.folder.path), result
    )
    for table in (HEADERS, ITEMS):
        assert_same_rows(Store(spark, store.folder.path).read(table), store.read(table))


def test_resumed_stream_matches_batch_output(
    spark, generated, delivered_dir, output_dir
):
    with stopping_after(2):
        stream_playlists(spark, delivered_dir, output_dir)
    partial_store = Store(spark, output_dir)
    expected_counts = collect_sorted_tuples(
        partial_store.read(HEADERS), "request_id", "n_tracks"
    )
    assert expected_counts and expected_counts == collect_sorted_tuples(
        partial_store.read(ITEMS).groupBy("request_id").count()
    )

    stream_playlists(spark, delivered_dir, output_dir)
    for table in (OUTCOMES, HEADERS, ITEMS, PREVIEWS):
        assert_same_rows(Store(spark, output_dir).read(table), generated[1].read(table))


def test_named_mood_search_respects_count_and_seed(spark, awkward_dir):
    pools_sql = f"""
        SELECT request_id, genres, uris FROM ({search_sql.MOOD_GENRES})
        JOIN ({search_sql.REQUESTS}) USING (request_id)
        JOIN ({search_sql.POOL_LISTS}) USING (market, genres)"""
    expected = run_sql(pools_sql, awkward_dir).to_pylist()
    samples = []
    for count, seed in ((25, 1), (25, 2), (3, 1)):
        result_df = search_tracks_for_mood(spark, awkward_dir, count=count, seed=seed)
        actual = group_by_request(result_df.toArrow())
        assert actual.keys() == {pool["request_id"] for pool in expected}
        for pool in expected:
            rows, size = actual[pool["request_id"]], min(count, len(pool["uris"]))
            assert_sampled_from(rows, pool["uris"], size)
            assert {(row["genres"], row["n_tracks"]) for row in rows} == {
                (pool["genres"], size)
            }
        samples.append(actual)
    assert samples[0] != samples[1]


@pytest.mark.parametrize("pool_size", [7, 32, 150])
def test_sampled_indices_are_uniform_at_every_position(spark, pool_size):
    trials_df = spark.range(30_000).selectExpr("id", f"{pool_size} AS size")
    samples = [
        row[0]
        for row in collect_sorted_tuples(
            trials_df.select(sample_indices("size", 20, 42, "id"))
        )
    ]
    sample_size = min(pool_size, 20)
    assert all(len(set(indices)) == len(indices) == sample_size for indices in samples)
    cell_counts = Counter(cell for indices in samples for cell in enumerate(indices))
    assert_uniform_distribution(cell_counts, pool_size * sample_size)
    assert_uniform_distribution(
        Counter((indices[1] - indices[0]) % pool_size for indices in samples),
        pool_size - 1,
    )


def test_shuffle_tracks_produces_uniform_permutations(spark):
    requests = spark.range(6000).toDF("request_id")
    candidates = requests.selectExpr(
        "request_id", "explode(array('a', 'b', 'c', 'd')) AS uri"
    )
    samples = group_by_request(shuffle_tracks(candidates, 3, seed=42).toArrow())
    assert_uniform_distribution(
        Counter(tuple(row["uri"] for row in rows) for rows in samples.values()),
        4 * 3 * 2,
    )
