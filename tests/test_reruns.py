"""Test failure recovery and idempotency of batch jobs that persist tables."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodmix.plans import (
    catalog,
    forecasts,
    loading,
    playlists,
    profiles,
    refresh,
    saved,
)
from moodmix.plans.loading_sql import REJECTED_PAYLOADS
from moodmix.sources.inputs import (
    READINGS,
    TRACKS,
    USER_PAYLOADS,
    WEATHER_PAYLOADS,
    InputError,
    fingerprint,
)
from moodmix.sources.responses import CURRENT_OR_HOURLY_FILTER
from moodmix.sources.store import Store, Table
from moodmix.streaming.weather import stream_live_weather
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    get_reference_sql,
    stopping_after,
    collect_sorted_tuples,
    write_inputs,
)


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (loading.load_hourly_forecast, WEATHER_PAYLOADS),
        (loading.identify_users, USER_PAYLOADS),
    ],
)
def test_overlapping_incremental_loads_match_full_load(
    spark, awkward_dir, tmp_path, output_dir, job, source
):
    rows = generate_edge_case_tables()[source]
    third = len(rows) // 3
    for batch_id, batch in enumerate((rows[third:], rows[:-third])):
        result_df = job(
            spark, write_inputs(tmp_path / f"{batch_id}", {source: batch}), output_dir
        )
    assert_same_rows(result_df, run_sql(get_reference_sql(job), awkward_dir))


def test_rejected_responses_are_quarantined_once_with_bodies(
    spark, awkward_dir, output_dir
):
    for _ in range(2):
        hits = loading.load_search_hits(spark, awkward_dir, output_dir)
    loading.rejected_payloads(spark, awkward_dir, output_dir)
    assert_same_rows(
        hits, run_sql(get_reference_sql(loading.load_search_hits), awkward_dir)
    )
    rejects_sql = f"""
        SELECT DISTINCT payload_id, body, reason
        FROM ({REJECTED_PAYLOADS}) JOIN search_payloads USING (payload_id)
        WHERE source = 'search'"""
    expected = run_sql(rejects_sql, awkward_dir)
    store = Store(spark, output_dir)
    search_rejects = store.read(loading.get_rejects_table(loading.SEARCH_HITS))
    for rejected_df in (search_rejects, store.read(loading.QUARANTINE, ["search"])):
        assert_same_rows(rejected_df.select("payload_id", "body", "reason"), expected)


def test_forecast_upsert_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, output_dir
):
    payloads = WEATHER_PAYLOADS.read(spark, awkward_dir).filter(
        CURRENT_OR_HOURLY_FILTER
    )
    march_df, october_df = (
        payloads.filter(f"month(local_ts) = {month}") for month in (3, 10)
    )
    first_batch, second_batch = forecasts.split_into_batches(october_df, 2)
    store = Store(spark, output_dir)
    table = forecasts.NEWEST_HOURS
    forecasts.upsert_forecasts(store, march_df)
    initial_folders = store.folders(table)
    for batch in (second_batch, first_batch, second_batch):
        forecasts.upsert_forecasts(store, batch)
    assert store.folders(table, ["2024-03-10"]) == initial_folders
    expected = run_sql(get_reference_sql(forecasts.upsert_hourly_forecast), awkward_dir)
    assert_same_rows(store.read(table).select(*expected.column_names), expected)


def test_interrupted_and_repeated_backfill_matches_full_recompute(
    spark, awkward_dir, output_dir
):
    with stopping_after(1):
        profiles.backfill_mood_profiles(spark, awkward_dir, output_dir)
    initial_folders = Store(spark, output_dir).folders(
        profiles.PROFILES, ["2024-03-10"]
    )
    for _ in range(2):
        changes = profiles.backfill_mood_profiles(spark, awkward_dir, output_dir)
    assert_same_rows(
        changes,
        run_sql(get_reference_sql(profiles.backfill_mood_profiles), awkward_dir),
    )

    store = Store(spark, output_dir)
    assert (
        initial_folders
        and store.folders(profiles.PROFILES, ["2024-03-10"]) == initial_folders
    )
    local_ts = datetime(2024, 10, 28)
    stale_fetched_ts = datetime(2000, 1, 1)
    stale_reading = {
        "location_id": 1,
        "local_ts": local_ts,
        "fetched_ts": stale_fetched_ts,
    }
    profiles.upsert_profiles(store, frame(spark, READINGS, [stale_reading]))
    expected = run_sql(get_reference_sql(profiles.mood_profiles), awkward_dir)
    assert_same_rows(
        store.read(profiles.PROFILES).select(*expected.column_names), expected
    )


def test_catalog_merge_preserves_other_columns_and_survives_interruption(
    spark, awkward_dir, empty_dir, output_dir
):
    catalog.merge_track_catalog(spark, awkward_dir, output_dir)
    with stopping_after(0):
        catalog.merge_track_catalog(spark, empty_dir, output_dir)
    preserved_columns = (
        "track_id",
        "uri",
        "genres",
        "markets",
        "search_rank",
        "valence",
        "tempo",
    )
    existing_df = (
        Store(spark, output_dir)
        .read(catalog.MERGED_CATALOG)
        .filter("track_id IS NOT NULL")
    )
    assert not existing_df.isEmpty()
    assert (
        existing_df.select(*preserved_columns)
        .subtract(TRACKS.read(spark, awkward_dir).select(*preserved_columns))
        .isEmpty()
    )


def test_every_saved_playlist_is_stored_or_rejected(spark, awkward_dir, output_dir):
    with stopping_after(0):
        saved.store_playlists(spark, awkward_dir, output_dir)
    assert not Store(spark, output_dir).has(saved.SAVED_HEADERS)
    stored_df = saved.store_playlists(spark, awkward_dir, output_dir)
    assert_same_rows(
        stored_df, run_sql(get_reference_sql(saved.store_playlists), awkward_dir)
    )

    headers, rejected_df = map(
        Store(spark, output_dir).read, (saved.SAVED_HEADERS, saved.REFUSED)
    )
    actual_ids = sorted(
        collect_sorted_tuples(headers, "playlist_id")
        + collect_sorted_tuples(rejected_df, "playlist_id")
    )
    expected_ids = run_sql(
        "SELECT DISTINCT playlist_id FROM saved_playlists", awkward_dir
    )
    assert actual_ids == collect_sorted_tuples(expected_ids)
    reasons = {
        (n_tracks < 5, reason)
        for n_tracks, reason in collect_sorted_tuples(rejected_df, "n_tracks", "reason")
    }
    assert reasons == {(True, "not_enough_tracks"), (False, "no_account")}


def test_restarted_refresh_skips_completed_tables(spark, awkward_dir, output_dir):
    with stopping_after(3):
        refresh.refresh_all_tables(spark, awkward_dir, output_dir)
    partial_store = Store(spark, output_dir)
    completed_tables = [Table(name) for name in partial_store.table_names()]
    counts = refresh.refresh_all_tables(spark, awkward_dir, output_dir)
    assert_same_rows(
        counts, run_sql(get_reference_sql(refresh.refresh_all_tables), awkward_dir)
    )

    final_store = Store(spark, output_dir)
    assert len(completed_tables) == 3
    assert all(
        final_store.folders(table) == partial_store.folders(table)
        for table in completed_tables
    )
    for job in (
        loading.identify_users,
        profiles.mood_profiles,
        forecasts.upsert_hourly_forecast,
    ):
        assert_same_rows(
            final_store.read(Table(job.__name__)),
            run_sql(get_reference_sql(job), awkward_dir),
        )

    refresh.refresh_all_tables(spark, awkward_dir, output_dir, seed=7)
    playlists = Table("generate_playlists")
    assert collect_sorted_tuples(
        Store(spark, output_dir).read(playlists)
    ) != collect_sorted_tuples(final_store.read(playlists))


def test_refresh_writes_nothing_on_malformed_input(spark, tmp_path, output_dir):
    input_dir = write_inputs(tmp_path / "input", {})
    pq.write_table(pa.table({"track_id": ["one"]}), Path(input_dir, TRACKS.file_name))
    with pytest.raises(
        InputError, match="track_id should be bigint but is string; tracks.uri"
    ):
        refresh.refresh_all_tables(spark, input_dir, output_dir)
    with pytest.raises(InputError, match="weather_payloads is missing"):
        refresh.refresh_all_tables(spark, str(tmp_path), output_dir)
    assert not Path(output_dir).exists()


@pytest.mark.parametrize(
    "job", [profiles.mood_profiles, playlists.generate_playlists, stream_live_weather]
)
def test_schema_mismatch_leaves_existing_tables_unchanged(
    spark, tmp_path, output_dir, job
):
    input_dir = write_inputs(tmp_path / "input", generate_edge_case_tables())
    job(spark, input_dir, output_dir)
    published_paths = sorted(Path(output_dir).rglob("*"))
    readings = pq.read_table(path := Path(input_dir, READINGS.file_name))
    without_wind = readings.drop_columns("wind_speed")
    wrong_type = without_wind.append_column(
        "wind_speed", readings["wind_speed"].cast(pa.string())
    )
    for malformed in (without_wind, wrong_type):
        pq.write_table(malformed, path)
        with pytest.raises(InputError, match="wind_speed should be double"):
            job(spark, input_dir, output_dir)
    assert sorted(Path(output_dir).rglob("*")) == published_paths


def test_fingerprint_detects_nested_file_mtime_change(spark, tmp_path):
    file = tmp_path / TRACKS.file_name / "day=1" / "part-0"
    file.parent.mkdir(parents=True)
    file.write_text("made up")
    before = fingerprint(spark, str(tmp_path), [TRACKS])
    assert fingerprint(spark, str(tmp_path), [TRACKS]) == before
    os.utime(file, (1, 1))
    assert fingerprint(spark, str(tmp_path), [TRACKS]) != before
