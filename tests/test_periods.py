"""Tests that playlist jobs can run by date range and reruns overwrite only changed partitions."""

from datetime import date, datetime
from pathlib import Path

import pytest

from moodmix.plans import playlists
from moodmix.plans.playlist_tables import HEADERS, ITEMS, OUTCOMES, PREVIEWS
from moodmix.plans.reruns import (
    DateRange,
    find_changed_partitions,
    overwrite_date_range,
)
from moodmix.sources.inputs import READINGS, REQUESTS, TRACKS, USER_PAYLOADS
from moodmix.sources.store import Store, Table
from tests.support import (
    assert_same_rows,
    frame,
    stopping_after,
    collect_sorted_tuples,
    write_inputs,
)

TABLES = (OUTCOMES, HEADERS, ITEMS, PREVIEWS)
DAYS = [date(2024, 10, day) for day in (25, 26, 27)]
NOTES = Table("notes", "day")


def noon_on(day):
    return datetime(day.year, day.month, day.day, 12)


def make_three_day_inputs():
    """Build synthetic inputs for one user making one request per day in clear weather."""
    hours = [
        {"location_id": 1, "local_ts": noon_on(day), "fetched_ts": noon_on(day)}
        for day in DAYS
    ]
    clear_weather = {"temperature": 10.0, "wind_speed": 1.0, "weather_code": 0}
    track_defaults = {
        "genres": ["pop"],
        "markets": ["AT"],
        "artists": ["A"],
        "search_rank": 1,
    }
    sign_in = {
        "user_id": 1,
        "fetched_ts": noon_on(DAYS[0]),
        "http_status": 200,
        "body": '{"id": "a"}',
    }
    return {
        READINGS: [
            {"reading_id": n, **hour, **clear_weather} for n, hour in enumerate(hours)
        ],
        REQUESTS: [
            {"request_id": n, "user_id": 1, "requested_ts": hour["local_ts"], **hour}
            for n, hour in enumerate(hours)
        ],
        TRACKS: [
            {"track_id": n, "uri": f"track:{n}", **track_defaults} for n in range(8)
        ],
        USER_PAYLOADS: [{"payload_id": 1, **sign_in}],
    }


def get_rewritten_dates(before, after, table):
    folders = set(before.folders(table)) ^ set(after.folders(table))
    return sorted({date.fromisoformat(folder[-10:]) for folder in folders})


def notes(spark, rows):
    return spark.createDataFrame(rows, "day date, one string, other string")


@pytest.mark.parametrize(
    "job",
    [
        playlists.generate_playlists,
        playlists.generate_playlists_as_coded,
        playlists.generate_playlists_by_sound,
    ],
)
def test_overlapping_date_ranges_match_full_run(spark, sample_dir, tmp_path, job):
    full_dir = str(tmp_path / "whole")
    incremental_dir = str(tmp_path / "pieces")
    full_df = job(spark, sample_dir, full_dir)
    later_df = job(spark, sample_dir, incremental_dir, first_date=DAYS[1])
    earlier_df = job(spark, sample_dir, incremental_dir, last_date=DAYS[1])
    assert 0 < later_df.count() < full_df.count()
    assert_same_rows(later_df.union(earlier_df).distinct(), full_df)
    for table in TABLES:
        assert_same_rows(
            Store(spark, incremental_dir).read(table),
            Store(spark, full_dir).read(table),
        )


def test_rerun_overwrites_only_changed_partitions(spark, tmp_path, output_dir):
    tables = make_three_day_inputs()
    playlists.generate_playlists(
        spark, write_inputs(tmp_path / "old", tables), output_dir
    )
    before = Store(spark, output_dir)
    files = sorted(Path(output_dir).rglob("*"))
    playlists.generate_playlists(spark, str(tmp_path / "old"), output_dir)
    assert sorted(Path(output_dir).rglob("*")) == files

    # A higher temperature on day 2 changes the description but no tracks; day 3's request is removed.
    tables[READINGS].append(
        tables[READINGS][1] | {"reading_id": 9, "temperature": 12.0}
    )
    tables[REQUESTS].pop()
    corrected_dir = write_inputs(tmp_path / "new", tables)
    with stopping_after(0):
        playlists.generate_playlists(spark, corrected_dir, output_dir)
    assert not any(
        get_rewritten_dates(before, Store(spark, output_dir), table) for table in TABLES
    )

    for folder in (output_dir, str(tmp_path / "afresh")):
        playlists.generate_playlists(spark, corrected_dir, folder)
    after = Store(spark, output_dir)
    rebuilt = Store(spark, str(tmp_path / "afresh"))
    for table in TABLES:
        assert get_rewritten_dates(before, after, table) == (
            DAYS[1:] if table == HEADERS else DAYS[2:]
        )
        assert_same_rows(after.read(table), rebuilt.read(table))


def test_daily_run_prunes_other_weather_partitions(spark, tmp_path):
    tables = make_three_day_inputs()
    input_dir = tmp_path / "input"
    for table in (REQUESTS, TRACKS, USER_PAYLOADS):
        frame(spark, table, tables[table]).write.parquet(
            str(input_dir / table.file_name)
        )
    readings_df = frame(spark, READINGS, tables[READINGS]).selectExpr(
        "*", "date(local_ts) local_date"
    )
    readings_df.write.parquet(
        str(input_dir / READINGS.file_name), partitionBy="local_date"
    )
    # Corrupt the last day's partition so that the job fails if it reads it.
    for file in input_dir.glob(f"*/local_date={DAYS[2]}/*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    date_range = {"first_date": DAYS[1], "last_date": DAYS[1]}
    result_df = playlists.generate_playlists(spark, str(input_dir), **date_range)
    assert (
        collect_sorted_tuples(result_df, "request_id", "mood") == [(1, "Clear Day")] * 8
    )


def test_change_detection_handles_duplicates_and_nulls_and_ignores_row_order(spark):
    unchanged = [(DAYS[0], "a", None), (DAYS[0], "b", "")]
    old_rows = [*unchanged, (DAYS[1], "a", None), *[(DAYS[2], "a", "a")] * 2]
    new_rows = [*unchanged[::-1], (DAYS[1], None, "a"), *[(DAYS[2], "b", "b")] * 2]
    changed_partitions = find_changed_partitions(
        notes(spark, old_rows), notes(spark, new_rows), "day"
    )
    assert changed_partitions == [str(day) for day in DAYS[1:]]


def test_empty_overwrite_drops_only_partitions_in_range(spark, output_dir):
    store = Store(spark, output_dir)
    overwrite_date_range(
        store, {NOTES: notes(spark, [(day, "a", "b") for day in DAYS])}
    )
    for _ in range(2):
        overwrite_date_range(
            store, {NOTES: notes(spark, [])}, DateRange(DAYS[1], DAYS[1])
        )
    assert collect_sorted_tuples(store.read(NOTES), "day") == [(DAYS[0],), (DAYS[2],)]
    assert len(store.folder.entries("manifests")) == 2


def test_schema_change_requires_full_overwrite(spark, output_dir):
    store = Store(spark, output_dir)
    df = notes(spark, [(DAYS[0], "a", "b")])
    overwrite_date_range(store, {NOTES: df})
    with pytest.raises(ValueError, match="run over all dates"):
        overwrite_date_range(store, {NOTES: df.drop("other")}, DateRange(DAYS[0]))
    overwrite_date_range(store, {NOTES: df.drop("other")})
    assert collect_sorted_tuples(store.read(NOTES)) == [(DAYS[0], "a")]


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="is after the last"):
        DateRange(DAYS[1], DAYS[0])
