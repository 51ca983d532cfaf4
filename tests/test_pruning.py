"""Test that jobs scan and shuffle only the part of a table relevant to their other input."""

import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from moodmix.operators import weather as weather_operators
from moodmix.operators.pruning import Reach
from moodmix.plans import hours, weather
from moodmix.plans.weather_sql import CURRENT_CONDITIONS
from moodmix.session import STATE_STORE_SETTINGS
from moodmix.sources.inputs import READINGS, REQUESTS, SESSION_EVENTS, WEATHER_PAYLOADS
from moodmix.sources.store import WRITES_PER_MERGE, Store, Table
from moodmix.streaming import usage
from moodmix.streaming.upserts import LatestTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    as_arrow,
    assert_same_rows,
    append_input_file,
    frame,
    get_physical_plan,
    run_sql,
    get_reference_sql,
    stopping_after,
    collect_sorted_tuples,
    with_settings,
    write_inputs,
)

NOON = datetime(2024, 10, 27, 12)
# Disable AQE so the plan can be traversed, and broadcast joins so it matches a large-table plan.
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def hour(location_id, **offset):
    return {"location_id": location_id, "local_ts": NOON + timedelta(**offset)}


def reading(reading_id, **offset):
    measurements = {
        "temperature": float(reading_id),
        "wind_speed": 1.0,
        "fetched_ts": NOON,
    }
    return {"reading_id": reading_id, **hour(1, **offset), **measurements}


def get_plan_nodes(df):
    """Execute ``df`` and return each plan node with its ancestors' names, nearest first."""

    def walk(node, ancestors):
        yield node, ancestors
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index), [node.nodeName(), *ancestors])

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan(), [])


def find_column_scans(df, column):
    """Return the Parquet scan nodes that read ``column``, each with its ancestors' names."""
    scans = (
        (node, ancestors)
        for node, ancestors in get_plan_nodes(df)
        if "Scan parquet" in node.nodeName()
    )
    return [
        (node, ancestors)
        for node, ancestors in scans
        if column in node.output().toString()
    ]


def measured(df, column, metric):
    return sum(
        node.metrics().apply(metric).value()
        for node, _ in find_column_scans(df, column)
    )


@pytest.mark.parametrize("max_broadcast_requests", [0, 100])
def test_request_hour_and_location_filters_are_pushed_down(
    spark, sample_dir, max_broadcast_requests
):
    request_rows = [
        hour(3, minutes=59),
        hour(9, hours=2),
        hour(5, days=-5),
        hour(None, days=-2),
    ]
    requests = frame(spark, REQUESTS, request_rows)
    readings = READINGS.read(spark, sample_dir)
    conditions = weather_operators.join_current_conditions(
        requests, readings, max_broadcast_requests
    )
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", get_physical_plan(conditions, "formatted")
    )
    assert re.findall(r"local_ts,2024-10-(\w+)", pushed_filters) == [
        "22T12",
        "22T13",
        "27T12",
        "27T15",
    ]
    assert re.findall(r"OrEqual\(location_id,(\d+)", pushed_filters) == ["3", "9"]


def test_time_ranges_are_split_at_largest_gaps(spark):
    requests = frame(
        spark, REQUESTS, [hour(1, days=day) for day in (-9000, 0, 1, 3, 400)] + [{}]
    )
    bounds = Reach.of(requests, max_spans=3)
    assert (bounds.n_rows, [len(span) for span in bounds.spans]) == (6, [1, 73, 1])
    assert bounds.prune(requests).count() == 5
    assert [len(span) for span in bounds.looking_back(timedelta(minutes=61)).spans] == [
        3,
        75,
        3,
    ]
    assert Reach.of(requests.filter("local_ts IS NULL")).prune(requests).isEmpty()


def test_reading_partitions_are_pruned_to_requested_dates(spark, tmp_path):
    for day in range(30):
        partition_dir = (
            tmp_path
            / READINGS.file_name
            / f"local_date={NOON + timedelta(day):%Y-%m-%d}"
        )
        partition_dir.mkdir(parents=True)
        pq.write_table(
            as_arrow(READINGS, [reading(day, days=day)]), partition_dir / "part.parquet"
        )
    requests = [{"request_id": day, **hour(1, days=day)} for day in (2, 28, 29)]
    input_dir = append_input_file(tmp_path, REQUESTS, requests)
    with with_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        conditions = weather.current_conditions(spark, input_dir)
        assert measured(conditions, "temperature", "numFiles") == 3
    assert collect_sorted_tuples(conditions, "request_id", "temperature") == [
        (2, 2),
        (28, 28),
        (29, 29),
    ]


def test_existing_id_lookup_scans_only_batch_key_range(spark):
    store, table = Store(spark), Table("seen")
    store.commit(table.append(spark.range(0, 10_000, 2, numPartitions=10)))
    with with_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        new_df = store.without_stored(table, spark.range(9000, 9004), "id")
        assert measured(
            new_df, "id", "numOutputRows"
        ) == 500 and "Aggregate" not in get_physical_plan(new_df)
    assert collect_sorted_tuples(new_df) == [(9001,), (9003,)]


def test_compaction_and_lookup_access_only_matching_buckets(spark):
    store = Store(spark)
    table = LatestTable("latest", "id", ["version"])
    store.commit(table.upsert(spark.range(200).selectExpr("id", "0 AS version")))
    initial_folders = set(store.folders(table.versions))
    key_df = spark.range(7, 8)
    for version in range(1, WRITES_PER_MERGE + 1):
        store.commit(table.upsert(key_df.selectExpr("id", f"{version} AS version")))
    folders = set(store.folders(table.versions))
    assert len(initial_folders - folders) == 1 and len(folders) == table.n_buckets + 1
    matched_df = table.find(store, key_df)
    assert (
        collect_sorted_tuples(matched_df) == [(7, WRITES_PER_MERGE)]
        and table.read(store).count() == 200
    )
    assert len({Path(file).parent.name for file in matched_df.inputFiles()}) == 1


def test_state_store_uses_rocksdb_changelogs_in_unconfigured_session(
    spark, delivered_dir, output_dir
):
    session = spark.newSession()
    for name in STATE_STORE_SETTINGS:
        session.conf.unset(name)
    screens = usage.stream_session_state(session, delivered_dir, output_dir)
    assert_same_rows(
        screens, run_sql(get_reference_sql(usage.stream_session_state), delivered_dir)
    )
    suffixes = {file.suffix for file in Path(output_dir, "checkpoints").rglob("*")}
    assert ".changelog" in suffixes and ".delta" not in suffixes
    assert not any(session.conf.get(name, None) for name in STATE_STORE_SETTINGS)
    users_df = frame(
        spark, SESSION_EVENTS, [{"user_id": user_id} for user_id in (1, 1, 404, None)]
    )
    assert collect_sorted_tuples(
        usage.SCREENS.find(Store(spark, output_dir), users_df), "user_id"
    ) == [(1,)]


@pytest.mark.parametrize("shuffle_partitions", [2, 7])
def test_joins_do_not_shuffle_bucketed_hourly_weather(
    spark, tmp_path, shuffle_partitions
):
    input_dir = write_inputs(tmp_path / "with space", generate_edge_case_tables())
    hourly_dir = f"{input_dir}/{hours.STORED_HOURS}"
    with with_settings(
        spark,
        NO_AQE_OR_BROADCAST_CONF | {"spark.sql.shuffle.partitions": shuffle_partitions},
    ):
        hourly_df = hours.store_hourly_weather(spark, input_dir, hourly_dir, buckets=3)
        assert "Exchange" not in get_physical_plan(hourly_df)
        conditions = weather.current_conditions(spark, input_dir)
        scans = find_column_scans(conditions, "temperature")
        scans += find_column_scans(
            hours.best_known_conditions(spark, input_dir, hourly_dir), "temperature"
        )
    assert len(scans) == 3 and "Window" not in get_physical_plan(conditions)
    for _, ancestors in scans:
        assert ancestors.index("SortMergeJoin") < ancestors.index("Exchange")
    assert_same_rows(conditions, run_sql(CURRENT_CONDITIONS, input_dir))


def test_jobs_read_only_raw_files_not_yet_ingested(spark, tmp_path):
    def verify_jobs_and_list_raw_files():
        for job in (
            weather.current_conditions,
            weather.daily_summary,
            weather.latest_readings,
        ):
            assert_same_rows(
                df := job(spark, input_dir), run_sql(get_reference_sql(job), input_dir)
            )
        return sorted(
            Path(file).stem for file in df.inputFiles() if READINGS.file_name in file
        )

    tables = generate_edge_case_tables()
    for start in range(2):
        for table in (READINGS, WEATHER_PAYLOADS, REQUESTS):
            input_dir = append_input_file(tmp_path, table, tables[table][start::2])
        assert verify_jobs_and_list_raw_files() == [f"part-{start}"]
        hourly_df = hours.store_hourly_weather(
            spark, input_dir, f"{input_dir}/{hours.STORED_HOURS}"
        )
        assert_same_rows(
            hourly_df, run_sql(get_reference_sql(hours.store_hourly_weather), input_dir)
        )
        assert verify_jobs_and_list_raw_files() == []
    first_file = tmp_path / READINGS.file_name / "part-0.parquet"
    pq.write_table(as_arrow(READINGS, [reading(-5)]), first_file)
    assert verify_jobs_and_list_raw_files() == ["part-0", "part-1"]


def test_new_file_rewrites_affected_dates_and_modified_file_rebuilds_all(
    spark, tmp_path, output_dir
):
    def refresh_hourly_weather():
        hourly_df = hours.store_hourly_weather(spark, str(tmp_path), output_dir)
        return (
            collect_sorted_tuples(hourly_df, "temperature"),
            table.layout(Store(spark, output_dir))["dates"],
        )

    table = hours.MEASURED.table
    append_input_file(tmp_path, WEATHER_PAYLOADS, [])
    append_input_file(tmp_path, READINGS, [reading(day, days=day) for day in range(3)])
    _, before = refresh_hourly_weather()
    append_input_file(tmp_path, READINGS, [reading(7, days=1), reading(-1, days=1)])
    with stopping_after(0):
        refresh_hourly_weather()
    temperatures, after = refresh_hourly_weather()
    assert temperatures == [(0,), (2,), (7,)] and refresh_hourly_weather() == (
        temperatures,
        after,
    )
    assert [day for day in after if after[day] != before[day]] == ["2024-10-28"]
    assert len(table.stale_folders(Store(spark, output_dir))) == 1

    first_file = tmp_path / READINGS.file_name / "part-0.parquet"
    pq.write_table(as_arrow(READINGS, [reading(-5)]), first_file)
    assert refresh_hourly_weather()[0] == [(-5,), (7,)]
