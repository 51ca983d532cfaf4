"""Test atomic commits and compaction in the table store."""

from types import SimpleNamespace

import pytest

from moodmix.operators.ranking import last_per_key
from moodmix.scratch import get_checkpoint_dir
from moodmix.sources.store import Store, Table
from moodmix.streaming.upserts import KeyedTable, ChangelogTable
from tests.support import stopping_after, collect_sorted_tuples

UNPARTITIONED_TABLE = Table("plain")
PARTITIONED_TABLE = Table("by_day", "day")


def rows(spark, *values):
    return spark.createDataFrame(list(values), "day int, value int")


def test_appends_accumulate_and_replace_overwrites_only_target_partitions(
    spark, output_dir
):
    store = Store(spark, output_dir)
    store.commit(PARTITIONED_TABLE.append(rows(spark, (1, 10), (2, 20), (3, 30))))
    store.commit(PARTITIONED_TABLE.append(rows(spark, (1, 11), (2, 21))))
    initial_folders = store.folders(PARTITIONED_TABLE, [1])
    store.commit(PARTITIONED_TABLE.replace(rows(spark, (2, 22)), [2, 3]))

    reopened = Store(spark, output_dir)
    assert collect_sorted_tuples(reopened.read(PARTITIONED_TABLE)) == [
        (1, 10),
        (1, 11),
        (2, 22),
    ]
    assert collect_sorted_tuples(reopened.read(PARTITIONED_TABLE, [2, 9])) == [(2, 22)]
    assert collect_sorted_tuples(reopened.read(PARTITIONED_TABLE, [3])) == []
    assert reopened.folders(PARTITIONED_TABLE, [1]) == initial_folders


def test_interruption_before_manifest_write_leaves_store_unchanged(spark, output_dir):
    Store(spark, output_dir).commit(
        UNPARTITIONED_TABLE.replace(rows(spark, (1, 1))), marks={"step": 1}
    )
    with stopping_after(0):
        changes = UNPARTITIONED_TABLE.replace(
            rows(spark, (2, 2))
        ), PARTITIONED_TABLE.append(rows(spark, (2, 2)))
        Store(spark, output_dir).commit(*changes, marks={"step": 2})

    store = Store(spark, output_dir)
    assert collect_sorted_tuples(store.read(UNPARTITIONED_TABLE)) == [(1, 1)]
    assert store.mark("step") == 1 and not store.has(PARTITIONED_TABLE)
    with pytest.raises(LookupError):
        store.read(PARTITIONED_TABLE)


def test_failed_write_aborts_entire_commit(spark, output_dir):
    store = Store(spark, output_dir)
    failing_df = spark.range(1).selectExpr(
        "1 AS day", "int(raise_error('no disk')) AS value"
    )
    with pytest.raises(Exception, match="no disk"):
        store.commit(
            UNPARTITIONED_TABLE.replace(rows(spark, (1, 1))),
            PARTITIONED_TABLE.replace(failing_df),
        )
    assert Store(spark, output_dir).table_names() == []


def test_concurrent_writer_is_rejected(spark, output_dir):
    first_writer = Store(spark, output_dir)
    second_writer = Store(spark, output_dir)
    first_writer.commit(marks={"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit(marks={"by": "second"})
    assert Store(spark, output_dir).mark("by") == "first"


def test_replaced_files_stay_readable_and_are_listed_as_stale(spark, output_dir):
    store = Store(spark, output_dir)
    previous_df = store.publish(UNPARTITIONED_TABLE, rows(spark, (1, 1)))
    (replaced_folder,) = store.folders(UNPARTITIONED_TABLE)
    store.publish(UNPARTITIONED_TABLE, rows(spark, (2, 2)))
    assert collect_sorted_tuples(previous_df) == [(1, 1)]
    assert store.stale_folders() == [f"file:{output_dir}/plain/{replaced_folder}"]


def test_compaction_bounds_folder_count_and_preserves_rows(spark, output_dir):
    for batch_id in range(50):
        store = Store(spark, output_dir)
        assert store.mark("last") == (batch_id - 1 if batch_id else None)
        batch = spark.sql(
            f"VALUES (1, {batch_id}), ({2 + batch_id % 2}, {batch_id}) AS t(day, value)"
        )
        store.commit(PARTITIONED_TABLE.append(batch), marks={"last": batch_id})
    assert all(len(store.folders(PARTITIONED_TABLE, [day])) <= 8 for day in (1, 2, 3))
    expected = [
        (day, batch_id) for batch_id in range(50) for day in (1, 2 + batch_id % 2)
    ]
    assert collect_sorted_tuples(store.read(PARTITIONED_TABLE)) == sorted(expected)


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_keyed_table_compaction_drops_old_versions(
    spark, output_dir, monkeypatch, table
):
    monkeypatch.setattr("moodmix.sources.store.WRITES_PER_MERGE", 2)
    keyed_table = KeyedTable(
        table, lambda versions: last_per_key(versions, ["day"], ["value"])
    )
    store = Store(spark, output_dir)
    for batch in (
        [(1, 1), (2, 1)],
        [(1, 5)],
        [(1, 3), (3, 1)],
        [(1, 4)],
        [(1, 2)],
        [(2, 2)],
    ):
        store.commit(keyed_table.upsert(rows(spark, *batch)))
    assert collect_sorted_tuples(keyed_table.read(store)) == [(1, 5), (2, 2), (3, 1)]
    assert collect_sorted_tuples(store.read(table).filter("day = 1")) == [
        (1, 2),
        (1, 5),
    ]


def test_compaction_preserves_unmatched_retractions(spark, output_dir, monkeypatch):
    monkeypatch.setattr("moodmix.sources.store.WRITES_PER_MERGE", 2)
    changelog = ChangelogTable(PARTITIONED_TABLE)
    store = Store(spark, output_dir)
    for old, new in [([], [1]), ([], [2]), ([1, 2], [2, 3]), ([3], [4]), ([], [3])]:
        store.commit(
            changelog.revise(
                *(rows(spark, *((1, n) for n in values)) for values in (old, new))
            )
        )
    assert collect_sorted_tuples(changelog.read(store)) == [(1, 2), (1, 3), (1, 4)]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
