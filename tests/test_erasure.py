"""Tests that erasure removes a user's rows from all output tables and files and keeps the rest."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodmix.plans.erasure import LOGS, erase_users
from moodmix.plans.erasure_sql import ERASE_USERS
from moodmix.sources.inputs import REQUESTS, fingerprint
from moodmix.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import (
    ALL_INPUTS,
    assert_same_rows,
    count_rows_written,
    run_sql,
    stopping_after,
    write_inputs,
)

ERASED_USER_IDS = [1, 1, 7, 404, None]


def write_erasure_list(folder, user_ids):
    pq.write_table(
        pa.table({"user_id": pa.array(user_ids, pa.int64())}), folder / "users.parquet"
    )
    return str(folder / "users.parquet")


def get_remaining_rows(log):
    tables = generate_edge_case_tables()
    user_ids = set(ERASED_USER_IDS) - {None}
    request_ids = {
        row["request_id"] for row in tables[REQUESTS] if row["user_id"] in user_ids
    }
    erased_keys = user_ids if log.key == "user_id" else request_ids
    remaining_rows = (
        row for row in tables[log.source] if row[log.key] not in erased_keys
    )
    return {row[log.source.id_column]: row for row in remaining_rows}


def assert_no_erased_rows_on_disk(output_dir):
    for log in LOGS:
        remaining_rows = get_remaining_rows(log)
        for file in Path(output_dir, log.table.name).rglob("*.parquet"):
            assert (
                set(pq.read_table(file)[log.source.id_column].to_pylist())
                <= remaining_rows.keys()
            )


@pytest.mark.parametrize("n_commits", [0, 1, 4])
def test_interrupted_erasure_resumes_without_leaving_orphaned_responses(
    spark, awkward_dir, tmp_path, output_dir, n_commits
):
    users_path = write_erasure_list(tmp_path, ERASED_USER_IDS)
    input_fingerprint = fingerprint(spark, awkward_dir, ALL_INPUTS)
    with stopping_after(n_commits):
        erase_users(spark, awkward_dir, output_dir, users=users_path)
    assert_no_erased_rows_on_disk(output_dir)

    counts = erase_users(spark, awkward_dir, output_dir, users=users_path).collect()
    assert_no_erased_rows_on_disk(output_dir)
    for log in LOGS:
        stored_rows = (
            Store(spark, output_dir)
            .read(log.table)
            .drop("row_date")
            .toArrow()
            .to_pylist()
        )
        remaining_rows = get_remaining_rows(log)
        n_before = log.source.read_distinct(spark, awkward_dir).count()
        assert {row[log.source.id_column]: row for row in stored_rows} == remaining_rows
        table_counts = [row for row in counts if row.table_name == log.source.name]
        assert (
            sum(row.n_left for row in table_counts)
            == len(stored_rows)
            == len(remaining_rows)
        )
        assert (
            sum(row.n_erased for row in table_counts)
            == n_before - len(remaining_rows)
            > 0
        )
    assert fingerprint(spark, awkward_dir, ALL_INPUTS) == input_fingerprint


def test_rerun_writes_nothing_and_rejects_changed_users_or_inputs(
    spark, tmp_path, output_dir
):
    input_dir = write_inputs(tmp_path / "input", generate_edge_case_tables())
    erase_users(spark, input_dir, output_dir)
    n_rows_before = count_rows_written(output_dir)
    assert_same_rows(
        erase_users(spark, input_dir, output_dir), run_sql(ERASE_USERS, input_dir)
    )
    with pytest.raises(ValueError, match="use a new folder"):
        erase_users(
            spark,
            input_dir,
            output_dir,
            users=write_erasure_list(tmp_path, ERASED_USER_IDS),
        )
    with pytest.raises(ValueError, match="use a new folder"):
        erase_users(
            spark,
            write_inputs(tmp_path / "input", generate_edge_case_tables()),
            output_dir,
        )
    assert count_rows_written(output_dir) == n_rows_before
