"""Erase users from the logs, together with the responses to their requests.

Parquet files are immutable and the library never deletes them, so a row cannot be removed once
written. The rows to erase are therefore determined first and filtered out while the logs are
copied. No output file ever contains an erased row, even if a run is interrupted.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from moodmix.concurrency import run_concurrently
from moodmix.functions.clock import date_of
from moodmix.operators.joins import join_lookup
from moodmix.plans.loading import read_known_users
from moodmix.scratch import materialize
from moodmix.sources import inputs
from moodmix.sources.inputs import Input, check_inputs, fingerprint
from moodmix.sources.store import Store, Table


class PersonalDataLog(NamedTuple):
    """An input with personal data, its ``key`` column linking rows to users, and its ``time`` column."""

    source: Input
    key: str
    time: str

    @property
    def table(self) -> Table:
        """The output table for the rows retained after erasure."""
        return Table(self.source.name, "row_date")


LOGS = (
    PersonalDataLog(inputs.USER_PAYLOADS, "user_id", "fetched_ts"),
    PersonalDataLog(inputs.REQUESTS, "user_id", "requested_ts"),
    PersonalDataLog(inputs.SAVED_PLAYLISTS, "user_id", "created_ts"),
    PersonalDataLog(inputs.SESSION_EVENTS, "user_id", "event_ts"),
    PersonalDataLog(inputs.SEARCH_PAYLOADS, "request_id", "fetched_ts"),
    PersonalDataLog(inputs.WEATHER_PAYLOADS, "request_id", "fetched_ts"),
)
# One table per key column, containing only the erased ids.
TOMBSTONES = {"user_id": Table("erased_users"), "request_id": Table("erased_requests")}
ERASED_COUNTS = Table("erased_counts")

_MARK = "erasure"


def erase_users(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    users: str | None = None,
) -> DataFrame:
    """Write the six logs partitioned by date, excluding the given users and their responses.

    ``users`` is the path of a Parquet table of ``user_id``, of any size; by default guest users are
    erased. Rows are deduplicated, and the input is not modified. Returns the number of erased and
    retained rows per table and date.

    An interrupted run resumes in the same output directory. Different users or changed input require
    a new directory, since the existing files may contain rows that would now have to be erased.
    """
    if users is None:
        users_to_erase = read_known_users(spark, input_dir).filter("is_guest")
    else:
        users_to_erase = spark.read.parquet(users)
    return erase_user_data(Store(spark, output_dir), input_dir, users_to_erase)


def erase_user_data(store: Store, input_dir: str, users: DataFrame) -> DataFrame:
    """Like ``erase_users``, given any DataFrame with a ``user_id`` column. Null ids are ignored."""
    check_inputs(store.spark, input_dir, [log.source for log in LOGS])
    _write_tombstones(store, input_dir, users)
    pending_logs = [log for log in LOGS if not store.has(log.table)]
    run_concurrently(
        store.spark,
        (partial(_write_retained_rows, store, input_dir, log) for log in pending_logs),
    )
    retained_counts = (
        _count_rows_per_date(store.read(log.table), log, "n_left") for log in LOGS
    )
    counts = reduce(DataFrame.unionByName, retained_counts).join(
        store.read(ERASED_COUNTS), ["table_name", "row_date"], "full"
    )
    return counts.fillna(0).select("table_name", "row_date", "n_erased", "n_left")


def _write_tombstones(store: Store, input_dir: str, users: DataFrame) -> None:
    """Commit the user and request ids to erase, so that all logs and restarts use the same ids."""
    users = materialize(
        users.selectExpr("bigint(user_id) AS user_id").dropna().distinct()
    )
    run_fingerprint = {
        "users": list(
            users.selectExpr("count(*)", "bit_xor(xxhash64(user_id))").first()
        ),
        "input": fingerprint(store.spark, input_dir, [log.source for log in LOGS]),
    }
    if store.mark(_MARK) == run_fingerprint:
        return
    if store.table_names():
        raise ValueError(
            f"{store.folder.path} holds another erasure or job; use a new folder"
        )
    requests = join_lookup(
        inputs.REQUESTS.read(store.spark, input_dir), users, ["user_id"], "left_semi"
    )
    store.commit(
        TOMBSTONES["user_id"].replace(users),
        TOMBSTONES["request_id"].replace(requests.select("request_id").distinct()),
        marks={_MARK: run_fingerprint},
    )


def _write_retained_rows(store: Store, input_dir: str, log: PersonalDataLog) -> None:
    """Commit one log's retained rows together with its erased row counts."""
    rows = log.source.read(store.spark, input_dir).withColumn(
        "row_date", date_of(log.time)
    )
    erased, retained = (
        join_lookup(rows, store.read(TOMBSTONES[log.key]), [log.key], how)
        .dropDuplicates([log.source.id_column])
        .select(*rows.columns)
        for how in ("left_semi", "left_anti")
    )
    store.commit(
        log.table.replace(retained),
        ERASED_COUNTS.append(_count_rows_per_date(erased, log, "n_erased")),
    )


def _count_rows_per_date(df: DataFrame, log: PersonalDataLog, count: str) -> DataFrame:
    table_name = lit(log.source.name).alias("table_name")
    return df.groupBy(table_name, "row_date").agg(F.count("*").alias(count))


JOBS = (erase_users,)
