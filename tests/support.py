"""Helpers for building small test inputs and comparing results with reference SQL or each other."""

import importlib.util
import io
import itertools
import math
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from moodmix.sources import inputs
from moodmix.sources.files import Folder
from moodmix.sources.inputs import Input
from moodmix.sources.store import Store

ALL_INPUTS = [table for table in vars(inputs).values() if isinstance(table, Input)]

# Spark config that spreads even a few rows across multiple shuffle partitions.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 8,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def as_arrow(table: Input, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling omitted columns with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def frame(spark: SparkSession, table: Input, rows: list[dict]) -> DataFrame:
    """Build a DataFrame for an input table. Omitted IDs default to the 1-based row number."""
    rows_with_ids = [
        {table.id_column: row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(as_arrow(table, rows_with_ids), table.schema)


def write_inputs(folder: Path, tables: Mapping[Input, list[dict]]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for table in ALL_INPUTS:
        pq.write_table(as_arrow(table, tables.get(table, [])), folder / table.file_name)
    return str(folder)


def append_input_file(folder: Path, table: Input, rows: list[dict]) -> str:
    """Append a Parquet part file to an input table stored as a directory."""
    table_dir = folder / table.file_name
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(as_arrow(table, rows), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)
    return str(folder)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``input_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table in ALL_INPUTS:
            path = Path(input_dir, table.file_name)
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job's expected result, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, selecting only ``columns`` if given."""
    if isinstance(data, DataFrame):
        data = (data.select(*columns) if columns else data).toArrow()
    elif columns:
        data = data.select(list(columns))
    rows = zip(*(column.to_pylist() for column in data.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, in any row order and within float tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_after(n_commits: int) -> Iterator[None]:
    """Crash the enclosed job after ``n_commits`` commits, once the next one's files are written."""
    commit_counter = itertools.count()
    original_create_text = Folder.create_text

    def create_text_or_crash(folder: Folder, name: str, text: str) -> None:
        if next(commit_counter) >= n_commits:
            raise SimulatedCrash("stopped for the test")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_crash):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def running(
    spark: SparkSession, job: Callable, input_dir: Path, output_dir: str
) -> Iterator:
    """Run a streaming job in the background.

    Yields a function that polls the job's store until a predicate holds, then returns the store.
    """

    def wait_until(predicate):
        deadline = time.monotonic() + 120
        while not predicate(store := Store(spark, output_dir)):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)
        return store

    with ThreadPoolExecutor() as pool:
        trigger_interval = timedelta(milliseconds=200)
        future = pool.submit(
            job, spark, str(input_dir), output_dir, every=trigger_interval
        )
        try:
            yield wait_until
        finally:
            for query in spark.streams.active:
                query.stop()


def count_rows_written(output_dir: str) -> int:
    """Count rows in all output Parquet files, including superseded and uncommitted ones."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(output_dir).rglob("*.parquet")
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``action`` with automatic broadcast joins disabled."""
    block_manager = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager()
    )
    local_dirs = list(block_manager.diskBlockManager().localDirsString())
    file_sizes = {}

    def record_file_sizes() -> None:
        for file in (
            file for root in local_dirs for file in Path(root).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size

    record_file_sizes()
    existing_files = set(file_sizes)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with ThreadPoolExecutor() as pool:
            future = pool.submit(action)
            # Poll because Spark cleans up completed shuffles while the job is still running.
            while wait([future], timeout=0.2).not_done:
                record_file_sizes()
            future.result()
    record_file_sizes()
    return sum(size for file, size in file_sizes.items() if file not in existing_files)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
