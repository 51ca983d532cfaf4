"""Read inputs as streams and write streams to a ``Store`` with exactly-once semantics."""

import math
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from moodmix.scratch import materialize
from moodmix.session import STATE_STORE_SETTINGS
from moodmix.sources.files import Folder
from moodmix.sources.inputs import Input
from moodmix.sources.store import Change, Store

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# By default Spark skips new files whose timestamp is over a week older than the newest file's.
MAX_FILE_AGE = "100000d"

BatchHandler = Callable[[Store, DataFrame], Iterable[Change]]

_startup_lock = threading.Lock()


def together(**streams: DataFrame) -> DataFrame:
    """Union several streams, wrapping each stream's rows in a struct column named after it."""
    wrapped = (df.select(struct("*").alias(name)) for name, df in streams.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), wrapped)


def split_batch(batch: DataFrame, *names: str) -> list[DataFrame]:
    """Split a batch into the streams unioned by ``together``, reading their files only once."""
    batch = materialize(batch)
    return [batch.filter(f"{name} IS NOT NULL").select(f"{name}.*") for name in names]


class StreamJob:
    """A named streaming job whose tables and checkpoint share one output directory.

    It processes the backlog and stops or, if ``every`` is set, polls for new files at that interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        every: timedelta | None,
    ):
        self.spark = spark
        self.name = name
        self.every = every
        self.store = Store(spark, output_dir)

    def open(self, input_dir: str, table: Input, paced: bool = True) -> DataFrame:
        """Read an input table as a file stream, processing each file once.

        A backlog-only run is split into several micro-batches. With ``paced=False`` there is no
        rate limit: each batch reads all available files, so the table never lags another input.
        """
        n_files = len(table.read(self.spark, input_dir).inputFiles())
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFileAge", MAX_FILE_AGE
        )
        if paced:
            files_per_batch = (
                MAX_FILES_PER_BATCH
                if self.every
                else math.ceil(n_files / BACKLOG_BATCHES)
            )
            reader.option(
                "maxFilesPerTrigger", min(files_per_batch or 1, MAX_FILES_PER_BATCH)
            )
        folder = Folder(self.spark, input_dir)
        name = table.file_name
        # File streams require a directory or a glob, so pass a single file as a glob pattern.
        return reader.parquet(
            folder / (name if folder.is_folder(name) else f"{{{name}}}")
        )

    def run(
        self,
        stream: DataFrame,
        batch_handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Run ``stream``, committing the changes from ``batch_handler(store, batch)`` per batch."""
        writer = stream.writeStream.foreachBatch(
            partial(self._commit_batch, batch_handler)
        )
        if self.every is None:
            writer.trigger(availableNow=True)
        else:
            writer.trigger(
                processingTime=f"{self.every // timedelta(milliseconds=1)} milliseconds"
            )
        checkpoint = self.store.folder / f"checkpoints/{self.name}"
        with _temporary_conf_defaults(
            self.spark, STATE_STORE_SETTINGS if output_mode == "update" else {}
        ):
            query = writer.start(outputMode=output_mode, checkpointLocation=checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.store.mark(self.name) is None:
            # No data has arrived yet. Create empty tables so readers don't hit missing ones.
            self.store.commit(
                *batch_handler(
                    self.store, self.spark.createDataFrame([], stream.schema)
                )
            )

    def _commit_batch(
        self, batch_handler: BatchHandler, batch: DataFrame, batch_id: int
    ) -> None:
        """Commit a micro-batch together with its ID so that replays are idempotent."""
        last_committed_id = self.store.mark(self.name)
        if batch_id < (last_committed_id or 0):
            raise RuntimeError(
                f"The checkpoint of {self.name} is older than its tables"
            )
        if batch_id == last_committed_id:
            # Consume the replayed batch anyway so that Spark can commit its streaming state.
            batch.write.format("noop").mode("append").save()
            return
        # The streaming session may have AQE disabled, so process the batch in the job's session.
        view = f"batch_{uuid.uuid4().hex}"
        batch.createGlobalTempView(view)
        try:
            changes = batch_handler(self.store, self.spark.table(f"global_temp.{view}"))
            self.store.commit(*changes, marks={self.name: batch_id})
        finally:
            self.spark.catalog.dropGlobalTempView(view)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any unset ``settings`` so that a streaming query inherits them at startup.

    Sessions from ``build_session`` already have them all. Existing values are never overridden.
    """
    with _startup_lock:
        missing_keys = [name for name in settings if spark.conf.get(name, None) is None]
        try:
            for name in missing_keys:
                spark.conf.set(name, settings[name])
            yield
        finally:
            for name in missing_keys:
                spark.conf.unset(name)
