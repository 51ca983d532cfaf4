"""Archive pages as WARC records in seekable Zstandard bundles, with random-access reads.

::

    <folder>/bundles/*.warc.zst    written by Spark tasks through PyArrow filesystems
    <folder>/index/*.parquet       record id -> bundle, frame, offset in the frame, length

The index is the source of truth for the archive's contents. Spark commits it once per task, so
orphaned bundles from failed or duplicate task attempts are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    current_timestamp,
    expr,
    length,
    lit,
    sha2,
    translate,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from moodmix.llm.batches import split_batches
from moodmix.llm.seekable import BundleReader, BundleWriter
from moodmix.llm.staging import frugally
from moodmix.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
)
from moodmix.operators.joins import materialize_for_joins
from moodmix.sources.files import Folder

_FRAMES_PER_READ = 32

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: str | None = None,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 512 << 20,
) -> DataFrame:
    """Archive each row of ``page_id``, ``url`` and ``html`` in a new folder, and return the index.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id gets the response record and the others get revisit
    records. ``frame_bytes`` and ``bundle_bytes`` are uncompressed sizes.

    ``captured_at`` names the capture timestamp column. Values are truncated to seconds, and those
    without a time zone are treated as UTC. If it is omitted or a value is null, the write time is
    used.

    Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, and URL characters
    that are invalid in a header are percent-encoded. Rows with a null id are dropped, and duplicate
    rows are written again under the same record id. An oversized page remains a single record, and
    its frame grows to fit. Other columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    root = Folder(spark, folder)
    records = (
        pages.where("page_id IS NOT NULL")
        .select(
            expr("bigint(page_id) AS page_id"),
            expr("make_valid_utf8(url) AS url"),
            expr("binary(coalesce(html, '')) AS payload"),
            _record_date(pages, captured_at).alias("date"),
        )
        .withColumn("content", unhex(sha2("payload", 256)))
    )
    duplicates = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    with_refs = records.join(
        materialize_for_joins(duplicates.drop("n_pages")), "content", "left"
    ).selectExpr(
        "page_id", "url", "payload", "date", "nullif(response_id, page_id) AS refers_to"
    )
    write = partial(
        _write_bundles,
        folder=root / "bundles",
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    with frugally(spark):
        with_refs.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
            root / "index"
        )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that maps each ``record_id`` and ``page_id`` to its archive location."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        Folder(spark, folder) / "index"
    )


def read_warc(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by ``index``, decompressing only the frames that contain them.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``,
    ``payload_digest``, and either a response's ``payload``, verified against its digest, or a
    revisit's ``refers_to_record``. Duplicate index rows produce duplicate records, and an empty
    index produces no rows.
    """
    read = partial(_read_records, folder=Folder(index.sparkSession, folder) / "bundles")
    return (
        index.select("bundle", "frame", "offset", "length")
        .repartition(
            _n_read_partitions(index), "bundle", expr(f"frame div {_FRAMES_PER_READ}")
        )
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read, from_arrow_schema(_RECORDS_SCHEMA))
    )


def _record_date(pages: DataFrame, column: str | None) -> Column:
    """Format the record timestamp as a UTC ``WARC-Date``, regardless of the session time zone."""

    def to_utc(timestamp: Column) -> Column:
        epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
        return epoch + unix_seconds(timestamp) * expr("INTERVAL 1 SECOND")

    timestamps = [to_utc(current_timestamp())]
    if column:
        has_tz = pages.select(column).dtypes[0][1] == "timestamp"
        timestamps.insert(
            0, to_utc(pages[column]) if has_tz else pages[column].cast("timestamp_ntz")
        )
    truncated = (
        coalesce(*timestamps).cast("string").substr(1, len("1970-01-01 00:00:00"))
    )
    return concat(translate(truncated, " ", "T"), lit("Z"))


def _n_read_partitions(index: DataFrame) -> int:
    """Return a fixed partition count, since Spark would size tasks by index, not record, size."""
    return int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, rest = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_bundles(
    batches: Iterator[pa.RecordBatch], folder: str, frame_bytes: int, bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    pages = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(f"{path}/_{name}.open", compression=None) as file:
            writer, entries, size = BundleWriter(file, frame_bytes), [], 0
            writer.add(build_warcinfo_record(name, first_page["date"]))
            for page in chain([first_page], pages):
                record_id, record = build_page_record(**page)
                frame, offset = writer.add(record)
                if entries and not offset:
                    yield pa.record_batch(list(zip(*entries)), _INDEX_SCHEMA)
                    entries = []
                entries.append(
                    (record_id, page["page_id"], name, frame, offset, len(record))
                )
                if (size := size + len(record)) >= bundle_bytes:
                    break
            writer.finish()
        fs.move(f"{path}/_{name}.open", f"{path}/{name}")
        yield pa.record_batch(list(zip(*entries)), _INDEX_SCHEMA)


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{name}") as file:
            reader = BundleReader(file)
            for frame, frame_entries in groupby(bundle_entries, itemgetter("frame")):
                records = (
                    reader.read(frame, row["offset"], row["length"])
                    for row in frame_entries
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(parse_page_record, records)), _RECORDS_SCHEMA
                )
