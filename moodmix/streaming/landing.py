"""Ingest weather responses from a landing directory of JSON Lines files into the payload table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, struct, to_json

from moodmix.functions.clock import date_of
from moodmix.scratch import materialize
from moodmix.sources.bodies import rejection_reason
from moodmix.sources.inputs import WEATHER_PAYLOADS
from moodmix.sources.store import Change, Store, Table
from moodmix.streaming.runner import MAX_FILE_AGE, MAX_FILES_PER_BATCH, StreamJob

PAYLOADS = Table("weather_payloads", "fetch_date")
UNREADABLE_LINES = Table("unreadable_lines")

_REQUIRED = ("payload_id", "kind", "location_id", "local_ts", "fetched_ts")


def ingest_landed_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: timedelta | None = None,
) -> DataFrame:
    """Ingest weather responses exactly once from new JSON Lines files in a landing directory.

    Failed calls and malformed bodies are stored with their ``reason``. Lines that are truncated or
    missing a required field are quarantined with their file name. The checkpoint tracks processed
    files, which stay in place and must not be modified after landing.
    """
    job = StreamJob(spark, "ingest_landed_files", output_dir, every)
    lines = (
        spark.readStream.schema(f"{WEATHER_PAYLOADS.schema}, unreadable string")
        .option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        .option("maxFileAge", MAX_FILE_AGE)
        .json(
            input_dir,
            columnNameOfCorruptRecord="unreadable",
            encoding="UTF-8",
            recursiveFileLookup=True,
        )
        .withColumn("file_name", col("_metadata.file_path"))
    )
    job.run(lines, _ingest_lines)
    return job.store.read(PAYLOADS).drop("fetch_date")


def _ingest_lines(store: Store, lines: DataFrame) -> list[Change]:
    lines = materialize(lines)
    columns = list(WEATHER_PAYLOADS.columns)
    has_required = " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED)
    is_valid = expr(f"unreadable IS NULL AND {has_required}")

    payloads = lines.filter(is_valid).select(
        *columns, date_of("fetched_ts").alias("fetch_date")
    )
    new_payloads = store.without_stored(
        PAYLOADS, payloads.dropDuplicates(["payload_id"]), "payload_id"
    )
    line = coalesce("unreadable", to_json(struct(*columns))).alias("line")
    return [
        PAYLOADS.append(new_payloads.withColumn("reason", rejection_reason())),
        UNREADABLE_LINES.append(lines.filter(~is_valid).select("file_name", line)),
    ]


JOBS = (ingest_landed_files,)
