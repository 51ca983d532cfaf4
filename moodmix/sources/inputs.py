"""The ten raw input tables and their declared schemas.

An input folder holds each table as ``<name>.parquet``, either one file or a folder of files.
``locations`` and ``tracks`` have a unique key in their first column. The other eight are logs that
may contain late-arriving rows and exact duplicates with the same id. The readings may be
partitioned as ``local_date=<date of local_ts>``, which lets jobs prune the dates they do not need.
"""

import hashlib
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from moodmix.sources.files import Folder


class InputError(ValueError):
    """An input table is missing or does not match its declared schema."""


class DataFile(NamedTuple):
    """A table's data file, with its size in bytes and modification time in microseconds."""

    path: str
    size: int
    changed: int


@dataclass(frozen=True)
class Input:
    """The name and schema of a raw table. The first column is the row id."""

    name: str
    schema: str

    @property
    def columns(self) -> dict[str, str]:
        """A mapping from column name to data type."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def id_column(self) -> str:
        """The column that identifies a row."""
        return next(iter(self.columns))

    @property
    def file_name(self) -> str:
        """The table's name within an input folder."""
        return f"{self.name}.parquet"

    def read(
        self, spark: SparkSession, input_dir: str, where: str = "true"
    ) -> DataFrame:
        """Read the rows matching ``where``, including duplicates.

        Applying the declared schema on read would silently fill a missing column with nulls, and
        a job could then overwrite good data with them. The file schema is validated against it
        instead, and a mismatch raises ``InputError``.
        """
        df = self._open(spark, f"{input_dir}/{self.file_name}")
        return df.selectExpr(*self.columns).filter(where)

    def read_distinct(
        self, spark: SparkSession, input_dir: str, where: str = "true"
    ) -> DataFrame:
        """Read the table, applying ``where`` at the scan, and deduplicate by id."""
        return self.read(spark, input_dir, where).dropDuplicates([self.id_column])

    def read_dated(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Like ``read``, but include the ``local_date`` partition column if the table has one."""
        df = self._open(spark, f"{input_dir}/{self.file_name}")
        partition_columns = (
            ["local_date"] if ("local_date", "date") in df.dtypes else []
        )
        return df.select(*self.columns, *partition_columns)

    def read_files(self, spark: SparkSession, files: Collection[DataFile]) -> DataFrame:
        """Like ``read``, but read only the given ``files``."""
        return self._open(spark, *sorted(file.path for file in files)).select(
            *self.columns
        )

    def files(self, spark: SparkSession, input_dir: str) -> frozenset[DataFile]:
        """List the files Spark would currently read, using the cluster and without opening them."""
        if not Folder(spark, input_dir).exists(self.file_name):
            raise InputError(f"{self.name} is missing")
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        listing = reader.load(f"{input_dir}/{self.file_name}")
        file_metadata = listing.selectExpr(
            "path", "length", "unix_micros(modificationTime)"
        )
        return frozenset(DataFile(*file) for file in file_metadata.collect())

    def _open(self, spark: SparkSession, *paths: str) -> DataFrame:
        try:
            df = spark.read.parquet(*paths)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise InputError(f"{self.name} is missing") from None
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # Treat a folder with no data files yet as an empty table.
            return spark.read.schema(self.schema).parquet(*paths)
        actual_types = dict(df.dtypes)
        errors = [
            f"{self.name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self.columns.items()
            if actual_types.get(column) != expected_type
        ]
        if errors:
            raise InputError("; ".join(errors))
        return df


_RESPONSE = "fetched_ts timestamp_ntz, http_status int, body string"

LOCATIONS = Input(
    "locations",
    "location_id bigint, place_name string, country string, latitude double, longitude double, "
    "time_zone string",
)
READINGS = Input(
    "weather_readings",
    "reading_id bigint, location_id bigint, local_ts timestamp_ntz, fetched_ts timestamp_ntz, "
    "temperature double, wind_speed double, weather_code int, rain double, snowfall double, "
    "visibility double",
)
REQUESTS = Input(
    "playlist_requests",
    "request_id bigint, user_id bigint, location_id bigint, requested_ts timestamp_ntz, "
    "local_ts timestamp_ntz, market string, asked_mood string",
)
TRACKS = Input(
    "tracks",
    "track_id bigint, uri string, title string, artists array<string>, image_urls array<string>, "
    "genres array<string>, markets array<string>, search_rank int, valence double, energy double, "
    "tempo double, acousticness double",
)
SAVED_PLAYLISTS = Input(
    "saved_playlists",
    "playlist_id bigint, user_id bigint, market string, created_ts timestamp_ntz, "
    "playlist_name string, description string, is_public boolean, uris array<string>",
)
SESSION_EVENTS = Input(
    "session_events",
    "event_id bigint, user_id bigint, event_ts timestamp_ntz, event_type string, weather string, "
    "summary string, preview array<string>",
)
WEATHER_PAYLOADS = Input(
    "weather_payloads",
    "payload_id bigint, kind string, location_id bigint, request_id bigint, "
    f"local_ts timestamp_ntz, {_RESPONSE}",
)
SEARCH_PAYLOADS = Input(
    "search_payloads",
    "payload_id bigint, request_id bigint, call_no int, search_text string, market string, "
    f"{_RESPONSE}",
)
TRACK_PAYLOADS = Input("track_payloads", f"payload_id bigint, {_RESPONSE}")
USER_PAYLOADS = Input(
    "user_payloads", f"payload_id bigint, user_id bigint, {_RESPONSE}"
)

PAYLOADS_BY_SOURCE = {
    "weather": WEATHER_PAYLOADS,
    "search": SEARCH_PAYLOADS,
    "track": TRACK_PAYLOADS,
    "user": USER_PAYLOADS,
}


def check_inputs(spark: SparkSession, input_dir: str, tables: Iterable[Input]) -> None:
    """Raise one ``InputError`` listing every missing table, missing column and type mismatch."""
    errors = []
    for table in tables:
        try:
            table.read(spark, input_dir)
        except InputError as error:
            errors.append(str(error))
    if errors:
        raise InputError("; ".join(errors))


def fingerprint(spark: SparkSession, input_dir: str, tables: Iterable[Input]) -> str:
    """Hash the path, size and modification time of every file to detect changes to the tables."""
    folder = Folder(spark, input_dir)
    listing = sorted(file for table in tables for file in folder.files(table.file_name))
    return hashlib.sha256(repr(listing).encode()).hexdigest()
